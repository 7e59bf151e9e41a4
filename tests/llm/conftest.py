import pyarrow.parquet as pq
import pytest

from tieout.llm import batches, repeats, tiles


@pytest.fixture
def as_if_crowded(as_if_large, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-corpus code paths by lowering limits to trigger chunking and bucket overflow."""
    monkeypatch.setattr(batches, "BYTES_PER_CHUNK", 4000)
    monkeypatch.setattr(repeats, "STRIPS_PER_BUCKET", 2)
    monkeypatch.setattr(tiles, "ROWS_PER_BLOCK", 8)


@pytest.fixture(scope="session")
def sample_documents(sample_tables: str) -> list[dict]:
    """The 1,000 sample documents, sorted by `doc_id`."""
    return (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
