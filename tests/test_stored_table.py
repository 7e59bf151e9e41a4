import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.rows import make_dataframe, format_rows
from tieout import storage
from tieout.sources.stored_table import StoredTable

FIELDS = {"name": "string", "value": "bigint"}


@pytest.fixture
def rows(spark):
    return lambda **values: make_dataframe(
        spark, "name string, value int", list(values.items())
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), FIELDS, key=["name"], most_batches=3)


def get_scanned_batches(table):
    return {Path(file).parent.name for file in table.read().inputFiles()}


def test_new_table_is_empty_with_declared_schema(keyed):
    assert keyed.read().collect() == []
    assert dict(keyed.read().dtypes) == FIELDS


def test_append_is_idempotent_per_label(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path), FIELDS)
    for label in ("a/b.c", "other", "a/b.c"):
        table.append(label, rows(x=1), note=label)
    assert format_rows(table.read()) == ["x 1", "x 1"]
    assert table.note() == "other"


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(keyed, rows):
    keyed.upsert("1", rows(x=1, y=1))
    keyed.upsert("2", rows(y=2, z=2))
    assert format_rows(keyed.read()) == ["x 1", "y 2", "z 2"]
    assert format_rows(keyed.read(keys=rows(y=0, unknown=0))) == ["y 2"]

    keyed.upsert("3", rows(z=3))
    keyed.upsert("4", rows(z=4))
    keyed.upsert("1", rows(x=1, y=1))
    assert format_rows(keyed.read()) == ["x 1", "y 2", "z 4"]
    assert get_scanned_batches(keyed) == {"batch=3"}


def test_compacts_small_batches_without_rewriting_large_batch(spark, keyed, rows):
    keyed.upsert(
        "base", spark.range(20_000).selectExpr("concat('k', id) AS name", "id AS value")
    )
    for step in range(1, 5):
        keyed.upsert(str(step), rows(k0=-step, **{f"k{step}": 0}))

    assert get_scanned_batches(keyed) == {"batch=0", "batch=3", "batch=4"}
    current_df = keyed.read().filter("value < 6")
    assert format_rows(current_df) == ["k0 -4", "k1 0", "k2 0", "k3 0", "k4 0", "k5 5"]


def test_interrupted_write_preserves_last_committed_state(
    keyed, rows, stop_before_commit
):
    keyed.upsert("1", rows(x=1))
    with stop_before_commit():
        keyed.upsert("2", rows(x=2, lost=2))
    assert format_rows(keyed.read()) == ["x 1"]

    keyed.upsert("2", rows(x=2))
    assert format_rows(keyed.read()) == ["x 2"]


def test_reads_have_snapshot_isolation(keyed, rows):
    keyed.upsert("1", rows(x=1))
    snapshot_df = keyed.read()
    keyed.replace("2", rows(y=2))
    assert (format_rows(snapshot_df), format_rows(keyed.read())) == (["x 1"], ["y 2"])


def test_interrupted_label_stays_uncommitted_after_later_commit(
    keyed, rows, stop_before_commit
):
    with stop_before_commit():
        keyed.upsert("stopped", rows(x=1))
    keyed.upsert("other", rows(y=1))
    assert (keyed.has("stopped"), keyed.has("other")) == (False, True)


def test_appended_batches_are_compacted_without_losing_rows(keyed, rows):
    table = replace(keyed, key=())
    for step in range(7):
        table.append(str(step), rows(x=1))
    assert (
        format_rows(table.read()) == ["x 1"] * 7
        and len(get_scanned_batches(table)) <= 3
    )


def test_file_operation_count_stays_low_with_ten_thousand_commits(
    keyed, rows, tmp_path
):
    keyed.upsert("1", rows(x=1))
    for version in range(2, 10_001):
        manifest = {
            "version": version,
            "label": str(version),
            "note": str(version),
            "batches": [0],
        }
        (tmp_path / "_commits" / f"{version:09d}").write_text(json.dumps(manifest))

    with patch.object(storage, "locate", wraps=storage.locate) as locate_spy:
        assert keyed.has("1") and not keyed.has("new")
        assert format_rows(keyed.read()) == ["x 1"]
    assert locate_spy.call_count < 40 and keyed.note() == "10000"


def test_cleanup_removes_only_own_superseded_batches(keyed, rows, tmp_path):
    (tmp_path / "batch=0").mkdir()
    table = replace(keyed, retention=timedelta(0))
    for step in range(5):
        table.replace(str(step), rows(x=step))
    assert sorted(path.name for path in tmp_path.glob("batch=*")) == [
        "batch=0",
        "batch=4",
        "batch=5",
    ]
    assert format_rows(table.read()) == ["x 4"]
