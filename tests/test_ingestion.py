from datetime import UTC, datetime

import pytest

from tests.rows import format_rows, make_record, write_csv_file
from tieout.domain import FEED
from tieout.errors import InvalidRows
from tieout.plans.ingestion import Ingestion

COLUMNS = ["received_at", *reversed(FEED.columns)]


@pytest.fixture
def ingestion(spark, tmp_path):
    return Ingestion(spark, str(tmp_path / "store"), FEED)


@pytest.fixture
def source(tmp_path):
    rows = [
        make_record("A", "2.675", currency=""),
        make_record("B", date="2026-01-02"),
        make_record("C", "-1"),
    ]
    write_csv_file(tmp_path / "in" / "first [1].csv", COLUMNS, rows + rows)
    return tmp_path / "in"


def test_partitions_valid_rows_by_date_and_quarantines_invalid_rows(
    ingestion, source, tmp_path
):
    ingestion.load(str(source), strict=False)

    assert format_rows(ingestion.read().filter("date = '2026-01-01'")) == 2 * [
        "R-A A 2026-01-01 2.68 settled USD 2026-01-01 12:00:00"
    ]
    partitions = sorted(
        path.name for path in tmp_path.glob("store/feed/*/zone=valid/*")
    )
    assert partitions == ["date=2026-01-01", "date=2026-01-02"]
    assert format_rows(ingestion.read_quarantine().drop("source_file")) == 2 * [
        "R-C C 2026-01-01 -1 settled USD amount 2026-01-01 12:00:00"
    ]


def test_strict_mode_writes_nothing_on_invalid_rows(ingestion, source, tmp_path):
    with pytest.raises(InvalidRows, match="invalid feed rows: 2"):
        ingestion.load(str(source))
    assert list(tmp_path.glob("store/*/*")) == []


def test_files_with_different_column_orders_load_together(ingestion, source):
    write_csv_file(source / "second.csv", FEED.columns, [make_record("two\r\nlines")])
    assert len(ingestion.load(str(source), strict=False)) == 2
    assert format_rows(ingestion.read().select("txn_id")) == [
        "A",
        "A",
        "B",
        "B",
        "two\r\nlines",
    ]


def test_header_only_file_is_loaded_once(ingestion, tmp_path):
    write_csv_file(tmp_path / "empty.csv", FEED.columns, [])
    assert [len(ingestion.load(str(tmp_path / "empty.csv"))) for _ in range(2)] == [
        1,
        0,
    ]


def test_only_new_files_are_loaded(ingestion, source):
    ingestion.load(str(source), strict=False)
    assert ingestion.load(str(source)) == []

    write_csv_file(source / "second.csv", FEED.columns, [make_record("D")])
    [loaded_path] = ingestion.load(str(source))
    assert loaded_path.endswith("second.csv")
    assert format_rows(ingestion.read().select("txn_id")) == ["A", "A", "B", "B", "D"]


def test_missing_received_at_defaults_to_load_time(ingestion, tmp_path):
    write_csv_file(tmp_path / "plain.csv", FEED.columns, [make_record("A")])
    started_at = datetime.now(UTC).replace(microsecond=0)
    ingestion.load(str(tmp_path / "plain.csv"))
    assert (
        started_at
        <= ingestion.read().first().received_at.replace(tzinfo=UTC)
        <= datetime.now(UTC)
    )


def test_retrying_interrupted_load_ingests_rows_exactly_once(
    ingestion, source, stop_before_commit
):
    with stop_before_commit():
        ingestion.load(str(source), strict=False)
    assert ingestion.table.read().isEmpty()

    ingestion.load(str(source), strict=False)
    assert (ingestion.read().count(), ingestion.read_quarantine().count()) == (4, 2)
