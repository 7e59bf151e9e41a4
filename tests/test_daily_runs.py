from datetime import date

import pytest

from tests.rows import make_timestamp, format_rows, make_record, sides, make_transaction
from tieout.plans import daily_runs
from tieout.plans.daily_runs import DailyRuns, RiskAlerts, StatusHistory

LEGS = make_transaction("A", "100") + make_transaction(
    "B", "7", received_at=make_timestamp(4)
)
RECORDS = [
    make_record("A", "100", "pending", received_at=make_timestamp(2)),
    make_record("B", "7", received_at=make_timestamp(2)),
    make_record("A", "100", received_at=make_timestamp(4)),
    make_record("A", "100", received_at=make_timestamp(5)),
]
EXPECTED_STATUSES = [
    "2026-01-01 A STUCK_UNSETTLED",
    "2026-01-02 A STUCK_UNSETTLED",
    "2026-01-02 B EXCESS_CREDIT",
    "2026-01-04 A MATCHED",
    "2026-01-04 B MATCHED",
    "2026-01-05 A DUPLICATE",
]


def day(day_of_month):
    return date(2026, 1, day_of_month)


def read_statuses(runs):
    return format_rows(runs.read().select("run_date", "txn_id", "status"))


@pytest.fixture
def books(spark):
    return sides(spark, LEGS, RECORDS)


@pytest.fixture
def runs(spark, tmp_path):
    return DailyRuns(spark, str(tmp_path))


def test_daily_run_reconciles_active_keys_as_of_run_date(runs, books):
    runs.run(*books, day(3))
    assert read_statuses(runs) == []
    runs.run(*books, day(4))
    assert read_statuses(runs) == EXPECTED_STATUSES[3:5]


def test_rerun_overwrites_only_its_date_range(spark, runs, books):
    runs.backfill(*books, day(1), day(5))
    assert read_statuses(runs) == EXPECTED_STATUSES

    corrected_inputs = sides(spark, LEGS, RECORDS[:2])
    runs.run(*corrected_inputs, day(4), day(5))
    assert read_statuses(runs) == [*EXPECTED_STATUSES[:3], "2026-01-04 B MATCHED"]


def test_backfill_resumes_with_unfinished_days(runs, books, stop_before_commit):
    with stop_before_commit(daily_runs, "_finished/2026-01-03"):
        runs.backfill(*books, day(1), day(5), days_per_pass=2)

    assert runs.backfill(*books, day(1), day(5)) == [day(3), day(4), day(5)]
    assert runs.backfill(*books, day(1), day(5)) == []
    assert read_statuses(runs) == EXPECTED_STATUSES


def test_alert_tracking_is_idempotent(spark, books, tmp_path):
    alerts = RiskAlerts(spark, str(tmp_path))
    alerts.track(*books)
    assert format_rows(alerts.track(*books)) == [
        "2026-01-01 1 100.00 - False",
        "2026-01-02 2 107.00 7.00 False",
        "2026-01-03 2 107.00 0.00 False",
        "2026-01-04 0 0.00 -107.00 False",
        "2026-01-05 1 100.00 100.00 True",
    ]
    assert format_rows(alerts.table.read()) == ["2026-01-05 1 100.00 100.00"]


def test_incremental_load_closes_versions_without_earlier_input_rows(spark, tmp_path):
    history = StatusHistory(spark, str(tmp_path))
    for start_day, end_day in [(1, 1), (2, 3), (2, 3), (4, 5)]:
        batch_inputs = (
            [row for row in rows if start_day <= row["received_at"].day <= end_day]
            for rows in (LEGS, RECORDS)
        )
        history.load(*sides(spark, *batch_inputs), through=day(end_day))

    assert format_rows(history.read()) == [
        "A 1 STUCK_UNSETTLED 100.00 2026-01-01 2026-01-04",
        "A 2 MATCHED 0.00 2026-01-04 2026-01-05",
        "A 3 DUPLICATE 100.00 2026-01-05 -",
        "B 1 EXCESS_CREDIT 7.00 2026-01-02 2026-01-04",
        "B 2 MATCHED 0.00 2026-01-04 -",
    ]
