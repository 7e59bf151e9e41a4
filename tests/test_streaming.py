"""Streaming job tests. Each batch is a separate run, so they also cover checkpoint recovery."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    make_arrow_table,
    make_timestamp,
    make_leg,
    format_rows,
    make_record,
    make_transaction,
)
from tieout.domain import FEED, LEDGER
from tieout.sources import stored_table
from tieout.sources.tables import raw_schema
from tieout.streaming.feed import DuplicateAlerts, FeedDeduplicator, FeedWindowMetrics
from tieout.streaming.inbox import read_inbox, run_on_inbox
from tieout.streaming.ledger import BalanceAlerts, LiveBalances
from tieout.streaming.matching import ContinuousReconciliation, SettlementTimeouts


def write_to_inbox(job, *rows):
    """Write raw legs and records to the job's inbox and return its path."""
    inbox = Path(job.folder, "inbox")
    for layout in job.inputs:
        if layout_rows := [row for row in rows if layout.kind in row]:
            (inbox / layout.name).mkdir(parents=True, exist_ok=True)
            staging_path = inbox / f"{uuid.uuid4()}.parquet"
            pq.write_table(
                make_arrow_table(raw_schema(layout), layout_rows), staging_path
            )
            staging_path.rename(inbox / layout.name / staging_path.name)
    return str(inbox)


def run_batch(job, *rows):
    """Run the job on a new batch and return its cumulative result."""
    run_on_inbox(job, write_to_inbox(job, *rows))
    return job.read()


def test_later_batches_update_status_and_invalid_rows_are_quarantined(spark, tmp_path):
    job = ContinuousReconciliation(spark, str(tmp_path))
    assert (
        run_batch(job, make_record("A"), make_record("A", "x")).first().status
        == "EXCESS_CREDIT"
    )
    assert (
        run_batch(
            job, *make_transaction("A", received_at=make_timestamp(99)), make_leg("")
        )
        .first()
        .status
        == "MATCHED"
    )
    assert format_rows(run_batch(job, make_record("A"))) == [
        "A DUPLICATE 10.00 10.00 2 10.00"
    ]

    assert format_rows(job.read_quarantine(FEED).select("amount", "bad_fields")) == [
        "x amount"
    ]
    assert format_rows(job.read_quarantine(LEDGER).select("bad_fields")) == ["txn_id"]


def test_deduplicates_records_across_restart_and_resends(
    spark, tmp_path, stop_before_commit
):
    job = FeedDeduplicator(spark, str(tmp_path))
    with stop_before_commit():
        run_batch(
            job,
            make_record("A", "25.00", received_at=make_timestamp(2)),
            make_record("A", "25"),
        )
    stored_df = run_batch(
        job,
        make_record("A", "25", received_at=make_timestamp(300)),
        make_record("A", "25", "pending"),
    )

    assert format_rows(stored_df.select("status", "first_received_at")) == [
        "pending 2026-01-01 12:00:00",
        "settled 2026-01-01 12:00:00",
    ]


def test_settlements_with_same_timestamp_are_numbered_across_batches(
    spark, tmp_path, stop_before_commit
):
    job = DuplicateAlerts(spark, str(tmp_path))
    assert run_batch(
        job, make_record("A", record_id="b"), make_record("A", status="pending")
    ).isEmpty()
    with stop_before_commit(stored_table, "last_instant/_commits"):
        run_batch(job, make_record("A", record_id="a"))
    alerts = run_batch(
        job, make_record("A", record_id="0", received_at=make_timestamp(2))
    )

    numbered_df = alerts.select("settlement_no", "record_id", "first_record_id")
    assert format_rows(numbered_df) == ["2 b a", "3 0 a"]


def test_job_with_trigger_interval_keeps_running_and_cleans_up_scratch(spark, tmp_path):
    job = FeedWindowMetrics(
        spark, str(tmp_path), "100 milliseconds", length="1 day", slide="1 day"
    )
    inbox = write_to_inbox(job, make_record("A", "1"))
    [query] = job.start(read_inbox(spark, inbox, FEED))
    try:
        query.processAllAvailable()
        write_to_inbox(
            job,
            make_record("B", "2"),
            make_record("C", "4", "pending", date="2025-12-25"),
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert format_rows(job.read()) == ["2026-01-01 00:00:00 USD 3 1 3.00 7"]
    assert list(
        tmp_path.glob("checkpoints/main/state/**/*.changelog")
    ), "state is kept in RocksDB"
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("tieout/micro-batch-*")
    )


def test_legs_with_same_timestamp_are_applied_together_across_batches(spark, tmp_path):
    job = LiveBalances(spark, str(tmp_path))
    assert format_rows(run_batch(job, make_leg("A", "debit", "100", account="x"))) == [
        "x 1 100.00 100.00 100.00"
    ]
    balances = run_batch(
        job,
        make_leg("B", "credit", "95", account="x"),
        make_leg(
            "C", "credit", "8", account="x", received_at=make_timestamp(1, 12.001)
        ),
        make_leg("D", "debit", "4", account="x", received_at=make_timestamp(2)),
    )
    assert format_rows(balances) == ["x 4 1.00 -3.00 5.00"]


def test_transaction_balance_is_checked_once_after_grace_period(
    spark, tmp_path, stop_before_commit
):
    job = BalanceAlerts(spark, str(tmp_path))
    alerts = run_batch(
        job,
        make_leg("late"),
        make_leg("just in time"),
        make_leg("young", received_at=make_timestamp(1, 13)),
    )
    assert alerts.isEmpty()
    with stop_before_commit(stored_table, "waiting/_commits"):
        run_batch(
            job,
            make_leg("just in time", "credit", received_at=make_timestamp(1, 13)),
            make_leg("late", "credit", received_at=make_timestamp(1, 13.5)),
        )
    alerts = run_batch(job, make_leg("just in time", received_at=make_timestamp(1, 14)))
    assert format_rows(alerts) == ["late 2026-01-01 13:00:00 1 10.00 0.00"]


def test_timeout_is_closed_on_settlement_or_retracted_on_feed_lag(spark, tmp_path):
    job = SettlementTimeouts(spark, str(tmp_path))
    assert run_batch(
        job,
        make_leg("slow"),
        make_leg("lagged"),
        make_leg("young", received_at=make_timestamp(8)),
    ).isEmpty()

    alerts = run_batch(job, make_record("other", received_at=make_timestamp(8, 13)))
    assert format_rows(alerts) == [
        "lagged 2026-01-08 12:00:00 -",
        "slow 2026-01-08 12:00:00 -",
    ]

    alerts = run_batch(
        job,
        make_record("lagged", received_at=make_timestamp(8)),
        make_record("slow", received_at=make_timestamp(9)),
    )
    assert format_rows(alerts) == ["slow 2026-01-08 12:00:00 2026-01-09 12:00:00"]
