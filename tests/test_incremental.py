from datetime import date

from tests.rows import make_timestamp, format_rows, make_record, sides, make_transaction
from tieout.operators.matching import outcomes
from tieout.plans.incremental import CurrentFeed, OutcomeTable
from tieout.sources import stored_table


def month_start(month):
    return date(2026, month, 1)


def test_out_of_order_and_replayed_batches_match_full_recompute(
    spark, mixed_rows, tmp_path
):
    legs = mixed_rows["ledger_entries"]
    records = mixed_rows["bank_records"]
    table = OutcomeTable(spark, str(tmp_path))
    for batch in (2, 0, 2, 1):
        table.merge(
            month_start(batch + 1), *sides(spark, legs[batch::3], records[batch::3])
        )

    merged = table.read().drop("first_batch", "last_batch")
    assert format_rows(merged) == format_rows(outcomes(*sides(spark, legs, records)))


def test_catch_up_resumes_from_first_uncommitted_month(
    spark, tmp_path, stop_before_commit
):
    inputs = sides(
        spark, make_transaction("A"), [make_record("A", received_at=make_timestamp(40))]
    )
    table = OutcomeTable(spark, str(tmp_path))
    with stop_before_commit(stored_table, "of-2026-02-01"):
        table.catch_up(*inputs)
    assert table.read().first().status == "STUCK_UNSETTLED"

    table.catch_up(*inputs)
    assert format_rows(table.read()) == [
        "A MATCHED 10.00 10.00 1 0.00 2026-01-01 2026-02-01"
    ]


def test_merge_keeps_latest_settled_record_regardless_of_batch_order(spark, tmp_path):
    batches = {
        1: make_record("A", "1", "settled", received_at=make_timestamp(1)),
        2: make_record("A", "2", "settled", received_at=make_timestamp(40)),
        3: make_record("A", "3", "pending", received_at=make_timestamp(70)),
    }
    table = CurrentFeed(spark, str(tmp_path))
    for month in (2, 3, 2, 1):
        _, records = sides(spark, [], [batches[month]])
        table.merge(month_start(month), records)

    current = table.read().select("amount", "status", "row_count", "first_received_at")
    assert current.collect() == [(2, "settled", 3, make_timestamp(1))]
