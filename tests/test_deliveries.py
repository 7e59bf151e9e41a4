from collections import Counter
from decimal import Decimal

import pytest

from tests import brute_force
from tests.rows import read_csv
from tieout.domain import FEED, LEDGER
from tieout.plans.deliveries import read_delivered_rows, reconcile_deliveries
from tieout.sources.tables import read_table


def expected_run(delivery):
    """Return a delivery's expected (verdict, legs, outcomes); the last two are None if rejected."""
    if None in (delivery["ledger_csv"], delivery["external_csv"]):
        return "MISSING_FILE", None, None
    legs = list(brute_force.parse_csv_rows(delivery["ledger_csv"], LEDGER))
    records = list(brute_force.parse_csv_rows(delivery["external_csv"], FEED))
    if None in legs:
        return "BAD_LEDGER_ROW", None, None
    if None in records:
        return "BAD_FEED_ROW", None, None
    transactions = brute_force.group_by_key(legs).values()
    if not all(
        len(txn_legs) > 1 and brute_force.is_balanced(txn_legs)
        for txn_legs in transactions
    ):
        return "BROKEN_TRANSACTION", None, None
    if not brute_force.is_balanced(legs):
        return "BOOKS_OFF", None, None
    return "ACCEPTED", legs, brute_force.outcomes(legs, records)


@pytest.mark.parametrize(
    ("layout", "column"), [(LEDGER, "ledger_csv"), (FEED, "external_csv")]
)
def test_every_row_is_parsed_or_quarantined(
    spark, mixed_rows, mixed_tables, tmp_path, layout, column
):
    expected = {
        (delivery["delivery_id"], row_no): row
        for delivery in mixed_rows["deliveries"]
        for row_no, row in enumerate(
            brute_force.parse_csv_rows(delivery[column], layout), start=1
        )
    }
    valid_df = read_delivered_rows(
        read_table(spark, mixed_tables, "deliveries"), layout, str(tmp_path)
    )

    expected_valid_rows = [
        (*row_key, *row.values()) for row_key, row in expected.items() if row
    ]
    assert sorted(valid_df.collect()) == sorted(expected_valid_rows)
    quarantined = read_csv(tmp_path / "quarantine" / layout.file_name)
    quarantined_keys = [
        (int(row["delivery_id"]), int(row["row_no"])) for row in quarantined
    ]
    assert sorted(quarantined_keys) == sorted(
        row_key for row_key, row in expected.items() if not row
    )
    assert all(row["bad_fields"] for row in quarantined)
    assert any(row["bad_fields"] == "cell_count" for row in quarantined)


def test_deliveries_are_reconciled_and_published_independently(
    spark, mixed_rows, mixed_tables, tmp_path
):
    expected_verdicts, expected_breaks = [], []
    for delivery in mixed_rows["deliveries"]:
        delivery_id = delivery["delivery_id"]
        verdict, legs, outcomes = expected_run(delivery)
        if verdict != "ACCEPTED":
            expected_verdicts.append((delivery_id, verdict, None, None, None, None))
            continue
        breaks = {
            txn_id: outcome
            for txn_id, outcome in outcomes.items()
            if outcome[0] != "MATCHED"
        }
        at_risk = sum(amount for _, amount in breaks.values())
        reconciled_amount = brute_force.sum_side(
            leg for leg in legs if leg["txn_id"] not in breaks
        )
        expected_verdicts.append(
            (
                delivery_id,
                verdict,
                len(outcomes),
                len(breaks),
                at_risk,
                reconciled_amount,
            )
        )
        expected_breaks += [
            (delivery_id, status, txn_id, amount)
            for txn_id, (status, amount) in breaks.items()
        ]
    assert len({verdict for _, verdict, *_ in expected_verdicts}) == 6

    result = reconcile_deliveries(
        read_table(spark, mixed_tables, "deliveries"), str(tmp_path)
    )
    result = sorted(result.collect())
    assert result == sorted(expected_verdicts)

    assert [
        (
            int(row["delivery_id"]),
            row["status"],
            row["txn_id"],
            Decimal(row["break_amount"]),
        )
        for row in read_csv(tmp_path / "breaks.csv")
    ] == sorted(expected_breaks)

    rejected_rows = read_csv(tmp_path / "refused.csv")
    rejected_verdicts = {
        int(row["delivery_id"]): row["verdict"] for row in rejected_rows
    }
    assert rejected_verdicts == {
        row.delivery_id: row.verdict for row in result if row.verdict != "ACCEPTED"
    }

    at_risk = {
        row.delivery_id: row.at_risk_amount
        for row in result
        if row.verdict == "ACCEPTED"
    }
    summary = read_csv(tmp_path / "summary.csv")
    assert Counter(int(row["delivery_id"]) for row in summary) == dict.fromkeys(
        at_risk, 5
    )
    totals = [row for row in summary if row["break_type"] == "TOTAL"]
    assert {
        int(row["delivery_id"]): Decimal(row["amount"]) for row in totals
    } == at_risk
