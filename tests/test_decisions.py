from operator import itemgetter

from tests import brute_force
from tests.rows import (
    make_timestamp,
    format_rows,
    make_record,
    sides,
    table,
    make_transaction,
)
from tieout.operators.decisions import apply_decisions
from tieout.queries import recovery


def get_latest_decisions(reviews, decision_col, key_fn):
    """Return the latest non-null decision for each key, in chronological order."""
    decisions = {}
    for review in sorted(reviews, key=itemgetter("reviewed_at", "review_id")):
        if review[decision_col] is not None:
            decisions.pop(key_fn(review), None)
            decisions[key_fn(review)] = review[decision_col]
    return decisions


def test_apply_review_decisions_matches_brute_force(
    spark, mixed_rows, mixed_tables, as_if_large
):
    legs, records = brute_force.parse_valid_inputs(mixed_rows)
    legs_by_txn = brute_force.group_by_key(legs)
    match_decisions = get_latest_decisions(
        mixed_rows["match_reviews"], "accepted", itemgetter("record_id", "txn_id")
    )
    txn_by_record = {
        record_id: txn_id
        for (record_id, txn_id), accepted in match_decisions.items()
        if accepted and txn_id in legs_by_txn
    }
    reassigned_records = [
        (
            row
            if row["txn_id"] in legs_by_txn
            else row | {"txn_id": txn_by_record.get(row["record_id"], row["txn_id"])}
        )
        for row in records
    ]
    write_offs = get_latest_decisions(
        mixed_rows["break_reviews"], "written_off", itemgetter("txn_id")
    )

    updated_outcomes = brute_force.outcomes(legs, reassigned_records)
    expected = []
    for txn_id, (prior_status, *_, prior_amount) in brute_force.outcomes(
        legs, records
    ).items():
        status, *_, amount = updated_outcomes.get(txn_id, ("CLEARED", 0))
        written_off = write_offs.get(txn_id, False)
        if (prior_status, status) != ("MATCHED", "MATCHED"):
            expected.append(
                (
                    txn_id,
                    prior_status,
                    prior_amount,
                    status,
                    amount,
                    written_off,
                    0 if written_off else amount,
                )
            )
    assert any(row[3] == "CLEARED" for row in expected)
    assert sorted(
        recovery.apply_review_decisions(spark, mixed_tables).collect()
    ) == sorted(expected)


def test_latest_decision_takes_precedence(spark):
    legs = [row for txn_id in "ABCD" for row in make_transaction(txn_id)]
    records = [
        make_record("typo"),
        make_record("NOREF", record_id="1"),
        make_record("NOREF", "4"),
        make_record("D"),
    ]
    match_decisions = [
        ("R-typo", "A", True),
        ("R-typo", "A", None),
        ("R-typo", "unbooked", True),
        ("1", "B", True),
        ("1", "C", True),
        ("1", "C", False),
        ("R-D", "C", True),
    ]
    match_reviews = [
        {
            "review_id": review_id,
            "reviewed_at": make_timestamp(9),
            "record_id": record_id,
            "txn_id": txn_id,
            "accepted": accepted,
        }
        for review_id, (record_id, txn_id, accepted) in enumerate(match_decisions)
    ]
    break_reviews = [
        {
            "review_id": review_id,
            "reviewed_at": make_timestamp(day),
            "txn_id": "C",
            "written_off": written_off,
        }
        for review_id, (day, written_off) in enumerate(
            [(9, True), (8, False), (10, None)]
        )
    ]
    review_dfs = table(spark, "match_reviews", match_reviews), table(
        spark, "break_reviews", break_reviews
    )
    assert format_rows(apply_decisions(*sides(spark, legs, records), *review_dfs)) == [
        "A STUCK_UNSETTLED 10.00 MATCHED 0.00 False 0.00",
        "B STUCK_UNSETTLED 10.00 MATCHED 0.00 False 0.00",
        "C STUCK_UNSETTLED 10.00 STUCK_UNSETTLED 10.00 True 0.00",
        "NOREF EXCESS_CREDIT 10.00 EXCESS_CREDIT 4.00 False 4.00",
        "typo EXCESS_CREDIT 10.00 CLEARED 0.00 False 0.00",
    ]
