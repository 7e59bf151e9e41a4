from decimal import Decimal

import pytest

from tests.rows import make_leg, format_rows, make_record, sides, make_transaction
from tieout.operators.matching import outcomes
from tieout.operators.summary import break_summary, headline, ordered_outcomes

# Maps each key to (ledger amount, settled amounts, pending amounts, expected outcome).
# The outcome lists status, internal amount, settled amount, settled count and break amount.
CASES = {
    "clean": ("100", ["100"], [], "MATCHED 100.00 100.00 1 0.00"),
    "one cent over": ("100", ["100.01"], [], "MATCHED 100.00 100.01 1 0.00"),
    "two cents under": ("100", ["99.98"], [], "AMOUNT_MISMATCH 100.00 99.98 1 0.02"),
    "underpaid": ("200", ["175"], [], "AMOUNT_MISMATCH 200.00 175.00 1 25.00"),
    "pending first": ("100", ["100"], ["999"], "MATCHED 100.00 100.00 1 0.00"),
    "only pending": ("300", [], ["300"], "STUCK_UNSETTLED 300.00 - 0 300.00"),
    "never sent": ("10", [], [], "STUCK_UNSETTLED 10.00 - 0 10.00"),
    "sent twice": ("50", ["50", "50"], [], "DUPLICATE 50.00 50.00 2 50.00"),
    "split": ("100", ["60", "40"], [], "DUPLICATE 100.00 60.00 2 60.00"),
    "three times": (
        "100",
        ["100", "100", "105"],
        [],
        "DUPLICATE 100.00 105.00 3 210.00",
    ),
    "orphan": (None, ["999"], [], "EXCESS_CREDIT - 999.00 1 999.00"),
    "repeated orphan": (None, ["30", "50"], [], "EXCESS_CREDIT - 50.00 2 50.00"),
    "pending orphan": (None, [], ["70"], "EXCESS_CREDIT - - 0 0.00"),
    "rounds to nothing": ("0.004", [], [], "STUCK_UNSETTLED 0.00 - 0 0.00"),
}


@pytest.fixture(scope="module")
def found(spark):
    legs, records = [], []
    for key, (ledger_amount, settled_amounts, pending_amounts, _) in CASES.items():
        legs += make_transaction(key, ledger_amount) if ledger_amount else []
        records += [make_record(key, amount) for amount in settled_amounts]
        records += [make_record(key, amount, "pending") for amount in pending_amounts]
    return outcomes(*sides(spark, legs, records)).checkpoint()


@pytest.mark.parametrize("key", CASES)
def test_status_and_break_amount(found, key):
    assert format_rows(found.filter(found.txn_id == key).drop("txn_id")) == [
        CASES[key][-1]
    ]


def test_summary_has_fixed_order_and_excludes_matches(found):
    assert format_rows(break_summary(found)) == [
        "1 AMOUNT_MISMATCH 2 25.02",
        "2 STUCK_UNSETTLED 3 310.00",
        "3 DUPLICATE 3 320.00",
        "4 EXCESS_CREDIT 3 1049.00",
        "5 TOTAL 11 1704.02",
    ]


def test_headline_uses_ledger_amount_for_matches(found):
    assert format_rows(headline(found)) == ["1704.02 300.00 3 11 14"]


def test_ordered_outcomes_are_numbered_by_status_then_key(found):
    ordered_rows = sorted(ordered_outcomes(found).collect())
    assert [row.position for row in ordered_rows] == list(range(1, len(CASES) + 1))
    assert ordered_rows == sorted(
        ordered_rows, key=lambda row: (row.status, row.txn_id)
    )


def test_matches_on_total_debits_ignoring_date_and_currency(spark):
    legs = [
        make_leg("A", amount="60"),
        make_leg("A", amount="40", currency="GBP"),
        make_leg("A", "credit", "100"),
    ]
    records = [make_record("A", "100", currency="EUR", date="2026-03-01")]
    assert format_rows(outcomes(*sides(spark, legs, records))) == [
        "A MATCHED 100.00 100.00 1 0.00"
    ]


def test_key_matching_is_case_and_whitespace_sensitive(spark):
    result = outcomes(
        *sides(spark, make_transaction("a"), [make_record("A"), make_record("a ")])
    )
    statuses = {row.txn_id: row.status for row in result.collect()}
    assert statuses == {
        "a": "STUCK_UNSETTLED",
        "A": "EXCESS_CREDIT",
        "a ": "EXCESS_CREDIT",
    }


def test_overpayments_and_underpayments_do_not_offset(spark):
    legs = make_transaction("A") + make_transaction("B")
    records = [make_record("A", "9"), make_record("B", "11")]
    assert headline(outcomes(*sides(spark, legs, records))).first().at_risk_amount == 2


@pytest.mark.parametrize(
    ("tolerance", "status"), [("0.49", "AMOUNT_MISMATCH"), ("0.5", "MATCHED")]
)
def test_tolerance_is_configurable(spark, tolerance, status):
    inputs = sides(spark, make_transaction("A"), [make_record("A", "10.50")])
    assert outcomes(*inputs, Decimal(tolerance)).first().status == status


def test_break_summary_matches_worked_example(spark):
    # Amounts from a worked example with a known summary: the ledger and bank amounts of the
    # mismatches, followed by the unsettled, duplicated and unbooked amounts.
    booked = ["4787.19", "1834.44", "3184.85", "3037.37", "2643.48", "3439.60"]
    settled = ["4841.23", "1851.79", "3165.51", "3029.40", "2639.41", "3427.29"]
    unsettled = ["1887.02", "4918.31", "3697.21", "4074.22", "127.62"]
    duplicated = ["1995.71", "4181.44", "763.63"]
    unbooked = ["2884.69", "1039.19", "532.68", "70.71"]

    legs = [
        row
        for amount in booked + unsettled + duplicated
        for row in make_transaction(amount, amount)
    ]
    records = list(map(make_record, booked, settled))
    records += [make_record(amount, amount, "pending") for amount in unsettled]
    records += [make_record(amount, amount) for amount in duplicated * 2 + unbooked]
    assert format_rows(break_summary(outcomes(*sides(spark, legs, records)))) == [
        "1 AMOUNT_MISMATCH 6 115.08",
        "2 STUCK_UNSETTLED 5 14704.38",
        "3 DUPLICATE 3 6940.78",
        "4 EXCESS_CREDIT 4 4527.27",
        "5 TOTAL 18 26287.51",
    ]
