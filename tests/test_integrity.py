from datetime import date
from decimal import Decimal

import pytest

from tests.rows import make_leg, format_rows, sides, table, make_transaction
from tieout.errors import BrokenBooks
from tieout.operators.accounts import global_balance
from tieout.operators.integrity import integrity_gate, find_unbalanced_transactions
from tieout.operators.journals import (
    find_foreign_legs,
    valid_journal_legs,
    validate_journals,
)


def make_typed_legs(spark, rows):
    legs, _ = sides(spark, rows, [])
    return legs


def make_unbalanced_legs(txn_id, debit_amount):
    return [make_leg(txn_id, "debit", debit_amount), make_leg(txn_id, "credit", "10")]


def test_valid_ledger_passes_strict_integrity_check(spark):
    legs = make_typed_legs(
        spark, make_transaction("A") + make_unbalanced_legs("B", "10.01")
    )
    assert format_rows(integrity_gate(legs)) == ["4 2 0 0 0.01 True ACCEPTED"]


def test_empty_ledger_passes_integrity_check(spark):
    assert format_rows(integrity_gate(make_typed_legs(spark, []))) == [
        "0 0 0 0 0.00 True ACCEPTED"
    ]


def test_strict_integrity_error_reports_single_leg_and_unbalanced_counts(spark):
    legs = make_typed_legs(
        spark,
        [
            *make_unbalanced_legs("A", "10.02"),
            make_leg("B"),
            make_leg("C", amount="0.001"),
        ],
    )
    with pytest.raises(
        BrokenBooks, match="of 3 transactions, 2 have a single leg and 2 have"
    ):
        integrity_gate(legs)
    assert format_rows(find_unbalanced_transactions(legs)) == [
        "A 2 10.02 10.00 0.02",
        "B 1 10.00 0.00 10.00",
    ]


def test_imbalances_within_tolerance_can_accumulate_and_fail_global_balance(spark):
    legs = make_typed_legs(
        spark, make_unbalanced_legs("A", "10.01") + make_unbalanced_legs("B", "10.01")
    )
    with pytest.raises(BrokenBooks, match="BOOKS_OFF.* net to 0.02"):
        integrity_gate(legs)
    assert format_rows(global_balance(legs)) == ["0.02 False"]


def test_offsetting_imbalances_fail_integrity_check(spark):
    legs = make_typed_legs(
        spark, make_unbalanced_legs("A", "9") + make_unbalanced_legs("B", "11")
    )
    assert format_rows(integrity_gate(legs, strict=False)) == [
        "4 2 0 2 0.00 True BROKEN_TRANSACTION"
    ]


@pytest.fixture(scope="module")
def journals(spark):
    journal_legs = [
        make_transaction("A", "7"),
        make_transaction("A", "8"),
        make_transaction("A", account=""),
        [make_leg("B")],
        make_unbalanced_legs("B", "11"),
        make_transaction("A") + make_transaction("a") + make_transaction("B"),
    ]
    rows = [
        {
            "journal_id": journal_id,
            "txn_id": "A",
            "legs": [
                leg | {"date": date.min, "amount": Decimal(leg["amount"])}
                for leg in legs
            ],
        }
        for journal_id, legs in enumerate(journal_legs)
    ]
    return table(spark, "journals", rows)


def test_journal_validation_returns_first_applicable_verdict(journals):
    assert format_rows(validate_journals(journals).drop("txn_id")) == [
        "0 OK 2 7.00",
        "1 OK 2 8.00",
        "2 BAD_FIELD 2 -",
        "3 TOO_FEW_LEGS 1 -",
        "4 UNBALANCED 2 -",
        "5 FOREIGN_LEGS 6 -",
    ]


def test_find_foreign_legs_returns_count_and_distinct_keys(journals):
    assert format_rows(find_foreign_legs(journals)) == [
        "3 A 1 ['B']",
        "4 A 2 ['B']",
        "5 A 4 ['B', 'a']",
    ]


def test_exports_only_first_valid_journal_per_key(journals):
    exported = valid_journal_legs(journals).select("side", "amount")
    assert format_rows(exported) == ["credit 7.00", "debit 7.00"]
