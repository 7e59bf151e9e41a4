from datetime import date
from decimal import Decimal

import pytest

from tests.awkward import INVALID_VALUES_BY_COLUMN
from tests.rows import make_dataframe, make_leg, format_rows, make_record, table
from tieout.domain import FEED, LEDGER, to_ddl
from tieout.operators.validation import (
    rejected_rows,
    rejection_columns,
    validate_rows,
    valid_rows,
)

INPUT_CASES = [
    ("ledger_entries", LEDGER, make_leg("A")),
    ("bank_records", FEED, make_record("A")),
]


@pytest.mark.parametrize(
    ("name", "layout", "sound"), INPUT_CASES, ids=["ledger", "feed"]
)
def test_rejected_rows_report_invalid_field_and_preserve_raw_value(
    spark, name, layout, sound
):
    invalid_cases = [
        (column, value)
        for column, invalid_values in INVALID_VALUES_BY_COLUMN.items()
        if column in sound
        for value in [None, "", *invalid_values]
    ]
    raw_df = table(
        spark,
        name,
        [sound, *(sound | {column: value} for column, value in invalid_cases)],
    )

    rejected = rejected_rows(raw_df, layout).collect()
    assert [(row.bad_fields, row[row.bad_fields]) for row in rejected] == invalid_cases
    assert valid_rows(raw_df, layout).count() == 1


def test_invalid_fields_are_listed_in_column_order(spark):
    raw_df = table(
        spark, "ledger_entries", [make_leg("", "both", "0", currency=None, date=None)]
    )
    assert rejected_rows(raw_df, LEDGER).first().bad_fields == "txn_id,date,side,amount"


def test_amounts_are_rounded_half_up_on_their_exact_value(spark):
    expected = {
        "2.675": "2.68",
        "0.125": "0.13",
        "0.004": "0.00",
        "1.0049999999999": "1.00",
    }
    raw_df = table(
        spark, "ledger_entries", [make_leg(text, amount=text) for text in expected]
    )
    assert {
        row.txn_id: str(row.amount) for row in valid_rows(raw_df, LEDGER).collect()
    } == expected


def test_currency_defaults_only_when_null_or_empty(spark):
    raw_df = table(
        spark,
        "bank_records",
        [make_record("A", currency=c) for c in (None, "", " ", "usd")],
    )
    assert [row.currency for row in valid_rows(raw_df, FEED).collect()] == [
        "USD",
        "USD",
        " ",
        "usd",
    ]


def test_typed_rows_use_same_validation_rules(spark):
    cases = [("good", date.min, 1), ("free", date.max, 0), ("undated", None, 1)]
    rows = [
        (record_id, "A", day, Decimal(amount), "settled", "EUR")
        for record_id, day, amount in cases
    ]
    typed_df = make_dataframe(spark, to_ddl(FEED.fields), rows)

    assert valid_rows(typed_df, FEED).collect() == rows[:1]
    rejected_df = rejected_rows(typed_df, FEED).select("record_id", "bad_fields")
    assert format_rows(rejected_df) == ["free amount", "undated date"]


def test_validate_rows_returns_valid_and_rejected_rows_in_one_scan(spark, mixed_rows):
    raw_df = table(spark, "ledger_entries", mixed_rows["ledger_entries"]).drop(
        "received_at"
    )
    validated_df = validate_rows(raw_df, LEDGER)

    valid_df = validated_df.filter("rejected IS NULL").drop("rejected")
    rejected_df = validated_df.filter("rejected IS NOT NULL").select(
        *rejection_columns(LEDGER)
    )
    assert format_rows(valid_df) == format_rows(valid_rows(raw_df, LEDGER))
    assert format_rows(rejected_df.drop("source_file")) == format_rows(
        rejected_rows(raw_df, LEDGER)
    )
