from datetime import date
from decimal import Decimal

from tests.rows import (
    make_leg,
    format_rows,
    make_record,
    sides,
    table,
    make_transaction,
)
from tieout.operators.currencies import at_risk_in_usd, revalue_balances
from tieout.operators.diagnosis import diagnose_duplicates, diagnose_mismatches
from tieout.operators.exposure import at_risk_by_account


def make_eur_rates(spark, rates_by_day):
    rows = [
        {
            "currency": "EUR",
            "rate_date": date.fromisoformat(day),
            "usd_rate": Decimal(rate),
        }
        for day, rate in rates_by_day.items()
    ]
    return table(spark, "fx_rates", rows)


def test_allocates_residual_cents_by_largest_remainder_then_lowest_account(spark):
    debits = {"d": "2", "c": "1", "b": "1", "a": "3"}
    legs = [
        make_leg("A", amount=amount, account=account)
        for account, amount in debits.items()
    ]
    allocations = at_risk_by_account(
        *sides(spark, legs, [make_record("A", "7.03"), make_record("stray", "5")])
    )
    assert format_rows(allocations.select("account", "amount")) == [
        " 5.00",
        "a 0.01",
        "b 0.01",
        "d 0.01",
    ]


def test_mismatch_diagnosis_uses_first_matching_cause(spark):
    settled_amounts = {
        "DECIMAL_SHIFT": "1234",
        "SWAPPED_DIGITS": "123.04",
        "FEE": "119.70",
        "OTHER": "119.69",
    }
    legs = [
        row
        for key in [*settled_amounts, "CURRENCY"]
        for row in make_transaction(key, "123.40")
    ]
    records = [make_record(key, amount) for key, amount in settled_amounts.items()]
    records += [
        make_record(key, "1234", currency="EUR") for key in ("CURRENCY", "LEDGER")
    ]

    diagnoses = diagnose_mismatches(
        *sides(spark, [*legs, make_leg("LEDGER")], records)
    ).collect()
    assert len(diagnoses) == 6
    assert all(row.cause == row.txn_id for row in diagnoses)


def test_duplicate_diagnosis_uses_first_matching_cause(spark):
    payouts = {
        "SPLIT": ["4", "6.01"],
        "PAID_AGAIN": ["10", "9.99"],
        "OTHER": ["10", "3"],
    }
    records = [
        make_record(key, amount, record_id=amount)
        for key in payouts
        for amount in payouts[key]
    ]
    legs = [row for key in [*payouts, "RESENT"] for row in make_transaction(key)]

    diagnoses = diagnose_duplicates(
        *sides(spark, legs, records + [make_record("RESENT", "7")] * 3)
    )
    assert format_rows(diagnoses.select("txn_id", "cause", "overpaid_amount")) == [
        "OTHER OTHER 3.00",
        "PAID_AGAIN PAID_AGAIN 9.99",
        "RESENT RESENT -3.00",
        "SPLIT SPLIT 0.01",
    ]


def test_converts_breaks_at_latest_valid_fx_rate(spark):
    rates = make_eur_rates(
        spark, {"2026-01-02": "1.5", "2026-01-05": "0", "2026-01-09": "2"}
    )
    legs = [
        make_leg(day, amount="0.03", date=f"2026-01-{day}", currency="EUR")
        for day in ("01", "08")
    ]
    converted = at_risk_in_usd(*sides(spark, legs, []), rates)
    usd_amounts = converted.select("txn_id", "usd_rate", "usd_amount")
    assert format_rows(usd_amounts) == ["01 - -", "08 1.500000 0.05"]


def test_revalues_only_opening_balance(spark):
    rates = make_eur_rates(spark, {"2026-01-30": "1.10", "2026-02-27": "1.25"})
    rows = [
        make_leg("A", amount="100", date=f"2026-0{month}-05", currency="EUR")
        for month in (1, 2)
    ]
    legs, _ = sides(spark, rows, [])
    revalued = revalue_balances(legs, rates, through=date(2026, 2, 28))
    assert format_rows(revalued.drop("code", "currency", "usd_rate")) == [
        "2026-01-31 100.00 110.00 0.00",
        "2026-02-28 200.00 250.00 15.00",
    ]
