"""Query tests on small datasets with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tests.rows import (
    make_timestamp,
    make_leg,
    format_rows,
    make_record,
    make_transaction,
    make_transfer,
    write_tables,
)
from tieout.queries.catalog import all_queries

CHART_OF_ACCOUNTS = [
    {"code": "top", "parent_code": "gone", "holder": "house"},
    {"code": "1000", "parent_code": "top", "holder": "house"},
    {"code": "c", "parent_code": "1000", "holder": "customer"},
    {"code": "idle", "holder": "house"},
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given raw rows and CHART_OF_ACCOUNTS."""

    def run_query(name, legs=(), records=(), **extra_tables):
        base_tables = {
            "ledger_entries": list(legs),
            "bank_records": list(records),
            "gl_accounts": CHART_OF_ACCOUNTS,
        }
        return all_queries()[name](
            spark, write_tables(tmp_path / name, **base_tables, **extra_tables)
        )

    return run_query


@pytest.fixture
def five_statuses():
    """Return legs and bank records with one key per status, plus a second amount mismatch."""
    ledger_amounts = {
        "CRD-ok": "10",
        "CRD-low": "20",
        "high": "30",
        "open": "40",
        "twice": "50",
    }
    settlements = [
        ("CRD-ok", "10.01"),
        ("CRD-low", "17"),
        ("high", "31"),
        ("stray", "7"),
    ]
    records = [
        make_record(*fields, date="2026-02-01")
        for fields in [*settlements, ("twice", "50"), ("twice", "20")]
    ]
    return [
        row for fields in ledger_amounts.items() for row in make_transaction(*fields)
    ], records


def test_feed_rollup(run):
    records = [
        make_record("A", "3"),
        make_record("A", "5"),
        make_record("A", "9", "pending"),
        make_record("C", "x"),
    ]
    result_df = run("feed_rollup", [], [*records, make_record("B", "1", "pending")])
    assert format_rows(result_df) == ["A 2 5.00", "B 0 -"]


def test_matched_transactions(run):
    legs = [
        make_leg("A", date="2026-01-03"),
        make_leg("A", "credit", date="2026-01-02"),
        *make_transaction("B"),
    ]
    records = [
        make_record("A", "9.99", date="2026-01-05"),
        make_record("A", "1", "pending", record_id="0"),
    ]
    result_df = run("matched_transactions", legs, records + [make_record("B")] * 2)
    assert format_rows(result_df) == ["A 10.00 2026-01-02 R-A 2026-01-05 9.99"]


def test_find_single_leg_transactions(run):
    legs = [
        make_leg("A", amount="0.004"),
        *[make_leg("A", "CREDIT")] * 2,
        *[make_leg("B")] * 2,
        make_leg("C", amount=""),
    ]
    assert format_rows(run("short_transactions", legs)) == [
        "A A-debit 2026-01-01 1000:cash debit 0.00 2"
    ]


def test_nest_transactions(run):
    legs = [
        make_leg("A", amount="6"),
        make_leg("A", amount="4"),
        make_leg("A", "credit", "10.01"),
        make_leg("B", "credit"),
    ]
    nested_df = run("nest_transactions", legs).withColumn(
        "legs", col("legs.amount").cast("string")
    )
    assert format_rows(nested_df) == [
        "A [10.01, 4.00, 6.00] 10.00 True",
        "B [10.00] 0.00 False",
    ]


def test_transaction_pages(run):
    legs = [
        make_leg("long", entry_id=f"{i:03}") for i in range(201)
    ] + make_transaction("A")
    entry_ids = col("legs.entry_id")
    pages_df = run("transaction_pages", legs).select(
        "txn_id", "page_no", "page_count", size(entry_ids), entry_ids[0]
    )
    assert format_rows(pages_df) == [
        "A 1 1 2 A-credit",
        "long 1 3 100 000",
        "long 2 3 100 100",
        "long 3 3 1 200",
    ]


def test_overdrawn_customers(run):
    postings = [
        ("credit", "10"),
        ("debit", "15"),
        ("debit", "3"),
        ("credit", "8"),
        ("debit", "1"),
    ]
    legs = [
        make_leg("A", side, amount, account="c:ann", date=f"2026-01-0{day}")
        for day, (side, amount) in enumerate(postings, 1)
    ]
    assert format_rows(run("overdrawn_customers", [*legs, make_leg("house")])) == [
        "c:ann USD 2026-01-02 2026-01-04 8.00",
        "c:ann USD 2026-01-05 - 1.00",
    ]


def test_find_duplicate_deliveries(run):
    delivery_specs = [
        ("south", 2, "a\n1"),
        ("north", 1, "a\n1"),
        ("west", 3, "a\n2"),
        *[("east", 4, None)] * 2,
    ]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "branch": branch,
            "received_at": make_timestamp(day),
        }
        | {"ledger_csv": ledger_csv, "external_csv": "b\n1"}
        for delivery_id, (branch, day, ledger_csv) in enumerate(delivery_specs)
    ]
    result_df = run("resent_deliveries", deliveries=deliveries)
    assert format_rows(result_df) == ["0 south 2026-01-02 12:00:00 1 north"]


def test_tolerance_sweep(run, five_statuses):
    assert format_rows(run("tolerance_sweep", *five_statuses)) == [
        "0.00 0 0.00 3 4.01",
        "0.01 1 0.01 2 4.00",
        "0.02 1 0.01 2 4.00",
        "0.10 1 0.01 2 4.00",
        "1.00 2 1.01 1 3.00",
        "10.00 3 4.01 0 0.00",
        "100.00 3 4.01 0 0.00",
    ]


def test_feed_rejects(run):
    records = [
        make_record("A", "1,5", "Settled"),
        make_record("B", date="2026-02-30"),
        make_record("B"),
        make_record(""),
    ]
    result_df = run(
        "feed_rejects", make_transaction("A") + make_transaction("B"), records
    )
    assert format_rows(result_df) == [
        "R-  2026-01-01 10 settled USD txn_id False",
        "R-A A 2026-01-01 1,5 Settled USD amount,status True",
        "R-B B 2026-02-30 10 settled USD date False",
    ]


def test_rounding_residue(run):
    legs = [
        make_leg("A", amount="2.675"),
        make_leg("A", amount="0.003", currency=""),
        make_leg("A", amount="1.000"),
    ]
    result_df = run(
        "rounding_residue", legs, [make_record("A", "1.994", currency="usd")]
    )
    assert format_rows(
        result_df.withColumn("residue", col("residue").cast("double"))
    ) == [
        "feed usd 1 0 1 0 1.99 -0.004",
        "ledger USD 3 1 2 1 3.68 0.002",
    ]


def test_find_duplicate_ids(run):
    legs = [
        make_leg("A"),
        make_leg("A", amount="10.00", currency=None, received_at=make_timestamp(2)),
        make_leg("B"),
    ]
    records = [
        make_record("A"),
        make_record("A", status="pending"),
        make_record("B"),
        make_record("C", record_id="R-B"),
    ]
    assert format_rows(run("repeated_ids", legs, records)) == [
        "feed R-A 2 2 1 CHANGED",
        "feed R-B 2 2 2 CLASH",
        "ledger A-debit 2 1 1 COPY",
    ]


def test_account_statements(run):
    legs = [
        make_leg("A", "credit", "3", account="x", date="2026-01-02"),
        *[make_leg("B", account="x")] * 2,
    ]
    assert format_rows(
        run("account_statements", [*legs, make_leg("C", account="y")])
    ) == [
        "x 1 2026-01-01 B-debit B 10.00 10.00",
        "x 2 2026-01-01 B-debit B 10.00 20.00",
        "x 3 2026-01-02 A-credit A -3.00 17.00",
        "y 1 2026-01-01 C-debit C 10.00 10.00",
    ]


def test_trial_balance(run):
    legs = [
        make_leg("A", account="x"),
        make_leg("B", "credit", "4", account="y", date="2026-03-31"),
    ]
    assert format_rows(run("trial_balance", legs)) == [
        "x USD 2026-01-01 0.00 10.00 0.00 10.00",
        "x USD 2026-03-01 10.00 0.00 0.00 10.00",
        "y USD 2026-03-01 0.00 0.00 4.00 -4.00",
    ]


def test_account_tree_rollup(run):
    legs = [
        *make_transaction("A"),
        make_leg("B", "credit", "3", account="c:ann"),
        make_leg("C", account="c"),
    ]
    assert format_rows(run("account_tree_rollup", legs)) == [
        "1000 2 10.00 3 17.00",
        "c 1 7.00 2 7.00",
        "idle 1 0.00 0 0.00",
        "top 3 0.00 3 17.00",
    ]


def test_unknown_accounts(run):
    legs = make_transaction("A") * 2 + make_transaction("B", "1", date="2026-02-01")
    result_df = run("unknown_accounts", legs)
    assert format_rows(result_df) == [
        "4000:sales 4000 3 2 -21.00 2026-01-01 2026-02-01"
    ]


def test_late_postings(run):
    legs = [
        *make_transaction("A", received_at=datetime(2026, 2, 3, 23, 59)),
        make_leg(
            "B", "credit", "4", account="1000:cash", received_at=datetime(2026, 2, 4)
        ),
    ]
    assert format_rows(run("late_postings", legs)) == [
        "2026-01-01 1000:cash 1 10.00 -4.00 6.00"
    ]


def test_fx_revaluation_includes_months_without_postings(run):
    legs = [
        make_leg("A", amount="100", currency="EUR", date=day)
        for day in ("2026-03-05", "2026-05-05")
    ]
    rates = [
        {
            "currency": "EUR",
            "rate_date": date(2026, month, 20),
            "usd_rate": Decimal(rate),
        }
        for month, rate in {3: "1.1", 4: "1.3", 5: "1.2"}.items()
    ]
    assert format_rows(
        run("fx_revaluation", [*legs, make_leg("B")], fx_rates=rates)
    ) == [
        "1000 EUR 2026-03-31 100.00 1.100000 110.00 0.00",
        "1000 EUR 2026-04-30 100.00 1.300000 130.00 20.00",
        "1000 EUR 2026-05-31 200.00 1.200000 240.00 -10.00",
        "1000 EUR 2026-06-30 200.00 1.200000 240.00 0.00",
    ]


def test_break_rollforward(run):
    result_df = run(
        "break_rollforward",
        make_transaction("A"),
        [make_record("A", "8", received_at=make_timestamp(65))],
    )
    assert format_rows(result_df) == [
        "2026-01-01 NEW STUCK_UNSETTLED 1 0.00 10.00",
        "2026-02-01 STUCK_UNSETTLED STUCK_UNSETTLED 1 10.00 10.00",
        "2026-03-01 STUCK_UNSETTLED AMOUNT_MISMATCH 1 10.00 2.00",
    ]


def test_settlement_lag(run):
    legs = [make_leg(txn_id, date="2026-01-02") for txn_id in "ABCD"] + [
        make_leg("E"),
        make_leg("E", currency="EUR"),
    ]
    settlement_days = [("A", "01"), ("B", "04"), ("B", "30"), ("C", "10")]
    records = [
        make_record(txn_id, date=f"2026-01-{day}") for txn_id, day in settlement_days
    ]
    assert format_rows(run("settlement_lag", legs, records)) == [
        "2026-01-01 EUR 1 0 - - - - -",
        "2026-01-01 USD 4 3 3.0 2 8 8 8",
    ]


def test_month_end_in_transit(run):
    legs = [
        make_leg("A", date="2026-01-31"),
        make_leg("B", date="2026-02-01"),
        make_leg("C"),
    ]
    records = [
        make_record("A", date="2026-03-31"),
        make_record("B"),
        make_record("C", date="2026-01-31"),
    ]
    assert format_rows(run("month_end_in_transit", legs, records)) == [
        "2026-01-31 A IN_TRANSIT 2026-01-31 2026-03-31 10.00",
        "2026-01-31 B PAID_AHEAD 2026-02-01 2026-01-01 10.00",
        "2026-02-28 A IN_TRANSIT 2026-01-31 2026-03-31 10.00",
    ]


def test_daily_control_totals(run):
    records = [
        make_record("A", "6", date="2026-01-03"),
        make_record("A", "2", "pending"),
    ]
    assert format_rows(
        run(
            "daily_control_totals",
            [make_leg("A"), make_leg("A", "credit", "9")],
            records,
        )
    ) == [
        "USD 2026-01-01 10.00 9.00 0.00 2.00 1.00 10.00",
        "USD 2026-01-03 0.00 0.00 6.00 0.00 1.00 4.00",
    ]


def test_bank_statement_proof(run):
    balances = [
        (1, "0", "99"),
        (1, "0", "10.01"),
        (3, "12", "12"),
        (4, "12", "13"),
        (4, "12", None),
    ]
    statements = [
        {
            "statement_id": statement_id,
            "link": "R",
            "currency": "USD",
            "date": date(2026, 1, day),
        }
        | {
            "opening_balance": Decimal(opening),
            "closing_balance": closing and Decimal(closing),
        }
        | {"received_at": make_timestamp(9)}
        for statement_id, (day, opening, closing) in enumerate(balances)
    ]
    records = [
        *[make_record("A")] * 2,
        make_record("B", "2", date="2026-01-02"),
        make_record("C", "5", "pending"),
    ]
    assert format_rows(
        run("bank_statement_proof", [], records, bank_statements=statements)
    ) == [
        "R USD 2026-01-01 1 0.00 10.01 1 10.00 0.01 - PROVED",
        "R USD 2026-01-02 - - - 1 2.00 - - NO_STATEMENT",
        "R USD 2026-01-03 2 12.00 12.00 0 0.00 0.00 1.99 NOT_CARRIED",
        "R USD 2026-01-04 3 12.00 13.00 0 0.00 1.00 0.00 OFF",
    ]


def test_break_aging(run):
    posting_dates = {
        "A": "2026-06-23",
        "B": "2026-06-22",
        "C": "2026-07-09",
        "D": "2026-06-30",
    }
    legs = [make_leg(txn_id, date=day) for txn_id, day in posting_dates.items()]
    result_df = run(
        "break_aging", legs, [make_record("D", status="pending", date="2026-03-31")]
    )
    assert result_df.count() == 20
    assert format_rows(result_df.filter("break_count > 0")) == [
        "STUCK_UNSETTLED 0-7 2 20.00 7",
        "STUCK_UNSETTLED 8-30 1 10.00 8",
        "STUCK_UNSETTLED 91+ 1 10.00 91",
    ]


def test_top_breaks(run):
    legs = [make_leg(f"{i:03}", amount="1") for i in range(150)] + [
        make_leg("big", amount="50")
    ]
    result_df = run("top_breaks", legs, [make_record("stray", status="pending")])
    assert format_rows(result_df.filter("position NOT BETWEEN 3 AND 99")) == [
        "EXCESS_CREDIT 1 stray 0.00 -",
        "STUCK_UNSETTLED 1 big 50.00 0.25",
        "STUCK_UNSETTLED 100 098 1.00 0.745",
        "STUCK_UNSETTLED 2 000 1.00 0.255",
    ]


def test_outcome_cube(run, five_statuses):
    cube_df = run("outcome_cube", *five_statuses).withColumn(
        "match_rate", F.round("match_rate", 2)
    )
    assert cube_df.count() == 30
    assert format_rows(cube_df.filter("status = '*'")) == [
        "* * * 6 101.00 0.17",
        "* CRD * 2 3.00 0.5",
        "* OTHER * 4 98.00 0.0",
        "2026-01 * * 5 94.00 0.2",
        "2026-01 CRD * 2 3.00 0.5",
        "2026-01 OTHER * 3 91.00 0.0",
        "2026-02 * * 1 7.00 0.0",
        "2026-02 OTHER * 1 7.00 0.0",
    ]


def test_ledger_to_bank_bridge(run, five_statuses):
    assert format_rows(run("ledger_to_bank_bridge", *five_statuses)) == [
        "1 LEDGER_TOTAL 5 150.00",
        "2 STUCK_UNSETTLED 1 -40.00",
        "3 UNDERPAID 1 -3.00",
        "4 OVERPAID 1 1.00",
        "5 MATCHED 1 0.01",
        "6 DUPLICATE 1 20.00",
        "7 EXCESS_CREDIT 1 7.00",
        "8 BANK_TOTAL 5 135.01",
    ]


def test_find_currency_conflicts(run):
    legs = [
        make_leg("A", currency=None),
        make_leg("B", currency="usd"),
        make_leg("B"),
        make_leg("C", currency=""),
    ]
    records = [
        make_record("A", currency="EUR"),
        make_record("C"),
        make_record("C", "1", "pending", currency="EUR"),
    ]
    assert format_rows(run("currency_conflicts", legs, records)) == [
        "A MATCHED ['USD'] ['EUR']",
        "B STUCK_UNSETTLED ['USD', 'usd'] []",
    ]


def test_break_cases(run):
    accounts_by_txn = {
        "A": "c:1 c:2",
        "B": "c:2 c:3",
        "C": "c:3 1000",
        "paid": "c:3 c:4",
        "D": "c:4 1000",
    }
    legs = [
        row
        for txn_id, accounts in accounts_by_txn.items()
        for row in make_transfer(txn_id, *accounts.split())
    ]
    result_df = run(
        "break_cases", legs, [make_record("paid"), make_record("stray", "1")]
    )
    assert format_rows(result_df) == [
        "A A 3 30.00",
        "B A 3 30.00",
        "C A 3 30.00",
        "D D 1 10.00",
        "stray stray 1 1.00",
    ]


def test_trace_unsettled_funds(run):
    transfers = [
        "1000 c:1 5",
        "1000 c:3 9",
        "c:1 c:2 5",
        "c:2 c:3 6",
        "c:1 c:early 4",
        "c:3 1000 7",
    ]
    legs = [
        row
        for txn_id, (payer, payee, day) in enumerate(map(str.split, transfers))
        for row in make_transfer(str(txn_id), payer, payee, date=f"2026-01-0{day}")
    ]
    assert format_rows(
        run("trace_unsettled_funds", legs, map(make_record, "2345"))
    ) == [
        "c:1 2026-01-05 2026-01-05",
        "c:2 2026-01-05 -",
        "c:3 2026-01-06 2026-01-09",
    ]


def test_match_normalized_keys(run):
    legs = [make_leg("ab-1"), make_leg("---"), make_leg("cd-2")]
    records = [
        make_record(" AB1", "10.01"),
        make_record("a.b.1", "12"),
        make_record("?"),
        make_record("cd-2"),
        make_record("CD2"),
    ]
    assert format_rows(run("folded_key_matches", legs, records)) == [
        "ab-1  AB1 AB1 10.00 10.01 True",
        "ab-1 a.b.1 AB1 10.00 12.00 False",
    ]


def test_lump_sum_matches(run):
    legs = [
        *make_transfer("A", "x", "shop"),
        *make_transfer("B", "x", "shop", "20"),
        *make_transfer("C", "x", "y", "30"),
    ]
    settlements = [
        ("late", "30", "09"),
        ("b", "30.01", "02"),
        ("a", "29.99", "08"),
        ("off", "30.02", "01"),
    ]
    records = [
        make_record("NOREF", amount, record_id=record_id, date=f"2026-01-{day}")
        for record_id, amount, day in settlements
    ]
    assert format_rows(run("lump_sum_matches", legs, records)) == [
        "shop 2026-01-01 USD 2 30.00 2 b"
    ]


def test_find_double_postings(run):
    posting_days = {"A": "01", "B": "04", "C": "08"}
    legs = [
        row
        for txn_id, day in posting_days.items()
        for row in make_transaction(txn_id, date=f"2026-01-{day}")
    ]
    assert format_rows(run("double_postings", legs + make_transaction("D") * 2)) == [
        "B A 3 2 10.00"
    ]


def test_find_reversal_pairs(run):
    transfers = {"A": "x y 1", "B": "x y 2", "C": "y x 5", "D": "x y 9"}
    legs = [
        row
        for txn_id, (payer, payee, day) in zip(
            transfers, map(str.split, transfers.values()), strict=True
        )
        for row in make_transfer(txn_id, payer, payee, date=f"2026-01-0{day}")
    ]
    assert format_rows(run("reversal_pairs", legs)) == ["C B 3 10.00", "D C 4 10.00"]
