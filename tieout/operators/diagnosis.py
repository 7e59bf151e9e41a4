"""Diagnose likely root causes of statuses, which matching by key and amount cannot distinguish."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    sort_array,
    when,
)

from tieout.domain import AMOUNT_MISMATCH, DUPLICATE, TOTAL_TYPE
from tieout.functions.keys import is_adjacent_transposition
from tieout.functions.money import is_within_tolerance, to_cents, total
from tieout.functions.rows import is_settled
from tieout.operators.integrity import is_unbalanced
from tieout.operators.matching import classify, match_keys, merged_totals, outcomes
from tieout.scale.lookups import LookupTable

MAX_FEE_RATE = Decimal("0.03")


def _totals_by_currency(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate legs and settled records to one row per key and currency."""
    return match_keys(legs, records.filter(is_settled()), by=["currency"])


def currency_conflicts(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Find keys whose amounts were summed or compared across currencies, including matched keys."""

    def collect_currencies(count_col: str) -> Column:
        return sort_array(collect_list(when(col(count_col) > 0, col("currency"))))

    currency_count = count("*").over(Window.partitionBy("txn_id"))
    currency_totals = _totals_by_currency(legs, records).withColumn(
        "currency_count", currency_count
    )
    multi_currency_groups = currency_totals.filter("currency_count > 1").groupBy(
        "txn_id"
    )
    key_totals = multi_currency_groups.agg(
        *merged_totals(),
        collect_currencies("leg_count").alias("ledger_currencies"),
        collect_currencies("settled_count").alias("feed_currencies"),
    )
    return classify(key_totals).select(
        "txn_id", "status", "ledger_currencies", "feed_currencies"
    )


def diagnose_mismatches(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each amount mismatch with its signed difference and the first applicable cause."""
    on_both_sides = (col("leg_count") > 0) & (col("settled_count") > 0)
    by_txn = _totals_by_currency(legs, records).groupBy("txn_id")
    key_totals = by_txn.agg(
        *merged_totals(),
        total("credits").alias("credits"),
        bool_or(on_both_sides).alias("shares_currency"),
    )

    booked = col("internal_amount")
    paid = col("settled_amount")
    is_decimal_shift = paid.isin(booked * 10, booked * 100) | booked.isin(
        paid * 10, paid * 100
    )
    is_transposition = is_adjacent_transposition(
        to_cents(booked).cast("string"), to_cents(paid).cast("string")
    )
    cause = (
        when(is_unbalanced(), "LEDGER")
        .when(~col("shares_currency"), "CURRENCY")
        .when(is_decimal_shift, "DECIMAL_SHIFT")
        .when(is_transposition, "SWAPPED_DIGITS")
        .when((paid < booked) & (booked - paid <= booked * MAX_FEE_RATE), "FEE")
        .otherwise("OTHER")
    )
    mismatches = classify(key_totals).filter(col("status") == AMOUNT_MISMATCH)
    difference = (paid - booked).cast(TOTAL_TYPE).alias("difference")
    return mismatches.select("txn_id", booked, paid, difference, cause.alias("cause"))


def diagnose_duplicates(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Distinguish re-sent records and split settlements from true duplicate payments.

    A payout is a distinct pair of record id and amount among a key's settled records.
    """
    settled = records.filter(is_settled())
    duplicate_lookup = LookupTable(
        outcomes(legs, settled),
        "txn_id",
        values=["internal_amount", "settled_count"],
        where=col("status") == DUPLICATE,
        counted_by="settled_count",
    )
    payouts = duplicate_lookup.attach(
        settled.select("txn_id", "record_id", "amount")
    ).distinct()
    payout_totals = payouts.groupBy(*duplicate_lookup.table.columns).agg(
        count("*").alias("payout_count"),
        total("amount").alias("paid_amount"),
        bool_and(is_within_tolerance("amount", "internal_amount")).alias(
            "each_in_full"
        ),
    )
    cause = (
        when(col("payout_count") == 1, "RESENT")
        .when(is_within_tolerance("paid_amount", "internal_amount"), "SPLIT")
        .when(col("each_in_full"), "PAID_AGAIN")
        .otherwise("OTHER")
    )
    overpaid_amount = (col("paid_amount") - col("internal_amount")).cast(TOTAL_TYPE)
    return payout_totals.withColumns(
        {"cause": cause, "overpaid_amount": overpaid_amount}
    ).drop("each_in_full")
