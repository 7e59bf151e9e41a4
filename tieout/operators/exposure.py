"""Exposure reports: the amount at risk by age, size, account and channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    lit,
    row_number,
    substring,
    try_divide,
    when,
)

from tieout.domain import (
    AMOUNT_MISMATCH,
    BREAK_TYPES,
    DUPLICATE,
    EXCESS_CREDIT,
    MATCHED,
    STUCK_UNSETTLED,
)
from tieout.functions.keys import extract_channel
from tieout.functions.money import from_cents, to_cents, total, floor_divide
from tieout.functions.rows import is_break, is_debit, is_settled
from tieout.functions.shapes import explode_rows
from tieout.operators.matching import breaks, classify, match_keys
from tieout.scale.lookups import LookupTable
from tieout.scale.ordering import add_running_totals
from tieout.scratch import checkpoint, stage

# Inclusive upper bound of each age band, in days. The last band is unbounded.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-60": 60, "61-90": 90, "91+": None}
NO_ACCOUNT = ""
SUBTOTAL_LABEL = "*"


def _dated_outcomes(legs: DataFrame, records: DataFrame) -> DataFrame:
    return classify(match_keys(legs, records, F.min("date").alias("first_date")))


def break_aging(legs: DataFrame, records: DataFrame, as_of: date) -> DataFrame:
    """Aggregate breaks by type and age of their earliest row, including empty combinations."""
    age = datediff(lit(as_of), "first_date")
    age_band = coalesce(
        *(
            lit(band) if max_days is None else when(age <= max_days, band)
            for band, max_days in AGE_BANDS.items()
        )
    )
    aged_breaks = breaks(_dated_outcomes(legs, records)).select(
        col("status").alias("break_type"),
        age_band.alias("age_band"),
        age.alias("age"),
        "break_amount",
    )
    placeholder_rows = legs.sparkSession.range(0, 1, numPartitions=1).select(
        explode_rows(
            {"break_type": status, "age_band": band}
            for status in BREAK_TYPES
            for band in AGE_BANDS
        )
    )
    combined = aged_breaks.unionByName(placeholder_rows, allowMissingColumns=True)
    return combined.groupBy("break_type", "age_band").agg(
        count("age").alias("break_count"),
        total("break_amount").alias("amount"),
        F.max("age").alias("oldest_days"),
    )


def top_breaks(outcomes: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the largest breaks of each type with their cumulative share of that type's exposure.

    Each type uses `orderBy().limit()`, so every task keeps only its local top N rows.
    """
    breaks_df = checkpoint(breaks(outcomes).select("status", "txn_id", "break_amount"))
    sort_order = [desc("break_amount"), "txn_id"]
    top_rows = breaks_df.limit(0)
    for break_type in BREAK_TYPES:
        breaks_of_type = breaks_df.filter(col("status") == break_type)
        top_rows = top_rows.union(breaks_of_type.orderBy(*sort_order).limit(top_n))

    rank_window = Window.partitionBy("status").orderBy(*sort_order)
    type_totals = breaks_df.groupBy("status").agg(
        total("break_amount").cast("double").alias("at_risk")
    )
    cumulative_amount = F.sum("break_amount").over(rank_window).cast("double")
    return top_rows.join(type_totals, "status").select(
        "status",
        row_number().over(rank_window).alias("position"),
        "txn_id",
        "break_amount",
        try_divide(cumulative_amount, "at_risk").alias("covered_share"),
    )


def at_risk_by_account(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Allocate breaks pro rata to debited accounts, to the cent, and sum by account and status.

    Breaks with no debits are assigned to `NO_ACCOUNT`, the empty account name.
    """
    break_lookup = LookupTable(
        classify(match_keys(legs, records)),
        "txn_id",
        values=["status", "internal_amount", "break_amount"],
        where=col("break_amount") > 0,
        counted_by="leg_count",
    )
    has_debits = coalesce("internal_amount", lit(0)) > 0

    debits = legs.filter(is_debit()).select("txn_id", "account", "amount")
    break_debits = break_lookup.attach(debits).filter(has_debits)
    weights = break_debits.groupBy(*break_lookup.table.columns, "account").agg(
        total("amount").alias("weight")
    )
    unassigned = break_lookup.table.filter(~has_debits).select(
        lit(NO_ACCOUNT).alias("account"),
        "status",
        to_cents("break_amount").alias("cents"),
    )
    shares = _apportion(weights).unionByName(unassigned).filter(col("cents") > 0)
    return shares.groupBy("account", "status").agg(
        count("*").alias("break_count"), from_cents(F.sum("cents")).alias("amount")
    )


def _apportion(weights: DataFrame) -> DataFrame:
    """Round each share down, then allocate leftover cents by the largest remainder method."""
    total_weight, weight, amount = map(
        to_cents, ("internal_amount", "weight", "break_amount")
    )
    # Reduce modulo the total weight before multiplying to avoid decimal overflow.
    numerator = (amount % total_weight) * weight
    cents = floor_divide(amount, total_weight) * weight + floor_divide(
        numerator, total_weight
    )
    shares = stage(
        weights.select(
            "txn_id",
            "account",
            "status",
            total_weight.alias("whole"),
            cents.alias("cents"),
            (numerator % total_weight).alias("remainder"),
        )
    )
    exact = shares.filter("remainder = 0")
    inexact = shares.filter("remainder > 0")

    # The leftover row sorts first and seeds a running total. Each share then receives one cent
    # until that total is exhausted.
    leftover_cents = inexact.groupBy("txn_id", "whole").agg(
        floor_divide(F.sum("remainder"), col("whole")).cast("bigint").alias("spare")
    )
    running_totals = add_running_totals(
        inexact.unionByName(leftover_cents, allowMissingColumns=True),
        by=["txn_id"],
        order=[desc_nulls_first("remainder"), "account"],
        cents_left=coalesce("spare", lit(-1)),
    )
    extra_cent = (col("cents_left") >= 0).cast("int")
    adjusted = running_totals.filter(col("spare").isNull()).withColumn(
        "cents", col("cents") + extra_cent
    )
    return exact.unionByName(adjusted.select(*exact.columns)).select(
        "account", "status", "cents"
    )


def outcome_cube(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Cube key count, exposure and match rate by month, channel and status. `*` marks subtotals."""
    dimensions = {
        "month": substring(col("first_date").cast("string"), 1, 7),
        "channel": extract_channel(col("txn_id")),
        "status": col("status"),
    }
    outcomes = _dated_outcomes(legs, records).withColumns(dimensions)
    # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
    preaggregated = outcomes.groupBy(*dimensions).agg(
        count("*").alias("keys"),
        count_if(~is_break()).alias("matches"),
        total("break_amount").alias("amount"),
    )
    cube = preaggregated.cube(*dimensions).agg(
        F.sum("keys").alias("key_count"),
        total("amount").alias("at_risk_amount"),
        (F.sum("matches") / F.sum("keys")).alias("match_rate"),
    )
    return cube.fillna(SUBTOTAL_LABEL, list(dimensions))


def ledger_to_bank_bridge(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile total debits to the total settled amount. Rows 1-7 sum to row 8."""
    outcomes = classify(
        match_keys(legs, records, total("amount", is_settled()).alias("paid"))
    )
    difference = col("paid") - col("debits")

    def has_status(status: str) -> Column:
        return col("status") == status

    line_items = {
        "LEDGER_TOTAL": (col("leg_count") > 0, col("debits")),
        STUCK_UNSETTLED: (has_status(STUCK_UNSETTLED), difference),
        "UNDERPAID": (has_status(AMOUNT_MISMATCH) & (difference < 0), difference),
        "OVERPAID": (has_status(AMOUNT_MISMATCH) & (difference > 0), difference),
        MATCHED: (has_status(MATCHED), difference),
        DUPLICATE: (has_status(DUPLICATE), difference),
        EXCESS_CREDIT: (has_status(EXCESS_CREDIT), difference),
        "BANK_TOTAL": (col("settled_count") > 0, col("paid")),
    }
    return outcomes.agg(
        explode_rows(
            {
                "position": position,
                "item": item,
                "key_count": count_if(condition),
                "amount": total(amount, condition),
            }
            for position, (item, (condition, amount)) in enumerate(
                line_items.items(), start=1
            )
        )
    )
