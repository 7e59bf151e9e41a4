"""Reconcile the ledger against the bank feed by transaction key.

Legs and records are unioned and grouped once by `txn_id`. This is equivalent to a full outer join
of the two sides' totals, with one shuffle and no join. Partial aggregation reduces a hot key to one
row per task before the shuffle. The totals are mergeable, so the incremental, historical and
streaming jobs all apply the rules below.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tieout.domain import (
    AMOUNT_MISMATCH,
    DUPLICATE,
    EXCESS_CREDIT,
    MATCHED,
    OUTCOME_FIELDS,
    STUCK_UNSETTLED,
    TOLERANCE,
    TOTAL_TYPE,
)
from tieout.functions.money import is_within_tolerance, null_to_zero, total
from tieout.functions.rows import (
    is_break,
    is_credit,
    is_debit,
    is_leg,
    is_settled,
    max_where,
    min_where,
)

# The totals used to classify a key.
CLASSIFICATION_TOTAL_FIELDS = {
    "leg_count": "bigint",
    "debits": TOTAL_TYPE,
    "settled_count": "bigint",
    "settled_amount": TOTAL_TYPE,
}


def union_legs_and_records(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Union legs and records. Legs have a null `status` and records have a null `side`."""
    return legs.drop("status").unionByName(
        records.drop("side"), allowMissingColumns=True
    )


def ledger_totals() -> list[Column]:
    """Return the ledger aggregates: `leg_count`, `debits` and `credits`."""
    return [
        count("side").alias("leg_count"),
        total("amount", is_debit()).alias("debits"),
        total("amount", is_credit()).alias("credits"),
    ]


def feed_totals() -> list[Column]:
    """Return the feed aggregates: `record_count`, `settled_count` and maximum `settled_amount`."""
    return [
        count("status").alias("record_count"),
        count_if(is_settled()).alias("settled_count"),
        max_where("amount", is_settled()).cast(TOTAL_TYPE).alias("settled_amount"),
    ]


def merged_totals(over: WindowSpec | None = None) -> list[Column]:
    """Return aggregate or window expressions that merge a key's partial classification totals."""
    exprs = []
    for name, data_type in CLASSIFICATION_TOTAL_FIELDS.items():
        agg_expr = F.max(name) if name == "settled_amount" else F.sum(name)
        exprs.append(
            (agg_expr if over is None else agg_expr.over(over))
            .cast(data_type)
            .alias(name)
        )
    return exprs


def current_record_version() -> Column:
    """Return an aggregate selecting a record's current version: settled first, then most recent."""
    precedence = ("received_at", "date", "amount", "txn_id", "currency", "status")
    return F.max(struct(is_settled().alias("is_settled"), *precedence))


def ledger_rollup(legs: DataFrame) -> DataFrame:
    """Return one row per transaction with its amount, defined as the sum of its debit legs."""
    totals = legs.groupBy("txn_id").agg(*ledger_totals())
    return totals.select("txn_id", col("debits").alias("internal_amount"), "leg_count")


def feed_rollup(records: DataFrame) -> DataFrame:
    """Aggregate settlements per key. Pending-only keys get a count of 0 and a null amount."""
    return records.groupBy("txn_id").agg(*feed_totals()).drop("record_count")


def match_keys(
    legs: DataFrame,
    records: DataFrame,
    *extra_aggs: Column,
    by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return one row per key on either side, with ledger totals, feed totals and any `extra_aggs`.

    `by` adds grouping columns, such as the book or period.
    """
    grouped = union_legs_and_records(legs, records).groupBy(*by, "txn_id")
    return grouped.agg(*ledger_totals(), *feed_totals(), *extra_aggs)


def status(tolerance: Decimal = TOLERANCE) -> Column:
    """Derive a key's status from its totals, using the first matching rule."""
    return (
        when(col("leg_count") == 0, EXCESS_CREDIT)
        .when(col("settled_count") == 0, STUCK_UNSETTLED)
        .when(col("settled_count") > 1, DUPLICATE)
        .when(is_within_tolerance("settled_amount", "debits", tolerance), MATCHED)
        .otherwise(AMOUNT_MISMATCH)
    )


def break_amount() -> Column:
    """Return the amount at risk for a key's status. It is never negative, so breaks don't offset."""
    key_status = col("status")
    debits = col("debits")
    settled_amount = col("settled_amount")
    return null_to_zero(
        when(key_status == EXCESS_CREDIT, settled_amount)
        .when(key_status == STUCK_UNSETTLED, debits)
        .when(key_status == DUPLICATE, settled_amount * (col("settled_count") - 1))
        .when(key_status == AMOUNT_MISMATCH, F.abs(settled_amount - debits))
    )


def classify(totals: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Add `status`, `break_amount` and `internal_amount` (null without legs) to key totals."""
    internal_amount = when(col("leg_count") > 0, col("debits"))
    classified = totals.withColumns(
        {"internal_amount": internal_amount, "status": status(tolerance)}
    )
    return classified.withColumn("break_amount", break_amount())


def outcomes(
    legs: DataFrame, records: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return the outcome of every key, including matches. Dates and currencies are ignored."""
    return classify(match_keys(legs, records), tolerance).select(*OUTCOME_FIELDS)


def breaks(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that failed to reconcile."""
    return outcomes.filter(is_break())


def matched(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes that reconciled cleanly."""
    return outcomes.filter(~is_break())


def matched_transactions(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each matched transaction with its single settled record."""
    totals = match_keys(
        legs,
        records.filter(is_settled()),
        min_where("date", is_leg()).alias("posted_date"),
        min_where("record_id", is_settled()).alias("record_id"),
        min_where("date", is_settled()).alias("settled_date"),
    )
    return matched(classify(totals)).select(
        "txn_id",
        "internal_amount",
        "posted_date",
        "record_id",
        "settled_date",
        "settled_amount",
    )
