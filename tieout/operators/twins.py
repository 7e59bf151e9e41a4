"""Detect duplicate postings and reversals recorded under different transaction IDs.

Each side of a transaction is reduced to a fingerprint: its total and two sums of 64-bit leg hashes.
Sums are order-independent, count duplicate legs and are aggregated map-side, so no task has to hold
all legs of a large transaction. The fingerprint collision probability is about 2 ** -128.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tieout.functions.money import total
from tieout.functions.rows import is_credit, is_debit
from tieout.operators.integrity import transaction_totals
from tieout.scale.lookups import find_rows_with_duplicate_keys
from tieout.scale.ordering import add_previous_values
from tieout.scratch import stage

DOUBLE_POSTING_DAYS = 3

_ORDER_COLUMNS = ("date", "txn_id")


def _fingerprint(side_filter: Column) -> Column:
    leg_hashes = [
        xxhash64(lit(salt), "account", "amount", "currency") for salt in (1, 2)
    ]
    sums = [
        F.sum(when(side_filter, leg_hash.cast("decimal(28,0)")))
        for leg_hash in leg_hashes
    ]
    return struct(total("amount", side_filter), *sums)


def _find_duplicate_candidates(legs: DataFrame) -> DataFrame:
    """Find transactions sharing debit and credit fingerprints with another, in either order."""
    transactions = transaction_totals(
        legs,
        F.min("date").alias("date"),
        _fingerprint(is_debit()).alias("debited"),
        _fingerprint(is_credit()).alias("credited"),
    )
    sorted_sides = struct(least("debited", "credited"), greatest("debited", "credited"))
    hashed = stage(
        transactions.drop("credits").withColumn("tag", xxhash64(sorted_sides))
    )
    return find_rows_with_duplicate_keys(hashed, "tag").withColumn(
        "sides", sorted_sides
    )


def double_postings(
    legs: DataFrame, within_days: int = DOUBLE_POSTING_DAYS
) -> DataFrame:
    """Find transactions posted at most `within_days` after the previous one with identical legs."""
    candidates = add_previous_values(
        _find_duplicate_candidates(legs).drop("sides"),
        by=["tag", "debited", "credited"],
        order=_ORDER_COLUMNS,
        earlier=struct(*_ORDER_COLUMNS),
    )
    days_apart = datediff("date", "earlier.date")
    return candidates.filter(days_apart <= within_days).select(
        "txn_id",
        col("earlier.txn_id").alias("earlier_txn_id"),
        days_apart.alias("days_apart"),
        "leg_count",
        col("debits").alias("amount"),
    )


def reversal_pairs(legs: DataFrame) -> DataFrame:
    """Pair each reversal with the latest earlier transaction whose debits and credits it swaps."""
    posting = struct(*_ORDER_COLUMNS, "debits")
    # A transaction with identical sides counts in both directions, so it reverses its duplicates.
    is_forward = col("debited") <= col("credited")
    is_backward = col("debited") >= col("credited")
    candidates = add_previous_values(
        _find_duplicate_candidates(legs),
        by=["tag", "sides"],
        order=_ORDER_COLUMNS,
        last_forwards=when(is_forward, posting),
        last_backwards=when(is_backward, posting),
    )
    original = when(is_forward, col("last_backwards")).otherwise(col("last_forwards"))
    reversals = candidates.withColumn("original", original).filter(
        col("original").isNotNull()
    )
    return reversals.select(
        "txn_id",
        col("original.txn_id").alias("original_txn_id"),
        datediff("date", "original.date").alias("days_apart"),
        col("original.debits").alias("amount"),
    )
