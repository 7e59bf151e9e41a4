"""Cheap approximate metrics with known error bounds, for use before or alongside a full run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tieout.functions.money import null_to_zero
from tieout.functions.rows import is_leg
from tieout.functions.shapes import explode_rows
from tieout.operators.matching import breaks, feed_totals, union_legs_and_records
from tieout.scratch import checkpoint

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A HyperLogLog sketch with 2 ** bits registers has a standard error of 1.04 / sqrt(2 ** bits).
OVERLAP_SKETCH_BITS = 18
DAILY_SKETCH_BITS = 14
# Per-task sketches are merged into this many groups before the final single-task merge.
MERGE_GROUPS = 256


def estimate_break_quantiles(
    outcomes: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate break amount percentiles per break type. Each result is an actual break amount."""
    breaks_df = checkpoint(breaks(outcomes).select("status", "break_amount"))
    breaks_df = breaks_df.withColumn("nearly", col("break_amount").cast("double"))
    estimates = percentile_approx(
        "nearly", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    quantiles = breaks_df.groupBy("status").agg(
        count("*").alias("break_count"),
        explode_rows(
            {"percent": p, "nearly": estimates[i]} for i, p in enumerate(percentiles)
        ),
    )
    # The sketch stores doubles, which lose cent precision on very large amounts, so join back for
    # the exact values. The broadcast side has only one row per break type and percentile.
    joined = breaks_df.join(broadcast(quantiles), ["status", "nearly"])
    amount = F.max("break_amount").alias("amount")
    return joined.groupBy("status", "percent", "break_count").agg(amount)


def estimate_key_overlap(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Estimate each side's distinct and unmatched key counts in one row, without shuffling keys."""
    grouped = union_legs_and_records(legs, records).withColumn(
        "group", spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches = grouped.groupBy("group").agg(
        count("side").alias("leg_count"),
        count("status").alias("record_count"),
        hll_sketch_agg(when(is_leg(), col("txn_id")), OVERLAP_SKETCH_BITS).alias(
            "ledger"
        ),
        hll_sketch_agg(when(~is_leg(), col("txn_id")), OVERLAP_SKETCH_BITS).alias(
            "feed"
        ),
    )
    sketches = partial_sketches.agg(
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("leg_count", "record_count")
        ),
        *(hll_union_agg(name).alias(name) for name in ("ledger", "feed")),
    )
    counts = sketches.select(
        "leg_count",
        "record_count",
        hll_sketch_estimate("ledger").alias("ledger_keys"),
        hll_sketch_estimate("feed").alias("feed_keys"),
        hll_sketch_estimate(hll_union("ledger", "feed")).alias("all_keys"),
    )

    def count_missing_from(count_col: str) -> Column:
        return greatest(col("all_keys") - col(count_col), lit(0))

    return counts.withColumns(
        {
            "ledger_only": count_missing_from("feed_keys"),
            "feed_only": count_missing_from("ledger_keys"),
        }
    )


def estimate_rolling_activity(legs: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate leg, account and transaction counts over a trailing window for each posting date.

    Each day is sketched once, and the windows merge those daily sketches instead of raw legs.
    """
    daily_sketches = legs.groupBy(col("date").alias("day")).agg(
        count("*").alias("legs"),
        hll_sketch_agg("account", DAILY_SKETCH_BITS).alias("accounts"),
        hll_sketch_agg("txn_id", DAILY_SKETCH_BITS).alias("transactions"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    windows = exploded.groupBy(date_add("day", "age").alias("date")).agg(
        F.min("age").alias("days_since_posting"),
        F.sum("legs").alias("leg_count"),
        hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        hll_sketch_estimate(hll_union_agg("transactions")).alias("active_transactions"),
    )
    return windows.filter("days_since_posting = 0").drop("days_since_posting")


def orphan_prescreen(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Find feed keys with no ledger legs, scanning each side once.

    The ledger is the larger side, so its amounts are not aggregated and only 8-byte key hashes are
    shuffled. A hash collision can cause a false negative but never a false positive.
    """
    key_hash = xxhash64("txn_id").alias("tag")
    ledger_hashes = legs.select(key_hash).distinct().hint("shuffle_hash")
    orphans = (
        records.groupBy("txn_id")
        .agg(*feed_totals(), key_hash)
        .join(ledger_hashes, "tag", "left_anti")
    )
    return orphans.select(
        "txn_id", "record_count", null_to_zero("settled_amount").alias("break_amount")
    )
