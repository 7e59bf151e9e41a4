"""Mix sources to target weights by Poisson sampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each of its documents is
replicated a Poisson-distributed number of times with that mean, which covers both downsampling and
upsampling. Documents are never grouped by source, so source skew adds no cost.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tieout.llm.columns import size_with_terminator, uniform
from tieout.llm.seeds import with_unique_seeds
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage

# Above this sampling rate, a document's copies are generated across multiple tasks.
COPIES_PER_TASK = 256
# Counts this many standard deviations from the mean are too rare for a 53-bit draw to reach.
_POISSON_TAIL_WIDTH = 10


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return each `source` with its `documents` count, total `size` and sampling `rate`.

    Weights are relative target shares of the total size, measured in bytes unless `size` provides
    another per-row measure. A source without a weight gets 0, and the key None matches a null
    source. The weight of a zero-size source is redistributed to the others. Without `weights`, a
    source's weight is its size to the power 1 / `temperature`. The mix is `epochs` times the size
    of the input.
    """
    values_to_check = [epochs, *(weights or {}).values()]
    if temperature <= 0 or not all(0 <= value < math.inf for value in values_to_check):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature above 0"
        )
    size = size_with_terminator("text") if size is None else size
    sizes_df = docs.select(
        col(source).alias("source"), greatest(size, lit(0)).alias("size")
    )
    totals_df = sizes_df.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight("source", weights)
    )
    weighted_df = stage(totals_df.withColumn("weight", when(col("size") > 0, weight)))
    total_size, total_weight = weighted_df.agg(F.sum("size"), F.sum("weight")).first()
    target_size = (
        try_divide("weight", lit(total_weight or 0)) * (total_size or 0) * epochs
    )
    rate = coalesce(try_divide(target_size, col("size")), lit(0.0))
    return weighted_df.select("source", "documents", "size", rate.alias("rate"))


def _source_weight(source: str, weights: Mapping[str | None, float]) -> Column:
    by_source = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_source)).cast("array<string>"),
        lit(list(by_source.values())).cast("array<double>"),
    )
    null_weight = float(weights.get(None, 0))
    return when(isnull(source), null_weight).otherwise(
        weight_map[col(source).cast("string")]
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Resample documents at their source's rate and return them in a globally shuffled order.

    `rates` has one `rate` per `source`, as returned by `compute_sampling_rates`. Sources missing
    from it are dropped. The result nests the input columns in the struct `row` to avoid name
    collisions, adds a zero-based `copy` index, and is sorted by a `shuffle_key` in [0, 1).

    Sampling depends on the seed and the key, never on partitioning, so reruns and task retries
    produce the same mix. Rows with the same key, including null, are sampled independently, even if
    they are exact duplicates. Null and empty texts are sampled like any other.
    """
    # Wrap the join key in a struct to make the join null-safe.
    rates = rates.select(struct("source").alias("origin"), "rate").filter("rate > 0")
    seeded_df = docs.select(
        struct(col(source).alias("source")).alias("origin"),
        xxhash64(lit(seed), key).alias("seed"),
        struct("*").alias("row"),
    )
    cdf_lookup = LookupTable(_build_poisson_cdfs(rates), "origin")
    draws_df = cdf_lookup.attach(with_unique_seeds(seeded_df)).withColumn(
        "draw", uniform("seed")
    )
    cdf_index = F.size(F.filter("cumulative", lambda prob: prob <= col("draw")))
    copy_counts_df = draws_df.select(
        "row", "seed", (col("least") + cdf_index).alias("copies")
    )

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last_copy = col("copies") - 1
    batch_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_TASK))
    )
    batches_df = copy_counts_df.withColumn("first", explode(batch_starts))
    if not rates.filter(col("rate") > COPIES_PER_TASK).isEmpty():
        batches_df = batches_df.repartition(num_partitions, "seed", "first")
    copy_indices = sequence(
        "first", least(last_copy, col("first") + COPIES_PER_TASK - 1)
    )
    copies_df = batches_df.select("row", "seed", explode(copy_indices).alias("copy"))

    # The keys are uniform, so range partitioning can skip the sampling pass of a global sort.
    keyed_df = copies_df.select(
        "row", "copy", uniform("seed", "copy").alias("shuffle_key")
    )
    partitioned_df = keyed_df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shuffle_key")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Return each origin's Poisson CDF as the array `cumulative`, starting at the count `least`.

    Uses the recurrence P(count) = P(count - 1) * rate / count. Summing the log ratios near the mean
    works even for rates where exp(-rate) would underflow to 0.
    """
    rate, count = col("rate"), col("count")
    half_width = _POISSON_TAIL_WIDTH * (sqrt(rate) + 1)
    support = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    counts_df = rates.select("origin", "rate", explode(support).alias("count"))

    origin_window = Window.partitionBy("origin")
    cumulative_window = origin_window.orderBy("count")
    log_ratio = when(count > 0, log(rate / count)).otherwise(0.0)
    weighted_df = counts_df.withColumn(
        "weight", exp(F.sum(log_ratio).over(cumulative_window))
    )
    cdf = F.sum("weight").over(cumulative_window) / F.sum("weight").over(origin_window)
    by_origin = weighted_df.withColumn("chance", cdf).groupBy("origin")
    return by_origin.agg(
        F.min(count).alias("least"),
        sort_array(collect_list("chance")).alias("cumulative"),
    )
