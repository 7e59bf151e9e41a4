"""Row numbers, running totals and lagged values over groups of any size.

A window function sends each group to one task, which does not scale to a whole table or to an
account with a third of all legs. Instead, rows are range-partitioned into similarly sized ranges.
Each range is processed independently, then adjusted by the prefix aggregate (carry) of the
preceding ranges.

Only the first group in a range can have started in an earlier one. There is therefore at most one
carry per shuffle partition regardless of data size, so the carries are safe to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tieout.scratch import checkpoint

_RANGE_ID = "_range"
_CARRY = "_carry"

Order = Sequence[Column | str]


def add_row_numbers(
    df: DataFrame, order: Order, output_col: str = "position"
) -> DataFrame:
    """Prepend a global, 1-based row number column, ordered by `order`."""
    sorted_df = _partition_by_range(df, order).sortWithinPartitions(*order)
    partitioned = checkpoint(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    range_stats = partitioned.groupBy(_RANGE_ID).agg(
        count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(_RANGE_ID)) - col("last")
    with_offsets = partitioned.join(
        broadcast(range_stats.select(_RANGE_ID, offset.alias("_shift"))), _RANGE_ID
    )
    return with_offsets.select(
        (col("_serial") + col("_shift")).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, **amounts: Column
) -> DataFrame:
    """Add a per-group running total for each named amount, including the current row.

    Ties in `order` are accumulated row by row. `by` and the amounts must not be null.
    """
    partitioned = checkpoint(_partition_by_range(df, [*by, *order]))
    sum_exprs = {name: F.sum(amount) for name, amount in amounts.items()}
    running_window = _range_partition_window(by, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [
        (sum_expr.over(running_window) + coalesce(col(_CARRY)[name], lit(0))).alias(
            name
        )
        for name, sum_expr in sum_exprs.items()
    ]
    return _add_prefix_aggregates(partitioned, by, sum_exprs, F.sum).select(
        *df.columns, *totals
    )


def add_previous_values(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """For each named expression, add its last non-null value from the group's preceding rows.

    `order` is ascending and must be unique within each group. `by` must not be null.
    """
    partitioned = checkpoint(_partition_by_range(df, [*by, *order]))
    last_values = {
        name: max_by(value, when(value.isNotNull(), struct(*order)))
        for name, value in values.items()
    }
    preceding_window = _range_partition_window(by, order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_values = [
        coalesce(_last_non_null(value).over(preceding_window), col(_CARRY)[name]).alias(
            name
        )
        for name, value in values.items()
    ]
    return _add_prefix_aggregates(partitioned, by, last_values, _last_non_null).select(
        *df.columns, *previous_values
    )


def _partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition `df` and add a range ID. Boundaries are sampled, so checkpoint before reuse.

    The source partition ID is the tiebreaker. It lets identical rows be split across ranges and,
    unlike a random value, is deterministic across task retries.
    """
    with_source_id = df.withColumn("_source", spark_partition_id())
    partitioned = with_source_id.repartitionByRange(*order, "_source").drop("_source")
    return partitioned.withColumn(_RANGE_ID, spark_partition_id())


def _range_partition_window(by: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(*by, _RANGE_ID).orderBy(*order)


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def _add_prefix_aggregates(
    partitioned: DataFrame,
    by: Sequence[str],
    agg_exprs: dict[str, Column],
    combine_fn: Callable[[str], Column],
) -> DataFrame:
    """Add `agg_exprs` combined over the group's preceding ranges, or null if there are none."""
    partial_aggs = partitioned.groupBy(_RANGE_ID, *by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(
        *(combine_fn(name).over(preceding_window).alias(name) for name in agg_exprs)
    )
    has_preceding_range = count("*").over(preceding_window) > 0
    prefix_aggs = partial_aggs.select(
        _RANGE_ID, *by, when(has_preceding_range, carry).alias(_CARRY)
    )
    # Hash partitioning on the range ID, as the window would do, could give one task several ranges.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), _RANGE_ID
    )
    return repartitioned.join(
        broadcast(prefix_aggs.dropna(subset=_CARRY)), [_RANGE_ID, *by], "left"
    )
