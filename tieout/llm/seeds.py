"""A seed of its own for every row, even where many rows share a key. Built-in functions only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from tieout.scale.lookups import LookupTable
from tieout.scratch import stage

# Identical rows are numbered in runs of at most two to this power, so no task gets them all.
RUN_BITS = 16


def with_unique_seeds(rows: DataFrame) -> DataFrame:
    """The rows, which have a `seed` and a struct `row`, with new seeds for those that share one.

    A new seed comes from the old one, the row's content and its number among identical rows. So
    the result doesn't depend on the layout. Where no seed is shared, only the seeds are read.
    """
    counts = rows.groupBy("seed").count()
    shared = LookupTable(
        counts, "seed", values=[], where=col("count") > 1, counted_by="count"
    )
    if shared.table.isEmpty():
        return rows
    by_content = xxhash64("seed", col("row").cast("string"))
    numbered = _numbered(shared.keep(rows).withColumn("seed", by_content))
    renewed = numbered.withColumn("seed", xxhash64("seed", "number")).select(
        *rows.columns
    )
    return renewed.unionByName(shared.attach(rows, "left_anti"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Give the rows of each seed a `number`, without gaps from 1."""
    # Once written, the runs stay as they are if a later task is run again.
    runs = stage(
        rows.withColumn("run", shiftright(monotonically_increasing_id(), RUN_BITS))
    )
    so_far = F.sum("count").over(Window.partitionBy("seed").orderBy("run"))
    sizes = runs.groupBy("seed", "run").count()
    offsets = sizes.select("seed", "run", (so_far - col("count")).alias("before"))
    in_run = row_number().over(Window.partitionBy("seed", "run").orderBy("run"))
    return runs.join(offsets, ["seed", "run"]).withColumn(
        "number", col("before") + in_run
    )
