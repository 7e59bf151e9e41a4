"""All-pairs row comparison within buckets of any size.

An oversized bucket is split into blocks, and each pair of blocks forms a *tile*. Every pair of
rows is compared in exactly one tile, and no tile holds more than two blocks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    when,
    xxhash64,
    zeroifnull,
)

from tieout.llm.batches import rebatch_by_group
from tieout.scale.lookups import LookupTable

ROWS_PER_BLOCK = 1024


def map_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    visits: Column | None = None,
) -> DataFrame:
    """Apply `kernel` to batches of complete tiles, passing each batch and its tile offsets.

    `bucket_cols` must be numeric, and `node` must be unique within a bucket. Each tile is sorted
    by an added `side` column. Either all rows have side 0 and should be compared with one
    another, or rows with side -1 should be compared with rows with side 1. Rows where `visits`
    is true are probe-only: they are paired with every non-probe row in their bucket, but are not
    replicated for comparison with other probe rows.
    """
    visits = lit(False) if visits is None else visits
    bucket_sizes = df.groupBy(*bucket_cols).agg(
        count("*").alias("rows"),
        greatest(ceil(count_if(~visits) / ROWS_PER_BLOCK), lit(1)).alias("blocks"),
        ceil(count_if(visits) / ROWS_PER_BLOCK).alias("visitor_blocks"),
    )
    oversized = LookupTable(
        bucket_sizes,
        *bucket_cols,
        where=col("rows") > ROWS_PER_BLOCK,
        counted_by="rows",
    )

    # Probe-only blocks have negative IDs. Buckets within the size limit use block 0 for all rows.
    node_hash = xxhash64("node")
    other_block = col("other")
    block = when(visits, -1 - pmod(node_hash, "visitor_blocks")).otherwise(
        pmod(node_hash, "blocks")
    )
    first_other_block = zeroifnull(when(~visits, -col("visitor_blocks")))
    other_blocks = sequence(first_other_block, zeroifnull(col("blocks") - 1))
    replicated = oversized.attach(df, "left").withColumn("other", explode(other_blocks))
    row_block = zeroifnull(block)
    tiled = replicated.select(
        *df.columns,
        (
            shiftleft(least(row_block, other_block), 32)
            + greatest(row_block, other_block)
        ).alias("tile"),
        signum(row_block - other_block).cast("tinyint").alias("side"),
    )
    tile_cols = [*bucket_cols, "tile"]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, tile_cols):
            yield from kernel(batch, offsets)

    return (
        tiled.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "side")
        .mapInArrow(apply_kernel, schema)
    )


class SpanningForest:
    """A union-find structure that preserves connected components with at most one edge per node."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._node_of_row = np.unique(nodes, return_inverse=True)
        self._parents = np.arange(len(self._nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        a = self._roots(self._node_of_row[left_rows])
        b = self._roots(self._node_of_row[right_rows])
        while (disjoint := a != b).any():
            a, b = a[disjoint], b[disjoint]
            np.minimum.at(self._parents, np.maximum(a, b), np.minimum(a, b))
            a, b = self._roots(a), self._roots(b)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-root node and its root, the smallest node in its component."""
        indices = np.arange(len(self._nodes))
        roots = self._roots(indices)
        non_root = roots != indices
        return self._nodes[non_root], self._nodes[roots[non_root]]

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parents = self._parents[indices]
        while ((grandparents := self._parents[parents]) != parents).any():
            self._parents[indices] = parents = grandparents
        return parents
