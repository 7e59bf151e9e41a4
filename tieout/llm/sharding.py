"""Store a corpus as numbered shards and reshard it with minimal data movement.

A shard is a sequence of rows stored in size-limited Parquet *blocks*, so even a heavily skewed
shard is written and read in parallel. A versioned layout file (manifest) lists the active blocks.
Resharding moves rows from the end of oversized shards to the end of others. It rewrites only the
blocks that lose rows, and takes effect when the next layout is committed. Blocks are immutable and
never deleted, so a failed job leaves the previous layout intact.

One entry per block is held in memory, just as Spark holds one per file for any table.
"""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tieout.llm.arrays import lengths_to_offsets
from tieout.llm.seeds import with_unique_seeds
from tieout.llm.transfers import Transfer, apportion, plan_transfers
from tieout.scale.lookups import LookupTable
from tieout.scratch import scratch_scope
from tieout.storage import list_names, move, read_text, write_text

UNASSIGNED = -1


class ShardBlock(NamedTuple):
    """Block metadata: its directory, shard, byte range `[start, end)` and row count."""

    path: str
    shard: int
    start: int
    end: int
    rows: int


class ShardSet:
    """A set of shards stored in one directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._version = len(list_names(spark, f"{folder}/layouts"))
        self.blocks: list[ShardBlock] = []
        self._schema = None
        if self._version:
            layout = json.loads(read_text(spark, self._layout_path()))
            self.blocks = [ShardBlock(*block) for block in layout["blocks"]]
            self._schema = StructType.fromJson(layout["schema"])

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        return {block.shard: block.end for block in self.blocks}

    def read(self) -> DataFrame:
        """Read each `row` with its `size`, `shard` and `slot` (consecutive from 0 per shard)."""
        return self._read(self.blocks).select("shard", "slot", "size", "row")

    def append(
        self,
        df: DataFrame,
        shard: Column,
        size: Column,
        key: str,
        block_bytes: int = 2**25,
    ) -> None:
        """Append rows to the shards given by `shard`, in an order derived from the hash of `key`.

        Input columns are nested in the `row` struct to avoid name collisions. Duplicate rows are
        preserved, and rows with the same key, including null, are distributed across blocks like
        any others. Sizes that are null or below 1 are treated as 1. Rows with a null shard are
        stored in the `UNASSIGNED` shard until the next reshard.
        """
        df = df.select(
            coalesce(shard, lit(UNASSIGNED)).cast("int").alias("shard"),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
            xxhash64(key).alias("seed"),
            struct("*").alias("row"),
        )
        with scratch_scope(self.spark):
            partitioned, part_count = _partition_shards(
                with_unique_seeds(df), block_bytes
            )
            part_window = Window.partitionBy("part").orderBy("seed", "size")
            cumulative_window = part_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            numbered = partitioned.repartitionById(part_count, "part").withColumns(
                {
                    "slot": row_number().over(part_window) - 1,
                    "offset": F.sum("size").over(cumulative_window) - col("size"),
                }
            )
            with_zero_offsets = partitioned.withColumns(
                {"slot": lit(0), "offset": lit(0)}
            )
            self._commit(
                self.blocks, numbered, _compute_part_extents(with_zero_offsets)
            )

    def reshard(
        self,
        weights: int | Mapping[int, float],
        site_of: Callable[[int], Hashable] = lambda shard: None,
    ) -> list[Transfer]:
        """Rebalance bytes across shards and return the transfer plan.

        `weights` is either a weight per shard or a number of equally weighted shards. Each row is
        assigned by its midpoint byte, so a shard deviates from its target size by at most half a
        row per adjacent split point. Rows that remain in their shard keep their slots.
        """
        sizes = self.sizes()
        weights = (
            dict.fromkeys(range(weights), 1) if isinstance(weights, int) else weights
        )
        transfers = plan_transfers(
            sizes, apportion(sum(sizes.values()), weights), site_of
        )
        block_splits = _plan_block_splits(self.blocks, sizes, transfers)
        if not block_splits:
            return transfers

        # Make a block's retained rows its shard's first new part, so they precede incoming rows.
        splits = [
            (block, *split)
            for block, splits in block_splits.items()
            for split in splits
        ]
        splits.sort(key=lambda split: split[0].shard != split[1])
        routes = [
            (block.shard, block.start, *route, part)
            for part, (block, *route) in enumerate(splits)
        ]
        columns = ["shard", "block", "to", "low", "high", "part"]
        routing_table = self.spark.createDataFrame(
            pa.table(list(zip(*routes, strict=True)), columns)
        )
        with scratch_scope(self.spark):
            routed = LookupTable(routing_table, "shard", "block").attach(
                self._read(list(block_splits))
            )
            midpoint = col("offset") + shiftright("size", 1)
            reassigned = routed.filter(
                (midpoint >= col("low")) & (midpoint < col("high"))
            )
            reassigned = reassigned.withColumn("shard", col("to").cast("int"))
            unchanged_blocks = [
                block for block in self.blocks if block not in block_splits
            ]
            self._commit(
                unchanged_blocks, reassigned, _compute_part_extents(reassigned)
            )
        return transfers

    def _read(self, blocks: list[ShardBlock]) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"{self.folder} holds no shards")
        if not blocks:
            return self.spark.createDataFrame([], self._schema)
        paths = (f"{self.folder}/{block.path}" for block in blocks)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, kept: list[ShardBlock], df: DataFrame, extents: pa.Table) -> None:
        """Write each `part` of `df` as a block after the `kept` blocks, then commit the layout."""
        batch_dir = f"blocks/{uuid.uuid4().hex}"
        shard_ends = Counter({block.shard: block.end for block in kept})
        row_counts = Counter()
        for block in kept:
            row_counts[block.shard] += block.rows
        new_blocks, shifts = [], []
        for part in extents.to_pylist():
            shard = part["shard"]
            start = shard_ends[shard]
            end = shard_ends[shard] + part["bytes"]
            new_blocks.append(
                ShardBlock(
                    f"{batch_dir}/name={shard}_{start}", shard, start, end, part["rows"]
                )
            )
            shifts.append(
                [start, row_counts[shard] - part["slot"], start - part["offset"]]
            )
            shard_ends[shard] = end
            row_counts[shard] += part["rows"]

        shifts_by_part = extents.select(["shard", "part"]).append_column(
            "shifts", pa.array(shifts, pa.list_(pa.int64()))
        )
        start, slot_shift, offset_shift = (col("shifts")[i] for i in range(3))
        joined = LookupTable(
            self.spark.createDataFrame(shifts_by_part), "shard", "part"
        ).attach(df)
        output = joined.select(
            "shard",
            start.alias("block"),
            (col("slot") + slot_shift).alias("slot"),
            (col("offset") + offset_shift).alias("offset"),
            "size",
            "row",
        )
        with_block_name = output.withColumn("name", concat_ws("_", "shard", "block"))
        with_block_name.write.partitionBy("name").parquet(
            f"{self.folder}/{batch_dir}", compression="zstd"
        )

        blocks = sorted(kept + new_blocks, key=lambda block: (block.shard, block.start))
        staging_path = f"{self.folder}/{batch_dir}/layout.json"
        layout = {"schema": output.schema.jsonValue(), "blocks": blocks}
        write_text(self.spark, staging_path, json.dumps(layout))
        move(self.spark, staging_path, self._layout_path(ahead=1))
        self._version, self.blocks, self._schema = (
            self._version + 1,
            blocks,
            output.schema,
        )

    def _layout_path(self, ahead: int = 0) -> str:
        return f"{self.folder}/layouts/{self._version + ahead:06}.json"


def _partition_shards(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Split shards into size-limited partitions, creating enough of them for full parallelism.

    Returns the rows with a `part` ID that is unique across shards, and the partition count.
    """
    spark = df.sparkSession
    totals = (
        df.groupBy("shard").agg(F.sum("size").alias("bytes")).toArrow().sort_by("shard")
    )
    sizes = totals["bytes"].to_numpy()
    task_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_counts = np.ceil(sizes / min(block_bytes, sizes.sum() / task_count)).astype(
        np.int64
    )
    part_ranges = pa.table(
        {
            "shard": totals["shard"],
            "first": lengths_to_offsets(part_counts)[:-1],
            "parts": part_counts,
        }
    )
    part_id = (col("first") + pmod("seed", "parts")).cast("int")
    joined = LookupTable(spark.createDataFrame(part_ranges), "shard").attach(df)
    return joined.withColumn("part", part_id), max(int(part_counts.sum()), 1)


def _compute_part_extents(df: DataFrame) -> pa.Table:
    """Return each part's row count, byte size, first slot and offset, sorted by shard and part."""
    extents = df.groupBy("shard", "part").agg(
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.min("slot").alias("slot"),
        F.min("offset").alias("offset"),
    )
    return extents.toArrow().sort_by([("shard", "ascending"), ("part", "ascending")])


def _plan_block_splits(
    blocks: list[ShardBlock], sizes: Mapping[int, int], transfers: list[Transfer]
) -> dict[ShardBlock, list[tuple[int, int, int]]]:
    """Map each block with outgoing data to its target shards and byte ranges `[low, high)`."""
    retained_bytes = dict(sizes)
    outgoing = defaultdict(list)
    for source, target, size in transfers:
        outgoing[source].append(
            (target, retained_bytes[source] - size, retained_bytes[source])
        )
        retained_bytes[source] -= size
    return {
        block: [
            (target, low, high)
            for target, low, high in [
                (block.shard, 0, retained_bytes[block.shard]),
                *outgoing[block.shard],
            ]
            if low < block.end and high > block.start
        ]
        for block in blocks
        if block.end > retained_bytes[block.shard]
    }
