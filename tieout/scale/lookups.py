"""Skew-aware many-to-one joins, where a single key may account for a large fraction of all rows.

In a shuffle join, a payout batch, a placeholder such as NOREF or a house account would send all its
rows to one task. These hot keys are salted into buckets, and the matching lookup row is replicated
to each bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tieout.functions.rows import quoted_col
from tieout.scratch import checkpoint, new_scratch_path, stage_in_folder
from tieout.session import get_setting_bytes
from tieout.storage import size_in_bytes

# Keys with more rows than this are treated as hot keys.
ROWS_PER_SLICE = 50_000
# Caps both the number of salted keys and the salt buckets per key. This bounds the broadcast list
# of hot keys, and any key excluded by the cap has less than 1 / MOST_SLICES of all rows.
MOST_SLICES = 10_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_SALT_BUCKET = 50

_EXACT_TYPES = (
    IntegralType,
    DecimalType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

_SALT_COUNT = "_slices"
_SALT = "_slice"
_REQUESTED = "_wanted"
_ROW_COUNT = "_row_count"


class HotKeys:
    """Join keys with too many rows for one task, and the number of salt buckets for each."""

    def __init__(self, keys: DataFrame, on: Sequence[str], row_count: Column) -> None:
        """Select the hot keys from `keys`, which has one row per key with its `row_count`."""
        self.on = list(on)
        salt_count = least(ceil(row_count / ROWS_PER_SLICE), lit(MOST_SLICES)).alias(
            _SALT_COUNT
        )
        ranked_keys = keys.filter(row_count > ROWS_PER_SLICE).orderBy(row_count.desc())
        hot_keys = checkpoint(ranked_keys.limit(MOST_SLICES).select(*on, salt_count))
        self._hot = None if hot_keys.isEmpty() else broadcast(hot_keys)

    @classmethod
    def among(cls, df: DataFrame, on: Sequence[str]) -> "HotKeys":
        """Estimate hot keys from a sample. This affects only join partitioning, not results."""
        fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / ROWS_PER_SLICE)
        counts = df.select(*on).sample(fraction, seed=0).groupBy(*on).count()
        return cls(counts, on, col("count") / fraction)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join to a `lookup_df` with few rows per key."""
        if self._hot is None:
            return df.join(lookup_df, self.on, how)
        salted = self.slice(df, _SALT)
        replicated = self.copy(lookup_df, _SALT)
        return salted.join(replicated, [*self.on, _SALT], how).drop(_SALT)

    def slice(self, df: DataFrame, name: str) -> DataFrame:
        """Add the salt column `name`, which is 0 unless the row has a hot key."""
        # The content hash distributes rows from one partition, and the partition ID separates
        # identical rows. Unlike a random salt, both are deterministic across task retries.
        hash_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _EXACT_TYPES)
        ]
        row_hash = (
            F.hash(lit(name), *map(quoted_col, hash_cols)).cast("bigint")
            + spark_partition_id()
        )
        return self._numbered(df, name, pmod(row_hash, col(_SALT_COUNT)))

    def copy(self, df: DataFrame, name: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key, adding the salt column `name`."""
        return self._numbered(df, name, explode(sequence(lit(0), col(_SALT_COUNT) - 1)))

    def _numbered(self, df: DataFrame, name: str, number: Column) -> DataFrame:
        if self._hot is None:
            return df.withColumn(name, lit(0))
        with_salt_count = df.join(self._hot, self.on, "left").fillna(1, _SALT_COUNT)
        return with_salt_count.withColumn(name, number).drop(_SALT_COUNT)


class LookupTable:
    """A lookup table with one row per key, materialized once for joins to inputs of any size.

    It is broadcast if its measured size is within the session's broadcast threshold. Otherwise it
    uses a shuffle join with the hot keys salted.
    """

    def __init__(
        self,
        keys: DataFrame,
        *on: str,
        values: Sequence[Column | str] | None = None,
        where: Column | None = None,
        counted_by: str | None = None,
    ) -> None:
        """Materialize `values` (default: all columns) for the rows of `keys` that match `where`.

        If `keys` covers every key on the other side of the join and has a column with their row
        counts, pass that column as `counted_by` to skip sampling. In that case, filter with `where`
        rather than upstream, because a hot key must be salted even if it has no match.
        """
        spark = keys.sparkSession
        self.on = list(on)
        selected_cols = keys.columns if values is None else [*on, *values]
        is_requested = lit(True) if where is None else where
        row_count = col(counted_by) if counted_by else lit(0)
        flagged = keys.select(
            *selected_cols, is_requested.alias(_REQUESTED), row_count.alias(_ROW_COUNT)
        )

        staging_dir = new_scratch_path(spark, "lookup")
        is_hot = col(_ROW_COUNT) > ROWS_PER_SLICE
        staged = stage_in_folder(
            spark, flagged.filter(col(_REQUESTED) | is_hot), staging_dir
        )
        self.table = staged.filter(_REQUESTED).drop(_REQUESTED, _ROW_COUNT)

        threshold = get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
        self.is_small = size_in_bytes(spark, staging_dir) <= threshold
        self._hot_keys = None
        if counted_by and not self.is_small:
            self._hot_keys = HotKeys(staged, on, col(_ROW_COUNT))

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto `df`. Use `how="left"` to keep unmatched rows."""
        if self.is_small:
            return df.join(broadcast(self.table), self.on, how)
        hot_keys = self._hot_keys or HotKeys.among(df, self.on)
        return hot_keys.join(df, self.table, how)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter `df` to rows whose key is in the lookup table (left semi join)."""
        return self.attach(df, "left_semi")


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames on `key`, salting to handle skew on either or both sides."""
    left_hot = HotKeys.among(left, [key])
    right_hot = HotKeys.among(right, [key])
    left_salt = "_left_slice"
    right_salt = "_right_slice"
    left = right_hot.copy(left_hot.slice(left, left_salt), right_salt)
    right = left_hot.copy(right_hot.slice(right, right_salt), left_salt)
    return left.join(right, [key, left_salt, right_salt]).drop(left_salt, right_salt)


def find_rows_with_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose `key` occurs more than once."""
    counts = df.groupBy(key).count()
    return LookupTable(counts, key, where=col("count") > 1, counted_by="count").keep(df)


def aggregate_for_keys(
    requested_keys: DataFrame,
    key: str,
    aggregate_fn: Callable[..., DataFrame],
    *tables: DataFrame,
) -> DataFrame:
    """Return `aggregate_fn(*tables)`, which groups by `key`, restricted to `requested_keys`.

    If the key set is small enough to broadcast, the inputs are filtered before any shuffle.
    Otherwise the filter is applied to the aggregated result, which has no key skew.
    """
    key_lookup = LookupTable(requested_keys.select(key).distinct(), key)
    if key_lookup.is_small:
        return aggregate_fn(*map(key_lookup.keep, tables))
    return aggregate_fn(*tables).join(key_lookup.table, key, "left_semi")
