import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.rows import format_rows, count_rows_per_partition
from tieout.scale import lookups
from tieout.scale.lookups import (
    HotKeys,
    LookupTable,
    salted_join,
    find_rows_with_duplicate_keys,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: 90% identical rows with key 0, and a few null keys."""
    key = when(col("id") % 10 > 0, 0).when(col("id") % 500 > 0, col("id"))
    return spark.range(4000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("counted_by", [None, "count"])
@pytest.mark.parametrize("wanted", ["key % 20 = 0", "key % 20 > 0"])
def test_hot_key_is_salted_whether_matched_or_unmatched(
    rows, as_if_large, counted_by, wanted
):
    counts = rows.groupBy("key").count()
    joined = LookupTable(
        counts, "key", where=expr(wanted), counted_by=counted_by
    ).attach(rows, "left")

    assert format_rows(joined) == format_rows(
        rows.join(counts.filter(wanted), "key", "left")
    )
    assert max(count_rows_per_partition(joined)) < 1800


def test_hot_key_in_single_partition_uses_all_salt_buckets(spark):
    df = spark.range(1_000_000, numPartitions=1).withColumn("key", lit(0))
    hot_keys = HotKeys(df.groupBy("key").count(), ["key"], col("count"))
    bucket_sizes = dict(hot_keys.slice(df, "slice").groupBy("slice").count().collect())
    assert sorted(bucket_sizes) == list(range(20))
    assert max(bucket_sizes.values()) < 1.05 * lookups.ROWS_PER_SLICE


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_join_loses_no_rows_when_hot_keys_exceed_salt_limit(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(lookups, "MOST_SLICES", 2)
    df = spark.range(200).withColumn("key", col("id") % 5)
    keys = spark.range(3).toDF("key")
    assert format_rows(LookupTable(keys, "key").attach(df, how)) == format_rows(
        df.join(keys, "key", how)
    )


def test_small_lookup_table_avoids_shuffling_input(rows):
    joined = LookupTable(rows.groupBy("key").count(), "key").attach(rows, "left")
    assert count_rows_per_partition(joined) == [125] * 32


def test_salted_join_returns_each_pair_once_with_skew_on_either_side(
    spark, as_if_large
):
    def make_skewed_df(id_col, *key_counts):
        keys = lit([key for key, count in enumerate(key_counts) for _ in range(count)])
        df = spark.range(sum(key_counts), numPartitions=16)
        return df.select(
            keys[col("id").cast("int")].alias("key"), col("id").alias(id_col)
        )

    left = make_skewed_df("left", 60, 30, 1, 1)
    right = make_skewed_df("right", 60, 1, 30, 1)
    joined = salted_join(left, right, "key")
    assert format_rows(joined) == format_rows(left.join(right, "key"))
    assert max(count_rows_per_partition(joined)) < 1800


def test_rows_with_unique_keys_are_filtered_out(rows):
    assert format_rows(find_rows_with_duplicate_keys(rows, "key")) == ["0"] * 3600
