from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from tests.rows import make_dataframe, count_rows_per_partition
from tieout.scale.ordering import (
    add_row_numbers,
    add_previous_values,
    add_running_totals,
)

SCHEMA = "owner string, step int, value int"


@pytest.fixture(scope="module")
def steps():
    """Return rows skewed toward one owner, with long runs of null values."""
    rng = Random(3)
    owners = ["big"] * 12 + ["a", "b", "z"]
    return [
        (rng.choice(owners), step, rng.choice([None] * 150 + [step]))
        for step in range(900)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, steps):
    numbered = add_row_numbers(
        make_dataframe(spark, SCHEMA, steps), ["owner", desc("step")]
    )
    sorted_rows = sorted(steps, key=lambda row: (row[0], -row[1]))
    assert sorted(numbered.collect()) == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, steps):
    totals = add_running_totals(
        make_dataframe(spark, SCHEMA, steps), ["owner"], ["step"], sum=col("step")
    )
    expected_totals = Counter()
    for row in sorted(totals.collect(), key=lambda row: row.step):
        expected_totals[row.owner] += row.step
        assert row.sum == expected_totals[row.owner]
    assert expected_totals.total() == sum(step for _, step, _ in steps)


def test_identical_rows_are_spread_across_partitions_and_counted_individually(spark):
    duplicates = spark.range(4000, numPartitions=16).select(lit("x").alias("owner"))
    running_counts = add_running_totals(duplicates, ["owner"], ["owner"], line=lit(1))
    assert sorted(row.line for row in running_counts.collect()) == list(range(1, 4001))
    assert max(count_rows_per_partition(running_counts)) <= 1500


def test_previous_value_carries_forward_across_all_null_partitions(spark, steps):
    result = add_previous_values(
        make_dataframe(spark, SCHEMA, steps), ["owner"], ["step"], last=col("value")
    )
    expected, last_value_by_owner = [], {}
    for owner, step, value in steps:
        expected.append((step, last_value_by_owner.get(owner)))
        last_value_by_owner |= {} if value is None else {owner: value}
    assert sorted(result.select("step", "last").collect()) == expected
