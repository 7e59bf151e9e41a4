"""Helpers for building DataFrames with a fixed set of rows or a fixed schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def explode_rows(rows: Iterable[dict[str, object]]) -> Column:
    """Generator: emit one row per dict, where each maps column names to columns or literals.

    Applied to a single-row aggregate, this produces every report row even for empty input.
    """
    row_fields = (
        [lit(value).alias(name) for name, value in row.items()] for row in rows
    )
    return inline(array(*map(struct, row_fields)))


def empty_dataframe(spark: SparkSession, schema: dict[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    null_columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    ]
    return spark.range(1).select(*null_columns).limit(0)
