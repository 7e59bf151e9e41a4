"""Expressions for timezone-naive arrival timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc


def received_day() -> Column:
    """Return the date on which the row was received."""
    return col("received_at").cast("date")


def received_month() -> Column:
    """Return the first day of the month in which the row was received."""
    return trunc(received_day(), "month")


def timestamp_literal(text: str) -> Column:
    """Convert an ISO string to a `timestamp_ntz` literal, or null if the string is empty."""
    return lit(text or None).cast("timestamp_ntz")


def elapsed_time(unit: str, start: Column, end: Column) -> Column:
    """Return the number of whole hours or minutes from `start` to `end`.

    Avoids `timestamp_diff`, which shifts timestamps in a DST gap of the session time zone.
    """
    return (end - start).cast(f"interval {unit}").cast("bigint")
