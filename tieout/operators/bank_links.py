"""Check feed completeness per bank link using sequential record ids such as BK002-65494.

Invalid rows are included: they show that the link was up and that their sequence number was used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    hour,
    inline,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    substring_index,
    transform,
)

from tieout.functions.times import elapsed_time, received_day
from tieout.scale.ordering import add_previous_values
from tieout.scratch import checkpoint

MIN_OUTAGE_HOURS = 24

_SEQUENCED_ID_PATTERN = r"\A[A-Za-z0-9]++-[0-9]{1,18}\z"
_WORD_BITS = 64


def _numbered(raw_feed: DataFrame) -> DataFrame:
    return raw_feed.filter(col("record_id").rlike(_SEQUENCED_ID_PATTERN)).withColumns(
        {
            "link": substring_index("record_id", "-", 1),
            "number": substring_index("record_id", "-", -1).cast("bigint"),
        }
    )


def find_sequence_gaps(raw_feed: DataFrame) -> DataFrame:
    """Find the ranges of missing sequence numbers for each bank link.

    Sequence numbers are packed into 64-bit bitmaps before the shuffle, and only the contiguous
    ranges of each bitmap are sorted.
    """
    bit_index = (col("number") % _WORD_BITS).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    by_word = _numbered(raw_feed).groupBy(
        "link", (col("number") - bit_index).alias("base")
    )
    bitmaps = by_word.agg(bit_or(bit_mask).alias("sent"))

    def find_range_boundaries(neighbour_mask: Column) -> Column:
        """Return the sequence numbers in a bitmap whose adjacent bit on one side is unset."""
        boundary_mask = col("sent").bitwiseAND(bitwise_not(neighbour_mask))
        bit_positions = sequence(lit(0), lit(_WORD_BITS - 1))
        set_bits = F.filter(bit_positions, lambda pos: bit_get(boundary_mask, pos) == 1)
        return transform(set_bits, lambda pos: col("base") + pos)

    range_starts = find_range_boundaries(shiftleft("sent", 1)).alias("first")
    range_ends = find_range_boundaries(shiftrightunsigned("sent", 1)).alias("last")
    ranges = bitmaps.select("link", inline(arrays_zip(range_starts, range_ends)))
    with_previous_end = add_previous_values(
        ranges, ["link"], ["first"], before=col("last")
    )
    gaps = with_previous_end.select(
        "link",
        (col("before") + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        (col("first") - col("before") - 1).alias("missing_count"),
    )
    return gaps.filter("missing_count > 0")


def find_outages(raw_feed: DataFrame, min_hours: int = MIN_OUTAGE_HOURS) -> DataFrame:
    """Find gaps in each link's arrivals lasting at least `min_hours`, which must be 1 or more.

    `heard_again_at` is null if the outage is ongoing as of the feed's latest arrival. Arrivals are
    pre-aggregated to the first and last of each hour before sorting.
    """
    by_hour = _numbered(raw_feed).groupBy("link", received_day(), hour("received_at"))
    hourly_arrivals = checkpoint(
        by_hour.agg(
            F.min("received_at").alias("first"), F.max("received_at").alias("last")
        )
    )
    next_arrival = lead("first").over(Window.partitionBy("link").orderBy("first"))
    gaps = hourly_arrivals.select(
        "link", col("last").alias("last_heard_at"), next_arrival.alias("heard_again_at")
    )
    gap_end = coalesce("heard_again_at", hourly_arrivals.agg(F.max("last")).scalar())
    with_duration = gaps.withColumn(
        "silent_hours", elapsed_time("hour", col("last_heard_at"), gap_end)
    )
    return with_duration.filter(col("silent_hours") >= min_hours)
