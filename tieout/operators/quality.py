"""Data quality checks for rejected, rounded, duplicate and late-arriving input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    sha2,
    struct,
    when,
)

from tieout.domain import FEED, STUCK_UNSETTLED, InputLayout
from tieout.functions.cells import null_to_false, is_non_empty, parse_date
from tieout.functions.money import total
from tieout.functions.times import received_day
from tieout.operators.matching import outcomes
from tieout.operators.validation import is_valid, rejected_rows, valid_rows
from tieout.scale.lookups import (
    LookupTable,
    aggregate_for_keys,
    find_rows_with_duplicate_keys,
)
from tieout.scratch import stage

LATE_AFTER_DAYS = 3

# Matches text with at least two non-empty lines: a header and a data row.
_DATA_ROW_PATTERN = r"[^\r\n][\r\n]*\n[^\r\n]"


def feed_rejects(raw_feed: DataFrame, legs: DataFrame) -> DataFrame:
    """Return invalid bank rows. `key_stuck` flags those whose transaction appears unsettled."""
    rejects = stage(rejected_rows(raw_feed, FEED).select(*FEED.columns, "bad_fields"))
    affected = aggregate_for_keys(
        rejects, "txn_id", outcomes, legs, valid_rows(raw_feed, FEED)
    )
    stuck_flags = affected.select(
        "txn_id", (col("status") == STUCK_UNSETTLED).alias("key_stuck")
    )
    flagged = LookupTable(stuck_flags, "txn_id").attach(rejects, "left")
    return flagged.select(
        *rejects.columns, null_to_false(col("key_stuck")).alias("key_stuck")
    )


def rounding_residue(raw: DataFrame, layout: InputLayout) -> DataFrame:
    """Summarize, per currency, how cent rounding and currency defaulting affect valid rows."""
    # This precision fits any valid amount and still lets subtraction keep all 18 decimal places.
    raw_amount = col("amount").try_cast("decimal(34,18)")
    is_defaulted = ~null_to_false(is_non_empty(col("currency")))
    rows = valid_rows(
        raw.withColumns({"written": raw_amount, "defaulted": is_defaulted}), layout
    )
    return rows.groupBy(_source(layout), "currency").agg(
        count("*").alias("row_count"),
        count_if("defaulted").alias("defaulted_count"),
        count_if(col("amount") != col("written")).alias("rounded_count"),
        count_if(col("amount") == 0).alias("zeroed_count"),
        total("amount").alias("rounded_total"),
        F.sum(col("amount") - col("written")).alias("residue"),
    )


def quality_by_day(raw: DataFrame, layout: InputLayout) -> DataFrame:
    """Count total, invalid, duplicate and late rows per arrival date.

    Among rows that match on every layout column, all but the first to arrive count as duplicates.
    """
    rows = raw.withColumns(
        {"received_day": received_day(), "valid": is_valid(raw, layout)}
    )
    delay_days = datediff("received_day", parse_date(col("date")))
    daily_counts = rows.groupBy("received_day").agg(
        count("*").alias("row_count"),
        count_if(~col("valid")).alias("invalid_count"),
        count_if(col("valid") & (delay_days > LATE_AFTER_DAYS)).alias("late_count"),
    )
    deduplicated = rows.groupBy(*layout.columns).agg(
        F.min("received_day").alias("received_day")
    )
    original_counts = deduplicated.groupBy("received_day").agg(
        count("*").alias("original_count")
    )
    return daily_counts.join(original_counts, "received_day", "left").select(
        _source(layout),
        "received_day",
        "row_count",
        "invalid_count",
        (col("row_count") - coalesce("original_count", lit(0))).alias("repeat_count"),
        "late_count",
    )


def repeated_ids(df: DataFrame, layout: InputLayout) -> DataFrame:
    """Find IDs shared by multiple valid rows.

    `kind` is COPY for identical rows, CHANGED for differing rows of one transaction, and CLASH for
    an ID reused across transactions.
    """
    df = df.select(*layout.columns).withColumnRenamed(layout.row_id, "row_id")
    # Count IDs alone first, so wide rows with unique IDs stay out of the aggregations.
    variants = find_rows_with_duplicate_keys(df, "row_id").groupBy(*df.columns).count()
    id_counts = variants.groupBy(_source(layout), "row_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("variant_count"),
        count_distinct("txn_id").alias("txn_count"),
    )
    kind = (
        when(col("variant_count") == 1, "COPY")
        .when(col("txn_count") == 1, "CHANGED")
        .otherwise("CLASH")
    )
    return id_counts.withColumn("kind", kind)


def resent_deliveries(deliveries: DataFrame) -> DataFrame:
    """Find deliveries that are byte-identical to an earlier one and would be double-counted.

    Only file hashes are shuffled. Deliveries with a missing file or no data rows are ignored.
    """
    files = [col("ledger_csv"), col("external_csv")]
    content_hash = concat(*(sha2(csv_text, 256) for csv_text in files)).alias("content")
    non_empty = deliveries.filter(
        files[0].rlike(_DATA_ROW_PATTERN) | files[1].rlike(_DATA_ROW_PATTERN)
    )
    complete = non_empty.dropna(subset=["ledger_csv", "external_csv"])
    hashed = stage(
        complete.select("received_at", "delivery_id", "branch", content_hash)
    )

    counts = hashed.groupBy("content").agg(
        F.min(struct("received_at", "delivery_id", "branch")).alias("first"),
        count("*").alias("copies"),
    )
    hash_lookup = LookupTable(
        counts, "content", where=col("copies") > 1, counted_by="copies"
    )
    duplicates = hash_lookup.attach(hashed).filter("delivery_id != first.delivery_id")
    return duplicates.select(
        "delivery_id",
        "branch",
        "received_at",
        *(
            col("first")[name].alias(f"first_{name}")
            for name in ("delivery_id", "branch")
        ),
    )


def _source(layout: InputLayout) -> Column:
    return lit(layout.name).alias("source")
