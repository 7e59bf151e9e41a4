"""Apply analyst review decisions to the reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tieout.domain import MATCHED
from tieout.functions.money import null_to_zero
from tieout.operators.matching import (
    CLASSIFICATION_TOTAL_FIELDS,
    classify,
    feed_totals,
    match_keys,
    merged_totals,
)
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage

CLEARED = "CLEARED"


def _latest(*value_cols: str) -> Column:
    """Aggregate reviews into a struct of the latest review's timestamp, id and `value_cols`."""
    return F.max(struct("reviewed_at", "review_id", *value_cols))


def apply_decisions(
    legs: DataFrame,
    records: DataFrame,
    match_reviews: DataFrame,
    break_reviews: DataFrame,
) -> DataFrame:
    """Return keys that are breaks before or after accepted matches, with recoverable amounts.

    A record whose key has no legs is reassigned to the booked transaction most recently accepted
    for it by an analyst. A key left with no rows is marked CLEARED. The recoverable amount is zero
    if the key's latest decided review is a write-off.
    """
    totals = stage(match_keys(legs, records))
    booked = totals.filter("leg_count > 0").select(
        "txn_id", *CLASSIFICATION_TOTAL_FIELDS
    )
    unbooked_lookup = LookupTable(
        totals,
        "txn_id",
        values=[],
        where=col("leg_count") == 0,
        counted_by="record_count",
    )
    with_destination = LookupTable(
        _get_accepted_matches(match_reviews, booked), "record_id"
    ).attach(unbooked_lookup.keep(records), "left")
    reassigned_totals = with_destination.groupBy(
        coalesce("destination", "txn_id").alias("txn_id")
    ).agg(*feed_totals(), lit(0).alias("leg_count"), lit(0).alias("debits"))
    updated_totals = (
        booked.union(reassigned_totals.select(*booked.columns))
        .groupBy("txn_id")
        .agg(*merged_totals())
    )

    def classify_with_suffix(key_totals: DataFrame, suffix: str) -> DataFrame:
        classified = classify(key_totals).select("txn_id", "status", "break_amount")
        return classified.toDF("txn_id", f"status_{suffix}", f"amount_{suffix}")

    comparison = classify_with_suffix(totals, "before").join(
        classify_with_suffix(updated_totals, "after"), "txn_id", "left"
    )
    breaks = comparison.filter(
        (col("status_before") != MATCHED) | (col("status_after") != MATCHED)
    )
    decisions_by_txn = break_reviews.dropna(subset="written_off").groupBy("txn_id")
    write_offs = decisions_by_txn.agg(
        _latest("written_off")["written_off"].alias("written_off")
    )
    with_write_offs = breaks.join(write_offs, "txn_id", "left")
    return with_write_offs.fillna(
        {"status_after": CLEARED, "written_off": False}
    ).withColumns(
        {
            "amount_after": null_to_zero("amount_after"),
            "recoverable_amount": null_to_zero(
                when(~col("written_off"), col("amount_after"))
            ),
        }
    )


def _get_accepted_matches(match_reviews: DataFrame, booked: DataFrame) -> DataFrame:
    """Return the booked transaction of the latest still-accepted match for each `record_id`."""
    by_pair = match_reviews.dropna(subset="accepted").groupBy("record_id", "txn_id")
    latest_decisions = by_pair.agg(_latest("accepted").alias("last")).select(
        "record_id", "txn_id", "last.*"
    )
    accepted_matches = LookupTable(booked, "txn_id", values=[]).keep(
        latest_decisions.filter("accepted")
    )
    return accepted_matches.groupBy("record_id").agg(
        _latest("txn_id")["txn_id"].alias("destination")
    )
