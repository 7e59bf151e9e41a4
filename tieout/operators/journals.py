"""Validate and flatten journals: nested transactions with a `txn_id` and an array of `legs`."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    coalesce,
    col,
    forall,
    inline,
    lit,
    min_by,
    sort_array,
    when,
)

from tieout.domain import CREDIT, DEBIT, TOLERANCE, TOTAL_TYPE
from tieout.functions.cells import null_to_false, is_non_empty, currency_or_default
from tieout.functions.money import is_within_tolerance

VALID_VERDICT = "OK"


def _is_complete(leg: Column) -> Column:
    return null_to_false(
        is_non_empty(leg["entry_id"])
        & is_non_empty(leg["txn_id"])
        & is_non_empty(leg["account"])
        & leg["date"].isNotNull()
        & leg["side"].isin(DEBIT, CREDIT)
        & (leg["amount"] > 0)
    )


def _side_total(side: str) -> Column:
    return aggregate(
        F.filter("legs", lambda leg: leg["side"] == side),
        lit(0).cast(TOTAL_TYPE),
        lambda acc, leg: (acc + leg["amount"]).cast(TOTAL_TYPE),
    )


def _foreign_ids() -> Column:
    """Return the non-null leg `txn_id` values that differ from the journal's `txn_id`."""
    journal_key = col("txn_id")
    return F.filter(
        col("legs.txn_id"), lambda key: key.isNotNull() & ~key.eqNullSafe(journal_key)
    )


def _verdict(tolerance: Decimal) -> Column:
    has_valid_fields = null_to_false(
        is_non_empty(col("txn_id")) & forall("legs", _is_complete)
    )
    return (
        when(~has_valid_fields, "BAD_FIELD")
        .when(array_size("legs") < 2, "TOO_FEW_LEGS")
        .when(
            ~is_within_tolerance(_side_total(DEBIT), _side_total(CREDIT), tolerance),
            "UNBALANCED",
        )
        .when(array_size(_foreign_ids()) > 0, "FOREIGN_LEGS")
        .otherwise(VALID_VERDICT)
    )


def find_foreign_legs(journals: DataFrame) -> DataFrame:
    """Return journals containing legs from other transactions, with those keys in sorted order."""
    mismatched = journals.withColumn("ids", _foreign_ids()).filter(
        array_size("ids") > 0
    )
    return mismatched.select(
        "journal_id",
        "txn_id",
        array_size("ids").cast("bigint").alias("foreign_count"),
        sort_array(array_distinct("ids")).alias("foreign_ids"),
    )


def validate_journals(journals: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return each journal with its first failed validation rule, or with its amount if valid."""
    return journals.withColumn("verdict", _verdict(tolerance)).select(
        "journal_id",
        "txn_id",
        "verdict",
        coalesce(array_size("legs"), lit(0)).cast("bigint").alias("leg_count"),
        when(col("verdict") == VALID_VERDICT, _side_total(DEBIT)).alias("amount"),
    )


def valid_journal_legs(
    journals: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Deduplicate valid journals by `txn_id`, keeping the lowest `journal_id`, and explode legs."""
    valid = journals.filter(_verdict(tolerance) == VALID_VERDICT)
    deduplicated = valid.groupBy("txn_id").agg(
        min_by("legs", "journal_id").alias("legs")
    )
    legs = deduplicated.select(inline("legs"))
    return legs.withColumn("currency", currency_or_default(col("currency")))
