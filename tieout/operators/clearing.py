"""Clear breaks by identifying false positives and posting the rest to suspense accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    when,
)

from tieout.domain import TOTAL_TYPE
from tieout.functions.keys import normalize_key
from tieout.functions.money import is_within_tolerance, total
from tieout.functions.rows import is_break, is_settled, min_where
from tieout.operators.matching import classify, match_keys, merged_totals
from tieout.operators.posting import balanced_legs
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage

ADJUSTMENT_PREFIX = "ADJ-"
BANK_ACCOUNT = "bank"
SUSPENSE_PREFIX = "suspense:"


def _with_payouts(legs: DataFrame, records: DataFrame, *by: str) -> DataFrame:
    """Return per-key totals, with `payout_count` and `paid` computed from deduplicated records."""
    payouts = records.groupBy("txn_id", "record_id", "amount", "status", *by).count()
    totals = match_keys(
        legs,
        payouts,
        coalesce(F.sum(when(is_settled(), col("count"))), lit(0)).alias("sent_count"),
        total("amount", is_settled()).alias("paid"),
        by=by,
    )
    return totals.withColumns(
        {"payout_count": col("settled_count"), "settled_count": col("sent_count")}
    )


def find_explained_breaks(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Find breaks that are fully paid and can be closed without analyst review.

    A `family` groups keys that differ only in case, padding or punctuation. A payout is a distinct
    record id and amount among a key's settled records. A group's breaks are explained if exactly
    one of its keys, `booked_as`, is in the ledger and the group's payouts sum to that key's amount.
    `reason` is REKEYED if the group has multiple keys, else RESENT for one payout, else SPLIT.
    """
    normalized_key = coalesce(nullif(normalize_key(col("txn_id")), lit("")), "txn_id")
    classified = stage(
        classify(_with_payouts(legs, records)).withColumn("family", normalized_key)
    )

    is_booked = col("leg_count") > 0
    key_groups = classified.groupBy("family").agg(
        count("*").alias("key_count"),
        count_if(is_booked).alias("booked_count"),
        bool_or(is_break()).alias("has_break"),
        F.sum("payout_count").alias("payouts"),
        is_within_tolerance(total("paid"), total("debits")).alias("is_paid"),
        min_where("txn_id", is_booked).alias("booked_as"),
    )
    reason = (
        when(col("key_count") > 1, "REKEYED")
        .when(col("payouts") == 1, "RESENT")
        .otherwise("SPLIT")
    )
    explained_lookup = LookupTable(
        key_groups,
        "family",
        values=["booked_as", reason.alias("reason")],
        where=expr("has_break AND booked_count = 1 AND payouts > 0 AND is_paid"),
        counted_by="key_count",
    )
    explained_breaks = explained_lookup.attach(classified.filter(is_break()))
    return explained_breaks.select(
        "txn_id", "status", "break_amount", "booked_as", "reason"
    )


def adjusting_entries(
    legs: DataFrame,
    records: DataFrame,
    posted_on: date,
    bank_account: str = BANK_ACCOUNT,
) -> DataFrame:
    """Build balanced legs that align the ledger with bank payouts, for an accountant to approve.

    In each currency, a break's difference is its deduplicated payouts minus its debits. Each
    difference is posted as a separate transaction to `bank_account`, against a suspense account
    named after the break type, so amounts are never netted across currencies.
    """
    currency_totals = _with_payouts(legs, records, "currency")
    difference = col("gap")
    classified = classify(
        currency_totals.select(
            "txn_id",
            "currency",
            (col("paid") - col("debits")).alias("gap"),
            *merged_totals(Window.partitionBy("txn_id")),
        )
    )
    bank = lit(bank_account)
    suspense = concat(lit(SUSPENSE_PREFIX), lower("status"))
    adjustments = classified.filter(is_break() & (difference != 0)).select(
        concat(lit(ADJUSTMENT_PREFIX), "txn_id", lit("/"), "currency").alias("txn_id"),
        lit(posted_on).alias("date"),
        F.abs(difference).cast(TOTAL_TYPE).alias("amount"),
        "currency",
        when(difference > 0, bank).otherwise(suspense).alias("debit_account"),
        when(difference > 0, suspense).otherwise(bank).alias("credit_account"),
    )
    return balanced_legs(adjustments)
