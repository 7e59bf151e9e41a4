"""Reconcile the bank's daily statements against its settlement feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from tieout.domain import FEED, TOTAL_TYPE
from tieout.functions.money import is_within_tolerance, null_to_zero, total
from tieout.functions.rows import is_settled

_ACCOUNT_DAY_KEYS = ["link", "currency", "date"]


def reconcile_statements(statements: DataFrame, records: DataFrame) -> DataFrame:
    """Check that opening balance plus settlements equals closing balance per bank account and day.

    A bank account is keyed by link (the record ID prefix before the first hyphen) and currency.
    Feed records are deduplicated, and the last complete statement received for each day is used.
    `carry_gap` is its opening balance minus the closing balance of the account's prior statement.
    The `verdict` is NO_STATEMENT, OFF, NOT_CARRIED or PROVED.
    """
    version = struct(
        "received_at", "statement_id", "opening_balance", "closing_balance"
    )
    latest = (
        statements.dropna()
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(F.max(version).alias("latest"))
    )
    # Window partitions stay small because each account has at most one row per day.
    previous_closing = lag("closing_balance").over(
        Window.partitionBy("link", "currency").orderBy("date")
    )
    balances = latest.select(*_ACCOUNT_DAY_KEYS, "latest.*").withColumn(
        "carry_gap", (col("opening_balance") - previous_closing).cast(TOTAL_TYPE)
    )

    payouts = records.filter(is_settled()).select(*FEED.columns).distinct()
    grouped = payouts.withColumn("link", substring_index("record_id", "-", 1)).groupBy(
        *_ACCOUNT_DAY_KEYS
    )
    settled = grouped.agg(
        count("*").alias("record_count"), total("amount").alias("settled_total")
    )

    difference = (
        col("closing_balance") - col("opening_balance") - null_to_zero("settled_total")
    )
    verdict = (
        when(col("statement_id").isNull(), "NO_STATEMENT")
        .when(~is_within_tolerance(difference, lit(0)), "OFF")
        .when(~is_within_tolerance("carry_gap", lit(0)), "NOT_CARRIED")
        .otherwise("PROVED")
    )
    return balances.join(settled, _ACCOUNT_DAY_KEYS, "full").select(
        *_ACCOUNT_DAY_KEYS,
        "statement_id",
        "opening_balance",
        "closing_balance",
        zeroifnull("record_count").alias("record_count"),
        null_to_zero("settled_total").alias("settled_total"),
        difference.cast(TOTAL_TYPE).alias("difference"),
        "carry_gap",
        verdict.alias("verdict"),
    )
