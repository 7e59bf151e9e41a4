"""Rank balanced, matched transactions by how anomalous they are for their accounts.

Each posting has three features: amount bucket, booking time slot and counter-account code. A
feature's surprisal is -log2 of its value's relative frequency among the account's other postings.
Frequencies are smoothed towards the peer group (accounts with the same code), which dominates for
accounts with little history.

All three features have low cardinality, so after aggregating by feature combination even the
busiest account has few enough rows for a window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    log2,
    struct,
    weekday,
    when,
)

from tieout.functions.keys import account_code
from tieout.functions.rows import (
    is_break,
    is_credit,
    is_debit,
    is_settled,
    primary_account,
)
from tieout.operators.integrity import is_broken
from tieout.operators.matching import classify, match_keys
from tieout.scale.lookups import LookupTable
from tieout.scale.ordering import add_row_numbers
from tieout.scratch import stage

# Smoothing weight of the peer frequencies, as an equivalent number of the account's own postings.
PEER_WEIGHT = 10
# Assumed number of possible values per feature, used to smooth values unseen in the peer group.
FEATURE_CARDINALITY = 20

_FEATURE_COLUMNS = ("amount", "timing", "counter_account")
_HOURS_PER_SLOT = 4
# Sentinel for a side with no legs. Account codes never contain a colon.
_NO_CODE = ":"
_ACCOUNT_KEYS = ("account", "side")
_PEER_GROUP_KEYS = ("code", "side")


def rank_anomalous_transactions(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Rank valid, matched transactions by their most anomalous posting, highest score first.

    `score` is that posting's surprisal in bits, and `reason` is the top contributing feature.
    """
    postings = stage(_build_posting_features(legs, records))
    surprisal_lookup = LookupTable(
        _compute_surprisal(postings),
        *_ACCOUNT_KEYS,
        *_FEATURE_COLUMNS,
        counted_by="count",
    )

    surprisal_cols = {
        feature: col(f"{feature}_surprise") for feature in _FEATURE_COLUMNS
    }
    reasons = [
        struct(surprisal.alias("bits"), lit(feature.upper()).alias("name"))
        for feature, surprisal in surprisal_cols.items()
    ]
    scored_posting = struct(
        sum(surprisal_cols.values()).alias("score"),
        greatest(*reasons)["name"].alias("reason"),
        *_ACCOUNT_KEYS,
        col("posted").alias("amount"),
        *surprisal_cols.values(),
    )
    transactions = (
        surprisal_lookup.attach(postings)
        .groupBy("txn_id")
        .agg(F.max(scored_posting).alias("worst"))
    )
    return add_row_numbers(
        transactions.select("txn_id", "worst.*"), [desc("score"), "txn_id"]
    )


def _build_posting_features(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the legs of valid, matched transactions with their feature columns."""

    def primary_account_code(side_filter: Column) -> Column:
        return coalesce(account_code(primary_account(side_filter)), lit(_NO_CODE))

    totals = match_keys(
        legs,
        records.filter(is_settled()),
        primary_account_code(is_debit()).alias("debited"),
        primary_account_code(is_credit()).alias("credited"),
    )
    valid_txn_lookup = LookupTable(
        classify(totals),
        "txn_id",
        values=["debited", "credited"],
        where=~is_break() & ~is_broken(),
        counted_by="leg_count",
    )

    received_at = col("received_at")
    # Offset weekend hours by 24 so that they get different time slots from weekday hours.
    hour = F.hour(received_at) + when(weekday(received_at) >= 5, 24).otherwise(0)
    counter_code = when(is_debit(), col("credited")).otherwise(col("debited"))
    return valid_txn_lookup.attach(legs).select(
        "txn_id",
        *_ACCOUNT_KEYS,
        col("amount").alias("posted"),
        floor(log2(col("amount") + 1)).alias("amount"),
        floor(hour / _HOURS_PER_SLOT).alias("timing"),
        counter_code.alias("counter_account"),
    )


def _compute_surprisal(postings: DataFrame) -> DataFrame:
    """Compute `count` and feature surprisals in bits per account, side and feature combination."""
    feature_counts = stage(postings.groupBy(*_ACCOUNT_KEYS, *_FEATURE_COLUMNS).count())
    feature_counts = feature_counts.withColumn("code", account_code(col("account")))
    peer_counts = feature_counts.groupBy(*_PEER_GROUP_KEYS, *_FEATURE_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    peer_lookup = LookupTable(
        _add_leave_one_out_counts(peer_counts, _PEER_GROUP_KEYS, "peer").drop("count"),
        *_PEER_GROUP_KEYS,
        *_FEATURE_COLUMNS,
    )

    def feature_surprisal(feature: str) -> Column:
        peer_frequency = (col(f"peer_{feature}") + 1 / FEATURE_CARDINALITY) / (
            col("peer_all") + 1
        )
        smoothed_count = col(f"own_{feature}") + PEER_WEIGHT * peer_frequency
        return -log2(smoothed_count / (col("own_all") + PEER_WEIGHT))

    profiles = _add_leave_one_out_counts(
        peer_lookup.attach(feature_counts), _ACCOUNT_KEYS, "own"
    )
    surprisal_cols = [
        feature_surprisal(feature).alias(f"{feature}_surprise")
        for feature in _FEATURE_COLUMNS
    ]
    return profiles.select(*_ACCOUNT_KEYS, *_FEATURE_COLUMNS, "count", *surprisal_cols)


def _add_leave_one_out_counts(
    feature_counts: DataFrame, group_keys: Sequence[str], prefix: str
) -> DataFrame:
    """Add leave-one-out posting counts per group, both overall and by each feature's value.

    The posting being scored is excluded from each count so that it cannot lower its own score.
    """
    partition_specs = {"all": group_keys} | {
        feature: [*group_keys, feature] for feature in _FEATURE_COLUMNS
    }
    for name, partition_keys in partition_specs.items():
        leave_one_out_count = (
            F.sum("count").over(Window.partitionBy(*partition_keys)) - 1
        )
        feature_counts = feature_counts.withColumn(
            f"{prefix}_{name}", leave_one_out_count
        )
    return feature_counts
