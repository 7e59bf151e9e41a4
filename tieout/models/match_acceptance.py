"""Predict whether an analyst would accept a proposed match of a bank record to a transaction."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, length, levenshtein, struct, try_divide

from tieout.domain import BASE_CURRENCY
from tieout.functions.keys import extract_channel, normalize_key
from tieout.models.classifier import (
    bucketize,
    load,
    score,
    train_and_score,
    build_features,
)
from tieout.operators.matching import current_record_version
from tieout.operators.timing import transaction_dates
from tieout.scale.lookups import LookupTable, aggregate_for_keys
from tieout.session import run_concurrently

_MAX_KEY_EDIT_DISTANCE = 2


def _summarize_transactions(legs: DataFrame, records: DataFrame) -> DataFrame:
    summary = struct("debits", "currency", "posted_date", "settled_count")
    return transaction_dates(legs, records).select("txn_id", summary.alias("booked"))


def _get_current_records(records: DataFrame) -> DataFrame:
    return records.groupBy("record_id").agg(current_record_version().alias("record"))


def add_pair_features(
    pairs: DataFrame, legs: DataFrame, records: DataFrame
) -> DataFrame:
    """Add the `traits` feature column for each `(record_id, txn_id)`. Either key may be unmatched."""

    def build_lookup(
        join_key: str, aggregate: Callable[..., DataFrame], *tables: DataFrame
    ) -> LookupTable:
        return LookupTable(
            aggregate_for_keys(pairs, join_key, aggregate, *tables), join_key
        )

    txn_lookup, record_lookup = run_concurrently(
        pairs.sparkSession,
        lambda: build_lookup("txn_id", _summarize_transactions, legs, records),
        lambda: build_lookup("record_id", _get_current_records, records),
    )
    joined = record_lookup.attach(txn_lookup.attach(pairs, "left"), "left")
    return joined.select(
        *pairs.columns, _build_pair_features(col("booked"), col("record"))
    )


def _build_pair_features(txn: Column, record: Column) -> Column:
    ledger_key = col("txn_id")
    bank_key = record["txn_id"]
    relative_diff = try_divide(record["amount"] - txn["debits"], txn["debits"])
    amount_bucket = bucketize(relative_diff, -0.1, -0.03, -0.005, -1e-9, 0, 0.005, 0.03)
    lag_days = datediff(record["date"], txn["posted_date"])
    lag_bucket = bucketize(lag_days, -8, -1, 0, 1, 2, 3, 5, 7, 14)
    is_on_time = lag_days.between(0, 7)
    same_currency = record["currency"] == txn["currency"]
    edit_distance = levenshtein(
        normalize_key(ledger_key), normalize_key(bank_key), _MAX_KEY_EDIT_DISTANCE
    )
    has_plausible_key_length = length(bank_key) * 2 > length(ledger_key)
    return build_features(
        amount=amount_bucket,
        lag=lag_bucket,
        usual_lag=[
            extract_channel(ledger_key),
            txn["currency"] == BASE_CURRENCY,
            lag_bucket,
        ],
        currency=same_currency,
        key=[edit_distance, has_plausible_key_length],
        settled_elsewhere=txn["settled_count"] > 0,
        record_status=record["status"],
        fit=[amount_bucket, is_on_time, same_currency],
    )


def train_and_score_matches(
    reviews: DataFrame,
    legs: DataFrame,
    records: DataFrame,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Train on decisions before `cutoff`, save the model and score reviews from that date on."""
    return train_and_score(
        add_pair_features(reviews, legs, records), "accepted", cutoff, model_dir
    )


def score_pairs(
    pairs: DataFrame, legs: DataFrame, records: DataFrame, model_dir: str
) -> DataFrame:
    """Add the saved model's match `probability` for each `(record_id, txn_id)` pair."""
    model = load(pairs.sparkSession, model_dir)
    return score(add_pair_features(pairs, legs, records), model)
