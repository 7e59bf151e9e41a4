"""Predict which breaks will be written off, so that analysts can prioritise recoverable ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, signum

from tieout.domain import BASE_CURRENCY
from tieout.functions.keys import extract_channel
from tieout.models.classifier import (
    bucketize,
    load,
    score,
    train,
    train_and_score,
    build_features,
)
from tieout.operators.integrity import is_broken
from tieout.operators.matching import classify, match_keys
from tieout.scale.lookups import LookupTable, aggregate_for_keys

_AMOUNT_BUCKET_BOUNDS = (0.3, 1, 3, 10, 30, 100, 300, 1000, 3000, 10_000)


def _build_key_features(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Build the `traits` feature column for every key that has a leg or a record."""
    has_foreign_currency = bool_or(col("currency") != BASE_CURRENCY).alias("foreign")
    status = col("status")
    features = build_features(
        status=status,
        announced=[status, col("record_count") > col("settled_count")],
        direction=[status, signum(col("settled_amount") - col("internal_amount"))],
        channel=extract_channel(col("txn_id")),
        foreign=col("foreign"),
        broken=is_broken(),
        at_risk=bucketize(col("break_amount"), *_AMOUNT_BUCKET_BOUNDS),
        value=bucketize(col("internal_amount"), *_AMOUNT_BUCKET_BOUNDS),
    )
    return classify(match_keys(legs, records, has_foreign_currency)).select(
        "txn_id", features
    )


def add_key_features(df: DataFrame, legs: DataFrame, records: DataFrame) -> DataFrame:
    """Add the `traits` feature column by `txn_id`, with a default if it has no legs or records."""
    feature_lookup = LookupTable(
        aggregate_for_keys(df, "txn_id", _build_key_features, legs, records), "txn_id"
    )
    features = coalesce("traits", build_features(status=lit(None))).alias("traits")
    return feature_lookup.attach(df, "left").select(*df.columns, features)


def train_and_score_write_offs(
    reviews: DataFrame,
    legs: DataFrame,
    records: DataFrame,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    """Train on the reviews closed before `cutoff`, save the model and score the later reviews."""
    return train_and_score(
        add_key_features(reviews, legs, records), "written_off", cutoff, model_dir
    )


def train_write_offs(
    reviews: DataFrame, legs: DataFrame, records: DataFrame, model_dir: str
) -> None:
    """Train on all labelled reviews and save the model."""
    train(add_key_features(reviews, legs, records), "written_off", model_dir)


def score_write_offs(
    keys: DataFrame, legs: DataFrame, records: DataFrame, model_dir: str
) -> DataFrame:
    """Add the write-off `probability` for each row's `txn_id` using the saved model."""
    model = load(keys.sparkSession, model_dir)
    return score(add_key_features(keys, legs, records), model)
