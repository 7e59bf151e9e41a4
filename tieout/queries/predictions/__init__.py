"""Sketch-based estimates, and models trained on historical data and applied to later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.models import (
    match_acceptance,
    settlement_delay,
    settlement_volume,
    write_offs,
)
from tieout.models.unusual_postings import rank_anomalous_transactions
from tieout.operators import estimates
from tieout.queries.books import Books
from tieout.scratch import new_scratch_path

# Models train on data before these dates and predict from these dates onward.
TRAINING_CUTOFF = date(2026, 5, 15)
FORECAST_START = date(2026, 5, 18)


def approx_break_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate break size quantiles for each break type.

    These help set thresholds without requiring a full sort of the breaks.
    """
    return estimates.estimate_break_quantiles(Books(spark, tables).outcomes)


def approx_key_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct and unmatched key counts on each side.

    This detects an incorrect or partial extract before an expensive full run.
    """
    return estimates.estimate_key_overlap(*Books(spark, tables).sides)


def approx_rolling_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate active account and transaction counts over a rolling 30-day window.

    A drop suggests an incomplete ledger delivery.
    """
    return estimates.estimate_rolling_activity(Books(spark, tables).legs)


def orphan_prescreen(spark: SparkSession, tables: str) -> DataFrame:
    """Cheaply prescreen for bank keys with no ledger entry, with no false positives.

    Unbooked amounts can be investigated while the full run is still in progress.
    """
    return estimates.orphan_prescreen(*Books(spark, tables).sides)


def write_off_model(
    spark: SparkSession, tables: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the write-off probability for each recent break review.

    This lets analysts prioritize amounts that are still recoverable.
    """
    books = Books(spark, tables)
    model_path = new_scratch_path(spark, "write-off-model")
    reviews = books.table("break_reviews")
    return write_offs.train_and_score_write_offs(
        reviews, *books.sides, cutoff, model_path
    )


def match_acceptance_model(
    spark: SparkSession, tables: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that an analyst accepts each recently proposed match.

    High-confidence cases can then be resolved in bulk and uncertain ones reviewed manually.
    """
    books = Books(spark, tables)
    model_path = new_scratch_path(spark, "match-model")
    reviews = books.table("match_reviews")
    return match_acceptance.train_and_score_matches(
        reviews, *books.sides, cutoff, model_path
    )


def settlement_delay_model(
    spark: SparkSession, tables: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the settlement delay in days for each recent transaction.

    An open item is only a concern once it has taken longer than similar transactions.
    """
    return settlement_delay.fit_and_predict_delays(*Books(spark, tables).sides, cutoff)


def settlement_volume_forecast(
    spark: SparkSession, tables: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily settlement counts per currency over a four-week horizon.

    A large deviation from the forecast suggests a missing or duplicate bank file.
    """
    return settlement_volume.forecast_volume(Books(spark, tables).records, start)


def unusual_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Rank balanced, matched transactions by how anomalous they are for their accounts.

    Arithmetic checks cannot detect a posting to the wrong account.
    """
    return rank_anomalous_transactions(*Books(spark, tables).sides)
