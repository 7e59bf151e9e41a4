"""Evaluate the models on holdout data and check that it does not leak into training."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import mean, median

import pytest
from pyspark.sql.functions import col

from tests.rows import make_timestamp, make_dataframe, format_rows
from tieout.models import classifier
from tieout.models.match_acceptance import train_and_score_matches, score_pairs
from tieout.models.settlement_delay import fit_and_predict_delays
from tieout.models.settlement_volume import forecast_volume
from tieout.models.write_offs import train_and_score_write_offs, score_write_offs
from tieout.operators.timing import transaction_dates
from tieout.queries import predictions
from tieout.queries.books import Books
from tieout.queries.predictions import FORECAST_START, TRAINING_CUTOFF


@pytest.fixture(scope="module")
def books(spark, sample_tables):
    return Books(spark, sample_tables)


@pytest.fixture(scope="module")
def mixed(spark, mixed_tables):
    return Books(spark, mixed_tables)


def compute_roc_auc(scored):
    """Compute ROC AUC from (score, label) pairs."""
    negatives = sorted(score for score, label in scored if not label)
    positives = [score for score, label in scored if label]
    return (
        mean(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
        / len(negatives)
    )


@pytest.mark.parametrize(
    ("query", "reviews", "label", "least"),
    [
        (predictions.write_off_model, "break_reviews", "written_off", 0.75),
        (predictions.match_acceptance_model, "match_reviews", "accepted", 0.85),
    ],
)
def test_holdout_roc_auc_meets_threshold(spark, books, query, reviews, label, least):
    labeled = books.table(reviews).dropna(subset=label)
    scored = (
        query(spark, books.folder)
        .join(labeled, "review_id")
        .select("probability", label)
    )
    assert compute_roc_auc(scored.collect()) >= least


@pytest.mark.parametrize(
    ("learn", "score", "name"),
    [
        (train_and_score_write_offs, score_write_offs, "break_reviews"),
        (train_and_score_matches, score_pairs, "match_reviews"),
    ],
)
def test_scores_all_holdout_reviews_and_saved_model_reproduces_scores(
    mixed, tmp_path, learn, score, name
):
    reviews = mixed.table(name)
    scored = learn(reviews, *mixed.sides, TRAINING_CUTOFF, str(tmp_path))

    holdout = reviews.filter(col("reviewed_at").cast("date") >= TRAINING_CUTOFF)
    inputs = holdout.select(*scored.columns[:-1])
    assert format_rows(scored.drop("probability")) == format_rows(inputs)
    assert all(0 <= row.probability <= 1 for row in scored.collect())
    assert format_rows(score(inputs, *mixed.sides, str(tmp_path))) == format_rows(
        scored
    )


def test_training_excludes_labels_on_or_after_cutoff(spark, tmp_path):
    train_rows = [
        (["x"], make_timestamp(1, 23.99), True),
        (["y"], make_timestamp(1), False),
        (["y"], make_timestamp(1), None),
    ]
    holdout_rows = [
        (["x"], make_timestamp(2, 0), False),
        (["y"], make_timestamp(2, 0), True),
    ] * 20
    schema = "traits array<string>, reviewed_at timestamp_ntz, outcome boolean"
    reviews = make_dataframe(spark, schema, train_rows + holdout_rows).withColumn(
        "name", col("traits")[0]
    )

    scored = classifier.train_and_score(
        reviews, "outcome", make_timestamp(2).date(), str(tmp_path)
    )
    probabilities = dict(scored.distinct().collect())
    assert probabilities["x"] > 0.9 > 0.1 > probabilities["y"]


def test_loads_latest_complete_model_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        classifier.load(spark, str(tmp_path))

    for outcome in (True, False):
        examples = make_dataframe(
            spark, "traits array<string>, outcome boolean", [(["x"], outcome)]
        )
        classifier.train(examples, "outcome", str(tmp_path))
    (tmp_path / "version=10").mkdir()

    model = classifier.load(spark, str(tmp_path))
    assert classifier.score(examples, model).first().probability < 0.5


def test_delay_model_outperforms_median_baseline(spark, books):
    predicted = predictions.settlement_delay_model(spark, books.folder)
    settled = predicted.join(transaction_dates(*books.sides), "txn_id").dropna(
        subset="lag"
    )
    eval_rows = settled.select("lag", "predicted_days").collect()

    median_lag = median(lag for lag, _ in eval_rows)
    assert len(eval_rows) >= 1000
    mae = mean(abs(lag - predicted_days) for lag, predicted_days in eval_rows)
    assert mae <= 0.65 * mean(abs(lag - median_lag) for lag, _ in eval_rows)


def test_delay_model_handles_edge_case_keys_without_data_leakage(mixed):
    predicted = fit_and_predict_delays(*mixed.sides, TRAINING_CUTOFF)
    history = mixed.records.filter(col("received_at").cast("date") < TRAINING_CUTOFF)
    assert format_rows(
        fit_and_predict_delays(mixed.legs, history, TRAINING_CUTOFF).dropna()
    ) == format_rows(predicted)


def test_volume_forecast_halves_mean_baseline_error(spark, data_dir):
    large_books = Books(spark, str(data_dir / "sf0.1"))
    daily_counts = (
        large_books.records.filter("status = 'settled'")
        .groupBy("currency", "date")
        .count()
    )
    volume = Counter(
        {(currency, day): count for currency, day, count in daily_counts.collect()}
    )
    forecasts = predictions.settlement_volume_forecast(
        spark, large_books.folder
    ).collect()

    for currency in ("USD", "EUR"):
        baseline = mean(
            volume[currency, FORECAST_START - timedelta(lag)] for lag in range(1, 29)
        )
        eval_rows = [
            (volume[row[:2]], row[2]) for row in forecasts if row.currency == currency
        ]
        assert len(eval_rows) == 28
        total_error = sum(abs(actual - forecast) for actual, forecast in eval_rows)
        assert total_error <= sum(abs(actual - baseline) for actual, _ in eval_rows) / 2


def test_forecasts_full_horizon_for_rare_currencies_without_data_leakage(mixed):
    history = mixed.records.filter(col("date") < FORECAST_START)
    forecasts, history_only_forecasts = (
        {(currency, day): count for currency, day, count in df.collect()}
        for df in (
            forecast_volume(records, FORECAST_START)
            for records in (mixed.records, history)
        )
    )
    currency_count = (
        history.filter("status = 'settled'").select("currency").distinct().count()
    )
    assert len(forecasts) == 28 * currency_count
    assert min(forecasts.values()) >= 0
    assert forecasts == pytest.approx(history_only_forecasts)
