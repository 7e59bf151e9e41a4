"""Predict the settlement delay of new transactions, to distinguish slow items from stuck ones.

The estimate is the median historical lag in the transaction's segment. The median minimises
absolute error and is robust to outliers that take months to settle. Segments with too few samples
fall back to the next coarser segment.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, weekday

from tieout.domain import BASE_CURRENCY
from tieout.functions.keys import extract_channel
from tieout.functions.rows import min_where
from tieout.functions.times import received_day
from tieout.operators.timing import transaction_dates
from tieout.scratch import checkpoint

MIN_SEGMENT_SAMPLES = 5

# Coarser segments drop features from the end. The feature cardinalities are 46,657, 2 and 7,
# so the model has under 750,000 narrow rows regardless of input size and is safe to broadcast.
_FEATURE_COLUMNS = ("channel", "domestic", "weekday")


def _add_features(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {
            "channel": extract_channel(col("txn_id")),
            "domestic": col("currency") == BASE_CURRENCY,
            "weekday": weekday("posted_date"),
        }
    )


def fit_delays(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Fit `median_days` per segment. `depth` is the number of features that define the segment."""
    settled = _add_features(transaction_dates(legs, records)).filter("lag IS NOT NULL")
    lag_counts = settled.groupBy(*_FEATURE_COLUMNS, "lag").count()
    grouping_sets = [
        [*_FEATURE_COLUMNS[:depth], "lag"] for depth in range(len(_FEATURE_COLUMNS) + 1)
    ]
    histogram = lag_counts.groupingSets(grouping_sets, *_FEATURE_COLUMNS, "lag").agg(
        F.sum("count").alias("count")
    )

    segment_window = Window.partitionBy(*_FEATURE_COLUMNS)
    reaches_median = F.sum("count").over(segment_window.orderBy("lag")) * 2 >= F.sum(
        "count"
    ).over(segment_window)
    segments = histogram.withColumn("past_middle", reaches_median).groupBy(
        *_FEATURE_COLUMNS
    )
    medians = segments.agg(
        min_where("lag", col("past_middle")).alias("median_days"),
        F.sum("count").alias("cases"),
    )
    depth = sum(col(name).isNotNull().cast("int") for name in _FEATURE_COLUMNS)
    return medians.withColumn("depth", depth).filter(
        (col("cases") >= MIN_SEGMENT_SAMPLES) | (depth == 0)
    )


def predict_delays(model: DataFrame, legs: DataFrame, since: date) -> DataFrame:
    """Return `predicted_days` per transaction posted on or after `since`, using only its legs."""
    posted = legs.groupBy("txn_id").agg(
        F.min("date").alias("posted_date"), F.min("currency").alias("currency")
    )
    transactions = _add_features(posted.filter(col("posted_date") >= since))
    estimates = [model.filter("depth = 0").select("median_days").scalar(), lit(0)]
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        join_keys = list(_FEATURE_COLUMNS[:depth])
        estimate_col = f"median_{depth}"
        segments = model.filter(col("depth") == depth).withColumnRenamed(
            "median_days", estimate_col
        )
        segments = broadcast(segments.select(*join_keys, estimate_col))
        transactions = transactions.join(segments, join_keys, "left")
        estimates.insert(0, col(estimate_col))
    predicted = coalesce(*estimates).cast("double").alias("predicted_days")
    return transactions.select("txn_id", "posted_date", predicted)


def fit_and_predict_delays(
    legs: DataFrame, records: DataFrame, cutoff: date
) -> DataFrame:
    """Fit on rows received before `cutoff` and predict for transactions posted on or after it."""
    training_data = (df.filter(received_day() < cutoff) for df in (legs, records))
    return predict_delays(checkpoint(fit_delays(*training_data)), legs, cutoff)
