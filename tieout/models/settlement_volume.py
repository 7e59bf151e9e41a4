"""Forecast daily settlement counts to help detect missing or duplicated bank files.

Each currency's volume is modelled as a level per weekday with a shared weekly growth rate.
Both are fitted by weighted least squares on daily counts, giving recent weeks more weight.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
)

from tieout.functions.rows import is_settled

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 8
# Scale of the prior that shrinks the weekly growth rate towards 0. This regularisation prevents
# noise in low-volume currencies from being fitted as a trend.
TYPICAL_WEEKLY_GROWTH = 0.02


def forecast_volume(
    records: DataFrame, start: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return `forecast_count` per currency for `days` days from `start`, using only prior data."""
    model = _fit_trend(_daily_volumes(records, start))
    horizon = model.withColumn("day", explode(sequence(lit(0), lit(days - 1))))
    weeks_ahead = col("day") / 7 - col("mean_week")
    forecast = col("level") * (1 + col("growth") * weeks_ahead)
    return horizon.filter(col("day") % 7 == col("weekday")).select(
        "currency",
        date_add(lit(start), "day").alias("date"),
        greatest(forecast, lit(0.0)).alias("forecast_count"),
    )


def _daily_volumes(records: DataFrame, start: date) -> DataFrame:
    """Return each currency's `volume` per `day` (offset from `start`) since its first settlement.

    Missing days are filled with 0. At least a week is covered so that every weekday has a level.
    """
    history = records.filter(is_settled() & (col("date") < start))
    daily_counts = history.groupBy(
        "currency", datediff("date", lit(start)).alias("active_day")
    ).count()
    day_window = Window.partitionBy("currency").orderBy("active_day")
    is_first = row_number().over(day_window) == 1
    day_ranges = daily_counts.withColumns(
        {
            "since": least("active_day", when(is_first, -7)),
            "until": lead("active_day", default=0).over(day_window) - 1,
        }
    )
    days = day_ranges.withColumn("day", explode(sequence("since", "until")))
    volume = when(col("day") == col("active_day"), col("count")).otherwise(0)
    return days.select("currency", "day", volume.alias("volume"))


def _fit_trend(volumes: DataFrame) -> DataFrame:
    """Fit the `level` at `mean_week` per currency and weekday, and weekly `growth` per currency."""
    week, volume = col("day") / 7, col("volume")
    weight = F.pow(lit(2), week / HALF_LIFE_WEEKS)
    mean_week = F.sum(weight * week) / F.sum(weight)
    weekday_stats = volumes.groupBy(
        "currency", pmod("day", lit(7)).alias("weekday")
    ).agg(
        (F.sum(weight * volume) / F.sum(weight)).alias("level"),
        mean_week.alias("mean_week"),
        (F.sum(weight * week * volume) - mean_week * F.sum(weight * volume)).alias(
            "covariation"
        ),
        (F.sum(weight * week * week) - mean_week * F.sum(weight * week)).alias(
            "variation"
        ),
    )
    currency_window = Window.partitionBy("currency")
    data_precision = F.sum(col("level") * col("variation")).over(currency_window)
    growth = F.sum("covariation").over(currency_window) / (
        data_precision + TYPICAL_WEEKLY_GROWTH**-2
    )
    return weekday_stats.withColumn("growth", growth)
