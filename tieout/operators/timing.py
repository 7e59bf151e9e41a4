"""Analyze timing differences between ledger postings and bank settlements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    when,
    year,
)

from tieout.domain import TOTAL_TYPE
from tieout.functions.money import total
from tieout.functions.rows import (
    is_credit,
    is_debit,
    is_leg,
    is_pending,
    is_settled,
    min_where,
)
from tieout.operators.matching import match_keys, union_legs_and_records

LAG_PERCENTILES = (50, 90, 99)


def transaction_dates(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return transaction totals with `currency`, `posted_date`, `settled_date` and `lag` in days.

    Each date is the earliest in its source, and the currency is the minimum across the legs.
    """
    totals = match_keys(
        legs,
        records.filter(is_settled()),
        min_where("currency", is_leg()).alias("currency"),
        min_where("date", is_leg()).alias("posted_date"),
        min_where("date", is_settled()).alias("settled_date"),
    )
    return totals.filter("leg_count > 0").withColumn(
        "lag", datediff("settled_date", "posted_date")
    )


def settlement_lag(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute settlement lag statistics in days, by posting month and currency.

    Percentiles are exact and are computed from a histogram with one row per lag value.
    """
    month = trunc("posted_date", "month").alias("month")
    histogram = (
        transaction_dates(legs, records).groupBy(month, "currency", "lag").count()
    )
    settled_count = when(col("lag").isNotNull(), col("count")).otherwise(0)
    window = Window.partitionBy("month", "currency")
    ranked = histogram.withColumns(
        {
            "rank": F.sum(settled_count).over(window.orderBy("lag")),
            "last_rank": F.sum(settled_count).over(window),
        }
    )
    percentiles = [
        min_where("lag", col("rank") * 100 >= col("last_rank") * p).alias(f"p{p}_days")
        for p in LAG_PERCENTILES
    ]
    return ranked.groupBy("month", "currency").agg(
        F.sum("count").alias("txn_count"),
        F.sum(settled_count).alias("settled_txn_count"),
        try_divide(F.sum(col("lag") * col("count")), F.sum(settled_count)).alias(
            "mean_days"
        ),
        *percentiles,
        F.max("lag").alias("max_days"),
    )


def month_end_in_transit(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per transaction for each month end between its posting and settlement."""
    start = least("posted_date", "settled_date")
    end = greatest("posted_date", "settled_date")
    month_ends_crossed = _month_number(end) - _month_number(start)
    cross_month = transaction_dates(legs, records).filter(month_ends_crossed > 0)
    exploded = cross_month.withColumn(
        "step", explode(sequence(lit(0), month_ends_crossed - 1))
    )
    return exploded.select(
        last_day(add_months(start, "step")).alias("month_end"),
        "txn_id",
        when(col("lag") > 0, "IN_TRANSIT").otherwise("PAID_AHEAD").alias("kind"),
        "posted_date",
        "settled_date",
        col("debits").alias("amount"),
    )


def _month_number(day: Column) -> Column:
    return year(day) * 12 + F.month(day)


def daily_control_totals(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Compute ledger and bank totals per currency and date, with their cumulative differences."""
    grouped = union_legs_and_records(legs, records).groupBy("currency", "date")
    totals = grouped.agg(
        total("amount", is_debit()).alias("debits"),
        total("amount", is_credit()).alias("credits"),
        total("amount", is_settled()).alias("settled"),
        total("amount", is_pending()).alias("pending"),
    )
    running_window = Window.partitionBy("currency").orderBy("date")
    comparisons = {"running_imbalance": "credits", "running_unsettled": "settled"}
    return totals.withColumns(
        {
            name: F.sum(col("debits") - col(other_column))
            .over(running_window)
            .cast(TOTAL_TYPE)
            for name, other_column in comparisons.items()
        }
    )
