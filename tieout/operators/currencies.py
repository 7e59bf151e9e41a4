"""Convert amounts to USD using the exchange rate as of a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lag,
    last,
    last_day,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from tieout.domain import BASE_CURRENCY, TOTAL_TYPE
from tieout.functions.keys import account_code
from tieout.functions.money import from_cents, null_to_zero, to_cents, total
from tieout.functions.rows import is_leg, signed_amount, min_where
from tieout.operators.matching import breaks, classify, match_keys
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage

RATE_TYPE = "decimal(12,6)"


def with_usd_rate(df: DataFrame, fx_rates: DataFrame, date_col: str) -> DataFrame:
    """As-of join each row to its currency's latest valid `usd_rate` on or before `date_col`.

    Rates are forward-filled over a timeline with at most one row per currency and calendar day,
    then equi-joined to the input. `df` is read more than once, so materialise it first.
    """
    valid_rates = fx_rates.filter(col("usd_rate") > 0).withColumnRenamed(
        "rate_date", date_col
    )
    dates_and_rates = df.select("currency", date_col).unionByName(
        valid_rates, allowMissingColumns=True
    )
    timeline = dates_and_rates.groupBy("currency", date_col).agg(
        F.max("usd_rate").alias("quoted"), count("*").alias("row_count")
    )
    latest_rate = last("quoted", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy(date_col)
    )
    rate = (
        when(col("currency") == BASE_CURRENCY, 1).otherwise(latest_rate).cast(RATE_TYPE)
    )
    timeline = timeline.withColumn("usd_rate", rate)
    rate_lookup = LookupTable(
        timeline, "currency", date_col, values=["usd_rate"], counted_by="row_count"
    )
    return rate_lookup.attach(df).select(*df.columns, "usd_rate")


def convert_to_usd(amount_col: str, rate: Column) -> Column:
    """Multiply the amount by the rate and round half up to cents."""
    # Multiplying whole cents by the rate keeps all six decimals, so the result is rounded only once.
    return from_cents(F.round(to_cents(amount_col) * rate))


def at_risk_in_usd(
    legs: DataFrame, records: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Convert each break to USD at the latest valid rate as of its date, or null if none exists."""
    ledger_preferred_cols = [
        coalesce(min_where(name, is_leg()), F.min(name)).alias(name)
        for name in ("date", "currency")
    ]
    all_breaks = breaks(classify(match_keys(legs, records, *ledger_preferred_cols)))
    break_amounts = all_breaks.select(
        "txn_id", "status", "break_amount", "date", "currency"
    )
    with_rates = with_usd_rate(stage(break_amounts), fx_rates, "date")
    return with_rates.withColumn(
        "usd_amount", convert_to_usd("break_amount", col("usd_rate"))
    )


def revalue_balances(legs: DataFrame, fx_rates: DataFrame, through: date) -> DataFrame:
    """Revalue each account code's foreign currency balances in USD at every month end.

    Covers every month from the balance's first leg to `through`, including inactive months.
    `revaluation` is the FX gain or loss on the opening balance from the month's rate change.
    It is 0 if the opening balance is zero, and otherwise null if a rate is missing.
    """
    last_month = lit(through.replace(day=1))
    foreign_legs = legs.withColumns(
        {"account": account_code(col("account")), "month": trunc("date", "month")}
    ).filter((col("currency") != BASE_CURRENCY) & (col("month") <= last_month))
    month_window = Window.partitionBy("account", "currency").orderBy("month")
    next_active_month = coalesce(
        lead("month").over(month_window), add_months(last_month, 1)
    )
    active_months = foreign_legs.groupBy("account", "currency", "month").agg(
        F.sum(total(signed_amount()))
        .over(month_window)
        .cast(TOTAL_TYPE)
        .alias("closing"),
        months_between(next_active_month, "month").cast("int").alias("months_held"),
    )
    forward_filled = active_months.withColumn(
        "later", explode(sequence(lit(0), col("months_held") - 1))
    )
    monthly_balances = forward_filled.withColumn("month", add_months("month", "later"))
    opening = null_to_zero(lag("closing").over(month_window))
    month_end_balances = stage(
        monthly_balances.withColumns(
            {"opening": opening, "month_end": last_day("month")}
        )
    )
    with_rates = with_usd_rate(month_end_balances, fx_rates, "month_end")

    rate = col("usd_rate")
    revaluation = convert_to_usd("opening", rate) - convert_to_usd(
        "opening", lag(rate).over(month_window)
    )
    return with_rates.select(
        col("account").alias("code"),
        "currency",
        "month_end",
        col("closing").alias("balance"),
        "usd_rate",
        convert_to_usd("closing", rate).alias("usd_balance"),
        when(col("opening") == 0, 0)
        .otherwise(revaluation)
        .cast(TOTAL_TYPE)
        .alias("revaluation"),
    )
