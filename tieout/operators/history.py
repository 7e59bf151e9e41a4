"""Point-in-time outcomes, computed from the rows received up to each period.

A single aggregation by key and period, followed by a cumulative window, yields all historical
outcomes. Each window partition holds one row per period, regardless of the key's input row count.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from tieout.domain import TOTAL_TYPE
from tieout.functions.cells import null_to_false
from tieout.functions.money import null_to_zero, total
from tieout.functions.rows import is_break
from tieout.functions.times import received_day, received_month
from tieout.operators.matching import (
    CLASSIFICATION_TOTAL_FIELDS,
    classify,
    match_keys,
    merged_totals,
)
from tieout.scratch import checkpoint

ALERT_FACTOR = Decimal("1.10")
NEW = "NEW"

# Stored versions also carry cumulative totals, so incremental loads need not reread old rows.
VERSION_FIELDS = {
    "txn_id": "string",
    "version": "int",
    "status": "string",
    "break_amount": TOTAL_TYPE,
    "valid_from": "date",
    "valid_to": "date",
}
STORED_VERSION_FIELDS = VERSION_FIELDS | CLASSIFICATION_TOTAL_FIELDS


def _key_window(period: str) -> WindowSpec:
    return Window.partitionBy("txn_id").orderBy(period)


def _period_totals(
    legs: DataFrame, records: DataFrame, period: str, period_expr: Column
) -> DataFrame:
    totals = match_keys(legs, records, by=[period_expr.alias(period)])
    return totals.select("txn_id", period, *CLASSIFICATION_TOTAL_FIELDS)


def _cumulative_window(period: str) -> WindowSpec:
    return _key_window(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cumulative_outcomes(
    totals: DataFrame, period: str, *extra_cols: Column
) -> DataFrame:
    return classify(
        totals.select(
            "txn_id",
            period,
            *merged_totals(over=_cumulative_window(period)),
            *extra_cols
        )
    )


def daily_totals(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate rows by key and the day they were received (`run_date`)."""
    return _period_totals(legs, records, "run_date", received_day())


def daily_outcomes(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return each key's end-of-day outcome for every `run_date` on which it received a row."""
    return _cumulative_outcomes(daily_totals(legs, records), "run_date")


def status_versions(new_totals: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Return the SCD Type 2 versions to upsert, given new `daily_totals` and current versions.

    A version spans consecutive days with the same status and break amount. All dates in
    `new_totals` must be later than those used to build `current_versions`.
    """
    baseline = current_versions.withColumnRenamed("valid_from", "run_date")
    baseline = baseline.select(*new_totals.columns, "version")
    combined = baseline.unionByName(new_totals, allowMissingColumns=True)
    first_day = (
        F.min("run_date").over(_cumulative_window("run_date")).alias("first_day")
    )
    stored_version = (
        F.max("version").over(_cumulative_window("run_date")).alias("stored_version")
    )
    states = _cumulative_outcomes(combined, "run_date", first_day, stored_version)

    # Keep each version's last row: it has the final totals, and the next row's date is `valid_to`.
    key_window = _key_window("run_date")
    state = struct("status", "break_amount")
    same_as_next = null_to_false(state == lead(state).over(key_window))
    flagged = states.withColumns(
        {"goes_on": same_as_next, "valid_to": lead("run_date").over(key_window)}
    )
    versions = flagged.filter(~col("goes_on")).withColumns(
        {
            "version": coalesce("stored_version", lit(1))
            + row_number().over(key_window)
            - 1,
            "valid_from": coalesce(lag("valid_to").over(key_window), "first_day"),
        }
    )
    return versions.select(*STORED_VERSION_FIELDS)


def at_risk_by_day(
    legs: DataFrame, records: DataFrame, alert_factor: Decimal = ALERT_FACTOR
) -> DataFrame:
    """Return the end-of-day break count and amount at risk, with an `alert` flag for spikes.

    Each key contributes only its exposure deltas on days with activity. The unpartitioned windows
    process at most one row per calendar day.
    """

    def compute_delta(value: Column) -> Column:
        return value - coalesce(lag(value).over(_key_window("run_date")), lit(0))

    deltas = daily_outcomes(legs, records).select(
        "run_date",
        compute_delta(is_break().cast("bigint")).alias("breaks"),
        compute_delta(col("break_amount")).alias("amount"),
    )
    date_window = Window.orderBy("run_date")
    active_days = deltas.groupBy("run_date").agg(
        F.sum(F.sum("breaks")).over(date_window).alias("break_count"),
        F.sum(total("amount"))
        .over(date_window)
        .cast(TOTAL_TYPE)
        .alias("at_risk_amount"),
        datediff(lead("run_date").over(date_window), "run_date").alias("lasts"),
    )
    offsets = sequence(lit(0), coalesce("lasts", lit(1)) - 1)
    fill_dates = explode(
        transform(offsets, lambda offset: date_add("run_date", offset))
    )
    forward_filled = active_days.withColumn("run_date", fill_dates).drop("lasts")

    at_risk = col("at_risk_amount")
    prev_at_risk = lag("at_risk_amount").over(date_window)
    return forward_filled.select(
        "*",
        (at_risk - prev_at_risk).cast(TOTAL_TYPE).alias("change_amount"),
        null_to_false(at_risk > prev_at_risk * alert_factor).alias("alert"),
    )


def break_rollforward(legs: DataFrame, records: DataFrame) -> DataFrame:
    """Return monthly key counts and opening and closing exposure for each status transition.

    Keys are pre-aggregated by transition and next active month. Only those groups, whose number is
    bounded by the date range, are forward-filled across months with no activity.
    """
    key_window = _key_window("month")
    states = _cumulative_outcomes(
        _period_totals(legs, records, "month", received_month()), "month"
    )
    transitions = states.select(
        "month",
        lead("month").over(key_window).alias("next_month"),
        lag("status", default=NEW).over(key_window).alias("from_status"),
        col("status").alias("to_status"),
        null_to_zero(lag("break_amount").over(key_window)).alias("opening_amount"),
        col("break_amount").alias("closing_amount"),
    )
    amount_aggs = [
        total(name).alias(name) for name in ("opening_amount", "closing_amount")
    ]
    transition_totals = checkpoint(
        transitions.groupBy("month", "next_month", "from_status", "to_status").agg(
            count("*").alias("key_count"), *amount_aggs
        )
    )

    last_month = lit(transition_totals.agg(F.max("month")).first()[0]).cast("date")
    end_month = coalesce(add_months("next_month", -1), last_month)
    month_offsets = sequence(lit(0), months_between(end_month, "month").cast("int"))
    is_idle = col("idle") > 0
    monthly = transition_totals.withColumn("idle", explode(month_offsets)).withColumns(
        {
            "month": add_months("month", "idle"),
            "from_status": when(is_idle, col("to_status")).otherwise(
                col("from_status")
            ),
            "opening_amount": when(is_idle, col("closing_amount")).otherwise(
                col("opening_amount")
            ),
        }
    )
    return monthly.groupBy("month", "from_status", "to_status").agg(
        F.sum("key_count").alias("key_count"), *amount_aggs
    )
