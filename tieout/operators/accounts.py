"""Account-level ledger reports: balances, statements and chart of accounts rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    last_day,
    lead,
    lit,
    trunc,
    when,
)

from tieout.domain import CUSTOMER, TOTAL_TYPE
from tieout.functions.keys import account_code
from tieout.functions.money import is_within_tolerance, null_to_zero, total
from tieout.functions.rows import is_credit, is_debit, signed_amount, min_where
from tieout.functions.times import received_day
from tieout.scale.graphs import find_ancestors
from tieout.scale.lookups import LookupTable
from tieout.scale.ordering import add_running_totals
from tieout.scratch import stage

# A month closes at the end of this day of the next month.
CLOSING_DAY = 3


def _join_chart(legs: DataFrame, chart: DataFrame, how: str) -> DataFrame:
    legs_with_code = legs.withColumn("code", account_code(col("account")))
    return LookupTable(chart, "code", values=["holder"]).attach(legs_with_code, how)


def with_holder(legs: DataFrame, chart: DataFrame) -> DataFrame:
    """Add the `holder` of each leg's account, or null if its code is not in the chart."""
    return _join_chart(legs, chart, "left").drop("code")


def account_balances(legs: DataFrame) -> DataFrame:
    """Return debits minus credits for each account with legs, across all dates and currencies."""
    return legs.groupBy("account").agg(total(signed_amount()).alias("net_amount"))


def global_balance(legs: DataFrame) -> DataFrame:
    """Return one row with the sum of all balances and whether it is within tolerance of zero."""
    net = legs.agg(total(signed_amount()).alias("net_amount"))
    return net.withColumn("is_balanced", is_within_tolerance("net_amount", lit(0)))


def account_statements(legs: DataFrame) -> DataFrame:
    """Return each leg as a numbered statement line with its account's running balance."""
    order_cols = ["date", "entry_id", "txn_id", "signed_amount"]
    lines = legs.withColumn("signed_amount", signed_amount()).select(
        "account", *order_cols
    )
    statements = add_running_totals(
        lines, ["account"], order_cols, line_no=lit(1), balance=col("signed_amount")
    )
    return statements.select(
        "account", "line_no", *order_cols, col("balance").cast(TOTAL_TYPE)
    )


def trial_balance(legs: DataFrame) -> DataFrame:
    """Compute the opening balance, movements and closing balance per account, currency and month.

    Starting from its first leg, an account has a row for every month with any ledger activity.
    """
    monthly_totals = stage(
        legs.groupBy(
            "account", "currency", trunc("date", "month").alias("active_month")
        ).agg(
            total("amount", is_debit()).alias("debits"),
            total("amount", is_credit()).alias("credits"),
        )
    )
    ledger_months = monthly_totals.agg(collect_set("active_month")).scalar()
    month_window = Window.partitionBy("account", "currency").orderBy("active_month")
    month_ranges = monthly_totals.withColumns(
        {
            "closing": F.sum(col("debits") - col("credits"))
            .over(month_window)
            .cast(TOTAL_TYPE),
            "next_active": lead("active_month").over(month_window),
        }
    )
    start = col("active_month")
    end = col("next_active")
    months_in_range = F.filter(
        "months", lambda month: (month >= start) & (end.isNull() | (month < end))
    )
    lines = month_ranges.withColumn("months", ledger_months).withColumn(
        "month", explode(months_in_range)
    )

    debits, credits = (
        null_to_zero(when(col("month") == start, col(side)))
        for side in ("debits", "credits")
    )
    return lines.select(
        "account",
        "currency",
        "month",
        (col("closing") - debits + credits).cast(TOTAL_TYPE).alias("opening"),
        debits.alias("debits"),
        credits.alias("credits"),
        "closing",
    )


def late_postings(legs: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Restate the net movement of each month and account with legs received after the close."""
    is_late = datediff(received_day(), last_day("date")) > closing_day
    monthly_totals = legs.groupBy(trunc("date", "month").alias("month"), "account").agg(
        count_if(is_late).alias("late_count"),
        total(signed_amount(), ~is_late).alias("net_at_close"),
        total(signed_amount(), is_late).alias("late_net"),
    )
    restated_net = (col("net_at_close") + col("late_net")).cast(TOTAL_TYPE)
    return monthly_totals.filter("late_count > 0").withColumn(
        "restated_net", restated_net
    )


def overdrawn_customers(legs: DataFrame, chart: DataFrame) -> DataFrame:
    """Find overdraft periods per customer account and currency, based on end-of-day balances.

    A customer account is a liability, so it is overdrawn when its debits exceed its credits.
    `cleared_on` is null for an ongoing overdraft, and `peak` is the largest amount overdrawn.
    """
    customer_legs = with_holder(legs, chart).filter(col("holder") == CUSTOMER)
    by_day = customer_legs.groupBy("account", "currency", "date")
    date_window = Window.partitionBy("account", "currency").orderBy("date")
    balances = by_day.agg(F.sum(total(signed_amount())).over(date_window).alias("owed"))

    # Gaps and islands: each period is a run of overdrawn days plus the day the overdraft clears.
    is_overdrawn = col("owed") > 0
    period_id = count_if(~is_overdrawn).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_period = balances.withColumn("spell", period_id).groupBy(
        "account", "currency", "spell"
    )
    periods = by_period.agg(
        min_where("date", is_overdrawn).alias("overdrawn_on"),
        min_where("date", ~is_overdrawn).alias("cleared_on"),
        F.max("owed").cast(TOTAL_TYPE).alias("peak"),
    )
    return periods.filter("peak > 0").drop("spell")


def unknown_accounts(legs: DataFrame, chart: DataFrame) -> DataFrame:
    """Summarise the postings of each account whose code is missing from the chart."""
    unmatched_legs = _join_chart(legs, chart, "left_anti")
    return unmatched_legs.groupBy("account", "code").agg(
        count("*").alias("leg_count"),
        count_distinct("txn_id").alias("txn_count"),
        total(signed_amount()).alias("net_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def account_tree_rollup(legs: DataFrame, chart: DataFrame) -> DataFrame:
    """Return each chart code's own net amount, plus the leg count and net amount of its subtree."""
    code_totals = legs.groupBy(account_code(col("account")).alias("node")).agg(
        count("*").alias("legs"), total(signed_amount()).alias("net")
    )
    subtrees = find_ancestors(
        chart.select("code", "parent_code").toDF("node", "parent")
    )
    subtree_nodes = subtrees.join(code_totals, "node", "left")
    return subtree_nodes.groupBy(col("ancestor").alias("code")).agg(
        count("*").alias("subtree_size"),
        total("net", col("node") == col("ancestor")).alias("own_net"),
        coalesce(F.sum("legs"), lit(0)).alias("leg_count"),
        total("net").alias("total_net"),
    )
