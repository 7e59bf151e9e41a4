"""Daily and monthly runs, incremental loads and period-level reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.times import received_day
from tieout.operators import history, statements, timing
from tieout.plans.daily_runs import DailyRuns, RiskAlerts, StatusHistory, arrival_span
from tieout.plans.incremental import CurrentFeed, OutcomeTable
from tieout.queries.books import Books
from tieout.scratch import new_scratch_path


def scheduled_daily_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill one run per arrival date and return the table of all runs.

    Each daily partition is a point-in-time snapshot of that day's work list.
    """
    books = Books(spark, tables)
    runs = DailyRuns(spark, new_scratch_path(spark, "daily-runs"))
    if date_range := arrival_span(books.ledger, books.feed):
        runs.backfill(*books.sides, *date_range)
    return runs.read()


def at_risk_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the end-of-day amount at risk and store an alert for each day it spikes.

    A spike usually indicates a missing file or an outage rather than many unrelated errors.
    """
    return RiskAlerts(spark, new_scratch_path(spark, "alerts")).track(
        *Books(spark, tables).sides
    )


def status_history(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill the status history, load the last day incrementally and return the table.

    The history supports point-in-time lookups of a key's status on any past date.
    """
    books = Books(spark, tables)
    history_table = StatusHistory(spark, new_scratch_path(spark, "history"))
    if date_range := arrival_span(books.ledger, books.feed):
        _, last_day = date_range
        history_table.load(*books.sides, through=last_day - timedelta(days=1))
        history_table.load(
            *books.sides_where(received_day() == last_day), through=last_day
        )
    return history_table.read()


def incremental_outcome_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each monthly batch into a persisted outcome table and return the table.

    This avoids rescanning earlier input for each new batch.
    """
    table = OutcomeTable(spark, new_scratch_path(spark, "outcomes"))
    table.catch_up(*Books(spark, tables).sides)
    return table.read()


def feed_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each month's bank records into a table of current versions and return the table.

    A bank may announce, confirm and resend the same record, but consumers need only one row.
    """
    table = CurrentFeed(spark, new_scratch_path(spark, "feed"))
    table.catch_up(Books(spark, tables).records)
    return table.read()


def break_rollforward(spark: SparkSession, tables: str) -> DataFrame:
    """Return the monthly change in the amount at risk by status transition.

    A stable total can mask many new breaks offset by cleared ones.
    """
    return history.break_rollforward(*Books(spark, tables).sides)


def settlement_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Return the settlement lag in days, by month and currency.

    This indicates how long to wait before following up on an open item.
    """
    return timing.settlement_lag(*Books(spark, tables).sides)


def month_end_in_transit(spark: SparkSession, tables: str) -> DataFrame:
    """Return items whose ledger and bank dates fall on opposite sides of a month end.

    These cause timing differences at the close but are not errors.
    """
    return timing.month_end_in_transit(*Books(spark, tables).sides)


def daily_control_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily ledger and bank totals with their cumulative differences.

    These show when a discrepancy began without any key-level matching.
    """
    return timing.daily_control_totals(*Books(spark, tables).sides)


def bank_statement_proof(spark: SparkSession, tables: str) -> DataFrame:
    """Check that opening balance plus settled records equals closing balance per bank account.

    Matching assumes the feed is correct. This flags the days it disagrees with the statements.
    """
    books = Books(spark, tables)
    return statements.reconcile_statements(
        books.table("bank_statements"), books.records
    )
