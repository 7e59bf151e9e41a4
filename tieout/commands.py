"""CLI command handlers. Each handler's parameters define its command-line arguments."""

from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tieout.domain import FEED, LEDGER
from tieout.errors import UndetectedFaultsError
from tieout.functions.times import received_day
from tieout.models.write_offs import score_write_offs, train_write_offs
from tieout.operators.faults import Faults
from tieout.operators.matching import breaks
from tieout.plans import drill
from tieout.plans.daily_runs import DailyRuns, RiskAlerts, StatusHistory
from tieout.plans.deliveries import reconcile_deliveries
from tieout.plans.incremental import CurrentFeed, OutcomeTable
from tieout.plans.ingestion import Ingestion
from tieout.plans.reconciliation import reconcile_folder
from tieout.plans.reports import AUDIT_FILE
from tieout.queries.books import Books
from tieout.queries.catalog import all_queries
from tieout.scratch import stage
from tieout.sources.csv_files import write_csv
from tieout.sources.tables import read_table
from tieout.storage import read_text
from tieout.streaming.feed import DuplicateAlerts, FeedDeduplicator, FeedWindowMetrics
from tieout.streaming.inbox import run_on_inbox
from tieout.streaming.ledger import BalanceAlerts, LiveBalances
from tieout.streaming.matching import ContinuousReconciliation, SettlementTimeouts

LAYOUTS = {layout.name: layout for layout in (LEDGER, FEED)}
STREAMING_JOBS = {
    "reconcile": ContinuousReconciliation,
    "settlement-timeouts": SettlementTimeouts,
    "feed-intake": FeedDeduplicator,
    "feed-windows": FeedWindowMetrics,
    "duplicate-alerts": DuplicateAlerts,
    "account-balances": LiveBalances,
    "balance-watch": BalanceAlerts,
}
WORKLIST_FILE = "worklist.csv"


def generate_data(
    spark: SparkSession, tables: str, data_dir: str, seed: int, mix: Faults
) -> None:
    """Generate ledger and bank files from payments, injecting faults into the bank file."""
    drill.write_drill_books(read_table(spark, tables, "payments"), data_dir, seed, mix)
    print(f"wrote {LEDGER.file_name} and {FEED.file_name} to {data_dir}")


def reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_date: date | None,
    tolerance: Decimal,
    lenient: bool,
) -> None:
    """Reconcile a data folder and publish the breaks, summary and audit report."""
    reconcile_folder(
        spark,
        data_dir,
        out_dir,
        strict=not lenient,
        tolerance=tolerance,
        run_date=run_date,
    )
    print(read_text(spark, f"{out_dir}/{AUDIT_FILE}"))


def run_drill(
    spark: SparkSession,
    tables: str,
    data_dir: str,
    out_dir: str,
    run_date: date | None,
    seed: int,
    mix: Faults,
) -> None:
    """Generate data, reconcile it, and compare the detected breaks with the injected faults."""
    payments = read_table(spark, tables, "payments")
    results = drill.run_drill(
        payments, data_dir, out_dir, seed, mix, run_date
    ).collect()
    print(read_text(spark, f"{out_dir}/{AUDIT_FILE}"))
    for status, injected, detected, missed, _ in results:
        print(f"{status}: {injected} planted, {detected} detected, {missed} missed")
    if missed_count := sum(row.missed_count for row in results):
        raise UndetectedFaultsError(
            f"{missed_count} keys did not get the status that was planted"
        )


def check_deliveries(
    spark: SparkSession, tables: str, out_dir: str, tolerance: Decimal
) -> None:
    """Reconcile each branch's delivery independently and list the rejected deliveries."""
    verdicts = reconcile_deliveries(
        read_table(spark, tables, "deliveries"), out_dir, tolerance
    )
    verdicts.groupBy("verdict").count().orderBy("verdict").show(truncate=False)


def ingest(
    spark: SparkSession, side: str, source: str, store: str, lenient: bool
) -> None:
    """Load new ledger or feed CSV files into the corresponding typed table."""
    ingestion = Ingestion(spark, store, LAYOUTS[side])
    files = ingestion.load(source, strict=not lenient)
    print(f"loaded {len(files)} new files into {ingestion.table.path}")


def close_day(
    spark: SparkSession, day: date, tables: str, store: str, backfill_from: date | None
) -> None:
    """Reconcile a completed day and update the status history and risk alerts through it."""
    sides = Books(spark, tables).sides_where(received_day() <= day)
    runs = DailyRuns(spark, f"{store}/daily_runs")
    if backfill_from:
        runs.backfill(*sides, backfill_from, day)
    else:
        runs.run(*sides, day)
    StatusHistory(spark, f"{store}/status_history").load(*sides, through=day)
    daily_risk_df = RiskAlerts(spark, f"{store}/risk_alerts").track(*sides)
    daily_risk_df.filter(daily_risk_df.run_date == day).show()


def merge_batch(spark: SparkSession, day: date, tables: str, store: str) -> None:
    """Merge an incremental batch into the stored outcomes and current bank records."""
    batch = Books(spark, tables)
    OutcomeTable(spark, f"{store}/outcomes").merge(day, *batch.sides)
    CurrentFeed(spark, f"{store}/current_feed").merge(day, batch.records)


def run_stream(
    spark: SparkSession, job: str, inbox: str, store: str, interval: str | None
) -> None:
    """Run a streaming job on the Parquet files that arrive in an inbox."""
    run_on_inbox(STREAMING_JOBS[job](spark, f"{store}/streams/{job}", interval), inbox)


def triage(
    spark: SparkSession, tables: str, store: str, out_dir: str, retrain: bool
) -> None:
    """Write an analyst worklist of breaks, sorted by ascending write-off probability."""
    books = Books(spark, tables)
    model_dir = f"{store}/write_off_model"
    if retrain:
        train_write_offs(books.table("break_reviews"), *books.sides, model_dir)
    scored_df = score_write_offs(stage(breaks(books.outcomes)), *books.sides, model_dir)
    write_csv(stage(scored_df).orderBy("probability", "txn_id"), out_dir, WORKLIST_FILE)


def run_query(spark: SparkSession, name: str, tables: str, save_to: str | None) -> None:
    """Run a predefined query and save its result as Parquet, or show its first rows."""
    result_df = all_queries()[name](spark, tables)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=False)
