"""Match the ledger against the bank feed and report the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import matching, summary
from tieout.plans import deliveries, reports
from tieout.plans.reconciliation import reconcile, reconcile_folder
from tieout.queries.books import PERIOD_END, Books
from tieout.scratch import new_scratch_path, scratch_scope
from tieout.sources.csv_files import write_data_folder


def reconcile_files(spark: SparkSession, tables: str) -> DataFrame:
    """Export both inputs to a data folder, reconcile the files and return the breaks report.

    This runs the file-based pipeline end to end, from raw text to published reports.
    """
    books = Books(spark, tables)
    out_dir = new_scratch_path(spark, "reports")
    with scratch_scope(spark):
        data_dir = new_scratch_path(spark, "export")
        write_data_folder(books.ledger, books.feed, data_dir)
        reconcile_folder(spark, data_dir, out_dir, strict=False)
    return reports.read_breaks_csv(spark, out_dir)


def reconcile_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Run validation and integrity checks, then return each key's status and amount at risk.

    Nearly every other result is derived from these outcomes.
    """
    books = Books(spark, tables)
    return reconcile(books.ledger, books.feed, strict=False).outcomes


def reconcile_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each branch's folder in strict mode, rejecting invalid ones and reporting the rest.

    An invalid file from one branch must not block the other branches.
    """
    deliveries_df = Books(spark, tables).table("deliveries")
    return deliveries.reconcile_deliveries(
        deliveries_df, new_scratch_path(spark, "deliveries")
    )


def publish_audit_report(
    spark: SparkSession, tables: str, run_date: date = PERIOD_END
) -> DataFrame:
    """Publish the three reports for the period and return the audit report's content.

    All three come from the same outcomes, so their figures always agree.
    """
    out_dir = new_scratch_path(spark, "reports")
    with scratch_scope(spark):
        return reports.write_reports(
            reconcile_outcomes(spark, tables), out_dir, run_date
        )


def ledger_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate ledger legs to one row per transaction with its amount.

    This is the ledger-side input to matching.
    """
    return matching.ledger_rollup(Books(spark, tables).legs)


def feed_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate feed records to one row per bank key with its settlements.

    This is the bank-side input to matching.
    """
    return matching.feed_rollup(Books(spark, tables).records)


def matched_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Return fully reconciled transactions with their supporting bank records.

    This lets auditors trace any match back to its source record.
    """
    return matching.matched_transactions(*Books(spark, tables).sides)


def ordered_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Return all outcomes, numbered in report order.

    Consecutive row numbers show that an extract is complete.
    """
    return summary.ordered_outcomes(Books(spark, tables).outcomes)


def headline_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the total at-risk and reconciled amounts with their counts.

    These are the top-level metrics for the finance team.
    """
    return summary.headline(Books(spark, tables).outcomes)


def break_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Write the summary of breaks by type and read it back.

    Each break type carries a different risk and is routed to different owners.
    """
    out_dir = new_scratch_path(spark, "reports")
    reports.write_summary_csv(
        summary.break_summary(Books(spark, tables).outcomes), out_dir
    )
    return reports.read_summary_csv(spark, out_dir)


def tolerance_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mismatch count and amount that each candidate tolerance would accept.

    This shows the trade-off between review effort and financial cost of a looser tolerance.
    """
    return summary.tolerance_sweep(Books(spark, tables).outcomes)
