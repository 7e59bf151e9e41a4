"""Queries that ingest raw rows and files and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession

from tieout.domain import FEED, LEDGER, InputLayout
from tieout.operators import bank_links, quality
from tieout.operators.validation import rejected_rows
from tieout.plans.deliveries import read_delivered_rows
from tieout.plans.ingestion import Ingestion
from tieout.queries.books import Books
from tieout.scratch import new_scratch_path, scratch_scope
from tieout.session import run_concurrently
from tieout.sources.csv_files import write_csv


def _export_and_ingest(raw_rows: DataFrame, layout: InputLayout) -> DataFrame:
    spark = raw_rows.sparkSession
    ingestion = Ingestion(spark, new_scratch_path(spark, "ingested"), layout)
    with scratch_scope(spark):
        export_dir = new_scratch_path(spark, "export")
        write_csv(raw_rows, export_dir, layout.file_name)
        ingestion.load(f"{export_dir}/{layout.file_name}", strict=False)
    return ingestion.read()


def ingest_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Export the raw ledger as CSV, load it into a typed table and read the table.

    Downstream jobs can then skip validation and read only the date partitions they need.
    """
    return _export_and_ingest(Books(spark, tables).ledger, LEDGER)


def ingest_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Export the raw feed as CSV, load it into a typed table and read the table.

    Downstream jobs can then skip validation and read only the date partitions they need.
    """
    return _export_and_ingest(Books(spark, tables).feed, FEED)


def read_delivered_ledgers(spark: SparkSession, tables: str) -> DataFrame:
    """Read the valid rows of all delivered ledger files, regardless of column order and quoting.

    Branches export with different tools, and head office needs a single table.
    """
    deliveries = Books(spark, tables).table("deliveries")
    return read_delivered_rows(
        deliveries, LEDGER, new_scratch_path(spark, "quarantine")
    )


def read_delivered_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Read the valid rows of all delivered bank files, regardless of column order and quoting.

    Each branch's bank uses its own format, and head office needs a single table.
    """
    deliveries = Books(spark, tables).table("deliveries")
    return read_delivered_rows(deliveries, FEED, new_scratch_path(spark, "quarantine"))


def ledger_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return every invalid ledger row with all of its failing fields.

    The sender can then fix all errors in a row at once.
    """
    return rejected_rows(Books(spark, tables).ledger, LEDGER).drop("received_at")


def feed_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return invalid bank rows, flagging those whose rejection makes a transaction look unsettled.

    Such a break is resolved by a corrected row rather than a settlement inquiry with the bank.
    """
    books = Books(spark, tables)
    return quality.feed_rejects(books.feed, books.legs)


def rounding_residue(spark: SparkSession, tables: str) -> DataFrame:
    """Report the effect of rounding to cents and defaulting the currency on each input.

    This explains small differences from the senders' own totals.
    """
    books = Books(spark, tables)
    ledger_residue = quality.rounding_residue(books.ledger, LEDGER)
    return ledger_residue.union(quality.rounding_residue(books.feed, FEED))


def input_quality_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Count invalid, duplicate and late rows per day in both inputs.

    A spike reveals a faulty export before its breaks accumulate.
    """
    books = Books(spark, tables)
    ledger_quality = quality.quality_by_day(books.ledger, LEDGER)
    return ledger_quality.union(quality.quality_by_day(books.feed, FEED))


def repeated_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return duplicate entry and record IDs, classified as copies or conflicts.

    Matching does not deduplicate rows, so each duplicate can cause a break.
    """
    books = Books(spark, tables)
    ledger_duplicates, feed_duplicates = run_concurrently(
        spark,
        lambda: quality.repeated_ids(books.legs, LEDGER),
        lambda: quality.repeated_ids(books.records, FEED),
    )
    return ledger_duplicates.union(feed_duplicates)


def feed_sequence_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps in each bank link's record sequence numbers.

    A missing record makes a paid transaction look unsettled.
    """
    return bank_links.find_sequence_gaps(Books(spark, tables).feed)


def feed_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Find periods of a day or more in which a bank link sent no records.

    Transactions from those days can look unsettled solely because of the outage.
    """
    return bank_links.find_outages(Books(spark, tables).feed)


def resent_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Return duplicate deliveries, each with the original delivery that it duplicates.

    Their totals would otherwise be double-counted.
    """
    return quality.resent_deliveries(Books(spark, tables).table("deliveries"))
