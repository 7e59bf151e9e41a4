"""Queries that generate test data from payments, inject faults and verify their detection."""

from pyspark.sql import DataFrame, SparkSession

from tieout.domain import FEED, to_ddl
from tieout.operators import faults, posting
from tieout.plans import drill
from tieout.scratch import new_scratch_path
from tieout.sources.csv_files import read_written_csv, write_feed_csv
from tieout.sources.tables import read_table


def post_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Convert payments to debit and credit legs, quarantining invalid payments.

    The resulting ledger is balanced by construction.
    """
    payments = read_table(spark, tables, "payments")
    return drill.post_payments(payments, new_scratch_path(spark, "posting"))


def expected_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Write the bank feed expected if every payment settles cleanly, and read it back.

    It serves as a baseline for comparison with a real feed.
    """
    feed_dir = new_scratch_path(spark, "expected")
    write_feed_csv(
        posting.build_expected_feed(read_table(spark, tables, "payments")), feed_dir
    )
    return read_written_csv(spark, feed_dir, FEED.file_name, to_ddl(FEED.fields))


def assign_scenarios(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each fault scenario to an exact number of payments by seeded random sampling.

    Known counts make a drill's result verifiable.
    """
    return faults.assign_scenarios(read_table(spark, tables, "payments"))


def build_test_books(spark: SparkSession, tables: str) -> DataFrame:
    """Write a ledger and a feed with injected faults, and summarize the written data per key.

    The output can be used to test this job, or any other, on realistic payments.
    """
    data_dir = new_scratch_path(spark, "books")
    fault_plan = drill.write_drill_books(
        read_table(spark, tables, "payments"), data_dir
    )
    return drill.describe_drill_books(spark, data_dir, fault_plan)


def fault_drill(spark: SparkSession, tables: str) -> DataFrame:
    """Inject faults, reconcile the files in strict mode and compare detected with injected faults.

    A clean report can only be trusted if the job is known to detect faults.
    """
    payments = read_table(spark, tables, "payments")
    drill_dir = new_scratch_path(spark, "drill")
    return drill.run_drill(payments, f"{drill_dir}/data", f"{drill_dir}/reports")
