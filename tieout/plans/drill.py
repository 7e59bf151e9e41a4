"""Generate test data with injected faults from payments, and check that the job detects them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tieout.domain import AMOUNT_LIMIT, AMOUNT_TYPE, FEED, LEDGER, to_ddl
from tieout.functions.rows import is_leg, max_where
from tieout.operators import faults
from tieout.operators.faults import DEFAULT_MIX, DEFAULT_SEED, Faults
from tieout.operators.matching import match_keys
from tieout.operators.posting import post_legs, invalid_payments
from tieout.plans.reconciliation import reconcile_folder
from tieout.scratch import checkpoint, scratch_scope
from tieout.session import run_concurrently
from tieout.sources.csv_files import (
    read_written_csv,
    require_replaceable,
    write_csv,
    write_feed_csv,
    write_ledger_csv,
)

UNUSABLE_PAYMENTS_FILE = "unusable_payments.csv"
OVERSIZED_PAYMENTS_FILE = "oversized_payments.csv"


def post_payments(payments: DataFrame, out_dir: str) -> DataFrame:
    """Return the legs of valid payments, and write invalid ones to `out_dir` with the reason."""
    write_csv(invalid_payments(payments), out_dir, UNUSABLE_PAYMENTS_FILE)
    return post_legs(payments)


def write_drill_books(
    payments: DataFrame,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    mix: Faults = DEFAULT_MIX,
) -> DataFrame:
    """Write a balanced ledger and a feed with injected faults to `data_dir`.

    Returns the fault plan (the ground truth), which is not written to the folder.
    """
    spark = payments.sparkSession
    require_replaceable(spark, data_dir, LEDGER.file_name, FEED.file_name)

    def write_feed() -> DataFrame:
        fault_plan = faults.plan_faults(payments, seed, mix)
        write_feed_csv(faults.build_faulty_feed(fault_plan, seed), data_dir)
        return fault_plan

    def write_ledger() -> None:
        write_ledger_csv(post_payments(payments, data_dir), data_dir)

    fault_plan, _ = run_concurrently(spark, write_feed, write_ledger)
    return fault_plan


def describe_drill_books(
    spark: SparkSession, data_dir: str, fault_plan: DataFrame
) -> DataFrame:
    """Return one row per key in the written files, with its scenario and ledger and feed values."""
    legs, records = (
        read_written_csv(spark, data_dir, layout.file_name, to_ddl(layout.fields))
        for layout in (LEDGER, FEED)
    )
    totals = match_keys(
        legs,
        records,
        F.max("status").alias("record_status"),
        max_where("amount", ~is_leg()).alias("record_amount"),
    )
    return totals.join(
        fault_plan.select("txn_id", "scenario"), "txn_id", "left"
    ).select(
        "txn_id",
        "scenario",
        "leg_count",
        when(col("leg_count") > 0, col("debits"))
        .cast(AMOUNT_TYPE)
        .alias("ledger_amount"),
        "record_count",
        "record_status",
        "record_amount",
    )


def run_drill(
    payments: DataFrame,
    data_dir: str,
    out_dir: str,
    seed: int = DEFAULT_SEED,
    mix: Faults = DEFAULT_MIX,
    run_date: date | None = None,
) -> DataFrame:
    """Write test data, reconcile it in strict mode and score detection against the fault plan.

    Payments too large for a valid ledger row are first listed in `data_dir`. Their amounts are
    then set to null, so the drill continues without them.
    """
    require_replaceable(
        payments.sparkSession, data_dir, LEDGER.file_name, FEED.file_name
    )
    within_limit = col("amount") < AMOUNT_LIMIT
    write_csv(
        payments.filter(~within_limit).select("txn_id", "amount"),
        data_dir,
        OVERSIZED_PAYMENTS_FILE,
    )
    cleaned_payments = payments.withColumn("amount", when(within_limit, col("amount")))
    fault_plan = write_drill_books(cleaned_payments, data_dir, seed, mix)
    with scratch_scope(payments.sparkSession):
        result = reconcile_folder(
            payments.sparkSession, data_dir, out_dir, run_date=run_date
        )
        return checkpoint(faults.score_detection(fault_plan, result.outcomes))
