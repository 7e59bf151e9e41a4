"""Process the data folders that branches deliver, each with its own ledger and feed.

All deliveries go through the same Spark stages, with `delivery_id` as part of every key. Their
reports are likewise single tables with that column, which avoids millions of small folders.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tieout.domain import FEED, LEDGER, OUTCOME_FIELDS, TOLERANCE, InputLayout
from tieout.operators.integrity import ACCEPTED, check_books
from tieout.operators.matching import breaks, classify, match_keys
from tieout.operators.summary import REPORT_ORDER, break_summary, headline_totals
from tieout.operators.validation import rejected_rows, validate_rows, valid_rows
from tieout.plans.reconciliation import QUARANTINE_FOLDER, invalid_row_counts
from tieout.plans.reports import BREAKS_FILE, SUMMARY_FILE
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage
from tieout.session import run_concurrently
from tieout.sources.csv_files import write_csv
from tieout.sources.csv_text import explode_csv

REFUSED_FILE = "refused.csv"

_TEXT_COLUMNS = {LEDGER.name: "ledger_csv", FEED.name: "external_csv"}
_METRIC_COLUMNS = ("key_count", "break_count", "at_risk_amount", "reconciled_amount")
_CHECK_COLUMNS = (
    "invalid_legs",
    "invalid_records",
    "short_count",
    "unbalanced_count",
    "net_amount",
)


def _cells(deliveries: DataFrame, layout: InputLayout) -> DataFrame:
    return explode_csv(
        deliveries, "delivery_id", _TEXT_COLUMNS[layout.name], layout.columns
    )


def read_delivered_rows(
    deliveries: DataFrame, layout: InputLayout, out_dir: str
) -> DataFrame:
    """Return the valid rows of all delivered ledger or feed files as one typed DataFrame.

    Invalid rows are quarantined in `out_dir` with their delivery, row number and failing fields.
    """
    raw_rows = stage(_cells(deliveries, layout))
    write_csv(
        rejected_rows(raw_rows, layout),
        f"{out_dir}/{QUARANTINE_FOLDER}",
        layout.file_name,
    )
    return valid_rows(raw_rows, layout)


def reconcile_deliveries(
    deliveries: DataFrame, out_dir: str, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Reconcile each delivery in strict mode and return its verdict and headline metrics.

    Breaks and summaries are published for accepted deliveries. Refused deliveries are only listed
    with the reason, and their metrics are null.
    """
    legs, records = (
        validate_rows(_cells(deliveries, layout), layout) for layout in (LEDGER, FEED)
    )
    outcomes = classify(stage(match_keys(legs, records, by=["delivery_id"])), tolerance)
    verdicts_df = _compute_verdicts(deliveries, outcomes, tolerance)
    verdicts = LookupTable(verdicts_df, "delivery_id", counted_by="break_count")
    _publish(verdicts, outcomes, out_dir)

    is_accepted = col("verdict") == ACCEPTED
    metrics = [
        when(is_accepted, coalesce(name, lit(0))).alias(name)
        for name in _METRIC_COLUMNS
    ]
    return verdicts.table.select("delivery_id", "verdict", *metrics)


def _compute_verdicts(
    deliveries: DataFrame, outcomes: DataFrame, tolerance: Decimal
) -> DataFrame:
    checks = check_books(
        outcomes,
        *invalid_row_counts(),
        *headline_totals(),
        by=["delivery_id"],
        tolerance=tolerance,
    )
    is_incomplete = col("ledger_csv").isNull() | col("external_csv").isNull()
    delivery_flags = deliveries.select("delivery_id", is_incomplete.alias("incomplete"))
    # A delivery whose files have no rows has no check results, so it defaults to accepted.
    verdict = (
        when(col("incomplete"), "MISSING_FILE")
        .when(col("invalid_legs") > 0, "BAD_LEDGER_ROW")
        .when(col("invalid_records") > 0, "BAD_FEED_ROW")
        .otherwise(coalesce("verdict", lit(ACCEPTED)))
    )
    return delivery_flags.join(checks, "delivery_id", "left").withColumn(
        "verdict", verdict
    )


def _publish(verdicts: LookupTable, outcomes: DataFrame, out_dir: str) -> None:
    is_accepted = col("verdict") == ACCEPTED
    refused = verdicts.table.filter(~is_accepted).select(
        "delivery_id", "verdict", *_CHECK_COLUMNS
    )
    accepted_ids = verdicts.table.filter(is_accepted).select("delivery_id")

    breaks_df = breaks(outcomes).select("delivery_id", *OUTCOME_FIELDS)
    breaks_df = (
        verdicts.attach(breaks_df).filter(is_accepted).select(*breaks_df.columns)
    )
    # Union in the accepted IDs so deliveries without breaks still get five all-zero summary rows.
    summary_input = breaks_df.unionByName(accepted_ids, allowMissingColumns=True)
    summary = break_summary(summary_input, by=["delivery_id"]).sortWithinPartitions(
        "delivery_id", "position"
    )
    run_concurrently(
        outcomes.sparkSession,
        lambda: write_csv(refused, out_dir, REFUSED_FILE),
        lambda: write_csv(
            breaks_df.orderBy("delivery_id", *REPORT_ORDER), out_dir, BREAKS_FILE
        ),
        lambda: write_csv(summary.drop("position"), out_dir, SUMMARY_FILE),
    )
