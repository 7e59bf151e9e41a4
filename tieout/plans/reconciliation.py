"""The main job: validate both inputs, check ledger integrity, match keys and publish reports."""

import logging
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tieout.domain import FEED, LEDGER, OUTCOME_FIELDS, TOLERANCE, InputLayout
from tieout.operators import integrity, matching, summary
from tieout.operators.validation import (
    REJECTED,
    rejection_columns,
    require_none_rejected,
    validate_rows,
)
from tieout.plans.reports import write_reports
from tieout.scratch import stage
from tieout.session import run_concurrently
from tieout.sources.csv_files import read_data_folder, write_csv

log = logging.getLogger(__name__)

QUARANTINE_FOLDER = "quarantine"
BROKEN_TRANSACTIONS_FILE = "broken_transactions.csv"


@dataclass(frozen=True)
class Reconciliation:
    """The result of a reconciliation run. None of its DataFrames rescans the inputs.

    `checks` holds the counts and verdict of the integrity check, plus `invalid_legs` and
    `invalid_records`, the numbers of rows that failed validation. Rejected rows include their raw
    values and `bad_fields`; identical ones are deduplicated and counted in `row_count`.
    """

    outcomes: DataFrame
    checks: Row
    rejected_legs: DataFrame
    rejected_records: DataFrame
    broken_transactions: DataFrame

    @property
    def breaks(self) -> DataFrame:
        """The outcomes that failed to reconcile."""
        return matching.breaks(self.outcomes)

    @property
    def matched(self) -> DataFrame:
        """The outcomes that reconciled cleanly."""
        return matching.matched(self.outcomes)

    @property
    def summary(self) -> DataFrame:
        """The count and amount per break type, plus the grand total."""
        return summary.break_summary(self.outcomes)

    @property
    def headline(self) -> DataFrame:
        """One row with the at-risk and reconciled amounts and their key counts."""
        return summary.headline(self.outcomes)


def invalid_row_counts() -> list[Column]:
    """Return aggregates over per-key totals that count invalid rows, which have a null `txn_id`."""
    return [
        coalesce(F.sum(when(col("txn_id").isNull(), col(count_col))), lit(0)).alias(
            name
        )
        for name, count_col in {
            "invalid_legs": "leg_count",
            "invalid_records": "record_count",
        }.items()
    ]


def reconcile(
    ledger: DataFrame,
    feed: DataFrame,
    *,
    strict: bool = True,
    tolerance: Decimal = TOLERANCE,
) -> Reconciliation:
    """Validate, check and match raw ledger and feed rows, with one scan per input and one shuffle.

    Amounts may be strings, decimals or floating-point numbers. `currency` is optional, and extra
    columns are ignored.

    Strict mode raises `InvalidRows` or `BrokenBooks`. Otherwise these failures are logged and
    returned: invalid rows are excluded, while single-leg and unbalanced transactions are kept.
    """
    result = _build_reconciliation(ledger, feed, tolerance)
    _enforce_checks(result, strict)
    return result


def reconcile_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    strict: bool = True,
    tolerance: Decimal = TOLERANCE,
    run_date: date | None = None,
) -> Reconciliation:
    """Reconcile `ledger.csv` and `external.csv` of `data_dir` and publish to `out_dir`.

    Invalid rows and broken transactions are listed under `quarantine` first, so that a strict
    run, which then stops before it writes any report, leaves its reasons behind. Breaks are a
    result, not a failure.
    """
    result = _build_reconciliation(*read_data_folder(spark, data_dir), tolerance)
    quarantine_dir = f"{out_dir}/{QUARANTINE_FOLDER}"
    run_concurrently(
        spark,
        lambda: write_csv(result.rejected_legs, quarantine_dir, LEDGER.file_name),
        lambda: write_csv(result.rejected_records, quarantine_dir, FEED.file_name),
        lambda: write_csv(
            result.broken_transactions, quarantine_dir, BROKEN_TRANSACTIONS_FILE
        ),
    )
    _enforce_checks(result, strict)
    write_reports(result.outcomes, out_dir, run_date)
    return result


def _build_reconciliation(
    ledger: DataFrame, feed: DataFrame, tolerance: Decimal
) -> Reconciliation:
    legs = _validate_input(ledger, LEDGER)
    records = _validate_input(feed, FEED)
    totals = stage(matching.match_keys(legs, records, by=[REJECTED]))
    valid_totals = totals.filter(col("txn_id").isNotNull())
    return Reconciliation(
        outcomes=matching.classify(valid_totals, tolerance).select(*OUTCOME_FIELDS),
        checks=integrity.check_books(
            totals, *invalid_row_counts(), tolerance=tolerance
        ).first(),
        rejected_legs=_extract_rejected_rows(totals, LEDGER, col("leg_count")),
        rejected_records=_extract_rejected_rows(totals, FEED, col("record_count")),
        broken_transactions=integrity.with_difference(
            valid_totals.filter(integrity.is_broken(tolerance))
        ),
    )


def _validate_input(raw_rows: DataFrame, layout: InputLayout) -> DataFrame:
    if "currency" not in raw_rows.columns:
        raw_rows = raw_rows.withColumn("currency", lit(""))
    return validate_rows(raw_rows, layout).select(*layout.columns, REJECTED)


def _extract_rejected_rows(
    totals: DataFrame, layout: InputLayout, row_count: Column
) -> DataFrame:
    rejected = totals.filter(col("txn_id").isNull() & (row_count > 0))
    return rejected.select(*rejection_columns(layout), row_count.alias("row_count"))


def _enforce_checks(result: Reconciliation, strict: bool) -> None:
    checks = result.checks
    if strict:
        require_none_rejected(result.rejected_legs, LEDGER, checks.invalid_legs)
        require_none_rejected(result.rejected_records, FEED, checks.invalid_records)
        integrity.require_accepted(checks, result.broken_transactions)
    elif (
        checks.invalid_legs
        or checks.invalid_records
        or checks.verdict != integrity.ACCEPTED
    ):
        log.warning(
            "left out %d invalid ledger rows and %d invalid feed rows; %s",
            checks.invalid_legs,
            checks.invalid_records,
            integrity.describe_verdict(checks),
        )
