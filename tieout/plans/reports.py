"""Publish the outcomes of a run: the breaks, their summary and the audit report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, split_part

from tieout.domain import OUTCOME_FIELDS, TOTAL_TYPE, to_ddl
from tieout.operators.matching import breaks
from tieout.operators.summary import (
    REPORT_ORDER,
    audit_report,
    break_summary,
    headline_totals,
)
from tieout.scale.ordering import add_row_numbers
from tieout.scratch import checkpoint
from tieout.session import run_concurrently
from tieout.sources.csv_files import read_written_csv, require_replaceable, write_csv
from tieout.storage import write_text

BREAKS_FILE = "breaks.csv"
SUMMARY_FILE = "summary.csv"
AUDIT_FILE = "audit_report.md"

_SUMMARY_FIELDS = {"break_type": "string", "count": "bigint", "amount": TOTAL_TYPE}

_AUDIT_REPORT_TEMPLATE = """\
# Audit report for {run_date}

| Headline | Amount | Transaction keys |
| :-- | --: | --: |
| **At-risk amount** | **{at_risk_text}** | {break_count} of {key_count} |
| Agreed with the bank | {reconciled_text} | {matched_count} of {key_count} |

| Finding | Keys | Amount | Meaning |
| :-- | --: | --: | :-- |
"""
_AUDIT_ROW_TEMPLATE = (
    "| {break_type} | {break_count} | {amount_text} | {description} |\n"
)


def write_reports(
    outcomes: DataFrame, out_dir: str, run_date: date | None = None
) -> DataFrame:
    """Overwrite the three reports in `out_dir` and return the audit report's content.

    `outcomes` is read more than once, so pass the materialized outcomes from `reconcile`.
    `run_date` defaults to today.
    """

    def write_summary_reports() -> DataFrame:
        summary = checkpoint(break_summary(outcomes, *headline_totals()))
        write_summary_csv(summary, out_dir)
        report = audit_report(summary, run_date or date.today())
        _write_audit_report(report, out_dir)
        return report

    spark = outcomes.sparkSession
    require_replaceable(spark, out_dir, BREAKS_FILE)
    report, _ = run_concurrently(
        spark, write_summary_reports, lambda: write_breaks_csv(outcomes, out_dir)
    )
    return report


def write_breaks_csv(outcomes: DataFrame, out_dir: str) -> None:
    """Write the breaks in report order, which holds across part files sorted by name."""
    write_csv(
        breaks(outcomes).select(*OUTCOME_FIELDS).orderBy(*REPORT_ORDER),
        out_dir,
        BREAKS_FILE,
    )


def write_summary_csv(summary: DataFrame, out_dir: str) -> None:
    """Write the five rows of `break_summary` as a single CSV file."""
    rows = [
        [row[name] for name in _SUMMARY_FIELDS]
        for row in _collect_summary_rows(summary)
    ]
    text = "".join(",".join(map(str, row)) + "\n" for row in [_SUMMARY_FIELDS, *rows])
    write_text(summary.sparkSession, f"{out_dir}/{SUMMARY_FILE}", text)


def _write_audit_report(report: DataFrame, out_dir: str) -> None:
    rows = _collect_summary_rows(report.fillna("", "description"))
    markdown = _AUDIT_REPORT_TEMPLATE.format(**rows[-1]) + "".join(
        _AUDIT_ROW_TEMPLATE.format(**row) for row in rows
    )
    write_text(report.sparkSession, f"{out_dir}/{AUDIT_FILE}", markdown)


def _collect_summary_rows(summary: DataFrame) -> list[dict]:
    """Collect the row for each break type and the total row, sorted by `position`."""
    return sorted(
        (row.asDict() for row in summary.collect()), key=lambda row: row["position"]
    )


def read_breaks_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the published breaks, each with its `position` in the report."""
    rows = read_written_csv(spark, out_dir, BREAKS_FILE, to_ddl(OUTCOME_FIELDS))
    indexed = rows.select(
        "*", "_metadata.file_name", monotonically_increasing_id().alias("line")
    )
    # Sort part numbers numerically, as they exceed their zero padding in a very large report.
    part_number = split_part("file_name", lit("-"), lit(2)).cast("int")
    return add_row_numbers(indexed, [part_number, "file_name", "line"]).drop(
        "file_name", "line"
    )


def read_summary_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the published summary rows, each with its `position` in the file."""
    rows = read_written_csv(spark, out_dir, SUMMARY_FILE, to_ddl(_SUMMARY_FIELDS))
    return rows.select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )
