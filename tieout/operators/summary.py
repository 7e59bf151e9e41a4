"""Aggregate reconciliation outcomes into report metrics."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tieout.domain import AMOUNT_TYPE, BREAK_DESCRIPTIONS, BREAK_TYPES
from tieout.functions.money import format_money, total
from tieout.functions.rows import is_break
from tieout.functions.shapes import explode_rows
from tieout.scale.ordering import add_row_numbers

REPORT_ORDER = ("status", "txn_id")
TOTAL_LINE = "TOTAL"
CANDIDATE_TOLERANCES = tuple(
    map(Decimal, ("0", "0.01", "0.02", "0.10", "1", "10", "100"))
)


def headline_totals() -> list[Column]:
    """Return aggregate expressions for the at-risk and reconciled amounts and outcome counts."""
    return [
        total("break_amount").alias("at_risk_amount"),
        total("internal_amount", ~is_break()).alias("reconciled_amount"),
        count_if(~is_break()).alias("matched_count"),
        count_if(is_break()).alias("break_count"),
        count("*").alias("key_count"),
    ]


def headline(outcomes: DataFrame) -> DataFrame:
    """Return a run's headline metrics as a single row."""
    return outcomes.agg(*headline_totals())


def _summary_lines() -> Column:
    """Build an aggregate that explodes into one row per break type plus a total row."""
    filters = {name: col("status") == name for name in BREAK_TYPES} | {
        TOTAL_LINE: is_break()
    }
    return explode_rows(
        {
            "position": position,
            "break_type": name,
            "count": count_if(condition),
            "amount": total("break_amount", condition),
        }
        for position, (name, condition) in enumerate(filters.items(), start=1)
    )


def break_summary(
    outcomes: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return five rows per group: each break type's count and amount (zero if none) and a total.

    Any `extra_aggs` are repeated on every row.
    """
    return outcomes.groupBy(*by).agg(_summary_lines(), *extra_aggs)


def audit_report(summary: DataFrame, run_date: date) -> DataFrame:
    """Build the audit report rows from a `break_summary` that includes the `headline_totals`."""
    break_type = col("break_type")
    descriptions = [
        when(break_type == name, text) for name, text in BREAK_DESCRIPTIONS.items()
    ]
    return summary.select(
        "position",
        "break_type",
        coalesce(*descriptions).alias("description"),
        col("count").alias("break_count"),
        format_money("amount").alias("amount_text"),
        lit(run_date).alias("run_date"),
        format_money("at_risk_amount", "$").alias("at_risk_text"),
        "matched_count",
        format_money("reconciled_amount", "$").alias("reconciled_text"),
        "key_count",
    )


def ordered_outcomes(outcomes: DataFrame) -> DataFrame:
    """Add each outcome's `position` in report order: by status, then by `txn_id`."""
    return add_row_numbers(outcomes, REPORT_ORDER)


def tolerance_sweep(
    outcomes: DataFrame, tolerances: Sequence[Decimal] = CANDIDATE_TOLERANCES
) -> DataFrame:
    """Count matches and mismatches at each tolerance, and sum their absolute differences.

    Only ledger transactions that settled exactly once are compared.
    """
    eligible = outcomes.filter(
        col("internal_amount").isNotNull() & (col("settled_count") == 1)
    )
    gaps = eligible.select(
        F.abs(col("settled_amount") - col("internal_amount")).alias("gap")
    )
    gap = col("gap")
    return gaps.agg(
        explode_rows(
            {
                "allowed_gap": lit(tolerance).cast(AMOUNT_TYPE),
                "matched_count": count_if(gap <= tolerance),
                "absorbed_amount": total(gap, gap <= tolerance),
                "mismatch_count": count_if(gap > tolerance),
                "mismatch_amount": total(gap, gap > tolerance),
            }
            for tolerance in tolerances
        )
    )
