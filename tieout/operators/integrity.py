"""Double-entry integrity checks: every transaction, and the ledger as a whole, must balance."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, first, lit, struct, when

from tieout.domain import LEDGER, TOLERANCE, TOTAL_TYPE
from tieout.errors import BrokenBooks
from tieout.functions.money import is_within_tolerance, total
from tieout.operators.matching import ledger_totals
from tieout.operators.validation import MAX_ERROR_EXAMPLES, is_valid, normalize_columns

ACCEPTED = "ACCEPTED"
BROKEN_TRANSACTION = "BROKEN_TRANSACTION"
BOOKS_OFF = "BOOKS_OFF"


def transaction_totals(legs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `leg_count`, `debits`, `credits` and any `extra_aggs` per transaction."""
    return legs.groupBy("txn_id").agg(*ledger_totals(), *extra_aggs)


def is_single_leg() -> Column:
    """Return whether a transaction has exactly one leg."""
    return col("leg_count") == 1


def is_unbalanced(tolerance: Decimal = TOLERANCE) -> Column:
    """Return whether a transaction's debit and credit totals differ beyond `tolerance`."""
    return ~is_within_tolerance("debits", "credits", tolerance)


def is_broken(tolerance: Decimal = TOLERANCE) -> Column:
    """Return whether a transaction has a single leg or is unbalanced."""
    return is_single_leg() | is_unbalanced(tolerance)


def with_difference(totals: DataFrame) -> DataFrame:
    """Select each transaction's debit and credit totals and their signed difference."""
    difference = (col("debits") - col("credits")).cast(TOTAL_TYPE).alias("difference")
    return totals.select("txn_id", "leg_count", "debits", "credits", difference)


def find_unbalanced_transactions(
    legs: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return transactions whose debits and credits differ beyond `tolerance`."""
    return with_difference(transaction_totals(legs).filter(is_unbalanced(tolerance)))


def short_transactions(raw_ledger: DataFrame) -> DataFrame:
    """Return transactions with exactly one valid leg, along with their rejected row counts."""
    normalized = normalize_columns(
        raw_ledger.withColumn("valid", is_valid(raw_ledger, LEDGER))
    )
    is_valid_row = col("valid")
    leg = when(is_valid_row, struct("entry_id", "date", "account", "side", "amount"))
    transactions = normalized.groupBy("txn_id").agg(
        count_if(is_valid_row).alias("leg_count"),
        count_if(~is_valid_row).alias("rejected_rows"),
        first(leg, ignorenulls=True).alias("leg"),
    )
    return transactions.filter(is_single_leg()).select(
        "txn_id", "leg.*", "rejected_rows"
    )


def check_books(
    totals: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = (),
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Aggregate per-key totals into one row per book with counts, net amount and `verdict`.

    Transaction-level checks take precedence. The same tolerance then applies to the whole book, so
    small differences that pass individually can fail in aggregate. Null keys are excluded.
    """
    is_booked = col("txn_id").isNotNull() & (col("leg_count") > 0)
    book_totals = totals.groupBy(*by).agg(
        coalesce(F.sum(when(is_booked, col("leg_count"))), lit(0)).alias("leg_count"),
        count_if(is_booked).alias("txn_count"),
        count_if(is_booked & is_single_leg()).alias("short_count"),
        count_if(is_booked & is_unbalanced(tolerance)).alias("unbalanced_count"),
        total(col("debits") - col("credits"), is_booked).alias("net_amount"),
        *extra_aggs,
    )
    is_balanced = is_within_tolerance("net_amount", lit(0), tolerance)
    verdict = (
        when(col("short_count") + col("unbalanced_count") > 0, BROKEN_TRANSACTION)
        .when(is_balanced, ACCEPTED)
        .otherwise(BOOKS_OFF)
    )
    return book_totals.withColumns({"is_balanced": is_balanced, "verdict": verdict})


def describe_verdict(result: Row) -> str:
    """Format a `check_books` result row as a message with the check name and counts."""
    if result.verdict == BROKEN_TRANSACTION:
        return (
            f"the transaction check failed: of {result.txn_count} transactions, {result.short_count}"
            f" have a single leg and {result.unbalanced_count} have unequal debits and credits"
        )
    if result.verdict == BOOKS_OFF:
        return (
            f"the global balance check failed: {result.leg_count} legs in {result.txn_count}"
            f" transactions net to {result.net_amount}"
        )
    return f"all {result.txn_count} transactions and the ledger as a whole balance"


def require_accepted(result: Row, broken_txns: DataFrame) -> None:
    """Raise `BrokenBooks` unless the `check_books` verdict is `ACCEPTED`.

    The error lists a few examples from `broken_txns` with their debit and credit totals.
    """
    if result.verdict == ACCEPTED:
        return
    examples = "; ".join(
        f"{row.txn_id!r} (debits {row.debits}, credits {row.credits})"
        for row in broken_txns.orderBy("txn_id").take(MAX_ERROR_EXAMPLES)
    )
    suffix = f", such as {examples}" if examples else ""
    raise BrokenBooks(f"{result.verdict}: {describe_verdict(result)}{suffix}")


def integrity_gate(
    legs: DataFrame, *, strict: bool = True, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Run the pre-reconciliation checks and return one result row. Raise on failure if `strict`."""
    totals = transaction_totals(legs)
    result_df = check_books(totals, tolerance=tolerance)
    if not strict:
        return result_df
    result = result_df.first()
    require_accepted(result, totals.filter(is_broken(tolerance)))
    return legs.sparkSession.createDataFrame([result], result_df.schema)
