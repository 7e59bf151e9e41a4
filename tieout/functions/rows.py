"""Column expressions for typed ledger legs, bank records and reconciliation outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tieout.domain import CREDIT, DEBIT, MATCHED, PENDING, SETTLED


def is_leg() -> Column:
    """Check whether a row in a union of ledger legs and bank records is a leg."""
    return col("side").isNotNull()


def is_debit() -> Column:
    return col("side") == DEBIT


def is_credit() -> Column:
    return col("side") == CREDIT


def is_settled() -> Column:
    return col("status") == SETTLED


def is_pending() -> Column:
    return col("status") == PENDING


def is_break() -> Column:
    """Check whether an outcome is a reconciliation break (any status other than matched)."""
    return col("status") != MATCHED


def signed_amount() -> Column:
    """Return a leg's signed amount: positive for a debit, negative for a credit."""
    return when(is_debit(), col("amount")).otherwise(-col("amount"))


def min_where(column: str, where: Column) -> Column:
    """Aggregate: return the minimum value over rows matching `where`."""
    return F.min(when(where, col(column)))


def max_where(column: str, where: Column) -> Column:
    """Aggregate: return the maximum value over rows matching `where`."""
    return F.max(when(where, col(column)))


def primary_account(where: Column) -> Column:
    """Aggregate: return the account of the largest leg matching `where` (min account on ties)."""
    return F.min(when(where, struct(-col("amount"), "account")))["account"]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
