"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, format_number, lit, when

from tieout.domain import TOLERANCE, TOTAL_TYPE

INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def null_to_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to 0 and cast to `TOTAL_TYPE`."""
    return coalesce(_to_column(amount), lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate: sum the amount over rows matching `where`, returning 0 if there are none."""
    return null_to_zero(
        F.sum(amount if where is None else when(where, _to_column(amount)))
    )


def is_within_tolerance(
    left: Column | str, right: Column | str, tolerance: Decimal = TOLERANCE
) -> Column:
    """Check whether two amounts differ by at most `tolerance`."""
    return F.abs(_to_column(left) - _to_column(right)) <= lit(tolerance)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (_to_column(amount) * 100).cast(INTEGER_DECIMAL_TYPE)


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to an amount."""
    return (_to_column(cents) * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Floor-divide non-negative integer decimals. Stays exact beyond the range of a long."""
    return ((dividend - dividend % divisor) / divisor).cast(INTEGER_DECIMAL_TYPE)


def format_money(amount: Column | str, symbol: str = "") -> Column:
    """Format an amount with thousands separators and two decimal places, e.g. 1,234.50."""
    return concat(lit(symbol), format_number(amount, 2))
