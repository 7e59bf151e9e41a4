"""Validation and parsing expressions for cell values. Predicates return null for null input."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, floor, lit, when

from tieout.domain import AMOUNT_LIMIT, AMOUNT_TYPE, BASE_CURRENCY
from tieout.functions.money import from_cents

# Anchor with \z because $ would also accept a trailing newline.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_POSITIVE_AMOUNT_PATTERN = r"\A(?=[0.]*+[1-9])[0-9]{1,15}(?:\.[0-9]{1,18})?\z"


def is_non_empty(cell: Column) -> Column:
    """Check whether the cell is non-empty. Whitespace is not trimmed, so a single space passes."""
    return cell != ""


def is_iso_date(cell: Column) -> Column:
    """Check whether the cell is a valid date in strict YYYY-MM-DD format, in year 1 or later."""
    return cell.rlike(_ISO_DATE_PATTERN) & parse_date(cell).isNotNull()


def is_positive_amount(cell: Column) -> Column:
    """Check for a plain positive decimal with at most 15 integer and 18 fractional digits."""
    return cell.rlike(_POSITIVE_AMOUNT_PATTERN)


def is_positive_float(amount: Column) -> Column:
    """Check whether a float amount is positive and below the limit. Rejects NaN and infinity."""
    return (amount > 0) & (amount.cast("double") < float(AMOUNT_LIMIT))


def float_to_amount(amount: Column) -> Column:
    """Round a float amount to cents using half-even rounding, or return null if it is invalid.

    Rounding uses the exact binary value, so 2.675, which is stored slightly lower, becomes 2.67.
    A cast would round its decimal string representation instead. The fraction is split into high
    and low parts to keep every multiplication exact.
    """
    value = when(is_positive_float(amount), amount.cast("double"))
    fraction = value - floor(value)
    high = floor(fraction * 2**30) / float(2**30)
    cents = floor(value) * 100 + floor(high * 100)
    tie_offset = high * 100 - floor(high * 100) - 0.5 + (fraction - high) * 100
    rounded = cents + when(tie_offset == 0, cents % 2).otherwise(
        (tie_offset > 0).cast("int")
    )
    return from_cents(rounded).cast(AMOUNT_TYPE)


def parse_date(cell: Column) -> Column:
    """Parse the cell as a date, returning null on failure."""
    return cell.try_cast("date")


def parse_amount(cell: Column) -> Column:
    """Parse the cell as an exact decimal rounded half up to cents, returning null on failure."""
    return cell.try_cast(AMOUNT_TYPE)


def currency_or_default(cell: Column) -> Column:
    """Return the currency unchanged, or the base currency if the cell is null or empty."""
    return when(is_non_empty(cell), cell).otherwise(BASE_CURRENCY)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def failed_check_names(checks: dict[str, Column]) -> Column:
    """Return the comma-separated names of the checks that evaluate to false or null."""
    return concat_ws(
        ",", *(when(~null_to_false(check), name) for name, check in checks.items())
    )
