"""Validate raw ledger and feed rows, cast the valid ones and report why the rest were rejected."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, when

from tieout.domain import (
    CREDIT,
    DEBIT,
    PENDING,
    MALFORMED_FLAG,
    SETTLED,
    SOURCE_FILE,
    InputLayout,
)
from tieout.errors import InvalidRows
from tieout.functions import cells

# Currency has no rule: any string is allowed, and a missing value defaults to the base currency.
_RULES = {
    "entry_id": cells.is_non_empty,
    "record_id": cells.is_non_empty,
    "txn_id": cells.is_non_empty,
    "account": cells.is_non_empty,
    "date": cells.is_iso_date,
    "amount": cells.is_positive_amount,
    "side": lambda col: col.isin(DEBIT, CREDIT),
    "status": lambda col: col.isin(SETTLED, PENDING),
}
_CONVERSIONS = {
    "date": cells.parse_date,
    "amount": cells.parse_amount,
    "currency": cells.currency_or_default,
}

REJECTED = "rejected"
MAX_ERROR_EXAMPLES = 3


def _has_float_amounts(raw: DataFrame) -> bool:
    return dict(raw.dtypes)["amount"] in ("float", "double")


def _validation_checks(raw: DataFrame, layout: InputLayout) -> dict[str, Column]:
    structure_checks = (
        {"cell_count": ~F.col(MALFORMED_FLAG)} if MALFORMED_FLAG in raw.columns else {}
    )
    checked_columns = [name for name in layout.columns if name in _RULES]
    checks = structure_checks | {
        name: _RULES[name](F.col(name).cast("string")) for name in checked_columns
    }
    if _has_float_amounts(raw):
        checks["amount"] = cells.is_positive_float(F.col("amount"))
    return checks


def is_valid(raw: DataFrame, layout: InputLayout) -> Column:
    """Return a non-null boolean column that is true where a row of `raw` passes every rule."""
    return cells.null_to_false(reduce(and_, _validation_checks(raw, layout).values()))


def normalize_columns(raw: DataFrame) -> DataFrame:
    """Parse the date, round the amount to cents and fill in a missing currency."""
    conversions = {name: convert(F.col(name)) for name, convert in _CONVERSIONS.items()}
    if _has_float_amounts(raw):
        conversions["amount"] = cells.float_to_amount(F.col("amount"))
    return raw.withColumns(conversions).drop(MALFORMED_FLAG)


def valid_rows(raw: DataFrame, layout: InputLayout) -> DataFrame:
    """Return the normalized rows that pass every rule, keeping duplicates and extra columns."""
    return normalize_columns(
        raw.filter(reduce(and_, _validation_checks(raw, layout).values()))
    )


def rejected_rows(raw: DataFrame, layout: InputLayout) -> DataFrame:
    """Return invalid rows with their raw values and every failed check listed in `bad_fields`."""
    rejected = raw.filter(~is_valid(raw, layout))
    return rejected.withColumn(
        "bad_fields", cells.failed_check_names(_validation_checks(raw, layout))
    ).drop(MALFORMED_FLAG)


def validate_rows(raw: DataFrame, layout: InputLayout) -> DataFrame:
    """Return valid and invalid rows together so both can be processed in a single scan.

    Valid rows are normalized and have a null `rejected`. For invalid rows, `rejected` holds the
    array that `rejection_columns` unpacks. They have a null `txn_id` and `date`, and count as a
    leg or record without contributing to any amount.
    """
    source = F.col(SOURCE_FILE) if SOURCE_FILE in raw.columns else lit(None)
    reject_fields = [
        *map(F.col, layout.columns),
        source,
        cells.failed_check_names(_validation_checks(raw, layout)),
    ]
    valid = F.col("valid")
    validated = raw.withColumn("valid", is_valid(raw, layout)).withColumns(
        {
            REJECTED: when(
                ~valid, array(*(col.cast("string") for col in reject_fields))
            ),
            "txn_id": when(valid, F.col("txn_id")),
            "date": when(valid, F.col("date")),
            layout.kind: when(valid, F.col(layout.kind)).otherwise(REJECTED),
        }
    )
    return normalize_columns(validated.drop("valid"))


def rejection_columns(layout: InputLayout) -> list[Column]:
    """Unpack the raw values, `source_file` and `bad_fields` of a row `validate_rows` rejected."""
    names = [*layout.columns, SOURCE_FILE, "bad_fields"]
    return [F.col(REJECTED)[index].alias(name) for index, name in enumerate(names)]


def require_none_rejected(rejected: DataFrame, layout: InputLayout, count: int) -> None:
    """Raise `InvalidRows`, with a few of the `rejected` rows as examples, unless `count` is 0."""
    if count:
        examples = "; ".join(
            f"{layout.row_id} {row[layout.row_id]!r} ({row.bad_fields})"
            for row in rejected.take(MAX_ERROR_EXAMPLES)
        )
        raise InvalidRows(f"invalid {layout.name} rows: {count}, such as {examples}")
