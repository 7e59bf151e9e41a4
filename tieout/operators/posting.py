"""Convert business payments into their expected ledger legs and bank records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tieout.domain import CREDIT, DEBIT, FEED, BASE_CURRENCY, LEDGER, SETTLED
from tieout.functions.cells import failed_check_names, is_non_empty
from tieout.functions.shapes import explode_rows

# Used to derive entry and record IDs from a payment's txn_id.
ENTRY_SUFFIXES = {DEBIT: "-D", CREDIT: "-C"}
RECORD_PREFIX = "EXT-"


def _validation_checks() -> dict[str, Column]:
    debit_account = col("debit_account")
    credit_account = col("credit_account")
    return {
        "txn_id": is_non_empty(col("txn_id")),
        "date": col("date").isNotNull(),
        "amount": col("amount") > 0,
        "debit_account": is_non_empty(debit_account),
        "credit_account": is_non_empty(credit_account),
        "same_account": ~debit_account.eqNullSafe(credit_account),
    }


def valid_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a `txn_id`, a date, a positive amount and two distinct accounts."""
    return payments.filter(reduce(and_, _validation_checks().values()))


def invalid_payments(payments: DataFrame) -> DataFrame:
    """Return payments that fail validation, with every failed check listed in `reason`."""
    return payments.withColumn(
        "reason", failed_check_names(_validation_checks())
    ).filter(is_non_empty(col("reason")))


def balanced_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into equal legs on its `debit_account` and `credit_account`."""
    leg_columns = explode_rows(
        {
            "entry_id": concat("txn_id", lit(suffix)),
            "side": side,
            "account": col(f"{side}_account"),
        }
        for side, suffix in ENTRY_SUFFIXES.items()
    )
    legs = transfers.select("txn_id", "date", "amount", "currency", leg_columns)
    return legs.select(*LEDGER.columns)


def post_legs(payments: DataFrame) -> DataFrame:
    """Create balanced debit and credit legs for each valid payment."""
    return balanced_legs(
        valid_payments(payments).withColumn("currency", lit(BASE_CURRENCY))
    )


def add_settlement_columns(payments: DataFrame) -> DataFrame:
    """Add the columns of a settled bank record to each payment, keeping its date and amount."""
    return payments.withColumns(
        {
            "record_id": concat(lit(RECORD_PREFIX), "txn_id"),
            "status": lit(SETTLED),
            "currency": lit(BASE_CURRENCY),
        }
    )


def build_expected_feed(payments: DataFrame) -> DataFrame:
    """Build the bank feed expected if every valid payment settles without a break."""
    return add_settlement_columns(valid_payments(payments)).select(*FEED.columns)
