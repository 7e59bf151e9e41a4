"""Queries that quantify, locate and diagnose reconciliation breaks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import currencies, diagnosis, exposure, networks
from tieout.queries.books import PERIOD_END, Books


def break_aging(
    spark: SparkSession, tables: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Group open breaks by type and by age on `as_of`, which defaults to the period end.

    Funds become harder to recover the longer a break stays open.
    """
    return exposure.break_aging(*Books(spark, tables).sides, as_of)


def top_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 largest breaks of each type and their share of the at-risk amount.

    A few breaks often account for much of the exposure, so they are investigated first.
    """
    return exposure.top_breaks(Books(spark, tables).outcomes)


def at_risk_by_account(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate the at-risk amount across the debited accounts, exact to the cent.

    This shows which account balances may be misstated.
    """
    return exposure.at_risk_by_account(*Books(spark, tables).sides)


def outcome_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Return key count, match rate and exposure by month, channel and status, with all subtotals.

    This highlights issues that are confined to one channel or month.
    """
    return exposure.outcome_cube(*Books(spark, tables).sides)


def at_risk_in_usd(spark: SparkSession, tables: str) -> DataFrame:
    """Convert every break to USD at the exchange rate in effect on its date.

    Matching ignores currency, so its own totals mix currencies.
    """
    books = Books(spark, tables)
    return currencies.at_risk_in_usd(*books.sides, books.table("fx_rates"))


def ledger_to_bank_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Return the signed reconciling items that bridge the ledger total to the bank total.

    This verifies that the outcomes account for the entire difference.
    """
    return exposure.ledger_to_bank_bridge(*Books(spark, tables).sides)


def currency_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return keys whose amounts were compared or summed across currencies.

    Equal amounts in different currencies are treated as a match.
    """
    return diagnosis.currency_conflicts(*Books(spark, tables).sides)


def duplicate_diagnosis(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each duplicate as a resent record, a split settlement or a duplicate payment.

    Only actual duplicate payments need to be recovered.
    """
    return diagnosis.diagnose_duplicates(*Books(spark, tables).sides)


def mismatch_diagnosis(spark: SparkSession, tables: str) -> DataFrame:
    """Return every amount mismatch with its signed difference and likely cause.

    A fee needs to be posted, while a data entry error needs to be corrected.
    """
    return diagnosis.diagnose_mismatches(*Books(spark, tables).sides)


def break_cases(spark: SparkSession, tables: str) -> DataFrame:
    """Group breaks into cases by the customer accounts that connect them.

    One person can then handle all of a customer's breaks at once.
    """
    books = Books(spark, tables)
    return networks.break_cases(*books.sides, books.table("gl_accounts"))


def trace_unsettled_funds(spark: SparkSession, tables: str) -> DataFrame:
    """Return customers who received unsettled funds, directly or through later transfers.

    These customers are affected if the funds have to be recovered.
    """
    books = Books(spark, tables)
    return networks.trace_unsettled_funds(*books.sides, books.table("gl_accounts"))
