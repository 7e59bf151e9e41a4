"""Queries for double-entry integrity checks and account-level reporting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.domain import LEDGER, to_ddl
from tieout.operators import (
    accounts,
    currencies,
    integrity,
    journals,
    nesting,
    sampling,
)
from tieout.queries.books import PERIOD_END, Books
from tieout.scratch import new_scratch_path
from tieout.sources.csv_files import read_written_csv, write_ledger_csv


def integrity_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Check ledger integrity and return the verdict with its supporting counts.

    Reconciling against the bank is only meaningful if the ledger is internally consistent.
    """
    return integrity.integrity_gate(Books(spark, tables).legs, strict=False)


def global_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether the ledger as a whole balances.

    This is the only check that needs no shuffle by key, so it is a quick test for a new extract.
    """
    return accounts.global_balance(Books(spark, tables).legs)


def short_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Return single-leg transactions, showing whether validation rejected their other legs.

    This distinguishes an invalid value from a leg that was never exported.
    """
    return integrity.short_transactions(Books(spark, tables).ledger)


def unbalanced_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Return transactions whose debits and credits differ, with both totals.

    Each one leaves an amount in the ledger with no offsetting entry.
    """
    return integrity.find_unbalanced_transactions(Books(spark, tables).legs)


def nest_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Group the flat ledger into nested transactions with their legs, value and validity.

    Downstream systems often consume a transaction as a single message.
    """
    return nesting.nest_transactions(Books(spark, tables).legs)


def transaction_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Return transactions with their legs split into pages of 100 to limit row size."""
    return nesting.transaction_pages(Books(spark, tables).legs)


def foreign_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Return nested transactions that contain legs of other transactions.

    Posting such a message would record amounts under the wrong key.
    """
    return journals.find_foreign_legs(Books(spark, tables).table("journals"))


def validate_journals(spark: SparkSession, tables: str) -> DataFrame:
    """Return a verdict for every nested transaction, and the value of the valid ones.

    Manual entries are validated against the ledger's rules before they are posted.
    """
    return journals.validate_journals(Books(spark, tables).table("journals"))


def export_journal_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Write the legs of valid nested transactions as ledger CSV and read it back.

    This is how manual entries are added to the ledger.
    """
    export_dir = new_scratch_path(spark, "export")
    write_ledger_csv(
        journals.valid_journal_legs(Books(spark, tables).table("journals")), export_dir
    )
    return read_written_csv(spark, export_dir, LEDGER.file_name, to_ddl(LEDGER.fields))


def account_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Return the net balance of every account.

    In a balanced ledger they sum to zero.
    """
    return accounts.account_balances(Books(spark, tables).legs)


def account_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Return every account's statement, with the running balance after each leg.

    Account holders can trace any balance to the posting that produced it.
    """
    return accounts.account_statements(Books(spark, tables).legs)


def trial_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the opening balance, movements and closing balance per account and month.

    This is the starting point for the month-end close.
    """
    return accounts.trial_balance(Books(spark, tables).legs)


def account_tree_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up balances through all levels of the chart of accounts.

    Financial statements report account groups rather than individual accounts.
    """
    books = Books(spark, tables)
    return accounts.account_tree_rollup(books.legs, books.table("gl_accounts"))


def unknown_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Report postings to accounts that are missing from the chart of accounts.

    These amounts are excluded from every rollup.
    """
    books = Books(spark, tables)
    return accounts.unknown_accounts(books.legs, books.table("gl_accounts"))


def late_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Show how legs that arrived after a month's close restate its account movements.

    Figures already published for that month may need correcting.
    """
    return accounts.late_postings(Books(spark, tables).legs)


def overdrawn_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each customer's overdraft periods, with the peak overdraft in each.

    Each period represents credit that the firm did not intend to extend.
    """
    books = Books(spark, tables)
    return accounts.overdrawn_customers(books.legs, books.table("gl_accounts"))


def fx_revaluation(
    spark: SparkSession, tables: str, through: date = PERIOD_END
) -> DataFrame:
    """Revalue foreign currency balances in USD at each month end, with the FX gain or loss.

    The gain or loss comes from rate changes alone, so no transaction accounts for it.
    """
    books = Books(spark, tables)
    return currencies.revalue_balances(books.legs, books.table("fx_rates"), through)


def audit_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible monetary unit sample of transactions, weighting every cent equally.

    Large transactions, where a misstatement matters most, are the most likely to be selected.
    """
    return sampling.draw_audit_sample(Books(spark, tables).legs)
