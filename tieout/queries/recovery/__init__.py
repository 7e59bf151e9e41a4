"""Find matches and posting errors missed by exact key matching, and clear the breaks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import (
    amount_matching,
    clearing,
    decisions,
    key_repair,
    set_matching,
    twins,
)
from tieout.operators.amount_matching import open_items
from tieout.queries.books import PERIOD_END, Books


def folded_key_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Match unsettled and unexplained keys after normalizing case, padding and punctuation.

    Banks often reformat a key, which turns one payment into two breaks.
    """
    return key_repair.folded_key_matches(*Books(spark, tables).sides)


def mistyped_key_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Match unsettled and unexplained keys that differ by a single typo.

    A typo in a manually entered key turns one payment into two breaks.
    """
    return key_repair.match_mistyped_keys(*Books(spark, tables).sides)


def one_to_one_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Match receipts without a usable key to unsettled transactions by amount and date.

    Many receipts have only a placeholder value as their key.
    """
    return amount_matching.match_one_to_one(*open_items(*Books(spark, tables).sides))


def lump_sum_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Find single receipts that cover all of a payee's unsettled transactions for one day.

    A bank may batch a day's payments under its own key.
    """
    return amount_matching.lump_sum_matches(*open_items(*Books(spark, tables).sides))


def many_to_many_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Match sets of unsettled transactions to sets of unexplained receipts by total amount.

    This clears batched and split payments that one-to-one matching cannot resolve.
    """
    return set_matching.match_many_to_many(*open_items(*Books(spark, tables).sides))


def double_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate transactions that were posted again under a new key.

    Each duplicate balances and may even settle, so no other check flags it.
    """
    return twins.double_postings(Books(spark, tables).legs)


def reversal_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each reversal with its original posting.

    The two net to zero and should be reviewed together.
    """
    return twins.reversal_pairs(Books(spark, tables).legs)


def explained_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find breaks fully explained by resent records, split settlements or malformed keys.

    These can be cleared without manual review, and overstate the amount at risk until then.
    """
    return clearing.find_explained_breaks(*Books(spark, tables).sides)


def apply_review_decisions(spark: SparkSession, tables: str) -> DataFrame:
    """Report breaks before and after analyst-accepted matches, and the remainder after write-offs.

    This shows how much of the amount at risk still needs follow-up.
    """
    books = Books(spark, tables)
    reviews = books.table("match_reviews"), books.table("break_reviews")
    return decisions.apply_decisions(*books.sides, *reviews)


def adjusting_entries(
    spark: SparkSession, tables: str, posted_on: date = PERIOD_END
) -> DataFrame:
    """Build balanced legs that post each break's bank-to-ledger difference to a suspense account.

    This allows the period to close while breaks are still under investigation.
    """
    return clearing.adjusting_entries(*Books(spark, tables).sides, posted_on)
