"""Replay stored tables through the streaming jobs in arrival order and return the results."""

from pyspark.sql import DataFrame, SparkSession

from tieout.queries.books import Books
from tieout.scratch import new_scratch_path
from tieout.streaming.feed import DuplicateAlerts, FeedDeduplicator, FeedWindowMetrics
from tieout.streaming.inbox import replay
from tieout.streaming.ledger import BalanceAlerts, LiveBalances
from tieout.streaming.matching import ContinuousReconciliation, SettlementTimeouts


def stream_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Update each key's outcome as ledger legs and bank records arrive.

    Breaks are detected within one micro-batch rather than after the next full run.
    """
    books = Books(spark, tables)
    job = ContinuousReconciliation(spark, new_scratch_path(spark, "live-outcomes"))
    return replay(job, books.ledger, books.feed)


def stream_settlement_timeouts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit alerts for transactions that the bank did not settle within seven days.

    An alert is updated if the settlement arrives later.
    """
    books = Books(spark, tables)
    job = SettlementTimeouts(spark, new_scratch_path(spark, "timeouts"))
    return replay(job, books.ledger, books.feed)


def stream_feed_intake(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate bank records, keeping the first arrival of each.

    Resent rows would otherwise count as duplicate settlements.
    """
    job = FeedDeduplicator(spark, new_scratch_path(spark, "intake"))
    return replay(job, Books(spark, tables).feed)


def stream_duplicate_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit an alert for each settlement of a key after the first.

    A duplicate payout is easiest to recall when detected immediately.
    """
    job = DuplicateAlerts(spark, new_scratch_path(spark, "duplicates"))
    return replay(job, Books(spark, tables).feed)


def stream_feed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Compute feed volume, pending count and delay over one-day sliding windows.

    These metrics are the earliest sign of a degraded bank connection.
    """
    job = FeedWindowMetrics(spark, new_scratch_path(spark, "windows"))
    return replay(job, Books(spark, tables).feed)


def stream_account_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Track the current, minimum and maximum balance of each account.

    The extremes reveal intraday overdrafts that an end-of-day balance would miss.
    """
    job = LiveBalances(spark, new_scratch_path(spark, "live-balances"))
    return replay(job, Books(spark, tables).ledger)


def replay_balance_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit alerts for transactions still incomplete or unbalanced an hour after their first leg.

    Legs may arrive separately, but one that is still missing after an hour is probably lost.
    """
    job = BalanceAlerts(spark, new_scratch_path(spark, "balance-watch"))
    return replay(job, Books(spark, tables).ledger)
