"""Streaming jobs over the ledger. Input is expected in `received_at` order."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lead, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from tieout.domain import LEDGER, TOTAL_TYPE
from tieout.functions.money import null_to_zero, total
from tieout.functions.rows import signed_amount
from tieout.functions.times import elapsed_time, timestamp_literal
from tieout.operators.integrity import is_broken
from tieout.operators.matching import ledger_totals
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage
from tieout.sources.stored_table import StoredTable
from tieout.streaming.base import StreamingJob, latest_arrival

# A time segment of an account's history: its net movement and its minimum and maximum running
# balance. Both extremes are relative to the opening balance and exclude the last timestamp.
_SEGMENT_FIELDS = {
    "account": "string",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "leg_count": "bigint",
    "net_amount": TOTAL_TYPE,
    "low": TOTAL_TYPE,
    "high": TOTAL_TYPE,
}


class LiveBalances(StreamingJob):
    """Track each account's current, minimum and maximum balance.

    Legs with the same `received_at` are applied together. They may span batches, so the stored
    minimum and maximum exclude the last timestamp, and `read` includes it.

    Segments are merged by minute and then across the whole batch, so time granularity bounds the
    rows one task processes for an account, even a heavily skewed one.
    """

    inputs = (LEDGER,)

    @property
    def table(self) -> StoredTable:
        """Each account's full history, aggregated into one segment."""
        return StoredTable(
            self.spark, f"{self.folder}/balances", _SEGMENT_FIELDS, key=["account"]
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "account",
            "leg_count",
            "net_amount",
            least("low", "net_amount").alias("lowest"),
            greatest("high", "net_amount").alias("highest"),
        )

    def _start(self, legs: DataFrame) -> StreamingQuery:
        movements = legs.select(
            "account", "received_at", signed_amount().alias("movement")
        )
        return self._for_each_batch(
            movements, self._advance, condense=_aggregate_batch_segments
        )

    def _advance(self, label: str, segments: DataFrame) -> None:
        combined_df = self.table.read(keys=segments).unionByName(segments)
        self.table.upsert(label, _merge_segments(combined_df))


def _aggregate_batch_segments(movements: DataFrame) -> DataFrame:
    segments = movements.groupBy("account", col("received_at").alias("first_at")).agg(
        F.max("received_at").alias("last_at"),
        count("*").alias("leg_count"),
        total("movement").alias("net_amount"),
        *(lit(None).cast(TOTAL_TYPE).alias(name) for name in ("low", "high")),
    )
    minute_bucket = elapsed_time(
        "minute", timestamp_literal("0001-01-01"), col("first_at")
    )
    return _merge_segments(
        _merge_segments(segments.withColumn("minute", minute_bucket), "minute")
    )


def _merge_segments(segments: DataFrame, *group_cols: str) -> DataFrame:
    """Merge consecutive segments into one per account and combination of `group_cols`."""
    window = Window.partitionBy("account", *group_cols).orderBy("first_at", "last_at")
    closing_balance = F.sum("net_amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_timestamp_complete = lead("first_at").over(window) > col("last_at")
    balances = segments.withColumns(
        {
            "start": null_to_zero(closing_balance) - col("net_amount"),
            "end": when(is_timestamp_complete, closing_balance),
        }
    )

    def get_candidate_balances(extreme_col: str) -> list[Column]:
        return [col("start") + col(extreme_col), col("end")]

    return balances.groupBy("account", *group_cols).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("leg_count").alias("leg_count"),
        total("net_amount").alias("net_amount"),
        F.min(least(*get_candidate_balances("low"))).cast(TOTAL_TYPE).alias("low"),
        F.max(greatest(*get_candidate_balances("high"))).cast(TOTAL_TYPE).alias("high"),
    )


_BALANCE_STATE_FIELDS = {
    "txn_id": "string",
    "due_at": "timestamp_ntz",
    "leg_count": "bigint",
    "debits": TOTAL_TYPE,
    "credits": TOTAL_TYPE,
}


@dataclass(frozen=True)
class BalanceAlerts(StreamingJob):
    """Alert on transactions that have too few legs or are unbalanced at their deadline.

    The deadline is the first leg's arrival plus the `patience` timeout. Stream time is the latest
    `received_at` seen. Each transaction is evaluated once; legs after the deadline are ignored.
    """

    patience: timedelta = timedelta(hours=1)

    inputs = (LEDGER,)

    @property
    def alerts(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/alerts", _BALANCE_STATE_FIELDS)

    @property
    def waiting(self) -> StoredTable:
        """Running totals of transactions not yet due. The commit note stores the stream time."""
        return StoredTable(self.spark, f"{self.folder}/waiting", _BALANCE_STATE_FIELDS)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _start(self, legs: DataFrame) -> StreamingQuery:
        due_at = F.min("received_at") + self.patience
        state_aggs = [due_at.alias("due_at"), count("*").alias("seen")]
        input_df = legs.select("txn_id", "side", "amount", "received_at")
        return self._for_each_batch_with_state(input_df, state_aggs, self._advance)

    def _advance(self, label: str, legs: DataFrame, deadlines: DataFrame) -> None:
        if self.waiting.has(label):
            return
        stream_time = latest_arrival(legs, at_least=self.waiting.note())
        deadline_lookup = LookupTable(deadlines, "txn_id", counted_by="seen")
        on_time_legs = deadline_lookup.attach(legs).filter("received_at <= due_at")
        batch_totals = on_time_legs.groupBy("txn_id", "due_at").agg(*ledger_totals())
        totals = (
            batch_totals.unionByName(self.waiting.read())
            .groupBy("txn_id", "due_at")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("leg_count", "debits", "credits")
                )
            )
        )
        is_due = col("due_at") < timestamp_literal(stream_time)
        candidates = stage(totals.filter(~is_due | is_broken()))
        self.alerts.append(label, candidates.filter(is_due))
        self.waiting.replace(label, candidates.filter(~is_due), stream_time)
