"""Streaming jobs over the bank feed. Input is expected in `received_at` order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    datediff,
    desc,
    lit,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tieout.domain import AMOUNT_TYPE, FEED, TOTAL_TYPE
from tieout.functions.money import total
from tieout.functions.rows import is_pending, is_settled
from tieout.functions.times import received_day
from tieout.scale.lookups import LookupTable
from tieout.scale.ordering import add_running_totals
from tieout.sources.stored_table import StoredTable
from tieout.streaming.base import StreamingJob


class FeedDeduplicator(StreamingJob):
    """Deduplicate feed records, storing each with its earliest arrival time."""

    inputs = (FEED,)
    keeps_quarantine = True

    @property
    def table(self) -> StoredTable:
        fields = FEED.fields | {"first_received_at": "timestamp_ntz"}
        return StoredTable(
            self.spark, f"{self.folder}/records", fields, partition_by=["date"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _start(self, records: DataFrame) -> StreamingQuery:
        # dropDuplicates would keep an arbitrary duplicate in a batch, not the earliest. In a
        # stream, current_timestamp is the micro-batch timestamp and is stable across replays.
        timestamped_df = records.withColumn("batch_time", current_timestamp())
        deduplicated_df = timestamped_df.groupBy(*FEED.columns).agg(
            F.min("received_at").alias("first_received_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        return self._for_each_batch(deduplicated_df.filter("is_new"), self.table.append)


@dataclass(frozen=True)
class FeedWindowMetrics(StreamingJob):
    """Compute volume, pending count and delay per currency over sliding arrival-time windows."""

    length: str = "24 hours"
    slide: str = "6 hours"

    inputs = (FEED,)

    @property
    def table(self) -> StoredTable:
        key = {"window_start": "timestamp_ntz", "currency": "string"}
        metrics = {
            "record_count": "bigint",
            "pending_count": "bigint",
            "settled_total": TOTAL_TYPE,
            "max_delay_days": "int",
        }
        return StoredTable(
            self.spark, f"{self.folder}/windows", key | metrics, key=list(key)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _start(self, records: DataFrame) -> StreamingQuery:
        windows = records.groupBy(
            window("received_at", self.length, self.slide), "currency"
        ).agg(
            count("*").alias("record_count"),
            count_if(is_pending()).alias("pending_count"),
            total("amount", is_settled()).alias("settled_total"),
            F.max(datediff(received_day(), "date")).alias("max_delay_days"),
        )
        metrics = windows.withColumn("window_start", col("window.start")).drop("window")
        return self._for_each_batch(metrics, self.table.upsert)


_SETTLEMENT_FIELDS = {
    "txn_id": "string",
    "record_id": "string",
    "amount": AMOUNT_TYPE,
    "received_at": "timestamp_ntz",
}
_ARRIVAL_ORDER = ("received_at", "record_id", "amount")


class DuplicateAlerts(StreamingJob):
    """Alert on every settlement of a transaction after the first, numbered in arrival order."""

    inputs = (FEED,)

    @property
    def alerts(self) -> StoredTable:
        key = {"txn_id": "string", "settlement_no": "bigint"}
        fields = key | _SETTLEMENT_FIELDS | {"first_record_id": "string"}
        return StoredTable(self.spark, f"{self.folder}/alerts", fields, key=list(key))

    @property
    def last_instant(self) -> StoredTable:
        """The settlements with the latest `received_at`.

        The next batch may contain settlements with the same timestamp that sort before these, so
        they are renumbered together with that batch.
        """
        return StoredTable(
            self.spark, f"{self.folder}/last_instant", _SETTLEMENT_FIELDS
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _start(self, records: DataFrame) -> StreamingQuery:
        state_aggs = [
            count("*").alias("settled_count"),
            F.min(struct(*_ARRIVAL_ORDER))["record_id"].alias("first_record_id"),
        ]
        settlements = records.filter(is_settled()).select(*_SETTLEMENT_FIELDS)
        return self._for_each_batch_with_state(settlements, state_aggs, self._advance)

    def _advance(self, label: str, settlements: DataFrame, state_df: DataFrame) -> None:
        if self.last_instant.has(label):
            return
        recent_df = settlements.unionByName(self.last_instant.read())
        has_duplicates = col("settled_count") > 1
        duplicate_lookup = LookupTable(
            state_df, "txn_id", where=has_duplicates, counted_by="settled_count"
        )
        # These are each transaction's latest settlements, so number them backwards from its count.
        latest_first = [desc(name) for name in _ARRIVAL_ORDER]
        ranked_df = add_running_totals(
            duplicate_lookup.attach(recent_df), ["txn_id"], latest_first, back=lit(1)
        )
        numbered_df = ranked_df.withColumn(
            "settlement_no", col("settled_count") - col("back") + 1
        )
        self.alerts.upsert(label, numbered_df.filter("settlement_no > 1"))

        max_received_at = recent_df.agg(F.max("received_at")).scalar()
        self.last_instant.replace(
            label, recent_df.filter(col("received_at") == max_received_at)
        )
