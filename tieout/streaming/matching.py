"""Streaming jobs over both the ledger and the bank feed."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tieout.domain import FEED, LEDGER, OUTCOME_FIELDS
from tieout.functions.cells import null_to_false
from tieout.functions.rows import is_leg, is_settled, min_where
from tieout.functions.times import timestamp_literal
from tieout.operators.matching import outcomes, union_legs_and_records
from tieout.sources.stored_table import StoredTable
from tieout.streaming.base import StreamingJob, latest_arrival


class ContinuousReconciliation(StreamingJob):
    """Upsert each transaction's outcome as its rows arrive, in any order. No status is final."""

    inputs = (LEDGER, FEED)
    keeps_quarantine = True

    @property
    def table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/outcomes", OUTCOME_FIELDS, key=["txn_id"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _start(self, legs: DataFrame, records: DataFrame) -> StreamingQuery:
        return self._for_each_batch(outcomes(legs, records), self.table.upsert)


_DEADLINE_FIELDS = {
    "txn_id": "string",
    "due_at": "timestamp_ntz",
    "settled_at": "timestamp_ntz",
}


def _not_settled_in_time() -> Column:
    return col("settled_at").isNull() | (col("settled_at") > col("due_at"))


@dataclass(frozen=True)
class SettlementTimeouts(StreamingJob):
    """Alert on transactions not settled within the `patience` timeout of their first leg's arrival.

    Stream time is the latest `received_at` seen on either stream. An alert's `settled_at` is set
    when the settlement arrives. The alert is retracted if the settlement was on time and the feed
    was only lagging.
    """

    patience: timedelta = timedelta(days=7)

    inputs = (LEDGER, FEED)

    @property
    def alerts(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/alerts", _DEADLINE_FIELDS, key=["txn_id"]
        )

    @property
    def waiting(self) -> StoredTable:
        """Deadlines that may still be pending. The commit note stores the stream time."""
        return StoredTable(
            self.spark, f"{self.folder}/waiting", _DEADLINE_FIELDS, key=["txn_id"]
        )

    def read(self) -> DataFrame:
        return self.alerts.read().filter(_not_settled_in_time())

    def _start(self, legs: DataFrame, records: DataFrame) -> StreamingQuery:
        grouped_by_txn = union_legs_and_records(legs, records).groupBy("txn_id")
        deadlines = grouped_by_txn.agg(
            (min_where("received_at", is_leg()) + self.patience).alias("due_at"),
            min_where("received_at", is_settled()).alias("settled_at"),
            F.max("received_at").alias("received_at"),
        )
        return self._for_each_batch(deadlines, self._advance)

    def _advance(self, label: str, updates: DataFrame) -> None:
        if self.waiting.has(label):
            return
        previous_stream_time = self.waiting.note()
        stream_time = latest_arrival(updates, at_least=previous_stream_time)
        is_due = col("due_at") < timestamp_literal(stream_time)
        was_due = null_to_false(col("due_at") < timestamp_literal(previous_stream_time))

        # Look up only the deadlines that passed in this batch, and write only those that changed.
        newly_due_df = self.waiting.read_versions().filter(is_due & ~was_due)
        unchanged_df = newly_due_df.join(updates, "txn_id", "left_anti")
        deadlines = updates.drop("received_at").filter("due_at IS NOT NULL")
        candidates = self.waiting.read(keys=unchanged_df).unionByName(deadlines)
        self.alerts.upsert(
            label, candidates.filter(is_due & (_not_settled_in_time() | was_due))
        )
        self.waiting.upsert(label, deadlines, stream_time, expired=is_due)
