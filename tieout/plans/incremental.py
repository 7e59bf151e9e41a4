"""Update stored tables incrementally by merging each new batch, without rereading older input."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tieout.domain import FEED, OUTCOME_FIELDS
from tieout.functions.rows import is_leg
from tieout.operators.matching import (
    CLASSIFICATION_TOTAL_FIELDS,
    classify,
    match_keys,
    merged_totals,
    union_legs_and_records,
    current_record_version,
)
from tieout.scratch import scratch_scope, stage
from tieout.sources.arrivals import monthly_batches
from tieout.sources.stored_table import StoredTable

_BATCH_FIELDS = {"first_batch": "date", "last_batch": "date"}
_CURRENT_RECORD_FIELDS = FEED.fields | {
    "received_at": "timestamp_ntz",
    "row_count": "bigint",
    "first_received_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class OutcomeTable:
    """The current outcome of every key, stored at `path` with the totals used to classify it."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        fields = OUTCOME_FIELDS | CLASSIFICATION_TOTAL_FIELDS | _BATCH_FIELDS
        return StoredTable(self.spark, self.path, fields, key=["txn_id"])

    def read(self) -> DataFrame:
        """Return each key's outcome and the dates of the first and last batch that contained it."""
        return self.table.read().select(*OUTCOME_FIELDS, *_BATCH_FIELDS)

    def merge(self, batch_date: date, legs: DataFrame, records: DataFrame) -> None:
        """Upsert a batch unless its date is already merged. Batches may arrive in any order."""
        if self.table.has(str(batch_date)):
            return
        with scratch_scope(self.spark):
            updates = stage(
                match_keys(legs, records).select("txn_id", *CLASSIFICATION_TOTAL_FIELDS)
            )
            updates = updates.withColumns(dict.fromkeys(_BATCH_FIELDS, lit(batch_date)))
            combined = (
                self.table.read(keys=updates)
                .select(*updates.columns)
                .unionByName(updates)
            )
            totals = combined.groupBy("txn_id").agg(
                *merged_totals(),
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
            self.table.upsert(str(batch_date), classify(totals))

    def catch_up(self, legs: DataFrame, records: DataFrame) -> None:
        """Backfill complete months of rows, one batch per arrival month, oldest first."""
        combined = union_legs_and_records(legs, records).select(
            "txn_id", "side", "status", "amount", "received_at"
        )
        with scratch_scope(self.spark):
            for month, batch in monthly_batches(combined).items():
                self.merge(month, batch.filter(is_leg()), batch.filter(~is_leg()))


@dataclass(frozen=True)
class CurrentFeed:
    """The current version of every bank record, stored at `path`."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        return StoredTable(
            self.spark, self.path, _CURRENT_RECORD_FIELDS, key=["record_id"]
        )

    def read(self) -> DataFrame:
        """Return each record's current version, with its row count and first arrival time."""
        return self.table.read()

    def merge(self, batch_date: date, records: DataFrame) -> None:
        """Upsert a batch unless its date is already merged. Batches may arrive in any order."""
        if self.table.has(str(batch_date)):
            return
        existing = self.table.read(keys=records.select("record_id").distinct())
        tracking_columns = {
            "row_count": lit(1),
            "first_received_at": col("received_at"),
        }
        combined = existing.unionByName(
            records.withColumns(tracking_columns).select(*existing.columns)
        )
        merged = combined.groupBy("record_id").agg(
            current_record_version().alias("winner"),
            F.sum("row_count").alias("row_count"),
            F.min("first_received_at").alias("first_received_at"),
        )
        self.table.upsert(str(batch_date), merged.select("*", "winner.*"))

    def catch_up(self, records: DataFrame) -> None:
        """Backfill complete months of records, one batch per arrival month, oldest first."""
        with scratch_scope(self.spark):
            for month, batch in monthly_batches(records).items():
                self.merge(month, batch)
