"""Scheduled end-of-day jobs. All of them are idempotent."""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.domain import OUTCOME_FIELDS, TOTAL_TYPE, to_ddl
from tieout.functions.shapes import empty_dataframe
from tieout.functions.times import received_day
from tieout.operators import history
from tieout.operators.matching import union_legs_and_records
from tieout.scale.lookups import aggregate_for_keys
from tieout.scratch import checkpoint, scratch_scope, stage
from tieout.sources.stored_table import StoredTable
from tieout.storage import list_names, partition_values, write_text

DAYS_PER_PASS = 366

_RUN_FIELDS = {"run_date": "date"} | OUTCOME_FIELDS
_ALERT_FIELDS = {
    "run_date": "date",
    "break_count": "bigint",
    "at_risk_amount": TOTAL_TYPE,
    "change_amount": TOTAL_TYPE,
}


def arrival_span(ledger: DataFrame, feed: DataFrame) -> tuple[date, date] | None:
    """Return the first and last arrival dates across both inputs, or None if there are none."""
    first, last = (
        union_legs_and_records(ledger, feed)
        .agg(F.min(received_day()), F.max(received_day()))
        .first()
    )
    return first and (first, last)


@dataclass(frozen=True)
class DailyRuns:
    """A Parquet table of outcomes at `path`, partitioned by run date.

    Each run covers the keys that received a row that day and reconciles them using all their rows
    received by the end of the day. Filtering both inputs to that day alone would report every
    overnight settlement as one stuck transaction and one excess credit.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the outcomes of all stored runs."""
        if not self._stored_days():
            return empty_dataframe(self.spark, _RUN_FIELDS)
        return (
            self.spark.read.schema(to_ddl(_RUN_FIELDS))
            .parquet(self.path)
            .select(*_RUN_FIELDS)
        )

    def finished_days(self) -> set[date]:
        """Return the run dates that were fully written, including those with no rows."""
        ranges = (
            name.split("_") for name in list_names(self.spark, f"{self.path}/_finished")
        )
        return {
            day for bounds in ranges for day in _days(*map(date.fromisoformat, bounds))
        }

    def run(
        self, legs: DataFrame, records: DataFrame, first: date, last: date | None = None
    ) -> None:
        """Run one day, or `first` through `last` in one pass, overwriting only those partitions."""
        last = last or first
        legs, records = (df.filter(received_day() <= last) for df in (legs, records))
        with scratch_scope(self.spark):
            if first == last:
                arrivals = union_legs_and_records(legs, records).filter(
                    received_day() == first
                )
                outcomes = aggregate_for_keys(
                    arrivals, "txn_id", history.daily_outcomes, legs, records
                )
            else:
                outcomes = history.daily_outcomes(legs, records)
            self._write(outcomes.filter(col("run_date") >= first), _days(first, last))
        write_text(self.spark, f"{self.path}/_finished/{first}_{last}", "")

    def backfill(
        self,
        legs: DataFrame,
        records: DataFrame,
        first: date,
        last: date,
        days_per_pass: int = DAYS_PER_PASS,
    ) -> list[date]:
        """Run the unfinished days from `first` to `last`, and return them.

        Consecutive days share one pass over the inputs. An interruption loses only the current pass.
        """
        finished = self.finished_days()
        unfinished = [day for day in _days(first, last) if day not in finished]
        for consecutive_days in _group_consecutive_days(unfinished):
            for batch in batched(consecutive_days, days_per_pass):
                self.run(legs, records, batch[0], batch[-1])
        return unfinished

    def _write(self, outcomes: DataFrame, days: list[date]) -> None:
        outcomes = outcomes.select(*_RUN_FIELDS)
        if rerun_days := self._stored_days().intersection(days):
            # Dynamic partition overwrite would leave stale rows for days that now have no outcomes.
            outcomes = stage(outcomes)
            output_days = {
                row.run_date for row in outcomes.select("run_date").distinct().collect()
            }
            for day in rerun_days - output_days:
                empty_df = empty_dataframe(self.spark, OUTCOME_FIELDS)
                empty_df.write.parquet(f"{self.path}/run_date={day}", mode="overwrite")
        writer = outcomes.hint("rebalance", "run_date").write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="run_date")

    def _stored_days(self) -> set[date]:
        return set(
            map(date.fromisoformat, partition_values(self.spark, self.path, "run_date"))
        )


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def _group_consecutive_days(days: list[date]) -> list[list[date]]:
    """Split sorted dates into groups of consecutive days."""
    groups = []
    for day in days:
        if not groups or (day - groups[-1][-1]).days > 1:
            groups.append([])
        groups[-1].append(day)
    return groups


@dataclass(frozen=True)
class RiskAlerts:
    """A table at `path` of alerts for days on which the at-risk amount spiked."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        return StoredTable(self.spark, self.path, _ALERT_FIELDS)

    def track(self, legs: DataFrame, records: DataFrame) -> DataFrame:
        """Return the daily at-risk amounts and append any alerts that are not already stored."""
        daily_risk = checkpoint(history.at_risk_by_day(legs, records))
        new_alerts = daily_risk.filter("alert").join(
            self.table.read(), "run_date", "left_anti"
        )
        latest_date = new_alerts.agg(F.max("run_date")).first()[0]
        if latest_date is not None:
            self.table.append(str(latest_date), new_alerts)
        return daily_risk


@dataclass(frozen=True)
class StatusHistory:
    """An SCD Type 2 audit trail at `path` of each key's statuses and their validity periods."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> StoredTable:
        """The version table. Each batch's note stores the last date it covers."""
        fields = history.STORED_VERSION_FIELDS
        return StoredTable(self.spark, self.path, fields, key=["txn_id", "version"])

    def read(self) -> DataFrame:
        """Read all versions. The current version of each key has a null `valid_to`."""
        return self.table.read().select(*history.VERSION_FIELDS)

    def loaded_through(self) -> date | None:
        """Return the last loaded date (the high watermark), or None before the first load."""
        note = self.table.note()
        return date.fromisoformat(note) if note else None

    def load(self, legs: DataFrame, records: DataFrame, through: date) -> None:
        """Incrementally load rows received since the last load, up to and including `through`.

        Only keys with new rows are upserted: the current version is closed if it changed, and new
        versions are inserted.
        """
        watermark = self.loaded_through()
        if watermark is not None and watermark >= through:
            return
        is_new = received_day() <= through
        if watermark is not None:
            is_new &= received_day() > watermark
        with scratch_scope(self.spark):
            totals = history.daily_totals(legs.filter(is_new), records.filter(is_new))
            if watermark is not None:
                totals = stage(totals)
            current = self.table.read(keys=totals).filter(col("valid_to").isNull())
            self.table.upsert(
                str(through), history.status_versions(totals, current), str(through)
            )
