"""Base class and shared helpers for streaming jobs.

State is managed by Spark's built-in streaming aggregations, which partially aggregate hot keys
before the shuffle. No job sets a watermark, because settlements and redelivered records must be
processed however late they arrive. State therefore grows with the number of keys, and is kept in
RocksDB rather than on the heap. Results are written to stored tables with the micro-batch ID as
the label, so replaying a batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.domain import InputLayout
from tieout.operators.validation import rejected_rows, valid_rows
from tieout.scratch import new_scratch_path, scratch_scope, stage_in_folder
from tieout.session import default_settings
from tieout.sources.tables import raw_schema

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would cost an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoints under `folder`.

    With a trigger `interval` such as "1 minute", it runs until stopped. Otherwise it processes all
    available data and terminates.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    inputs: ClassVar[tuple[InputLayout, ...]]
    keeps_quarantine: ClassVar[bool] = False

    def start(self, *raw_streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, given one raw stream for each of its `inputs`."""
        streams = list(zip(raw_streams, self.inputs, strict=True))
        with default_settings(self.spark, STATE_STORE_SETTINGS):
            queries = [
                self._start(*(valid_rows(raw_df, layout) for raw_df, layout in streams))
            ]
        if self.keeps_quarantine:
            queries += [
                self._start_quarantine(raw_df, layout) for raw_df, layout in streams
            ]
        return queries

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""

    def read_quarantine(self, layout: InputLayout) -> DataFrame:
        """Read an input's rejected rows and their invalid field names, if quarantine is enabled."""
        reader = self.spark.read.schema(f"{raw_schema(layout)}, bad_fields string")
        return reader.parquet(f"{self.folder}/{layout.name}_quarantine")

    @abstractmethod
    def _start(self, *valid_streams: DataFrame) -> StreamingQuery:
        """Start the main query on the validated, typed input streams."""

    def _start_quarantine(
        self, raw_df: DataFrame, layout: InputLayout
    ) -> StreamingQuery:
        name = f"{layout.name}_quarantine"
        writer = self._writer(rejected_rows(raw_df, layout), name)
        return writer.start(f"{self.folder}/{name}", "parquet")

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        writer = stream.writeStream.options(
            checkpointLocation=f"{self.folder}/checkpoints/{name}"
        )
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def _for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[str, DataFrame], None],
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Call `handler(label, df)` with the new or changed rows of every micro-batch.

        The batch is passed through `condense` and staged first. This commits the stream's state
        exactly once, even if `handler` skips a replayed batch, and moves the rows to a session with
        adaptive query execution, which Spark disables inside a stateful stream.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                staging_dir = new_scratch_path(self.spark, "micro-batch")
                handler(
                    str(batch_id),
                    stage_in_folder(self.spark, condense(batch_df), staging_dir),
                )

        return (
            self._writer(stream, "main")
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )

    def _for_each_batch_with_state(
        self,
        stream: DataFrame,
        state_aggs: list[Column],
        handler: Callable[[str, DataFrame, DataFrame], None],
    ) -> StreamingQuery:
        """Call `handler(label, input_df, state_df)` for every micro-batch.

        For each `txn_id` in the batch, `state_df` holds `state_aggs` over all its rows so far.
        """
        state_df = stream.groupBy("txn_id").agg(*state_aggs)
        tagged_state_df = state_df.withColumn("is_state", lit(True))
        combined_df = stream.unionByName(tagged_state_df, allowMissingColumns=True)

        def split_batch(label: str, batch_df: DataFrame) -> None:
            input_df = batch_df.filter(col("is_state").isNull()).select(*stream.columns)
            handler(
                label, input_df, batch_df.filter("is_state").select(*state_df.columns)
            )

        return self._for_each_batch(combined_df, split_batch)


def latest_arrival(df: DataFrame, at_least: str) -> str:
    """Return the stream time as a string: the later of the maximum `received_at` and `at_least`."""
    max_received_at = df.agg(F.max("received_at").cast("string")).first()[0]
    return max(max_received_at or "", at_least)
