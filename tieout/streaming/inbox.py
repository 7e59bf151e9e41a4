"""Run streaming jobs on Parquet files landing in an inbox's `ledger` and `feed` directories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.domain import InputLayout
from tieout.scratch import new_scratch_path, scratch_scope
from tieout.session import run_concurrently
from tieout.sources.arrivals import split_by_arrival
from tieout.sources.tables import raw_schema
from tieout.storage import make_folder, move
from tieout.streaming.base import StreamingJob

MONTHS_PER_BATCH = 2


def read_inbox(spark: SparkSession, inbox: str, layout: InputLayout) -> DataFrame:
    """Recursively read an input's Parquet files as a stream with its raw schema."""
    input_dir = f"{inbox}/{layout.name}"
    make_folder(spark, input_dir)
    return spark.readStream.schema(raw_schema(layout)).parquet(
        input_dir, recursiveFileLookup=True
    )


def run_on_inbox(job: StreamingJob, inbox: str) -> None:
    """Run the job until it terminates. If one of its queries fails, stop the others and raise."""
    queries = job.start(
        *(read_inbox(job.spark, inbox, layout) for layout in job.inputs)
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(
    job: StreamingJob, *history: DataFrame, months: int = MONTHS_PER_BATCH
) -> DataFrame:
    """Replay historical raw data, one DataFrame per input, through a new job and return its result.

    The history is split into arrival-time periods, which are moved into a scratch inbox in order.
    The job restarts from its checkpoint for each period and processes it as one micro-batch.
    """
    spark = job.spark
    with scratch_scope(spark):
        inbox = new_scratch_path(spark, "inbox")
        periods_by_input = run_concurrently(
            spark, *(partial(split_by_arrival, df, months) for df in history)
        )
        for period_start in sorted(set().union(*periods_by_input)):
            for period_dirs, layout in zip(periods_by_input, job.inputs, strict=True):
                if period_start in period_dirs:
                    move(
                        spark,
                        period_dirs[period_start],
                        f"{inbox}/{layout.name}/{period_start}",
                    )
            run_on_inbox(job, inbox)
    return job.read()
