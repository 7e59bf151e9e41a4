"""Split stored rows into batches by arrival time for backfill jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months

from tieout.functions.times import received_month
from tieout.scratch import new_scratch_path
from tieout.storage import partition_values


def split_by_arrival(rows: DataFrame, months: int = 1) -> dict[date, str]:
    """Write the rows to scratch Parquet files partitioned by arrival period, in a single scan.

    Each period spans `months` calendar months, aligned to January. Returns the partition paths
    keyed by period start date, oldest first.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "arrivals")
    period = add_months(received_month(), -((F.month("received_at") - 1) % months))
    rows.withColumn("period", period).write.parquet(folder, partitionBy="period")
    return {
        date.fromisoformat(start): f"{folder}/period={start}"
        for start in partition_values(spark, folder, "period")
    }


def monthly_batches(rows: DataFrame) -> dict[date, DataFrame]:
    """Return one DataFrame per arrival month, oldest first. Each scans only its own partition."""
    reader = rows.sparkSession.read.schema(rows.schema)
    return {
        month: reader.parquet(folder)
        for month, folder in split_by_arrival(rows).items()
    }
