"""Size-limited sampling for fitting models and indexes."""

import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.columns import uniform


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to `max_rows` rows, selected and ordered by content regardless of partitioning.

    Rows are filtered before sorting to limit the total amount of data that tasks send back.
    """
    sample_key = uniform(*df.columns)
    fraction = 1.1 * max_rows / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows).toArrow()
    )
