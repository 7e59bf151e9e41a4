"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

None of them lives on an executor, so Spark can redo whatever the loss of one takes away.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tieout.session import default_settings
from tieout.storage import locate

# Without this, shuffle files stay on disk until their plan is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    A local session falls back to the application's temporary folder, which Spark removes on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = f"file://{SparkFiles.getRootDirectory()}"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch folder."""
    folder = f"{_get_scratch_root(spark)}/tieout/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created within this context on exit.

    Any DataFrame that reads them must be written out or checkpointed before then.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scoped_paths:
            file_system, location = locate(spark, folder)
            file_system.delete(location, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    Unlike a checkpoint, a table supports column pruning and gives Spark accurate size statistics.
    """
    return stage_in_folder(
        df.sparkSession, df, new_scratch_path(df.sparkSession, "stage")
    )


def stage_in_folder(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write the DataFrame to a new Parquet folder and read it back in the given session."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
