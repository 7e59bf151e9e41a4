import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from random import Random
from types import ModuleType

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_rows
from tests.rows import write_tables
from tieout import storage
from tieout.operators import amount_matching
from tieout.scale import graphs, lookups
from tieout.session import default_settings, session_builder
from tieout.sources import stored_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local SparkSession with AQE coalescing disabled, so tiny tables span multiple partitions."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.driver.memory": "4g",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing six months of sample accounting data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir: Path) -> str:
    """Path to the sample dataset with about 11,000 transactions."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def mixed_rows(data_dir: Path) -> dict[str, list[dict]]:
    """Rows from the smallest sample dataset plus the edge-case rows, keyed by table name."""
    return {
        name: pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").to_pylist() + rows
        for name, rows in generate_edge_case_rows().items()
    }


@pytest.fixture(scope="session")
def mixed_tables(spark, mixed_rows, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Temporary directory containing `mixed_rows` written as tables."""
    return write_tables(tmp_path_factory.mktemp("mixed"), **mixed_rows)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths by disabling auto-broadcast and lowering skew thresholds."""
    monkeypatch.setattr(lookups, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 40)
    monkeypatch.setattr(amount_matching, "ITEMS_PER_RUN", 3)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Context manager that injects and expects a write failure in `module` on `marker` paths."""

    @contextmanager
    def inject_write_failure(
        module: ModuleType = stored_table, marker: str = "_commits"
    ) -> Iterator[None]:
        def write_text(spark: SparkSession, path: str, text: str) -> None:
            if marker in path:
                raise OSError("stopped on purpose")
            storage.write_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(module, "write_text", write_text)
            yield

    return inject_write_failure


@pytest.fixture
def lost_outputs(spark):
    """Simulate executor loss by unregistering one completed map output per shuffle in the test."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    first_shuffle_id = spark._jsc.sc().newShuffleId() + 1
    affected_shuffle_ids = []
    random = Random(0)
    stop_event = threading.Event()

    def unregister_map_outputs():
        next_shuffle_id = first_shuffle_id
        pending_shuffles = {}
        while not stop_event.wait(0.002):
            while tracker.containsShuffle(next_shuffle_id):
                pending_shuffles[next_shuffle_id] = len(
                    tracker.shuffleStatuses().apply(next_shuffle_id).mapStatuses()
                )
                next_shuffle_id += 1
            for shuffle_id, num_tasks in list(pending_shuffles.items()):
                if tracker.getNumAvailableOutputs(shuffle_id) == num_tasks:
                    del pending_shuffles[shuffle_id]
                    if num_tasks:
                        tracker.unregisterMapOutput(
                            shuffle_id, random.randrange(num_tasks), block_manager_id
                        )
                        affected_shuffle_ids.append(shuffle_id)

    thread = threading.Thread(target=unregister_map_outputs)
    thread.start()
    yield affected_shuffle_ids
    stop_event.set()
    thread.join()
