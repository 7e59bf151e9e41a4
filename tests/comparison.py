"""Compare a query's result with that of its SQL statement."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.sources.tables import SCHEMAS


def run_sql(statement: str, tables: str) -> pa.Table:
    """Run a statement in DuckDB over the tables of a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Both have the same columns, types and rows, in any row order."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    got = Counter(map(_to_hashable, actual.toArrow().to_pylist()))
    wanted = Counter(map(_to_hashable, expected.to_pylist()))
    surplus = list(got - wanted)[:5]
    missing = list(wanted - got)[:5]
    assert (
        not surplus and not missing
    ), f"surplus rows {surplus}, missing rows {missing}"
