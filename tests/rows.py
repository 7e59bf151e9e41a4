"""Helpers for building small test tables and inspecting results."""

import csv
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.domain import FEED, LEDGER
from tieout.operators.validation import valid_rows
from tieout.scratch import checkpoint
from tieout.sources.tables import SCHEMAS

FILES_PER_TABLE = 3


def make_timestamp(day: int, hours: float = 12) -> datetime:
    """Return an arrival timestamp on the given day of 2026 (1-based)."""
    return datetime(2026, 1, 1) + timedelta(days=day - 1, hours=hours)


def make_leg(
    key: str, /, side: str = "debit", amount: str = "10", **cells: object
) -> dict:
    """Build a raw ledger row."""
    account = "1000:cash" if side == "debit" else "4000:sales"
    ledger_fields = {"entry_id": f"{key}-{side}", "account": account, "side": side}
    return _common_fields(key, amount) | ledger_fields | cells


def make_transaction(key: str, amount: str = "10", **cells: object) -> list[dict]:
    """Build the raw debit and credit ledger rows of a balanced transaction."""
    return [make_leg(key, side, amount, **cells) for side in ("debit", "credit")]


def make_transfer(
    key: str, payer: str, payee: str, amount: str = "10", **cells: object
) -> list[dict]:
    """Build two raw ledger rows that debit the payer and credit the payee."""
    accounts = {"debit": payer, "credit": payee}
    return [
        make_leg(key, side, amount, account=name, **cells)
        for side, name in accounts.items()
    ]


def make_record(
    key: str, /, amount: str = "10", status: str = "settled", **cells: object
) -> dict:
    """Build a raw bank feed row."""
    return (
        _common_fields(key, amount)
        | {"record_id": f"R-{key}", "status": status}
        | cells
    )


def _common_fields(key: str, amount: str) -> dict:
    return {
        "txn_id": key,
        "date": "2026-01-01",
        "amount": amount,
        "currency": "USD",
        "received_at": make_timestamp(1),
    }


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    columns = StructType.fromDDL(schema).names
    row_dicts = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, row_dicts), schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named warehouse table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS[name], rows), SCHEMAS[name])


def make_raw_inputs(
    spark: SparkSession, ledger_rows: list[dict], feed_rows: list[dict]
) -> list[DataFrame]:
    return [
        table(spark, "ledger_entries", ledger_rows),
        table(spark, "bank_records", feed_rows),
    ]


def sides(
    spark: SparkSession, ledger_rows: list[dict], feed_rows: list[dict]
) -> list[DataFrame]:
    """Return typed DataFrames of the valid ledger rows and valid feed rows."""
    return list(
        map(valid_rows, make_raw_inputs(spark, ledger_rows, feed_rows), (LEDGER, FEED))
    )


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write each warehouse table as multiple Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        path = output_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            part_rows = rows_by_table.get(name, [])[part::FILES_PER_TABLE]
            pq.write_table(
                make_arrow_table(schema, part_rows), path / f"part-{part}.parquet"
            )
    return str(output_dir)


def write_csv_file(path: Path, columns: list[str], rows: list[dict]) -> None:
    """Write a plain CSV file without Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [columns, *([row[name] for name in columns] for row in rows)]
        )


def write_data_dir(
    output_dir: Path, ledger_rows: list[dict], feed_rows: list[dict]
) -> str:
    """Write the ledger and feed CSV files to a directory and return its path."""
    for layout, rows in ((LEDGER, ledger_rows), (FEED, feed_rows)):
        write_csv_file(output_dir / layout.file_name, layout.columns, rows)
    return str(output_dir)


def format_rows(df: DataFrame) -> list[str]:
    """Return the rows as sorted, space-separated strings, with "-" for nulls."""
    return sorted(
        " ".join("-" if value is None else str(value) for value in row)
        for row in df.collect()
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    counts_df = checkpoint(df).groupBy(spark_partition_id()).count()
    return [row["count"] for row in counts_df.collect()]


def read_csv(path: Path) -> list[dict]:
    """Read rows from a CSV file or a directory of part files without Spark."""
    rows = []
    for part_file in sorted(path.glob("part-*")) if path.is_dir() else [path]:
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows
