"""Ingest raw CSV files into a typed table partitioned by date, loading each file only once."""

import hashlib
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tieout.domain import InputLayout
from tieout.functions.times import timestamp_literal
from tieout.operators.validation import (
    REJECTED,
    rejection_columns,
    require_none_rejected,
    validate_rows,
)
from tieout.scratch import scratch_scope
from tieout.sources.csv_files import read_raw_csv
from tieout.sources.stored_table import StoredTable
from tieout.storage import literal_path

_VALID_ZONE = "valid"
_QUARANTINE_ZONE = "quarantine"
_FILES_ZONE = "files"


@dataclass(frozen=True)
class Ingestion:
    """The typed table and quarantine for one input, stored under `folder`.

    Valid rows, quarantined rows and the manifest of loaded files are `zone` partitions of one
    stored table, so a load writes them in one pass and commits atomically.
    """

    spark: SparkSession
    folder: str
    layout: InputLayout

    @property
    def table(self) -> StoredTable:
        """The underlying table: all loaded rows, plus a manifest row for each source `file`."""
        metadata_fields = {
            "received_at": "timestamp_ntz",
            REJECTED: "array<string>",
            "file": "string",
            "zone": "string",
        }
        path = f"{self.folder}/{self.layout.name}"
        fields = self.layout.fields | metadata_fields
        return StoredTable(self.spark, path, fields, partition_by=["zone", "date"])

    def read(self) -> DataFrame:
        """Return the valid, typed rows. Filtering on `date` enables partition pruning."""
        valid = self.table.read().filter(col("zone") == _VALID_ZONE)
        return valid.select(*self.layout.columns, "received_at")

    def read_quarantine(self) -> DataFrame:
        """Return the invalid rows with their raw values, source file and failing fields."""
        return self._quarantined(self.table.read())

    def load(self, source: str, *, strict: bool = True) -> list[str]:
        """Load the files at `source` that are not in the table yet, and return their paths.

        Files are identified by path. In strict mode any invalid row raises `InvalidRows` and
        nothing is stored. A missing `received_at` defaults to the load time in UTC.
        """
        source_files = self._listing(self.spark.read.text(source).inputFiles())
        new_files = source_files.join(
            self.table.read_versions(f"zone={_FILES_ZONE}"), "file", "left_anti"
        )
        paths = sorted(row.file for row in new_files.collect())
        if paths:
            with scratch_scope(self.spark):
                self._store(paths, strict)
        return paths

    def _listing(self, paths: list[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file": pa.array(paths, pa.string())})
        )

    def _store(self, paths: list[str], strict: bool) -> None:
        zone = when(col(REJECTED).isNull(), _VALID_ZONE).otherwise(_QUARANTINE_ZONE)
        rows = validate_rows(self._read_files(paths), self.layout).withColumn(
            "zone", zone
        )
        manifest = self._listing(paths).withColumn("zone", lit(_FILES_ZONE))
        self.table.append(
            hashlib.sha256("\n".join(paths).encode()).hexdigest(),
            rows.unionByName(manifest, allowMissingColumns=True),
            check=self._require_all_valid if strict else None,
        )

    def _require_all_valid(self, batch: DataFrame) -> None:
        rejected = self._quarantined(batch)
        require_none_rejected(rejected, self.layout, rejected.count())

    def _quarantined(self, df: DataFrame) -> DataFrame:
        invalid = df.filter(col("zone") == _QUARANTINE_ZONE)
        return invalid.select(*rejection_columns(self.layout), "received_at")

    def _read_files(self, paths: list[str]) -> DataFrame:
        columns = [*self.layout.columns, "received_at"]
        raw_rows = read_raw_csv(self.spark, list(map(literal_path, paths)), columns)
        received_at = col("received_at").try_cast("timestamp_ntz")
        load_time = timestamp_literal(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}")
        return raw_rows.withColumn("received_at", coalesce(received_at, load_time))
