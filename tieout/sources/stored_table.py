"""A Parquet table with atomic, idempotent batch writes.

Each batch is written to a new `batch=N` directory and becomes visible only once a versioned
manifest in `_commits` lists it. The latest manifest lists all active batches and is found without
a directory listing, so operations stay fast as commits accumulate. An interrupted job leaves the
last committed snapshot readable. Data is never rewritten in place. Concurrent writers are not
supported.
"""

import json
import time
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tieout.domain import to_ddl
from tieout.errors import InputRefused
from tieout.functions.shapes import empty_dataframe
from tieout.storage import exists, locate, move, read_text, size_in_bytes, write_text

Validator = Callable[[DataFrame], None]

# Last-used time of each batch this process wrote, by table path. Only these batches are cleaned up.
_local_writes: dict[str, dict[int, float]] = defaultdict(dict)


class _Manifest(NamedTuple):
    """Commit metadata: version, label, note and the active batches, oldest first."""

    version: int
    label: str
    note: str
    batches: list[int]


@dataclass(frozen=True)
class StoredTable:
    """A table at `path`. Each batch's label is an idempotency key: reusing one is a no-op.

    If `key` is set, a row supersedes rows with the same key in earlier batches, so an upsert
    writes only the changed rows. Once the table has `most_batches` batches, the next write also
    compacts the recent ones. This bounds the number of batches a reader opens, while a large old
    batch is rewritten only when the newer batches add up to at least its size.

    A running job deletes batches it wrote once they have been unused for `retention`, which must
    exceed the duration of any read.
    """

    spark: SparkSession
    path: str
    fields: dict[str, str]
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    most_batches: int = 32
    retention: timedelta = timedelta(hours=6)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        claim_path = self._claim_path(label)
        version = (
            int(read_text(self.spark, claim_path) or 0)
            if exists(self.spark, claim_path)
            else 0
        )
        return self._is_committed(version) and self._manifest(version).label == label

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `keys` on the key columns it has."""
        return self._current(self._latest().batches, keys)

    def read_versions(self, partition: str = "") -> DataFrame:
        """Read all stored rows, including superseded versions.

        Pass a `partition` such as `zone=valid` to read only that partition.
        """
        return self._versions(self._latest().batches, partition).select(*self.fields)

    def note(self) -> str:
        """Return the latest commit's note, or an empty string if there is none."""
        return self._latest().note

    def append(
        self, label: str, df: DataFrame, note: str = "", check: Validator | None = None
    ) -> None:
        """Append rows, committing them atomically with `note`, a short metadata string.

        `check` validates the written rows before the commit. If it raises `InputRefused`, the
        write is rolled back.
        """
        self._add(label, df, note, lit(False), check)

    def replace(self, label: str, df: DataFrame, note: str = "") -> None:
        """Overwrite the table with `df`."""
        if not self.has(label):
            self._commit(self._latest(), label, self._typed(df), note, kept=[])

    def upsert(
        self, label: str, df: DataFrame, note: str = "", expired: Column | None = None
    ) -> None:
        """Insert rows with new keys and update existing ones. Keys must be unique in `df`.

        Existing rows that match `expired` may be dropped during compaction.
        """
        self._add(label, df, note, lit(False) if expired is None else expired)

    def _add(
        self,
        label: str,
        df: DataFrame,
        note: str,
        expired: Column,
        check: Validator | None = None,
    ) -> None:
        if self.has(label):
            return
        latest, df = self._latest(), self._typed(df)
        retained_batches = self._worth_keeping(latest.batches)
        if batches_to_compact := latest.batches[len(retained_batches) :]:
            existing_df = self._current(batches_to_compact)
            # While older batches remain, dropping a row could expose the version it superseded.
            existing_df = (
                existing_df if retained_batches else existing_df.filter(~expired)
            )
            df = df.unionByName(
                existing_df.join(df, list(self.key), "left_anti")
                if self.key
                else existing_df
            )
        self._commit(latest, label, df, note, retained_batches, check)

    def _worth_keeping(self, batches: list[int]) -> list[int]:
        """Return the batches to exclude from compaction on the next write."""
        if len(batches) < self.most_batches:
            return batches
        sizes = [size_in_bytes(self.spark, self._folder(number)) for number in batches]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return batches[: next(compactable_indices, -1)]

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(col(name).cast(dtype) for name, dtype in self.fields.items())
        )

    def _versions(self, batches: list[int], partition: str = "") -> DataFrame:
        paths = [f"{self._folder(number)}/{partition}" for number in batches]
        if partition:
            paths = [path for path in paths if exists(self.spark, path)]
        fields = self.fields | {"batch": "int"}
        if not paths:
            return empty_dataframe(self.spark, fields)
        return (
            self.spark.read.schema(to_ddl(fields))
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _current(self, batches: list[int], keys: DataFrame | None = None) -> DataFrame:
        df = self._versions(batches)
        if keys is not None:
            df = df.join(
                keys, [name for name in self.key if name in keys.columns], "left_semi"
            )
        if self.key and len(batches) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(desc("batch"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.select(*self.fields)

    def _commit(
        self,
        latest: _Manifest,
        label: str,
        df: DataFrame,
        note: str,
        kept: list[int],
        check: Validator | None = None,
    ) -> None:
        # An interrupted job may have left an orphaned directory with the next batch number.
        candidates = count(max(latest.batches, default=-1) + 1)
        number = next(n for n in candidates if not exists(self.spark, self._folder(n)))
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(self._folder(number), partitionBy=list(self.partition_by))
        _local_writes[self.path][number] = time.monotonic()
        try:
            if check:
                check(self._versions([number]))
        except InputRefused:
            self._remove_own(number)
            raise

        # Record the label's version first. It is committed only if that manifest has this label.
        manifest = _Manifest(latest.version + 1, label, note, [*kept, number])
        write_text(self.spark, self._claim_path(label), str(manifest.version))
        temp_path = f"{self.path}/_commits/draft-{number}"
        write_text(self.spark, temp_path, json.dumps(manifest._asdict()))
        move(self.spark, temp_path, self._manifest_path(manifest.version))
        self._remove_expired(just_used={*latest.batches, number})

    def _remove_expired(self, just_used: set[int]) -> None:
        last_used = _local_writes[self.path]
        now = time.monotonic()
        for number, last_used_at in list(last_used.items()):
            if number in just_used:
                last_used[number] = now
            elif now - last_used_at >= self.retention.total_seconds():
                self._remove_own(number)

    def _remove_own(self, number: int) -> None:
        del _local_writes[self.path][number]
        fs, hadoop_path = locate(self.spark, self._folder(number))
        fs.delete(hadoop_path, True)

    def _latest(self) -> _Manifest:
        """Find the latest manifest by exponential search, as versions are contiguous from 1."""
        upper_bound = next(
            2**power for power in count() if not self._is_committed(2**power)
        )
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda v: not self._is_committed(v),
        )
        return (
            self._manifest(first_missing - 1)
            if first_missing > 1
            else _Manifest(0, "", "", [])
        )

    def _is_committed(self, version: int) -> bool:
        return version > 0 and exists(self.spark, self._manifest_path(version))

    def _manifest(self, version: int) -> _Manifest:
        return _Manifest(
            **json.loads(read_text(self.spark, self._manifest_path(version)))
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:09d}"

    def _claim_path(self, label: str) -> str:
        return f"{self.path}/_labels/of-{quote(label, safe='')}"

    def _folder(self, number: int) -> str:
        return f"{self.path}/batch={number}"
