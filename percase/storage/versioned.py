"""Versioned Parquet tables that apply each input batch exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from percase.operators.sizing import estimate_size_bytes
from percase.storage.commits import CommitLog
from percase.storage.folders import Location, empty_table

# Up to this size, a full table rewrite is faster than finding the segments a batch affects.
REWRITE_WHOLE_BYTES = 4 * 2**20
# Superseded files are retained for this many commits so that in-flight reads can finish.
RETAINED_COMMITS = 10

_SEGMENT = "segment"


def by_quarter(date_col: str) -> Column:
    """Return a segment expression that partitions by the calendar quarter of ``date_col``."""
    return F.year(date_col) * 10 + F.quarter(date_col)


def batch_folder(table: Location, batch_id: int) -> Location:
    """Return a batch's folder in an append-only table. Rewriting a batch overwrites it."""
    return table / f"batch={batch_id}"


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the :class:`VersionedTable` at ``path``, for read-only callers."""
    folder = Location(spark, path)
    last_commit = CommitLog(folder).last()
    if not last_commit:
        raise FileNotFoundError(f"nothing has been committed to {folder.path}")
    return VersionedTable(folder, last_commit["schema"]).read()


class VersionedTable:
    """A Parquet table that remains readable while a batch is merged into it.

    A merge writes new Parquet files and then publishes a small commit file listing the applied
    batches and the folder of each segment (partition). A failure before the commit leaves the
    previous version current, and already committed batches are skipped. For large tables, only the
    segments affected by a batch are read and rewritten. Concurrent writers are not supported. A
    writer vacuums the superseded versions that it wrote itself, but not those of earlier runs.

    Args:
        folder: Storage location of the table.
        schema: Table schema as a DDL string.
        segment: Partition expression derived from the table's key. Must be a non-null integer with
            bounded cardinality.

    Attributes:
        applied_batches: IDs of the committed batches.
        bookmark: Input offset recorded by the last batch; any JSON value.
    """

    def __init__(
        self, folder: Location, schema: str, segment: Column | None = None
    ) -> None:
        self.folder = folder
        self._schema = StructType.fromDDL(schema)
        self._segment = F.lit(0) if segment is None else segment
        self._log = CommitLog(folder)
        last_commit = self._log.last()
        if (
            last_commit
            and StructType.fromDDL(last_commit["schema"]).names != self._schema.names
        ):
            raise ValueError(
                f"{folder.path} holds other columns; rebuild in a new folder"
            )
        self.applied_batches = {
            i for bounds in last_commit.get("batches", []) for i in range(*bounds)
        }
        self.bookmark = last_commit.get("bookmark")
        self._segments: dict[str, str] = last_commit.get("segments", {})
        # Maps each version written by this instance to the last commit number that referenced it.
        self._own_versions: dict[str, int] = {}

    def read(self) -> DataFrame:
        """Read the table as of its latest commit. The result is empty before the first commit."""
        return self._read_segments(self._segments)

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        bookmark: Any = None,
        row_filter: Column | None = None,
    ) -> None:
        """Upsert a batch into the table, unless it has already been applied.

        ``combine`` reduces rows to one per key. Its input is the union of batch rows and its own
        previous output, with columns missing from either side filled with null. Merged rows that
        do not satisfy ``row_filter`` are deleted.
        """
        if batch_id in self.applied_batches:
            return
        current_df = self.read()
        row_filter = F.lit(True) if row_filter is None else row_filter
        if estimate_size_bytes(current_df) <= REWRITE_WHOLE_BYTES:
            merged_df = combine(
                current_df.unionByName(changes_df, allowMissingColumns=True)
            )
            self._commit(batch_id, self._write(merged_df.filter(row_filter)), bookmark)
            return
        changes_df = combine(
            current_df.limit(0).unionByName(changes_df, allowMissingColumns=True)
        ).persist()
        try:
            affected = [
                str(row[0])
                for row in changes_df.select(self._segment).distinct().collect()
            ]
            merged_df = combine(self._read_segments(affected).unionByName(changes_df))
            unaffected = {
                name: path
                for name, path in self._segments.items()
                if name not in affected
            }
            self._commit(
                batch_id,
                unaffected | self._write(merged_df.filter(row_filter)),
                bookmark,
            )
        finally:
            changes_df.unpersist()

    def replace(self, batch_id: int, df: DataFrame, bookmark: Any = None) -> None:
        """Overwrite the table with ``df``, unless the batch has already been applied."""
        if batch_id not in self.applied_batches:
            self._commit(batch_id, self._write(df), bookmark)

    def _read_segments(self, segments: Iterable[str]) -> DataFrame:
        spark = self.folder.spark
        paths = [
            (self.folder / self._segments[s]).path
            for s in segments
            if s in self._segments
        ]
        if paths:
            return spark.read.schema(self._schema).parquet(*paths)
        return empty_table(spark, self._schema)

    def _write(self, df: DataFrame) -> dict[str, str]:
        version = f"version-{len(self.applied_batches):08d}-{uuid.uuid4().hex[:8]}"
        self._own_versions[version] = len(self.applied_batches)
        target = self.folder / version
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self._schema]
        segmented_df = df.select(*typed_cols, self._segment.alias(_SEGMENT))
        # Rebalance to avoid writing one file per task per segment. Large segments are still split.
        segmented_df.hint("rebalance", _SEGMENT).write.partitionBy(_SEGMENT).parquet(
            target.path
        )
        return {
            name.removeprefix(f"{_SEGMENT}="): f"{version}/{name}"
            for name in target.names()
            if name.startswith(f"{_SEGMENT}=")
        }

    def _commit(self, batch_id: int, segments: dict[str, str], bookmark: Any) -> None:
        commit_number = len(self.applied_batches)
        commit = {
            "schema": self._schema.toDDL(),
            "batches": _consecutive_ranges(self.applied_batches | {batch_id}),
            "bookmark": bookmark,
            "segments": segments,
        }
        self._log.append(commit)
        self.applied_batches.add(batch_id)
        self.bookmark, self._segments = bookmark, segments

        active_versions = {path.partition("/")[0] for path in segments.values()}
        for version, last_used in list(self._own_versions.items()):
            if version in active_versions:
                self._own_versions[version] = commit_number
            elif commit_number - last_used > RETAINED_COMMITS:
                (self.folder / version).remove()
                del self._own_versions[version]


def _consecutive_ranges(numbers: set[int]) -> list[tuple[int, int]]:
    """Return the half-open ``[start, end)`` range of each run of consecutive numbers."""
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    ends = sorted(number + 1 for number in numbers if number + 1 not in numbers)
    return list(zip(starts, ends, strict=True))
