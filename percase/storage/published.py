"""Publish a partitioned report atomically, rewriting only the partitions that changed."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from percase.storage.commits import CommitLog
from percase.storage.folders import Location, checkpoint, empty_table, load_table
from percase.storage.report_parts import write_parts

PartitionFilter = Mapping[str, Any] | None


class PartitionedReport:
    """A partitioned report in which each publication, or *run*, writes only changed partitions.

    A run writes its partitions to its own folder, then appends a single commit that maps each
    partition to its folder. Files are never modified or deleted, so readers always see a consistent
    snapshot of one run, and every earlier run remains readable. The partition count must be low,
    and each partition no larger than one year of data for one site.
    """

    def __init__(self, folder: Location, part_by: Sequence[str]) -> None:
        self._folder = folder
        self._part_by = part_by
        self._log = CommitLog(folder)

    def publish(
        self, df: DataFrame, order_by: Sequence[Column], only: PartitionFilter = None
    ) -> int:
        """Publish ``df`` as the current report and return the 1-based run number.

        If ``only`` is given, publish just the matching partitions and leave the rest unchanged.
        """
        df = checkpoint(self._selected(df, only))
        run = len(self._log) + 1
        digests = self._digests(df)
        folder = f"run-{run:06d}-{uuid.uuid4().hex[:8]}"
        previous = _get_stored_partitions(self._log.last())
        partitions = {}
        for key, entry in previous.items():
            is_unchanged = digests.get(key) == entry["digest"] or not _matches_filter(
                key, only
            )
            partitions[key] = (
                entry | {"action": "kept"} if is_unchanged else {"action": "removed"}
            )
        changed_keys = [
            key for key in digests if partitions.get(key, {}).get("action") != "kept"
        ]
        for key in changed_keys:
            action = "replaced" if key in previous else "added"
            partitions[key] = {
                "action": action,
                "folder": folder,
                "digest": digests[key],
            }
        if changed_keys:
            changed_df = df.filter(self._name().isin(changed_keys))
            write_parts(changed_df, self._folder / folder, self._part_by, order_by)
        self._log.append(
            {"run": run, "schema": df.schema.toNullable().toDDL(), "parts": partitions}
        )
        return run

    def read(self, only: PartitionFilter = None, run: int | None = None) -> DataFrame:
        """Read the report as of ``run`` (default: latest), pruning partitions by ``only``."""
        commit, keys_by_folder = self._commit(run), {}
        for key, entry in _get_stored_partitions(commit).items():
            if _matches_filter(key, only):
                keys_by_folder.setdefault(entry["folder"], []).append(key)
        df = empty_table(self._folder.spark, commit["schema"])
        for folder, keys in keys_by_folder.items():
            folder_df = load_table(self._folder / folder, commit["schema"])
            df = df.unionByName(folder_df.filter(self._name().isin(keys)))
        return df

    def actions(self, run: int | None = None) -> DataFrame:
        """Return a run's action on each old or new partition: added, replaced, kept or removed."""
        commit = self._commit(run)
        fields = StructType(
            [StructType.fromDDL(commit["schema"])[name] for name in self._part_by]
        )
        records = [json.loads(key) | entry for key, entry in commit["parts"].items()]
        actions = F.from_json(
            F.lit(json.dumps(records)), ArrayType(fields.add("action", "string"))
        )
        return self._folder.spark.range(0, 1, numPartitions=1).select(
            F.lit(commit["run"]).alias("run_no"), F.inline(actions)
        )

    def _commit(self, run: int | None) -> dict:
        run = len(self._log) if run is None else run
        if not 1 <= run <= len(self._log):
            raise FileNotFoundError(
                f"{self._folder.path} has {len(self._log)} runs published"
            )
        return self._log[run - 1]

    def _name(self) -> Column:
        return F.to_json(F.struct(*self._part_by))

    def _digests(self, df: DataFrame) -> dict[str, str]:
        """Compute a content hash for each partition, independent of row order."""
        normalized_zeros = {
            name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
        }
        json_df = df.withColumns(normalized_zeros).select(
            self._name(), F.to_json(F.struct("*"))
        )
        content = F.array_join(F.sort_array(F.collect_list("row")), "\n")
        return dict(
            json_df.toDF("part", "row")
            .groupBy("part")
            .agg(F.sha2(content, 256))
            .collect()
        )

    def _selected(self, df: DataFrame, only: PartitionFilter) -> DataFrame:
        for name, value in (only or {}).items():
            if name not in self._part_by:
                raise ValueError(f"parts are not told apart by {name}")
            df = df.filter(F.col(name) == value)
        return df


def _get_stored_partitions(commit: dict) -> dict[str, dict]:
    return {
        key: entry
        for key, entry in commit.get("parts", {}).items()
        if "folder" in entry
    }


def _matches_filter(partition_key: str, only: PartitionFilter) -> bool:
    return (only or {}).items() <= json.loads(partition_key).items()
