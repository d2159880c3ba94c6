"""Detect source table changes between runs using file listings rather than a time watermark."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.sources.tables import SCHEMAS, Tables
from percase.storage.folders import Location, load_table, save_table

# Lineage columns: a row's delivery number and the hash of its source file path.
DELIVERY = "delivery"
SOURCE_FILE = "source_file"

_FILE_KEY = ["path", "version"]
_LISTING_SCHEMA = f"path string, version bigint, {SOURCE_FILE} bigint, withdraws int"


class DeliveryLog:
    """Track the files added or removed between runs as numbered manifests in ``folder``.

    A stored table is tracked by listing its Parquet files without opening them: a file counts as
    rewritten if its size or modification time has changed. A table passed as a DataFrame is
    tracked by ``file_id`` if it has one, and is otherwise treated as a single file.
    """

    def __init__(self, folder: Location, tables: Tables, table_name: str) -> None:
        self._folder = folder
        self._tables = tables
        self._name = table_name

    def record(self, delivery_number: int, *, revisable: bool = False) -> bool:
        """Record the changes since earlier deliveries and return whether there are any.

        Delivery numbers start at 1. Reusing one overwrites its manifest, which is only safe before
        any of its rows have been applied. If ``revisable``, deleted files are retracted, and
        rewritten files are retracted and re-added. Otherwise both raise an error, because their
        rows have already been counted and may reappear in a new file.
        """
        current_files = self._listing()
        changes = current_files.withColumn("withdraws", F.lit(None).cast("int"))
        if delivery_number > 1:
            known_files = self._known_before(delivery_number)
            removed_files = known_files.join(
                current_files, _FILE_KEY, "left_anti"
            ).withColumnRenamed(DELIVERY, "withdraws")
            if not revisable:
                _require_files_unchanged(removed_files)
            changes = changes.join(known_files, _FILE_KEY, "left_anti").unionByName(
                removed_files
            )
        return not save_table(changes, self._list(delivery_number)).isEmpty()

    def rows(self, delivery_number: int, *, with_file: bool = False) -> DataFrame:
        """Read only a delivery's new files, adding ``source_file`` if ``with_file`` is set.

        File paths are collected to the driver, which needs them to plan the scan anyway.
        """
        new_files = load_table(self._list(delivery_number), _LISTING_SCHEMA).filter(
            F.col("withdraws").isNull()
        )
        if self._tables.path(self._name):
            paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
                for row in new_files.collect()
            ]
            df = self._tables.spark.read.schema(SCHEMAS[self._name]).parquet(*paths)
            return df.withColumn(SOURCE_FILE, _source_file_hash()) if with_file else df
        df = self._tables[self._name].withColumn(
            SOURCE_FILE, F.xxhash64(self._given_path())
        )
        df = df.join(new_files, SOURCE_FILE, "left_semi").select(df.columns)
        return df if with_file else df.drop(SOURCE_FILE)

    def withdrawn(self, first_delivery: int, last_delivery: int) -> DataFrame:
        """Return each ``source_file`` these deliveries retracted and its original ``delivery``."""
        manifests = self._lists().filter(
            F.col(DELIVERY).between(first_delivery, last_delivery)
        )
        return manifests.select(
            SOURCE_FILE, F.col("withdraws").alias(DELIVERY)
        ).dropna()

    def _known_before(self, delivery_number: int) -> DataFrame:
        is_new = F.col("withdraws").isNull()
        return (
            self._lists()
            .filter(F.col(DELIVERY) < delivery_number)
            .groupBy(*_FILE_KEY, SOURCE_FILE)
            .agg(F.max_by(F.when(is_new, F.col(DELIVERY)), DELIVERY).alias(DELIVERY))
            .dropna(subset=DELIVERY)
        )

    def _list(self, delivery_number: int) -> Location:
        return delivery_folder(self._folder, delivery_number)

    def _lists(self) -> DataFrame:
        return load_table(self._folder, f"{_LISTING_SCHEMA}, {DELIVERY} int")

    def _given_path(self) -> Column:
        has_file_id = "file_id" in self._tables[self._name].columns
        return F.col("file_id").cast("string") if has_file_id else F.lit(self._name)

    def _listing(self) -> DataFrame:
        if path := self._tables.path(self._name):
            return _stored_files(self._tables.spark, path)
        if "file_id" in (df := self._tables[self._name]).columns:
            listing = df.select(self._given_path(), F.xxhash64("saved_at"))
        else:
            checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(28)"))
            listing = df.agg(self._given_path(), F.xxhash64(checksum))
        return listing.toDF(*_FILE_KEY).withColumn(SOURCE_FILE, F.xxhash64("path"))


class FileWatch:
    """Validate that the folder at ``path`` is append-only.

    At most two file listings are kept in ``state_folder``. Each new listing overwrites the older
    one, so an interrupted write leaves the other intact.
    """

    def __init__(self, state_folder: Location, path: str) -> None:
        self._notes, self._path = state_folder, path

    def look(self) -> None:
        """Raise if a previously seen file was deleted or modified; otherwise record new files."""
        current_files = _stored_files(self._notes.spark, self._path)

        def count_listed_files(slot: Location) -> int:
            return (
                load_table(slot, current_files.schema).count()
                if (slot / "_SUCCESS").exists()
                else 0
            )

        slots = sorted(
            (count_listed_files(self._notes / name), name)
            for name in ("seen-a", "seen-b")
        )
        (_, older_slot), (known_count, newer_slot) = slots
        if known_count:
            known_files = load_table(self._notes / newer_slot, current_files.schema)
            _require_files_unchanged(
                known_files.join(current_files, _FILE_KEY, "left_anti")
            )
        if current_files.count() > known_count:
            save_table(current_files, self._notes / older_slot)


def delivery_folder(table: Location, delivery_number: int) -> Location:
    """Return a delivery's partition folder in a table partitioned by delivery."""
    return table / f"{DELIVERY}={delivery_number}"


def _require_files_unchanged(changed_files: DataFrame) -> None:
    if changed := changed_files.head():
        raise ValueError(
            f"{changed.path} is gone or has changed since it was merged; deliver new rows"
            " in new files, or start again with a new output folder"
        )


def _stored_files(spark: SparkSession, path: str) -> DataFrame:
    version = F.xxhash64("length", "modificationTime")
    files = spark.read.load(path, "binaryFile").select(
        "path", version, _source_file_hash()
    )
    # Without coalescing, Spark would launch a task per 128 MB even though no content is read.
    return files.coalesce(spark.sparkContext.defaultParallelism).toDF(
        *_FILE_KEY, SOURCE_FILE
    )


def _source_file_hash() -> Column:
    return F.xxhash64("_metadata.file_path")
