"""Read source tables as streams and run jobs over their micro-batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.operators.sizing import file_count
from percase.session import session_settings
from percase.sources.deliveries import DeliveryLog, FileWatch
from percase.sources.tables import SCHEMAS, Source, Tables
from percase.storage.folders import (
    Location,
    Output,
    resolve_output_folder,
    replace_output,
)

PERIODS = ("week", "month", "quarter", "year")


@dataclass(frozen=True)
class Feed:
    """Input and trigger configuration for a streaming job.

    Attributes:
        inbox: Landing folder for new Parquet files, under ``<table>.parquet/``. If unset, the job
            replays the source table, and later runs pick up newly added files.
        files_per_batch: Maximum number of files per micro-batch.
        interval: Trigger interval for a long-running job, for example ``"1 minute"``. If unset,
            the job stops after processing all available input.
        replay_batches: Number of micro-batches to split a replay into. Large replays use more.
        inbox_expires: Whether old files are purged from the inbox, with their rows never
            redelivered. If false, the job fails before its next batch when a file is deleted or
            modified, because a compacted inbox would be double-counted.
    """

    inbox: str | None = None
    files_per_batch: int = 1_000
    interval: str | None = None
    replay_batches: int = 3
    inbox_expires: bool = False

    def __post_init__(self) -> None:
        if self.interval and not self.inbox:
            raise ValueError("only a job with an inbox can keep running")


REPLAY_FEED = Feed()


class StreamRun:
    """A streaming job's tables, feed and output folder. Reusing the folder resumes the job."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Output,
        job_name: str,
        feed: Feed,
    ) -> None:
        self.spark = spark
        self.tables = Tables.of(spark, source)
        self.folder = resolve_output_folder(spark, output) / job_name
        self._feed = feed
        self._watches: dict[str, FileWatch] = {}

    def open(self, name: str) -> DataFrame:
        """Open a source table as a stream, with no guarantee on batch order."""
        feed = self._feed
        if feed.inbox:
            path = f"{feed.inbox}/{name}.parquet"
            if not feed.inbox_expires:
                self._watches[name] = FileWatch(self.folder / "inbox" / name, path)
                self._watches[name].look()
            return self._read(name, path, feed.files_per_batch)
        path, num_new_files = self._replay(name)
        files_per_batch = (
            math.ceil(num_new_files / feed.replay_batches) or feed.files_per_batch
        )
        return self._read(name, path, min(files_per_batch, feed.files_per_batch))

    def open_by_period(
        self, name: str, arrival_col: str, period: str
    ) -> Iterator[DataFrame]:
        """Yield streams that replay a table in arrival order when consumed sequentially.

        Each stream is one micro-batch, of any size, with the rows that arrived in one calendar
        ``period``. Fully consumed streams are skipped on later runs. An inbox yields one stream.
        """
        if period not in PERIODS:
            raise ValueError(f"period must be one of {', '.join(PERIODS)}")
        if self._feed.inbox:
            yield self.open(name)
            return
        delivery_log, marker_dir, staging_dir, delivery_id = self._deliveries(name)
        if delivery_log.record(delivery_id):
            period_start = F.trunc(F.col(arrival_col).cast("date"), period)
            rebalanced_df = (
                delivery_log.rows(delivery_id)
                .withColumn("period", period_start)
                .hint("rebalance", "period")
            )
            writer = rebalanced_df.write.format("parquet").partitionBy("period")
            replace_output(writer, staging_dir / f"delivery-{delivery_id}")
            marker_dir.publish(f"taken-{delivery_id}", "")
            delivery_id += 1
        for delivery in (f"delivery-{i}" for i in range(1, delivery_id)):
            for partition in (
                p for p in (staging_dir / delivery).names() if p.startswith("period=")
            ):
                if not (marker_dir / f"followed-{delivery}-{partition}").exists():
                    yield self._read(
                        name, (staging_dir / delivery / partition / "*.parquet").path
                    )
                    marker_dir.publish(f"followed-{delivery}-{partition}", "")

    def open_idle(self, name: str) -> DataFrame:
        """Open a table's stream with no new data, so a query can finish its pending input."""
        return self._read(name, (self.folder / "idle-*").path)

    def _deliveries(self, name: str) -> tuple[DeliveryLog, Location, Location, int]:
        """Return a table's delivery log, marker folder, staging folder and next delivery ID."""
        marker_dir = self.folder / "deliveries" / name
        delivery_id = 1
        while (marker_dir / f"taken-{delivery_id}").exists():
            delivery_id += 1
        delivery_log = DeliveryLog(marker_dir / "files", self.tables, name)
        return delivery_log, marker_dir, self.folder / "replay" / name, delivery_id

    def _replay(self, name: str) -> tuple[str, int]:
        """Prepare a table for replay and return its read path and number of new files.

        Each run ingests the files added since the previous run. File-backed tables are normally
        read in place. A micro-batch cannot split a file, though, so if a table starts with too few
        files, regardless of size, each delivery is staged as more files. Tables that are not
        file-backed are staged too.
        """
        delivery_log, marker_dir, staging_dir, delivery_id = self._deliveries(name)
        path, num_files = self.tables.path(name), 0
        if delivery_log.record(
            delivery_id, revisable=not path and name == "labor_documents"
        ):
            df = delivery_log.rows(delivery_id)
            num_batches = self._feed.replay_batches
            num_files = file_count(df)
            if (
                not path
                or (delivery_id == 1 and num_files < num_batches)
                or staging_dir.exists()
            ):
                num_files = _copy(
                    df, staging_dir / f"delivery-{delivery_id}", num_batches
                )
        if num_files or delivery_id == 1:
            marker_dir.publish(f"taken-{delivery_id}", "")
        if not path or staging_dir.exists():
            return (staging_dir / "delivery-*").path, num_files
        # The streaming file source accepts a single file only as a glob pattern.
        return (
            f"{path[:-1]}[{path[-1]}]" if Location(self.spark, path).is_file() else path
        ), num_files

    def consume(
        self, apply_batch: Callable[[Tables, int], None], **streams: DataFrame
    ) -> None:
        """Run the streams, keyed by table name, as a single checkpointed query.

        ``apply_batch`` receives the source tables, with each streamed table limited to the current
        micro-batch, and the batch ID. It may receive the same batch again after a restart.
        """
        columns_by_table = {name: stream.columns for name, stream in streams.items()}
        tagged = [
            stream.withColumn("_table", F.lit(name)) for name, stream in streams.items()
        ]

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_tables = {
                name: batch_df.filter(F.col("_table") == name).select(columns)
                for name, columns in columns_by_table.items()
            }
            apply_batch(self.tables.replacing(**batch_tables), batch_id)

        self.follow(
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged),
            dispatch_batch,
        )

    def follow(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Run the job's single checkpointed query in append mode, with session ``settings``."""
        interval = self._feed.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            for validator in self._watches.values():
                validator.look()
            process_batch(batch_df, batch_id)

        with session_settings(self.spark, settings or {}):
            query = (
                # An availableNow query lists its inbox only at startup, so skip per-batch checks.
                stream.writeStream.foreachBatch(
                    validate_and_process if interval else process_batch
                )
                .outputMode("append")
                .option("checkpointLocation", (self.folder / "checkpoint").path)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _read(
        self, name: str, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        # By default, Spark ignores files with a timestamp over a week older than the newest file's.
        options = {"maxFileAge": "36500d"}
        options |= {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            self.spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
        )


def _copy(df: DataFrame, target: Location, num_files: int) -> int:
    """Write ``df`` as roughly ``num_files`` files or more, and return the actual file count."""
    writer = df.write.format("parquet").options(
        maxRecordsPerFile=-(-df.count() // num_files)
    )
    replace_output(writer, target)
    return sum(name.endswith(".parquet") for name in target.names())
