"""Intermediate tables in shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from percase.session import session_setting
from percase.storage.folders import load_table, resolve_output_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROWS_PER_FILE = 1_000_000


class ScratchDir:
    """A new directory for intermediate tables, deleted on exit when used as a context manager.

    For tables with only a few id columns, pass the approximate row count as ``narrow_rows``. The
    file count is then sized to the data, which avoids one small file per shuffle partition.
    """

    def __init__(self, spark: SparkSession, narrow_rows: int | None = None) -> None:
        self._folder = resolve_output_folder(spark)
        self._files = None
        if narrow_rows is not None:
            num_files = max(
                spark.sparkContext.defaultParallelism,
                narrow_rows // _NARROW_ROWS_PER_FILE,
            )
            if 4 * num_files < int(spark.conf.get("spark.sql.shuffle.partitions")):
                self._files = num_files

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files, and return the stored copy."""
        target = self._folder / uuid.uuid4().hex
        df = df.repartition(self._files) if self._files else df
        with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            df.write.parquet(target.path, compression="zstd")
        return load_table(target, df.schema)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and keep the files, since the caller's DataFrame reads from them."""
    return ScratchDir(df.sparkSession).store(df)
