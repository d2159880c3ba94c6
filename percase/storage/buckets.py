"""Parquet tables bucketed and sorted by a join key, so they can be joined without a shuffle."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from percase.storage.folders import Location, require_replaceable


@dataclass(frozen=True)
class Bucketing:
    """A table's bucketing specification. Spark tracks bucketing only for catalog tables.

    The tables registered here are external: they point to a folder and never own its files.
    """

    keys: tuple[str, ...]
    buckets: int

    def write(self, df: DataFrame, target: Location) -> None:
        """Overwrite ``target`` with one sorted file per non-empty bucket."""
        require_replaceable(target)
        name = f"percase_{uuid.uuid4().hex}"
        writer = df.repartition(self.buckets, *self.keys).write
        writer.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).saveAsTable(
            name, "parquet", "overwrite", path=target.uri_path
        )
        target.spark.sql(f"DROP TABLE {name}")

    def read(
        self, source: Location, schema: str, partition_column: str, name: str
    ) -> DataFrame:
        """Register and read ``source`` as catalog table ``name``, with subfolders as partitions."""
        spark, keys = source.spark, ", ".join(self.keys)
        path = source.uri_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet"
            f" PARTITIONED BY ({partition_column}) CLUSTERED BY ({keys}) SORTED BY ({keys})"
            f" INTO {self.buckets:d} BUCKETS LOCATION '{path}'"
        )
        spark.catalog.recoverPartitions(name)
        return spark.table(name)
