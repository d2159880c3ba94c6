"""Read and write reports partitioned by year and site, analogous to workbooks and sheets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.storage.csv_files import READ_OPTIONS, WRITE_OPTIONS
from percase.storage.folders import Location, replace_output

FileFormat = Literal["parquet", "csv"]


def write_parts(
    rows: DataFrame,
    target: Location,
    part_by: Sequence[str],
    order_by: Sequence[Column | str],
    file_format: FileFormat = "parquet",
) -> None:
    """Overwrite the report at ``target`` with one sorted file per ``part_by`` partition.

    A partition holds one site's weekly rows, so its size is bounded by the number of weeks.
    Existing partitions with no new rows are deleted, regardless of the session's overwrite mode.
    """
    writer = (
        rows.repartition(target.spark.sparkContext.defaultParallelism, *part_by)
        .sortWithinPartitions(*part_by, *order_by)
        .write.format(file_format)
        .options(**(WRITE_OPTIONS if file_format == "csv" else {}))
        .partitionBy(*part_by)
    )
    replace_output(writer, target)


def read_partitions(
    source: Location,
    schema: str,
    only: Mapping[str, Any] | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read a report using ``schema``, which must include the partition columns.

    If ``only`` is given, non-matching partitions are pruned.
    """
    options = READ_OPTIONS if file_format == "csv" else {}
    df = (
        source.spark.read.schema(schema)
        .options(**options)
        .load(source.path, file_format)
    )
    for name, value in (only or {}).items():
        df = df.filter(F.col(name) == value)
    return df
