"""Read folders of raw files into DataFrames matching the one-file-per-row source tables.

A file's ``saved_at`` is its modification time in UTC and its ``file_id`` is a hash of its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# By default, a time clock export's site code is the name of its parent folder.
SITE_PATH_PATTERN = r"([^/]+)/[^/]+$"


def read_document_folder(spark: SparkSession, folder: str, file_kind: str) -> DataFrame:
    """Recursively read UTF-8 ``payroll`` or ``goals`` files as ``labor_documents`` rows."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    text_without_bom = F.regexp_replace(text, "^\N{BYTE ORDER MARK}", "")
    return _read_files(spark, folder, file_kind, text_without_bom.alias("file_text"))


def read_export_folder(
    spark: SparkSession,
    folder: str,
    file_kind: str,
    site_pattern: str = SITE_PATH_PATTERN,
) -> DataFrame:
    """Recursively read ``timecard`` or ``daily_pay`` files as ``time_exports`` rows.

    The first capture group of ``site_pattern`` extracts the site code from the file path.
    """
    site = F.regexp_extract("path", site_pattern, 1).alias("warehouse")
    return _read_files(
        spark, folder, file_kind, site, F.col("content").alias("file_bytes")
    )


def _read_files(
    spark: SparkSession, folder: str, file_kind: str, *extra_columns: Column
) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    modified_at = F.col("modificationTime").cast("timestamp_ntz")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("saved_at"),
        F.lit(file_kind).alias("file_kind"),
        F.substring_index("path", "/", -1).alias("file_name"),
        *extra_columns,
    )
