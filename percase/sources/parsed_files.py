"""Shared helpers for the payroll, goal and time clock readers.

Each reader turns a table of files into *parsed files*: one row per file, with either an array of
``entries`` or the ``reason`` the whole file was rejected. Parsing requires no shuffle and also
works on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.functions.arrays import bind, record
from percase.operators.sizing import file_count
from percase.storage.folders import Location, checkpoint, replace_output

# Later files restate and correct earlier ones.
FILE_ORDER = ["saved_at", "file_id"]


def build_parse_result(
    content_column: str, reason: Column, entries: Column, **extra_fields: Column
) -> Column:
    """Build a file's parse result struct. A rejected file keeps its content and has no entries."""

    def build_struct(rejection_reason: Column) -> Column:
        rejected_content = {
            content_column: F.when(rejection_reason.isNotNull(), F.col(content_column))
        }
        return record(
            **extra_fields,
            reason=rejection_reason,
            entries=F.when(rejection_reason.isNull(), entries),
            **rejected_content,
        )

    return bind(reason, build_struct)


def parse_files(files: DataFrame, parse_result: Column) -> DataFrame:
    """Parse each file by evaluating an expression from :func:`build_parse_result`."""
    # A generator blocks predicate pushdown, so downstream filters cannot repeat the parsing.
    parsed = F.inline(F.array(parse_result))
    return _repartition_if_needed(files).select(
        "file_id", "saved_at", "file_kind", "file_name", parsed
    )


def explode_entries(parsed: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per entry in the accepted files."""
    return parsed.select(*file_columns, F.inline("entries"))


def quarantine_rejected(parsed: DataFrame, quarantine: Location) -> DataFrame:
    """Overwrite ``quarantine`` with the rejected files, including their content and reason.

    Returns all parsed files, checkpointed so that downstream steps do not parse them again.
    """
    parsed = checkpoint(parsed)
    rejected = parsed.filter(F.col("reason").isNotNull()).drop("entries")
    replace_output(rejected.write.format("parquet"), quarantine)
    return parsed


def _repartition_if_needed(files: DataFrame) -> DataFrame:
    """Repartition across all cores if the table has too few data files to use them.

    Parsing costs far more than reading, and text compresses so well that one small Parquet file
    can take minutes to parse. A table with at least one data file per core is returned unchanged.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.isStreaming or file_count(files) >= cores:
        return files
    return files.repartition(cores, "file_id")
