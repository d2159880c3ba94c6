"""Estimate and measure DataFrame sizes to choose between plans for small and large data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES_PER_FIELD = 8


def file_count(df: DataFrame) -> int:
    """Return the number of input files without transferring their names to Python."""
    return len(df._jdf.inputFiles())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes. Runs no job, but ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a DataFrame with a flat schema in one pass."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(_BYTES_PER_FIELD * (1 + len(df.columns))))
    return df.agg(F.sum(row_bytes)).head()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    Rows that seem too large are measured, since a filter may have left few of a large table. That
    costs little beside the shuffle of a fact table, which it can save.
    """
    threshold = _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return threshold >= 0 and (
        estimate_size_bytes(df) <= threshold or measure_size_bytes(df) <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the threshold. The input should be materialized."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``10485760``, ``10m``, ``10MB`` or ``-1``, to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
