"""Validate, clean, reorder and profile DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from percase.functions.arrays import record
from percase.functions.numbers import round_even
from percase.functions.text import named, strip_to_null


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing the missing required columns, if there are any."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order, filling missing ones with null and dropping extras."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (
                named(field.name)
                if field.name in existing_columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in StructType.fromDDL(schema)
        ]
    )


def fixed_layout_columns(df: DataFrame, headers: Mapping[str, str]) -> list[Column]:
    """Return each column in ``headers`` in order, aliased to its header; missing ones are null."""
    existing_columns = set(df.columns)
    return [
        (named(name) if name in existing_columns else F.lit(None).cast("string")).alias(
            header
        )
        for name, header in headers.items()
    ]


def flexible_layout_columns(df: DataFrame, headers: Mapping[str, str]) -> list[Column]:
    """Return the existing columns in ``headers``, aliased to their headers, then all the others."""
    existing_columns = df.columns
    aliased = [
        named(name).alias(header)
        for name, header in headers.items()
        if name in existing_columns
    ]
    return aliased + [named(name) for name in existing_columns if name not in headers]


def drop_blank_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trim string keys and drop rows with any null or blank key, including fully empty rows."""
    string_keys = [
        name for name, dtype in df.dtypes if name in keys and dtype == "string"
    ]
    return df.withColumns({name: strip_to_null(name) for name in string_keys}).dropna(
        subset=list(keys)
    )


def round_measures(df: DataFrame, places: int) -> DataFrame:
    """Round every floating-point column to ``places`` decimals using half-even rounding."""
    measures = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: round_even(named(name), places) for name in measures})


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return the data type, row count and non-null count per group and column, in a single pass.

    Without grouping, an empty DataFrame still yields one row per column. ``extra_aggs`` are
    additional aggregates computed for each group.
    """
    dtypes = dict(df.dtypes)
    column_stats = [
        record(
            column_name=F.lit(name),
            data_type=F.lit(dtypes[name]),
            non_null_count=F.count(named(name)),
        )
        for name in columns
    ]
    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.array(*column_stats).alias("counts"),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
        .select("*", F.inline("counts"))
        .select(
            *by, "column_name", "data_type", "row_count", "non_null_count", *extra_aggs
        )
    )
