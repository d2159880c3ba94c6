"""Roll up measures into cross-site totals and year-to-date summary rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percase.columns import SITE, TOTAL
from percase.functions.numbers import (
    ordered_window_sum,
    sum_columns_or_zero,
    weighted_mean,
)
from percase.functions.text import normalize_code


def is_total(label: str = TOTAL) -> Column:
    """Check whether the site equals the total label, ignoring case and padding. Never null."""
    return normalize_code(SITE).eqNullSafe(label.upper())


def add_total_rows(
    rows: DataFrame,
    keys: Sequence[str],
    summed: Sequence[str],
    averaged: Sequence[str] = (),
    label: str = TOTAL,
) -> DataFrame:
    """Replace existing total rows with one computed total per group of ``keys``.

    ``rows`` must have one row per group and site; those rows keep their values. A total holds the
    sums of ``summed`` (0 if all null) and the unweighted means of ``averaged``. Groups with a null
    key get no total. Grouping sets do this in one pass with partial aggregation, so a group may
    span any number of sites.
    """
    is_total_row = F.grouping(SITE) == 1
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    measures = [
        F.when(is_total_row, total).otherwise(F.sum(name)).alias(name)
        for name, total in zip(summed, sum_columns_or_zero(*summed), strict=True)
    ]
    return (
        rows.filter(~is_total(label))
        .groupingSets([[*keys, SITE], [*keys]], *keys, SITE)
        .agg(
            is_total_row.alias("_total"),
            *measures,
            *[F.avg(name).alias(name) for name in averaged],
        )
        .filter(~(F.col("_total") & has_null_key))
        .withColumn(SITE, F.when(F.col("_total"), label).otherwise(F.col(SITE)))
        .drop("_total")
    )


def sum_into_total_rows(
    rows: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Set ``measure`` on each existing total row to the sum over its group's few main sites."""
    site_sum = ordered_window_sum(
        F.when(~is_total(), F.col(measure)), Window.partitionBy(*keys)
    )
    return rows.withColumn(
        measure, F.when(is_total(), F.zeroifnull(site_sum)).otherwise(F.col(measure))
    )


def add_summary_rows(
    weekly_df: DataFrame,
    keys: Sequence[str],
    summed: Sequence[str],
    rates: Mapping[str, Column],
    goals: Sequence[str],
    weight: Column | str,
) -> DataFrame:
    """Set ``row_type`` to ``WEEK`` on the input and append one ``YTD`` row per group of ``keys``.

    Measures are summed independently, so a week without payroll lowers cost per case. ``rates``
    are computed from those sums, and each goal is averaged over the weeks that have it, weighted
    by ``weight``. All other columns of a summary row, including the week, are null.
    """
    summaries = (
        weekly_df.groupBy(*keys)
        .agg(
            F.lit("YTD").alias("row_type"),
            *sum_columns_or_zero(*summed),
            *[weighted_mean(goal, weight).alias(goal) for goal in goals],
        )
        .withColumns(dict(rates))
    )
    detail_rows = weekly_df.withColumn("row_type", F.lit("WEEK"))
    return detail_rows.unionByName(summaries, allowMissingColumns=True)
