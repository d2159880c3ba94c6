"""Pivot and unpivot sites, and expand validity periods into weekly rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percase.columns import SITE, WEEK
from percase.functions.arrays import record
from percase.functions.dates import period_horizon
from percase.functions.text import named
from percase.operators.sizing import broadcast_if_small
from percase.storage.folders import checkpoint

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def pivot_sites(
    df: DataFrame, measure: str, site_to_column: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per week, summing ``measure`` into each listed site's column."""
    return df.groupBy(WEEK).agg(
        *[
            F.sum(F.when(F.col(SITE) == site, F.col(measure))).alias(col_name)
            for site, col_name in site_to_column.items()
        ]
    )


def unpivot_sites(
    wide_df: DataFrame, prefix: str, suffix_to_site: Mapping[str, str], measure: str
) -> DataFrame:
    """Unpivot the columns that start with ``prefix`` to one row per week and site.

    ``suffix_to_site`` is matched case-insensitively. Unmatched columns are dropped.
    """
    column_to_site = {
        (prefix + suffix).lower(): site for suffix, site in suffix_to_site.items()
    }
    site_structs = [
        record(
            **{
                SITE: F.lit(column_to_site[name.lower()]),
                measure: named(name).try_cast("double"),
            }
        )
        for name in wide_df.columns
        if name.lower() in column_to_site
    ]
    site_array = F.array(*site_structs).cast(
        f"array<struct<{SITE}: string, {measure}: double>>"
    )
    return wide_df.select(WEEK, F.inline(site_array))


def build_validity_intervals(
    df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Pair each distinct ``valid_from`` with a ``valid_to``: the next start or the period horizon.

    With ``date_range``, only overlapping intervals are returned. Regardless of input size, there
    is then at most one per day in the range, plus one that starts before it.
    """
    if not date_range:
        return _intervals_by_year(df)
    start, (first_day, last_day) = F.col("valid_from"), _date_range_bounds(date_range)
    in_range = F.collect_set(F.when(start.between(first_day, last_day), start))
    adjacent = F.array(
        F.max(F.when(start < first_day, start)), F.min(F.when(start > last_day, start))
    )
    start_dates = df.agg(
        F.sort_array(F.concat(in_range, F.array_compact(adjacent))).alias("anchors")
    )
    intervals = start_dates.select(_intervals_from_start_dates(F.lit(None)))
    return intervals.filter((start <= last_day) & (F.col("valid_to") > first_day))


def _intervals_by_year(df: DataFrame) -> DataFrame:
    """Build intervals per calendar year; only each year's first start enters the global window."""
    by_year = df.dropna(subset="valid_from").groupBy(F.year("valid_from").alias("year"))
    start_dates = by_year.agg(
        F.sort_array(F.collect_set("valid_from")).alias("anchors")
    )
    next_start = (
        F.lead(F.get("anchors", 0)).over(Window.orderBy("year")).alias("following")
    )
    with_next_start = start_dates.join(start_dates.select("year", next_start), "year")
    return with_next_start.select(_intervals_from_start_dates(F.col("following")))


def _intervals_from_start_dates(next_start: Column) -> Column:
    """Explode the sorted ``anchors`` into intervals. The last ends at ``next_start``, if set."""

    def build_interval(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("anchors", index + 1), next_start, period_horizon(start))
        return record(valid_from=start, valid_to=end)

    return F.inline(F.transform("anchors", build_interval))


def expand_periods_to_weeks(
    df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Repeat each row every seven days from its ``valid_from`` until its period ends.

    Period boundaries are global: a period ends at the next ``valid_from`` of any row, so a site
    missing from a period has no rows in it. Weeks outside ``date_range`` are never generated, so a
    mistyped year adds no work there. ``df`` is read twice and should be materialized or cheap to
    recompute.
    """
    first_day, last_day = _date_range_bounds(date_range)
    skipped_weeks = F.greatest(
        F.ceil(F.datediff(first_day, "valid_from") / 7), F.lit(0)
    ).cast("int")
    start = F.date_add("valid_from", 7 * skipped_weeks)
    end = F.least(F.date_sub("valid_to", 1), last_day)
    weeks = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 7 DAYS")))
    intervals = build_validity_intervals(df, date_range)
    # A date range bounds the number of periods. Without one, it depends on manually entered data.
    periods = (
        F.broadcast(intervals)
        if date_range
        else broadcast_if_small(checkpoint(intervals))
    )
    return df.join(periods, "valid_from").withColumn(WEEK, F.explode(weeks))


def _date_range_bounds(date_range: DateRange | None) -> list[Column]:
    return [
        F.lit(str(day)).cast("date")
        for day in date_range or ("-99999-01-01", "+99999-01-01")
    ]
