"""Fiscal years and week numbers, derived from a mapping of fiscal year start dates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from percase.functions.text import as_column, map_lookup

YearStarts = Mapping[int, date]

# 4-4-5 calendar: each quarter has periods of four, four and five weeks.
WEEKS_BEFORE_PERIOD = [
    13 * quarter + weeks for quarter in range(4) for weeks in (0, 4, 8)
]


def fiscal_year_bounds(year: int, starts: YearStarts) -> tuple[date, date]:
    """Return a year's start and exclusive end, assuming 366 days if the next start is unknown."""
    return starts[year], starts.get(year + 1, starts[year] + timedelta(days=366))


def fiscal_calendar_bounds(starts: YearStarts) -> tuple[date, date]:
    """Return the first and last dates of the fiscal calendar, both inclusive."""
    ends = [fiscal_year_bounds(year, starts)[1] - timedelta(days=1) for year in starts]
    return min(starts.values(), default=date.max), max(ends, default=date.min)


def fiscal_year(day: Column | str, starts: YearStarts) -> Column:
    """Return the fiscal year containing ``day``, or null if there is none."""
    day = as_column(day)
    year_expr = F.lit(None).cast("int")
    for year in sorted(starts):
        start, end = fiscal_year_bounds(year, starts)
        year_expr = F.when((day >= start) & (day < end), year).otherwise(year_expr)
    return year_expr


def week_start_error(
    year: Column | str, week: Column | str, starts: YearStarts
) -> Column:
    """Return an error code if ``week`` is not a valid week start for ``year``, otherwise null."""
    day_offset = _days_into_year(year, week, starts)
    return (
        F.when(as_column(week).isNull(), "no_date")
        .when(day_offset.isNull(), "unknown_year")
        .when(day_offset < 0, "before_start")
        .when(day_offset % 7 != 0, "off_boundary")
    )


def week_number(
    year: Column | str, week: Column | str, starts: YearStarts, *, strict: bool = True
) -> Column:
    """Return the 1-based fiscal week number, with no upper limit.

    A date rejected by :func:`week_start_error` fails the job if ``strict``, and otherwise is null.
    """
    error = week_start_error(year, week, starts)
    week_num = F.when(
        error.isNull(), (_days_into_year(year, week, starts) / 7).cast("int") + 1
    )
    if not strict:
        return week_num
    message = F.format_string(
        "%s is no week of fiscal year %s: %s",
        as_column(week).cast("string"),
        year,
        error,
    )
    return week_num.otherwise(F.raise_error(message))


def period_number(week_num: Column | str) -> Column:
    """Return the fiscal period (1-12) for a week number. Week 53 belongs to period 12."""
    week = as_column(week_num)
    return F.size(F.filter(F.lit(WEEKS_BEFORE_PERIOD), lambda offset: offset < week))


def _days_into_year(
    year: Column | str, day: Column | str, starts: YearStarts
) -> Column:
    return F.datediff(day, map_lookup(year, starts))
