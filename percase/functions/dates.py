"""Date parsing for manually maintained files, and helpers for Sunday-to-Saturday weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from percase.functions.text import WHITESPACE_PATTERN, as_column

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = (
    r"(?:[T ]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?(?: ?[AaPp][Mm])?(?:Z|[+-]\d\d:?\d\d)?)?"
)


def parse_date(text: Column | str, *, allow_time: bool = False) -> Column:
    """Parse a valid yyyy-MM-dd or M/d/yyyy date, returning null for anything else.

    Surrounding whitespace is ignored. With ``allow_time``, a trailing time is accepted and dropped.
    The format is validated first because a plain cast would parse ``2025`` as January 1.
    """
    text = as_column(text)
    prefix = rf"^{WHITESPACE_PATTERN}*+"
    suffix = rf"{_TIME_OF_DAY if allow_time else ''}{WHITESPACE_PATTERN}*+\z"
    iso_pattern = rf"{prefix}({_YEAR}-\d\d-\d\d){suffix}"
    us_pattern = rf"{prefix}(\d\d?)/(\d\d?)/({_YEAR}){suffix}"
    return (
        F.when(text.rlike(iso_pattern), F.regexp_extract(text, iso_pattern, 1))
        .when(text.rlike(us_pattern), F.regexp_replace(text, us_pattern, "$3-$1-$2"))
        .try_cast("date")
    )


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def date_key(day: Column | str) -> Column:
    """Convert a date column to an integer yyyymmdd key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_key_of(day: date) -> int:
    """Convert a Python date to an integer yyyymmdd key, for predicate pushdown."""
    return day.year * 10_000 + day.month * 100 + day.day


def period_horizon(anchor: Column | str) -> Column:
    """Return the end of a goal period with no successor: the first Sunday of the month after next."""
    return F.next_day(F.last_day(F.add_months(anchor, 1)), "Sunday")
