"""Helpers for parsing, dividing, rounding and summing measures. Missing values are always null."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from percase.columns import COUNTS
from percase.functions.arrays import bind
from percase.functions.building import built_once
from percase.functions.fixed_point import FixedPoint
from percase.functions.text import WHITESPACE_PATTERN, as_column, strip

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# Fast path for the common case: no padding and no risk of overflow, so a cast is enough.
_SHORT_DECIMAL = r"^\d{1,15}+(?:\.\d++)?+\z"


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def all_positive(*values: Column | str) -> Column:
    """Check whether all values are greater than zero."""
    return reduce(and_, [as_column(value) > 0 for value in values])


def parse_decimal(text: Column | str, *, thousands: bool = False) -> Column:
    """Parse decimal text such as ``.87`` or `` -3.5e2 `` as a double, or null if it is invalid.

    With ``thousands``, commas are removed first. A plain cast would also accept ``NaN``,
    ``Infinity`` and ``1d``.
    """
    text = F.replace(text, F.lit(",")) if thousands else as_column(text)
    is_decimal = text.rlike(
        rf"^{WHITESPACE_PATTERN}*+{_DECIMAL}{WHITESPACE_PATTERN}*+\z"
    )
    fallback = F.when(is_decimal, finite(strip(text).try_cast("double")))
    return F.when(text.rlike(_SHORT_DECIMAL), text.try_cast("double")).otherwise(
        fallback
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if either is null or the denominator is zero."""
    return F.try_divide(numerator, denominator)


def round_even(value: Column | str, places: int) -> Column:
    """Round half to even at ``places`` decimals, matching NumPy. Never returns negative zero."""
    scale = 10.0**places
    return F.rint(as_column(value) * scale) / scale + 0.0


def exact_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum over the group or ``window`` using :class:`FixedPoint`; null if there are no values.

    The result is independent of row order, and terms that cancel sum to exactly 0. Dividing by a
    floating-point sum could turn its rounding error into a huge ratio instead of null.
    """
    total = FixedPoint.of(value).summed(window)
    # Unlike an aggregate, a window function is re-evaluated for every reference.
    if window:
        return bind(total.stored(), lambda parts: FixedPoint.from_stored(parts).value())
    return total.value()


def ordered_window_sum(value: Column, window: WindowSpec) -> Column:
    """Sum doubles over a small window in ascending order, so the result is deterministic."""
    terms = F.sort_array(F.collect_list(value).over(window))
    initial = F.lit(None).cast("double")
    return F.aggregate(terms, initial, lambda acc, term: F.coalesce(acc + term, term))


def exact_add(left: Column | str, right: Column | str) -> Column:
    """Add two columns row-wise with :func:`exact_sum` precision; null if either is null."""
    return FixedPoint.of(left).plus(FixedPoint.of(right)).value()


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate non-null values with :func:`exact_sum`, returning 0 if there are none."""
    return F.coalesce(exact_sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate per column, aliased to its name; null if there are no values."""
    return [_sum_column(name).alias(name) for name in names]


def sum_columns_or_zero(*names: str) -> list[Column]:
    """Return a sum aggregate per column, aliased to its name; 0 if there are no values."""
    return [F.coalesce(_sum_column(name), F.lit(0)).alias(name) for name in names]


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean of rows with non-null value and weight; null if weights sum to 0."""
    value = as_column(value)
    weight = as_column(weight)
    return safe_divide(
        exact_sum(weight * value), exact_sum(F.when(value.isNotNull(), weight))
    )


@built_once
def _sum_column(name: str) -> Column:
    return F.sum(name) if name in COUNTS else exact_sum(name)
