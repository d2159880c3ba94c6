"""Order-dependent operations on array columns.

A file's entries are held in one array during parsing, so deduplicating by last occurrence or
forward-filling a title needs no shuffle. No operation here is quadratic in the array length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnFunction = Callable[[Column], Column]


def record(**fields: Column) -> Column:
    """Build a struct from the given fields."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def bind(value: Column, func: ColumnFunction) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside a lambda, Spark re-evaluates an expression for every reference and every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def first_non_null(values: Column) -> Column:
    """Return the first non-null element, or null if there is none."""
    return F.get(F.array_compact(values), 0)


def deduplicate_keep_last(items: Column, key: ColumnFunction) -> Column:
    """Deduplicate an array by key, keeping each last occurrence in its original order."""

    def keep_last_per_key(sorted_items: Column) -> Column:
        def is_last_for_key(item: Column, index: Column) -> Column:
            next_item = F.get(sorted_items, index + 1)
            return next_item.isNull() | ~item["key"].eqNullSafe(next_item["key"])

        return F.filter(sorted_items, is_last_for_key)

    def deduplicate_by_sort(array: Column) -> Column:
        keyed = F.transform(
            array, lambda item, i: record(key=key(item), position=i, item=item)
        )
        deduped = bind(F.sort_array(keyed), keep_last_per_key)
        return F.sort_array(
            F.transform(deduped, lambda entry: entry.dropFields("key"))
        )["item"]

    def deduplicate_if_needed(array: Column) -> Column:
        # Most arrays have no duplicate keys, and checking hashes is much cheaper than sorting.
        hashes = F.array_distinct(
            F.transform(array, lambda item: F.xxhash64(key(item)))
        )
        return F.when(F.size(hashes) == F.size(array), array).otherwise(
            deduplicate_by_sort(array)
        )

    return bind(items, deduplicate_if_needed)


def carry_forward(values: Column) -> Column:
    """Forward-fill nulls with the previous non-null value. Leading nulls are preserved."""

    def forward_fill(array: Column) -> Column:
        run_starts = F.array_compact(
            F.transform(array, lambda value, i: F.when((i == 0) | value.isNotNull(), i))
        )
        run_ends = F.slice(run_starts, 2, F.size(array))

        def fill_run(start: Column, end: Column) -> Column:
            return F.array_repeat(
                F.get(array, start), F.coalesce(end, F.size(array)) - start
            )

        return F.flatten(F.zip_with(run_starts, run_ends, fill_run))

    return bind(values, forward_fill)
