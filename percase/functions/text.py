"""Column functions for trimming, normalizing and recoding text."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim only removes spaces; manually edited files also contain tabs and non-breaking spaces.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    # The lookbehind ensures each whitespace run is tried once rather than once per character.
    return F.regexp_replace(
        text,
        rf"^{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{WHITESPACE_PATTERN}++", " ")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return as_column(text).rlike(rf"^{WHITESPACE_PATTERN}*+\z")


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.when(~is_blank(text), strip(text))


def normalize_code(code: Column | str) -> Column:
    """Strip and uppercase a manually entered code, returning null if it is blank."""
    return F.upper(strip_to_null(code))


def not_null_and_not_in(value: Column | str, excluded: Collection[Any]) -> Column:
    """Check that a value is non-null and not in ``excluded``, which may be empty. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & ~value.isin(list(excluded))


def map_lookup(key: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up a key in a small, configured mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), as_column(key))


def recode(code: Column | str, replacements: Mapping[str, str]) -> Column:
    """Map a code to its replacement, leaving unmapped codes unchanged."""
    return F.coalesce(map_lookup(code, replacements), code)
