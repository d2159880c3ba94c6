"""Parse manually maintained JSON one nesting level at a time.

Parsing a whole file with a single schema cannot identify which part is malformed, keeps both values
of a duplicate key and ignores trailing content. Instead, each file is first validated by
:func:`document`. Its members are then returned as text: strings are decoded, nulls remain null,
and all other values are returned as JSON.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from percase.functions.arrays import bind, deduplicate_keep_last

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OPENS_OBJECT_OR_ARRAY = r"^[ \t\r\n]*+[{\[]"
# Matches the start of a string value (not a key) that begins with a brace in compact JSON.
_OBJECT_LIKE_STRING = r'"\{(?<!\\"\{)(?=(?:[^"\\]++|\\.)*+"(?!:))'


def document(text: Column) -> Column:
    """Return the text as compact JSON if it is exactly one valid object or array, otherwise null.

    The text is parsed as the first of two array elements. The second is a sentinel (the text's
    hash), reached only if there is no trailing content. String values that start with a brace get
    a leading space so that :func:`is_object` does not mistake them for objects after decoding.
    """
    sentinel = F.xxhash64(text).cast("string")
    pair = elements(F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")))
    compact = bind(
        pair, lambda array: F.when(F.get(array, 1) == sentinel, F.get(array, 0))
    )
    escaped = F.regexp_replace(compact, _OBJECT_LIKE_STRING, '" {')
    return F.when(text.rlike(_OPENS_OBJECT_OR_ARRAY), escaped)


def strip_string_literals(text: Column) -> Column:
    """Remove string literals from JSON text. A remaining quote marks an unterminated string."""
    return F.regexp_replace(text, r'(?s)\G([^"]*+)"(?:[^"\\]++|\\.)*+"', "$1")


def count_unclosed_brackets(stripped: Column) -> Column:
    """Count opening minus closing brackets and braces in JSON with string literals removed."""
    return F.length(F.translate(stripped, "]}", "")) - F.length(
        F.translate(stripped, "[{", "")
    )


def is_object(value: Column) -> Column:
    """Check whether a document, member or element is a JSON object. Never returns null."""
    return value.startswith("{").eqNullSafe(True)


def elements(array: Column) -> Column:
    """Parse a JSON array into an array of strings."""
    return F.from_json(array, ArrayType(StringType()), _STANDARD_JSON)


def parse_members(obj: Column) -> Column:
    """Parse a JSON object into ``key``/``value`` entries, including duplicate keys."""
    return F.map_entries(
        F.from_json(obj, MapType(StringType(), StringType()), _STANDARD_JSON)
    )


def parse_unique_members(obj: Column) -> Column:
    """Parse a JSON object's members in file order, keeping the last value for each key."""
    return deduplicate_keep_last(parse_members(obj), lambda member: member["key"])


def get_last_member(members: Column, key: str) -> Column:
    """Return the last :func:`parse_members` entry with ``key``, or null if there is none."""
    return F.try_element_at(
        F.filter(members, lambda member: member["key"] == key), F.lit(-1)
    )


def extract_fields(obj: Column, names: Iterable[str]) -> Column:
    """Extract the last value of each named member into a struct. Missing members are null."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return F.from_json(obj, schema, _STANDARD_JSON)
