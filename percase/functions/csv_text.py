"""Parse delimited text in a string column into records and cells.

Spark's CSV reader requires one schema for all files and does not number records. Time clock exports
vary in layout and depend on record order, so they are parsed with regular expressions. A
double-quoted cell may contain separators, escaped (doubled) quotes and line breaks. All quantifiers
are possessive, which keeps matching linear and avoids stack overflows on long cells.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'


def split_records(text: Column, separator: str) -> Column:
    """Split text into records, preserving order. An empty line produces an empty record."""
    # A quote opens a quoted cell only at the start of a cell; elsewhere it is a literal character.
    token = rf'[^"\r\n]++|(?<![^{separator}\r\n])"{_INSIDE_QUOTES}"?+|"'
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)((?:{token})*+)(?:\r\n?+|\n|\z)"), 1
    )


def split_at_line_feeds(text: Column, separator: str) -> Column:
    """Split text on unquoted line feeds. Joining the parts with line feeds restores the input."""
    token = rf'[^"\n]++|(?<![^{separator}\r\n])"{_INSIDE_QUOTES}"?+|"'
    return F.regexp_extract_all(
        F.concat(F.lit("\n"), text), F.lit(rf"\n((?:{token})*+)"), 1
    )


def has_unclosed_quote(text: Column, separator: str) -> Column:
    """Check whether text that starts at a record boundary ends inside a quoted cell."""
    literal_quote = rf'(?<=[^{separator}\r\n])"'
    return ~text.rlike(rf'^(?:[^"]++|{literal_quote}|"{_INSIDE_QUOTES}")*+\z')


def strip_carriage_return(line: Column) -> Column:
    """Strip trailing carriage returns from a record that was split on a line feed."""
    return F.rtrim(line, F.lit("\r"))


def split_cells(line: Column, separator: str) -> Column:
    """Split a record into cells and unquote them."""
    cell_pattern = (
        rf'{re.escape(separator)}((?:"{_INSIDE_QUOTES}"?+)?+[^{separator}]*+)'
    )
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(cell_pattern), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, re.escape(separator))
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)^"({_INSIDE_QUOTES})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(cell, pattern, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)
