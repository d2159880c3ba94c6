"""Readers for multi-year payroll and time clock archives too large for a single Spark task.

Each reader takes one file, or a folder of files with the same layout, and returns one row per entry
with its ``position``. Layouts and parsing rules are the same as for small files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import SITE
from percase.functions import json_text
from percase.functions.arrays import bind
from percase.functions.csv_text import split_cells, strip_carriage_return
from percase.functions.text import named, normalize_code, collapse_whitespace
from percase.operators.layout import require_columns
from percase.sources import clock_files, payroll_files
from percase.sources.file_folders import SITE_PATH_PATTERN
from percase.sources.large_files import (
    IN_FILE_ORDER,
    POSITION_COLUMNS,
    delimited_syntax,
    json_array_syntax,
    read_fragments,
    read_records,
)
from percase.storage.csv_files import read_large_csv
from percase.storage.folders import Location, stored

SITE_HEADER = "Site"

# A text dump entry has five words: a site, two field names and two numbers.
_WORDS_BEFORE_LAST = 4
_SNIFF_BYTES = 2**16


def read_record_archive(source: Location) -> DataFrame:
    """Read payroll entries from a JSON array of records.

    A record that is malformed or has an invalid date or number is returned with a ``reason`` and
    its ``text``, as is the last record of a truncated file. Other records are unaffected.
    """
    # Wrap each record as a standalone JSON array: all but the first follow an object, and all but
    # the last leave the array unclosed.
    prefix = F.when(~F.col("is_first"), "[{}")
    json_array = F.concat_ws("", prefix, "text", F.when(~F.col("is_last"), "}]"))
    entries = bind(json_text.document(json_array), payroll_files.record_entries)
    return _explode_payroll_entries(read_records(source, json_array_syntax()), entries)


def read_text_archive(source: Location) -> DataFrame:
    """Read payroll entries from a text dump, forward-filling dates with no lookback limit.

    An entry may span several lines, and the dump may have no line breaks at all. An entry with
    an invalid date is returned with a ``reason`` and its ``text``.
    """
    sample = source.head(_SNIFF_BYTES)
    separator = "\n" if b"\n" in sample[len(sample) // 2 :] else " "
    fragments = read_fragments(source, separator).withColumn(
        "text", F.trim(collapse_whitespace("text"))
    )
    context_columns = {
        "date": payroll_files.last_date_marker(F.col("text")),
        "tail": F.substring_index("text", " ", -_WORDS_BEFORE_LAST),
    }
    fragments = stored(
        fragments.filter(F.col("text") != "").withColumns(context_columns)
    )
    fragments = IN_FILE_ORDER.with_preceding(
        fragments, "tail", _WORDS_BEFORE_LAST, "tails"
    )
    fragments = IN_FILE_ORDER.with_last_before(fragments, "date", "governing")
    # The overlap is shorter than an entry, so each entry only matches in the fragment it ends in.
    overlap = F.substring_index(F.array_join("tails", " "), " ", -_WORDS_BEFORE_LAST)
    fragments = fragments.withColumn(
        "text", F.concat_ws(" ", "governing", overlap, "text")
    )
    return _explode_payroll_entries(
        fragments, payroll_files.text_entries(F.col("text"))
    )


def read_timecard_archive(
    source: Location, encoding: str = clock_files.CLOCK_ENCODING
) -> DataFrame:
    """Read timecard entries, forward-filling section job titles within each file.

    The site comes from the parent folder name, such as ``ML`` or ``warehouse=ML``.
    """
    records = read_records(source, delimited_syntax(","), encoding).filter(
        ~F.col("is_first")
    )
    # A generator splits each record only once and, unlike a lambda, allows codegen for the parsing.
    cells = F.explode(F.array(split_cells(strip_carriage_return(F.col("text")), ",")))
    entry = clock_files.timecard_entry(
        F.col("cells"), clock_files.section_title(F.col("cells"))
    )
    parsed = records.withColumn("cells", cells).withColumn("entry", entry)
    rows = stored(parsed.select(*POSITION_COLUMNS, "entry.*"))
    filled_rows = IN_FILE_ORDER.forward_fill(rows, "job_title")
    split_key = IN_FILE_ORDER.split_key
    sites = stored(
        rows.select(split_key)
        .distinct()
        .withColumn(SITE, _site_from_uri(F.col("file")))
    )
    entries = filled_rows.filter(clock_files.is_complete(F.struct("*"))).join(
        sites, split_key
    )
    return entries.withColumn("position", F.struct(*POSITION_COLUMNS)).drop(
        *POSITION_COLUMNS
    )


def read_daily_pay_archive(source: Location, encoding: str = "UTF-8") -> DataFrame:
    """Read a daily pay file covering all sites, inferring the delimiter from its header."""
    raw_df = read_large_csv(source, encoding=encoding, position="_position")
    require_columns(raw_df, [SITE_HEADER, *clock_files.DAILY_PAY_HEADERS], source.path)
    entry = clock_files.parse_pay_entry(*map(named, clock_files.DAILY_PAY_HEADERS))
    site_and_position = normalize_code(named(SITE_HEADER)).alias(SITE), F.col(
        "_position"
    ).alias("position")
    return raw_df.select(F.inline(F.array(entry)), *site_and_position)


def _explode_payroll_entries(fragments: DataFrame, entries: Column) -> DataFrame:
    return fragments.select(*POSITION_COLUMNS, "text", F.posexplode(entries)).select(
        "col.*",
        F.when(F.col("col.reason").isNotNull(), F.col("text")).alias("text"),
        F.struct(*POSITION_COLUMNS, "pos").alias("position"),
    )


def _site_from_uri(uri: Column) -> Column:
    folder = _percent_decode(F.regexp_extract(uri, SITE_PATH_PATTERN, 1))
    prefix = f"{SITE}="
    partition_value = _percent_decode(F.substr(folder, F.lit(len(prefix) + 1)))
    return normalize_code(
        F.when(folder.startswith(prefix), partition_value).otherwise(folder)
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
