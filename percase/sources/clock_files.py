"""Parsers for the two time clock export formats.

A *timecard* is comma-separated and split into sections: a job title, then entries of date, hours
and pay, with headers and subtotals in between. A *daily pay* file is comma- or tab-separated, with
a header row and columns in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import SITE
from percase.functions.arrays import bind, carry_forward, record
from percase.functions.building import built_once
from percase.functions.csv_text import split_cells, split_records
from percase.functions.dates import parse_date
from percase.functions.numbers import parse_decimal
from percase.functions.text import normalize_code, strip
from percase.operators.sizing import broadcast_if_small
from percase.sources.parsed_files import parse_files, build_parse_result
from percase.storage.folders import checkpoint

TIMECARD = "timecard"
DAILY_PAY = "daily_pay"
CLOCK_ENCODING = "ISO-8859-1"

# Required columns in a daily pay file.
DAILY_PAY_HEADERS = ["Date", "Hours", "Pay"]


def parse_clock_files(exports: DataFrame, encoding: str = CLOCK_ENCODING) -> DataFrame:
    """Parse the timecards and daily pay files in ``time_exports``.

    Returns parsed files (see :mod:`percase.sources.parsed_files`) with normalized site codes and
    entries in file order. Daily pay files missing a required column are rejected.
    """
    files = exports.filter(F.col("file_kind").isin(TIMECARD, DAILY_PAY))
    return parse_files(files, _parse_clock_file(encoding))


def explode_clock_entries(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per entry, numbered from 1 within each file."""
    exploded = parsed.select("file_id", "file_kind", SITE, F.posexplode("entries"))
    entry_no = (F.col("pos") + 1).alias("entry_no")
    return exploded.select("file_id", entry_no, "file_kind", SITE, "col.*")


def export_fingerprint() -> Column:
    """Hash an export's kind, normalized site and content into a deduplication key."""
    dedup_key = record(
        kind=F.col("file_kind"),
        site=normalize_code(SITE),
        content=F.sha2("file_bytes", 256),
    )
    return F.sha2(F.to_json(dedup_key), 256).alias("fingerprint")


def deduplicate_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate files by :func:`export_fingerprint`, keeping the lowest ``file_id``.

    Only fingerprints and IDs are shuffled, unless there are too many duplicate IDs to broadcast.
    """
    canonical_ids = exports.groupBy(export_fingerprint()).agg(
        F.min("file_id").alias("file_id")
    )
    duplicate_ids = checkpoint(
        exports.select("file_id").join(canonical_ids, "file_id", "left_anti")
    )
    return exports.join(broadcast_if_small(duplicate_ids), "file_id", "left_anti")


def section_title(cells: Column) -> Column:
    """Return the job title from a timecard section header, or null for any other record."""
    amounts_are_empty = F.concat_ws("", F.get(cells, 2), F.get(cells, 3)) == ""
    return F.when((F.get(cells, 1) != "") & amounts_are_empty, strip(F.get(cells, 1)))


def timecard_entry(cells: Column, job_title: Column) -> Column:
    """Parse a timecard record into an entry struct, valid only if it passes :func:`is_complete`."""
    return record(
        job_title=job_title,
        work_date=parse_date(F.get(cells, 1)),
        total_hours=parse_decimal(F.get(cells, 2)),
        pay_amount=parse_decimal(F.get(cells, 3), thousands=True),
    )


def is_complete(entry: Column) -> Column:
    """Return whether an entry's date, hours and pay are all non-null."""
    work_date = entry["work_date"]
    hours = entry["total_hours"]
    pay = entry["pay_amount"]
    return work_date.isNotNull() & hours.isNotNull() & pay.isNotNull()


def parse_pay_entry(work_date: Column, hours: Column, pay: Column) -> Column:
    """Parse the fields of a daily pay record into an entry struct."""
    return record(
        job_title=F.lit(None).cast("string"),
        work_date=parse_date(work_date),
        total_hours=parse_decimal(hours, thousands=True),
        pay_amount=parse_decimal(pay, thousands=True),
    )


@built_once
def _parse_clock_file(encoding: str) -> Column:
    is_timecard = F.col("file_kind") == TIMECARD

    def split_rows(text: Column) -> Column:
        is_tab_separated = ~is_timecard & text.rlike(r"^[^\t\r\n]*+\t")
        return F.when(is_tab_separated, _rows(text, "\t")).otherwise(_rows(text, ","))

    def parse_rows(rows: Column) -> Column:
        header = F.coalesce(F.get(rows, 0), F.array().cast("array<string>"))
        body = F.slice(rows, 2, F.size(rows))
        missing = F.array_join(F.array_except(F.lit(DAILY_PAY_HEADERS), header), ", ")
        reason = F.when(
            ~is_timecard & (missing != ""), F.concat(F.lit("lacks columns: "), missing)
        )
        entries = F.when(is_timecard, _parse_timecard_entries(body)).otherwise(
            _parse_pay_entries(header, body)
        )
        return build_parse_result(
            "file_bytes", reason, entries, warehouse=normalize_code(SITE)
        )

    return bind(
        bind(F.coalesce(F.decode("file_bytes", encoding), F.lit("")), split_rows),
        parse_rows,
    )


def _rows(text: Column, separator: str) -> Column:
    """Split delimited text into rows of cells, skipping empty lines after the first record."""
    lines = F.filter(
        split_records(text, separator), lambda line, i: (i == 0) | (line != "")
    )
    return F.transform(lines, lambda line: split_cells(line, separator))


def _parse_timecard_entries(body: Column) -> Column:
    titles = carry_forward(F.transform(body, section_title))
    return F.filter(F.zip_with(body, titles, timecard_entry), is_complete)


def _parse_pay_entries(header: Column, body: Column) -> Column:
    def parse_row(cells: Column, indices: Column) -> Column:
        return parse_pay_entry(
            *[F.get(cells, indices[name]) for name in DAILY_PAY_HEADERS]
        )

    column_indices = {
        name: (F.array_position(header, name) - 1).cast("int")
        for name in DAILY_PAY_HEADERS
    }
    return bind(
        record(**column_indices),
        lambda indices: F.transform(body, lambda row: parse_row(row, indices)),
    )
