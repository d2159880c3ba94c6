"""Parsing of manually maintained payroll files: wages and hours per week and site.

There are three layouts, detected from the content and never from the file name::

    nested   {"2025-03-09": {"ML": {"raw_labor_cost": "731.4", "raw_labor_hours": 24.5}}}
    records  [{"week": "3/9/2025", "site": "ml", "labor_cost": 731.4, "labor_hours": 24.5}]
    text     Week of 2025-03-09: ML raw_labor_cost 731.4 raw_labor_hours 24.5

Each layout is first normalized to raw entries (*statements*) with string fields. Casting,
validation and deduplication to the last entry per week and site are shared by all three.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import PAYROLL_MEASURES, SITE, WEEK
from percase.functions import json_text
from percase.functions.arrays import bind, first_non_null, deduplicate_keep_last, record
from percase.functions.building import built_once
from percase.functions.dates import parse_date
from percase.functions.numbers import parse_decimal
from percase.functions.text import is_blank, normalize_code, collapse_whitespace, strip
from percase.sources.parsed_files import parse_files, build_parse_result

LAYOUTS = ("nested", "records", "text")

# Accepted aliases for each record field, in order of precedence.
RECORD_FIELD_NAMES = {
    WEEK: ("week_start", "week", "weekdate"),
    SITE: ("warehouse", "site", "wh"),
    "raw_labor_cost": ("raw_labor_cost", "labor_cost"),
    "raw_labor_hours": ("raw_labor_hours", "labor_hours"),
}

# Patterns for the date that starts a block of free text and for the entries in that block.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_DATE_MARKER = rf"(?<!{_WORD_CHARACTER})\d{{4}}-\d\d-\d\d(?!{_WORD_CHARACTER})"
_UNSIGNED = r"(\d++(?:\.\d++)?|\.\d++)"
_TEXT_ENTRY = (
    rf"(?i)(?<!{_WORD_CHARACTER})([a-z]{{2,3}})"
    rf" raw_labor_cost {_UNSIGNED} raw_labor_hours {_UNSIGNED}"
)


def parse_payroll_files(documents: DataFrame, layout: str | None = None) -> DataFrame:
    """Parse the payroll files in ``labor_documents``, optionally restricted to one layout.

    Returns parsed files (see :mod:`percase.sources.parsed_files`) with their ``layout``. Each file
    keeps only its last entry per week and site. Any invalid date, number or structure rejects the
    whole file.
    """
    files = documents.filter(F.col("file_kind") == "payroll")
    if layout is None:
        return parse_files(files, _parse_payroll_file(*LAYOUTS))
    return parse_files(files, _parse_payroll_file(layout)).filter(
        F.col("layout") == layout
    )


def may_contain_sites(sites: Collection[str]) -> Column:
    """Build a cheap prefilter matching every file that could have an entry for one of the sites.

    A JSON escape can encode any letter, so files containing one also match. JSON has even more
    representations for digits and signs, so all files match if a site code contains any.
    """
    if not all(site.isalpha() for site in sites):
        return F.lit(True)

    def matches_any_site(text: Column) -> Column:
        # The substring check is much faster and short-circuits the regex for most files.
        matches = [
            text.contains(site) & text.rlike(f"{site}(?![A-Z])") for site in sites
        ]
        return reduce(or_, matches, text.contains("\\U"))

    return bind(F.upper("file_text"), matches_any_site)


def record_entries(json: Column) -> Column:
    """Parse a JSON array of records into entries, each with its rejection ``reason``, if any."""
    error_entries = F.array(
        _build_raw_entry(flaw=F.lit("not a valid array of records"))
    )
    return _validate_entries(
        F.when(json.startswith("["), _parse_records_layout(json)).otherwise(
            error_entries
        )
    )


def text_entries(text: Column) -> Column:
    """Parse free text into entries, each with its rejection ``reason``, if any."""
    return _validate_entries(_parse_text_layout(text))


def last_date_marker(text: Column) -> Column:
    """Return the last date marker, valid or not, which applies to subsequent text; null if none."""
    return F.try_element_at(
        F.regexp_extract_all(text, F.lit(_DATE_MARKER), 0), F.lit(-1)
    )


def _validate_entries(raw_entries: Column) -> Column:
    typed = F.transform(raw_entries, _cast_entry)
    return F.transform(
        typed, lambda x: x["entry"].withField("reason", _rejection_reason(x))
    )


@built_once
def _parse_payroll_file(*layouts: str) -> Column:
    text = F.col("file_text")

    def parse_document(json: Column) -> Column:
        layout = F.when(json.isNull(), "text").when(json.startswith("["), "records")
        layout = layout.otherwise("nested")
        parsers = {
            "nested": partial(_parse_nested_layout, json),
            "records": partial(_parse_records_layout, json),
            "text": partial(_parse_text_layout, text),
        }
        raw_entries = F.coalesce(
            *[F.when(layout == name, parsers[name]()) for name in layouts]
        )
        return bind(
            F.transform(raw_entries, _cast_entry),
            lambda typed: build_result(typed, layout),
        )

    def build_result(typed: Column, layout: Column) -> Column:
        keyed_entries = F.filter(
            typed["entry"], lambda x: x[WEEK].isNotNull() & x[SITE].isNotNull()
        )
        entries = deduplicate_keep_last(
            keyed_entries, lambda x: record(week=x[WEEK], site=x[SITE])
        )
        reason = first_non_null(F.transform(typed, _rejection_reason))
        return build_parse_result("file_text", reason, entries, layout=layout)

    return bind(json_text.document(text), parse_document)


def _build_raw_entry(**fields: Column) -> Column:
    """Build the raw entry for one week and site. ``flaw`` holds any structural error."""
    null_string = F.lit(None).cast("string")
    return record(
        **{
            name: fields.get(name, null_string)
            for name in [*RECORD_FIELD_NAMES, "flaw"]
        }
    )


def _non_object_error(kind: str, name: Column) -> Column:
    return _build_raw_entry(flaw=F.format_string(f"{kind} %s is not an object", name))


def _parse_nested_layout(json: Column) -> Column:
    def get_metric(metrics: Column, name: str) -> Column:
        # An absent metric is treated as missing, but an explicit null is an invalid number.
        member = json_text.get_last_member(metrics, name)
        return F.coalesce(member["value"], F.when(member.isNotNull(), "null"))

    def parse_site(week: Column, site: Column) -> Column:
        def build_entry(metrics: Column) -> Column:
            measures = {name: get_metric(metrics, name) for name in PAYROLL_MEASURES}
            return _build_raw_entry(
                week_start=week["key"], warehouse=site["key"], **measures
            )

        when_malformed = F.when(
            ~json_text.is_object(site["value"]), _non_object_error("site", site["key"])
        )
        has_site_code = ~is_blank(site["key"])
        return when_malformed.when(
            has_site_code, bind(json_text.parse_members(site["value"]), build_entry)
        )

    def parse_week(week: Column) -> Column:
        sites = F.transform(
            json_text.parse_unique_members(week["value"]),
            lambda site: parse_site(week, site),
        )
        return F.when(
            json_text.is_object(week["value"]), F.array_compact(sites)
        ).otherwise(F.array(_non_object_error("week", week["key"])))

    weeks = F.filter(
        json_text.parse_unique_members(json), lambda week: week["value"].isNotNull()
    )
    return F.flatten(F.transform(weeks, parse_week))


def _parse_records_layout(json: Column) -> Column:
    known_names = [name for names in RECORD_FIELD_NAMES.values() for name in names]

    def build_entry(values: Column) -> Column:
        return _build_raw_entry(
            **{
                field: F.coalesce(*[values[name] for name in names])
                for field, names in RECORD_FIELD_NAMES.items()
            }
        )

    def parse_element(element: Column, index: Column) -> Column:
        return F.when(
            json_text.is_object(element),
            bind(json_text.extract_fields(element, known_names), build_entry),
        ).otherwise(_non_object_error("record", index + 1))

    return F.transform(json_text.elements(json), parse_element)


def _parse_text_layout(text: Column) -> Column:
    def parse_block(block: Column) -> Column:
        def build_entry(entry: Column) -> Column:
            return _build_raw_entry(
                week_start=F.substring(block, 1, len("yyyy-MM-dd")),
                warehouse=F.regexp_extract(entry, _TEXT_ENTRY, 1),
                raw_labor_cost=F.regexp_extract(entry, _TEXT_ENTRY, 2),
                raw_labor_hours=F.regexp_extract(entry, _TEXT_ENTRY, 3),
            )

        return F.transform(
            F.regexp_extract_all(block, F.lit(_TEXT_ENTRY), 0), build_entry
        )

    segments = F.split(
        collapse_whitespace(F.coalesce(text, F.lit(""))), f"(?={_DATE_MARKER})"
    )
    blocks = F.filter(segments, lambda segment: segment.rlike(f"^{_DATE_MARKER}"))
    return F.flatten(F.transform(blocks, parse_block))


def _cast_entry(statement: Column) -> Column:
    entry = record(
        week_start=parse_date(statement[WEEK], allow_time=True),
        warehouse=normalize_code(statement[SITE]),
        **{name: parse_decimal(statement[name]) for name in PAYROLL_MEASURES},
    )
    return record(statement=statement, entry=entry)


def _rejection_reason(typed: Column) -> Column:
    statement = typed["statement"]
    entry = typed["entry"]

    def get_cast_error(name: str, is_present: Column) -> Column:
        message = F.format_string(f"bad {name} '%s'", statement[name])
        return F.when(entry[name].isNull() & is_present, message)

    return F.coalesce(
        statement["flaw"],
        get_cast_error(WEEK, statement[WEEK].isNotNull()),
        *[
            get_cast_error(name, strip(statement[name]) != "NaN")
            for name in PAYROLL_MEASURES
        ],
    )
