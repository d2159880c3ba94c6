"""Tests for parsing and loading payroll files. Malformed files are synthetic."""

import json
import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from percase import Tables
from percase.config import DEFAULT_CONFIG
from percase.plans import payroll
from percase.sources.file_folders import read_document_folder
from percase.sources.payroll_files import may_contain_sites, parse_payroll_files
from percase.sources.tables import SCHEMAS
from tests.building import document_row, payroll_file, week_start_date
from tests.comparing import assert_rows

DAY = date(2025, 1, 5)
ENTRY = [(DAY, "JA", 500.0, 20.0)]
METRICS = '{"raw_labor_cost": "500", "raw_labor_hours": 20}'
LINE = "ja raw_labor_cost 500 raw_labor_hours 20"

# Maps file content to (expected layout, expected entries or a substring of the rejection reason).
CASES = {
    f'{{"2025-01-05": {{" ja\\t": {METRICS}}}}}': ("nested", ENTRY),
    f'{{"1/5/2025 8:00": {{"JA": {METRICS}}}, "later": null, "never": {{}}}}': (
        "nested",
        ENTRY,
    ),
    f'{{"2025-01-05": {{"ML": 1}}, "2025-01-05": {{"JA": {METRICS}}}}}': (
        "nested",
        ENTRY,
    ),
    f'{{"2025-01-05": {{"JA": "junk", "JA": {METRICS}}}}}': ("nested", ENTRY),
    f'{{"2025-01-05": {{"JA": {{}}}}, "1/5/2025": {{"ja": {METRICS}}}}}': (
        "nested",
        ENTRY,
    ),
    '{"2025-01-05": {"JA": {"raw_labor_cost": "NaN", "note": [1]}, " ": {}}}': (
        "nested",
        [(DAY, "JA", None, None)],
    ),
    '{"2025-01-05": {"JA": {"raw_labor_cost": null, "raw_labor_cost": ".5"}}}': (
        "nested",
        [(DAY, "JA", 0.5, None)],
    ),
    "{}": ("nested", []),
    '{"2025-01-05": {"JA": {"raw_labor_cost": null}}}': (
        "nested",
        "bad raw_labor_cost",
    ),
    '{"2025-01-05": {"JA": {"raw_labor_hours": "1,200"}}}': (
        "nested",
        "bad raw_labor_hours",
    ),
    '{"2025-01-05": {"JA": {"raw_labor_hours": true}}}': (
        "nested",
        "bad raw_labor_hours",
    ),
    '{"2025-02-30": {"JA": {}}}': ("nested", "bad week_start"),
    '{"2025-01-05": {"JA": null}}': ("nested", "site JA is not an object"),
    '{"2025-01-05": {"JA": "{}"}}': ("nested", "site JA is not an object"),
    '{"2025-01-05": []}': ("nested", "week 2025-01-05 is not an object"),
    '[{"week": "1/5/2025", "site": " ja ", "labor_cost": 500, "labor_hours": "2e1"}]': (
        "records",
        ENTRY,
    ),
    '[{"week_start": null, "weekdate": "2025-01-05T06:00:00", "wh": "ML", "warehouse": "JA",'
    ' "labor_cost": "junk", "raw_labor_cost": 500, "labor_hours": 1, "labor_hours": 20}]': (
        "records",
        ENTRY,
    ),
    '[{"week": "2025-01-05", "wh": "JA", "labor_cost": 1}, {"week": "1/5/2025", "wh": "ja"}]': (
        "records",
        [(DAY, "JA", None, None)],
    ),
    '[{"Week": "2025-01-05", "site": "JA"}, {"week": "2025-01-05", "site": " "}]': (
        "records",
        [],
    ),
    '[{"labor_cost": "tbd"}]': ("records", "bad raw_labor_cost"),
    '[{"week": "week 2", "site": "JA"}]': ("records", "bad week_start"),
    "[{}, null]": ("records", "record 2 is not an object"),
    '["{}"]': ("records", "record 1 is not an object"),
    f"XX raw_labor_cost 1 raw_labor_hours 1 Week of 2025-01-05: {LINE}": (
        "text",
        ENTRY,
    ),
    "2025-01-05\r\nJA\N{NO-BREAK SPACE}RAW_LABOR_COST\t500  Raw_Labor_Hours 20.": (
        "text",
        ENTRY,
    ),
    f"2025-01-05 JA raw_labor_cost 1 raw_labor_hours 1 {LINE} 2025-13-01": (
        "text",
        ENTRY,
    ),
    f'"2025-01-05 {LINE}"': ("text", ENTRY),
    f"{{}} 2025-01-05 {LINE}": ("text", ENTRY),
    "2025-01-05 JA raw_labor_cost .5 raw_labor_hours 1,050": (
        "text",
        [(DAY, "JA", 0.5, 1.0)],
    ),
    "2025-01-05 JA raw_labor_cost 1,200 raw_labor_hours 1": ("text", []),
    "2025-01-05 JA raw_labor_cost -5 raw_labor_hours 1": ("text", []),
    "2025-01-05 JA raw_labor_cost 5 raw_labor_hours 2025-01-12": ("text", []),
    f"2025-01-05 nin{LINE} é{LINE}": ("text", []),
    f"x2025-01-05 {LINE} 2025-01-055 {LINE}": ("text", []),
    "{'2025-01-05': {'JA': {'raw_labor_cost': 5}}}": ("text", []),
    "": ("text", []),
    None: ("text", []),
    f"2025-01-05 {LINE} 2025-13-07 {LINE}": ("text", "bad week_start"),
}


@pytest.fixture(scope="module")
def parsed(frame):
    files_df = frame(
        SCHEMAS["labor_documents"], [document_row(*case) for case in enumerate(CASES)]
    )
    rows_by_id = {row.file_id: row for row in parse_payroll_files(files_df).collect()}
    return {text: rows_by_id[file_id] for file_id, text in enumerate(CASES)}


@pytest.mark.parametrize("text", CASES)
def test_file_is_parsed_into_entries_or_rejected_entirely(parsed, text):
    actual, (layout, expected) = parsed[text], CASES[text]
    assert actual.layout == layout
    if isinstance(expected, str):
        assert expected in actual.reason
        assert (actual.entries, actual.file_text) == (None, text)
    else:
        assert (actual.reason, list(map(tuple, actual.entries))) == (None, expected)


def test_large_file_is_parsed_completely(frame):
    sites = {f"S{n}": {"raw_labor_cost": n} for n in range(20_000)}
    text = json.dumps({"2025-01-05": sites}).replace('"S7"', '"S8"')
    (parsed_file,) = parse_payroll_files(
        frame(SCHEMAS["labor_documents"], [document_row(1, text)])
    ).collect()
    assert [entry.raw_labor_cost for entry in parsed_file.entries] == [
        n for n in range(20_000) if n != 7
    ]


def test_latest_file_replaces_entire_entry_and_rejected_files_are_quarantined(
    spark, source, out
):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    files = [
        payroll_file(9, (DAY, "JA", 1, 1), (DAY, "ML", 1, 1), saved=early),
        payroll_file(3, (DAY, "ja", 3, None), saved=late),
        payroll_file(2, (DAY, "JA", 2, 2), saved=late),
        payroll_file(4, (DAY, "JA", 4, 4), (DAY, "ML", "junk", 4), saved=late),
        document_row(5, f"2025-01-05 {LINE}", kind="goals", saved=late),
    ]
    loaded_df = payroll.payroll_load(spark, source(labor_documents=files), out)
    assert_rows(loaded_df, [(DAY, "JA", 3.0, None, 3), (DAY, "ML", 1.0, 1.0, 9)])
    rejected_df = spark.read.parquet((out / payroll.REJECTED_PAYROLL).path)
    assert_rows(
        rejected_df.select("file_id", "reason", "file_text"),
        [(4, "bad raw_labor_cost 'junk'", files[3][-1])],
    )


def test_file_prefilter_keeps_all_spellings_of_main_site(spark, source):
    spellings = [
        "sp",
        "\\tSp ",
        "\\u0053P",
        "\N{LATIN SMALL LETTER LONG S}p",
        "SPX",
        "DPT",
    ]
    files = [
        document_row(n, f'{{"{week_start_date(n)}": {{"{site}": {METRICS}}}}}')
        for n, site in enumerate(spellings)
    ]
    tables = Tables(spark, source(labor_documents=files))
    assert (
        tables["labor_documents"]
        .filter(may_contain_sites(DEFAULT_CONFIG.sites))
        .count()
        == 4
    )
    expected = [(week_start_date(n), "SP", 500, 20, n) for n in range(4)]
    assert_rows(payroll.load_main_site_payroll(tables, DEFAULT_CONFIG), expected)


def test_folder_load_orders_files_by_modification_time(spark, tmp_path, out):
    source_dir = tmp_path / "files"
    (source_dir / "old").mkdir(parents=True)
    old_path = source_dir / "old" / "wages.json"
    new_path = source_dir / "wages.txt"
    old_path.write_text(
        f"Résumé 2025-01-05 JA raw_labor_cost 1 raw_labor_hours 1 2025-01-12 {LINE}"
    )
    new_path.write_text(f'{{"2025-01-05": {{"JA": {METRICS}}}}}', encoding="utf-8-sig")
    os.utime(old_path, (0, 3600))

    documents_df = read_document_folder(spark, str(source_dir), "payroll")
    assert documents_df.dtypes == [
        tuple(field.split()) for field in SCHEMAS["labor_documents"].split(", ")
    ]
    assert min(row.saved_at for row in documents_df.collect()) == datetime(
        1970, 1, 1, 1
    )
    loaded_df = payroll.payroll_load(
        spark, Tables(spark, labor_documents=documents_df), out
    )
    assert_rows(
        loaded_df.drop("file_id"), [*ENTRY, (date(2025, 1, 12), "JA", 500.0, 20.0)]
    )


def test_week_numbering_flags_invalid_weeks_or_raises_in_strict_mode(spark, source):
    monday = week_start_date(1) + timedelta(1)
    files = [
        payroll_file(
            1,
            *[
                (day, "JA", 1, 1)
                for day in (week_start_date(-1), week_start_date(52), monday)
            ],
        )
    ]
    source_dir = source(labor_documents=files)
    assert_rows(
        payroll.fiscal_week_numbering(spark, source_dir),
        [
            (week_start_date(-1), "JA", None, None, "unknown_year"),
            (week_start_date(52), "JA", 2026, 1, None),
            (monday, "JA", 2025, None, "off_boundary"),
        ],
    )
    with pytest.raises(SparkRuntimeException, match="is no week of fiscal year"):
        payroll.fiscal_week_numbering(spark, source_dir, strict=True).count()
