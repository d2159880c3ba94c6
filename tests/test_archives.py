"""Compare parallel reads of large files with the whole-file readers.

All archives are synthetic, and some are intentionally malformed.
"""

import csv
import io
import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from percase.operators.scans import SegmentedScan
from percase.plans.backfill import load_labor_archives
from percase.plans.time_clock import timecards_clean
from percase.sources import archives, large_files, payroll_files
from percase.storage.csv_files import read_edited_csv, read_large_csv
from percase.storage.folders import Location
from tests.building import time_export_row, week_start_date
from tests.comparing import assert_rows


@pytest.fixture
def archive(spark, tmp_path, setting):
    """Return a helper that writes a file and has Spark read it in about `splits` partitions."""

    def write_archive(name, text, splits, encoding="UTF-8"):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        size_bytes = path.write_bytes(text.encode(encoding))
        setting("spark.sql.files.maxPartitionBytes", str(size_bytes // splits + 1))
        return Location(spark, str(path))

    return write_archive


def collect_in_order(df, *columns):
    return [tuple(row) for row in df.orderBy("position").select(*columns).collect()]


def test_segmented_scan_propagates_values_across_splits(frame):
    rng = random.Random(1)
    scan = SegmentedScan("name", "split", "place")
    values = [None] * 9 + [rng.choice([None] * 15 + [n]) for n in range(200)]
    splits = sorted(rng.randrange(90) for _ in values)
    rows = [
        (name, *row)
        for name in "ab"
        for row in zip(splits, range(999), values, strict=False)
    ]
    filled_df = scan.forward_fill(
        frame("name string, split int, place int, it int", rows), "it"
    )
    for row in scan.with_preceding(filled_df, "place", 3, "earlier").collect():
        assert row.it == next(
            (v for v in values[row.place :: -1] if v is not None), None
        )
        assert row.earlier == list(range(row.place))[-3:]


@pytest.mark.parametrize("splits", [8, 97])
def test_parallel_timecard_read_matches_cleaned_timecards(
    spark, source, archive, splits
):
    rng = random.Random(splits)
    lines = [",1/1/2025,1,1"]
    titles = [
        ",Gabelstaplerführer,,",
        ',"Lead,\n,1/2/2025,1,1\n""night""\n\n",,',
        ", ,,",
    ]
    noise_lines = [
        "",
        ",Counter Date,Total Hours,Pay Rate Amount",
        ',5" pipe,1,',
        '"Page\n2"',
    ]
    for i in range(400):
        entry = f',1/{i % 28 + 1}/2025,{i},"1,{i:03}.5"'
        sections = titles if 20 < i < 150 else []
        lines.append(
            rng.choice([entry] * 20 + [f'{entry},"a\n\nb"', *noise_lines, *sections])
        )
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    file = archive("m l+%/clock.csv", text, splits, "ISO-8859-1")
    assert large_files.read_fragments(file, "\n").rdd.getNumPartitions() > 0.9 * splits

    expected_df = timecards_clean(
        spark, source(time_exports=[time_export_row(1, "timecard", text, site="m l+%")])
    )
    columns = "warehouse", "job_title", "work_date", "total_hours", "pay_amount"
    entries = collect_in_order(archives.read_timecard_archive(file), *columns)
    assert entries == [row[2:] for row in sorted(expected_df.collect())]
    assert {entry[1] for entry in entries} > {None, "", "Gabelstaplerführer"}


@pytest.mark.parametrize(("indent", "splits"), [(None, 61), (1, 7)])
def test_json_record_splitting_handles_special_characters_and_nesting(
    archive, indent, splits
):
    rng = random.Random(splits)
    notes = [
        '},{"week":"2025-01-05","site":"NO"},{',
        "\\",
        '\\"}',
        "]" * 9,
        "}" * 400,
        "é",
    ]
    notes += [{"site": "NO", "deeper": [{"a": {}} for _ in range(40)]}, None]
    records = [
        {
            "week": str(week_start_date(n % 3)),
            "note": rng.choice(notes),
            "site": "ja",
            "labor_cost": n,
        }
        for n in range(150)
    ]
    file = archive(
        "payroll.json", json.dumps(records, indent=indent, ensure_ascii=False), splits
    )
    df = archives.read_record_archive(file).dropna(
        how="all", subset=["warehouse", "reason"]
    )
    expected = [(week_start_date(n % 3), "JA", n, None) for n in range(150)]
    assert (
        collect_in_order(df, "week_start", "warehouse", "raw_labor_cost", "reason")
        == expected
    )


@pytest.mark.parametrize(
    "spaces", [[" ", "\t "], ["\n", "\n\n\n", " ", "\xa0", "\r\n"]]
)
def test_parallel_text_read_matches_whole_file_parse(archive, evaluate, spaces):
    rng, words = random.Random(len(spaces)), []
    for i in range(150):
        words += [f"{week_start_date(i)}:"] * (i in (3, 4, 9, 100)) + ["and"] * (i % 2)
        words += [
            rng.choice(["ml", "3,JA"]),
            "RAW_labor_cost",
            str(i),
            "raw_labor_hours",
        ]
        words += [rng.choice([".5"] * 9 + ["2025-02-30", "1.2026-01-04", "n/a"])]
    text = "".join(word + rng.choice(spaces) for word in words)
    (expected,) = evaluate(payroll_files.text_entries, "string", [text])
    entries_df = archives.read_text_archive(archive("payroll.txt", text, 83))
    assert (
        len(expected) > 100
        and collect_in_order(entries_df, *expected[0].asDict()) == expected
    )


@pytest.mark.parametrize(
    ("separator", "splits"), [(",", 3), ("\t", 9), (";", 40), ("|", 110)]
)
def test_preserves_multiline_csv_fields_across_splits(archive, separator, splits):
    rng, buffer = random.Random(splits), io.StringIO()
    parts = ["\n", '"', '""', "\n" * 60, ",", ";", "|", "\t", "é", " word "]
    rows = [
        (n, "".join(rng.choices(parts, k=n % 9)) or None, n / 4) for n in range(200)
    ]
    writer = csv.writer(buffer, delimiter=separator, lineterminator="\n")
    writer.writerows([("no", "a, b; c|d", "cases"), *rows])
    file = archive("lines.csv", "\N{BYTE ORDER MARK}" + buffer.getvalue(), splits)
    for read in (read_large_csv, read_edited_csv):
        df = read(file, "no int, cases double", position="position")
        assert collect_in_order(df, "no", "`a, b; c|d`", "cases") == rows


def test_backfill_keeps_latest_entries_sums_timecards_and_rejects_bad_records(
    spark, archive, out
):
    json_prefix = '{"week": "2025-01-05", "site": "JA", '
    text_prefix = "2025-01-05 ML raw_labor_cost"
    archive(
        "records/1.json",
        f'[{json_prefix}"labor_cost": 1}}, 5, {json_prefix}"labor_cost": "x"}}]',
        1,
    )
    archive(
        "records/2.json",
        f'[{json_prefix}"labor_hours": 2}}, {json_prefix}"labor_cost": 73',
        1,
    )
    archive(
        "cards/warehouse=A%2FB/1.csv",
        "Cards\n,Picker,,\n,1/6/2025,1,2\n,1/7/2025,3,4",
        1,
    )
    archive("cards/ML/1.csv", "Cards\n,1/6/2025,5,6", 1)
    paths = {
        "text": archive(
            "dump",
            f"{text_prefix} 1 raw_labor_hours 2\n{text_prefix} 3 raw_labor_hours 4",
            1,
        ),
        "daily_pay": archive(
            "pay", "Pay|Site|Hours|Date\n1,000|ml||1/6/2025\n1||1|1/6/2025\n", 3
        ),
    }
    paths |= {"records": out / "../records", "timecard": out / "../cards"}
    weekly_df = load_labor_archives(
        spark, out, **{kind: [loc.path] for kind, loc in paths.items()}
    )
    assert_rows(
        weekly_df.filter(F.col("week_start") == date(2025, 1, 5)).drop("week_start"),
        [
            ("records", "JA", None, 2, 2, None),
            ("text", "ML", None, 2, 4, 3),
            ("timecard", "A/B", "Picker", 2, 4, 6),
            ("timecard", "ML", None, 1, 5, 6),
            ("daily_pay", "ML", None, 1, 0, 1000),
        ],
    )
    rejected_rows = spark.read.parquet(f"{out.path}/rejected_archive_entries").collect()
    assert sorted(row.reason for row in rejected_rows) == [
        "bad raw_labor_cost 'x'",
        "not a valid array of records",
        "record 2 is not an object",
    ]


def test_raises_on_unclosed_quote_missing_column_or_header_mismatch(
    archive, monkeypatch
):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 100)
    with pytest.raises(Exception, match="is not closed in"):
        read_large_csv(
            archive("open.csv", 'a,b\n1,"open\n' + "2,x\n" * 50, 4)
        ).collect()
    with pytest.raises(ValueError, match="Site"):
        archives.read_daily_pay_archive(archive("pay.csv", "Date;Hours;Pay\n", 1))
    archive("both/1.csv", "a,b\n1,2\n", 1)
    with pytest.raises(Exception, match="has another header"):
        read_large_csv(archive("both/2.csv", "b,a\n1,2\n", 1) / "..").collect()


@pytest.mark.parametrize("size", [2, 256])
def test_batched_line_scan_preserves_records_across_batch_boundaries(
    archive, monkeypatch, size
):
    rng = random.Random(size)
    row_counts = []
    original_stored = large_files.stored
    samples = [
        "a,b",
        "",
        "a,b\r",
        '5" pipe,1',
        '"x\n""y""\n",2',
        '1,"\n\n\n"',
        '"a"b",\r"c\n"',
    ]
    records = rng.choices(samples, k=2_000) + ["last"]
    text = "\n".join(records)

    def store_and_count(df):
        stored_df = original_stored(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(large_files, "stored", store_and_count)
    monkeypatch.setattr(large_files, "PIECES_PER_BUNDLE", size)
    df = large_files.read_records(
        archive("lines.csv", text, 5), large_files.delimited_syntax(",")
    )
    rows = (
        df.orderBy(large_files.POSITION_COLUMNS)
        .select("text", "is_first", "is_last")
        .collect()
    )
    assert rows == [
        (record, i == 0, i == len(records) - 1) for i, record in enumerate(records)
    ]
    assert max(row_counts) <= text.count("\n") / size + 10


def test_enforces_max_record_size_within_a_single_batch(archive, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 100)
    with pytest.raises(Exception, match="is not closed in"):
        read_large_csv(
            archive("long.csv", 'a,b\n1,"' + "x\n" * 60 + '"\n2,y\n', 1)
        ).collect()


def test_backfill_avoids_one_task_per_site_directory(spark, tmp_path, out):
    sites = [f"S{i}" for i in range(80)]
    sc = spark.sparkContext
    for site in sites:
        (tmp_path / "cards" / site).mkdir(parents=True)
        (tmp_path / "cards" / site / "1.csv").write_text("Cards\n,1/6/2025,5,6")
    sc.setLocalProperty("spark.jobGroup.id", "many sites")
    try:
        weekly_df = load_labor_archives(spark, out, timecard=[str(tmp_path / "cards")])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_rows(weekly_df.select("warehouse", "hours"), [(site, 5) for site in sites])
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many sites"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(sites) / 2
