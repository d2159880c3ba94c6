"""Tests for parsing time clock exports. All files, including malformed values, are synthetic."""

from datetime import date

from percase import Tables
from percase.plans import time_clock
from percase.sources.file_folders import read_export_folder
from tests.building import time_export_row
from tests.comparing import assert_rows

DAY = date(2025, 8, 4)
TIMECARD = "\r\n".join(
    [
        ",8/4/2025,9,9",
        ",8/4/2025,1,10",
        ',"Almacén ""B"", nights ",,',
        ",Counter Date,Total Hours,Pay Rate Amount",
        ', 2025-08-04 ,80.5,"1,200.50","moved from\r\n,Loader,,"',
        ',8/4/2025,"1,5",10',
        ",2/30/2025,1,10",
        ",8/4/2025,pending,10",
        "",
        "Page 2,,,",
        ",8/4/2025,2,-20",
        ',Subtotal,82.5,"1,180.50"',
        ",Picker",
        ",8/4/2025,3,30",
        ",8/4/2025,3,30",
    ]
)
TIMECARD_ENTRIES = [
    (1, "ML", None, DAY, 1.0, 10.0),
    (2, "ML", 'Almacén "B", nights', DAY, 80.5, 1200.5),
    (3, "ML", 'Almacén "B", nights', DAY, 2.0, -20.0),
    (4, "ML", "Picker", DAY, 3.0, 30.0),
    (5, "ML", "Picker", DAY, 3.0, 30.0),
]


def test_entries_inherit_job_title_from_section_header(spark, source):
    files = [
        time_export_row(1, "timecard", TIMECARD, site=" ml"),
        time_export_row(2, "timecard", ""),
        time_export_row(3, "timecard", None),
        time_export_row(4, "daily_pay", TIMECARD),
    ]
    cleaned_df = time_clock.timecards_clean(spark, source(time_exports=files))
    assert_rows(cleaned_df, [(1, *entry) for entry in TIMECARD_ENTRIES])


def test_reads_timecard_directory_with_custom_encoding(spark, tmp_path):
    (tmp_path / "ml").mkdir()
    (tmp_path / "ml" / "week_32.csv").write_bytes(TIMECARD.encode("utf-16"))
    tables = Tables(
        spark, time_exports=read_export_folder(spark, str(tmp_path), "timecard")
    )
    cleaned_df = time_clock.timecards_clean(spark, tables, encoding="UTF-16")
    assert_rows(cleaned_df.drop("file_id"), TIMECARD_ENTRIES)


def test_daily_pay_resolves_columns_by_name_and_nulls_invalid_values(
    spark, source, out
):
    tsv_text = (
        'Note\tPay\tDate\tHours\tPay\n"two\nlines"\t1,000\t8/4/2025\t 2 \t9\n\nx\t--\n'
    )
    files = [
        time_export_row(1, "daily_pay", tsv_text, site=" "),
        time_export_row(2, "daily_pay", 'Date,Hours,Pay\r\n2025-08-04,"1,5",a\tb\r\n'),
        time_export_row(3, "daily_pay", "Date,hours,Gross\n8/4/2025,1,1\n"),
        time_export_row(4, "daily_pay", None),
    ]
    assert_rows(
        time_clock.daily_pay_read(spark, source(time_exports=files), out),
        [
            (1, 1, None, DAY, 2.0, 1000.0),
            (1, 2, None, None, None, None),
            (2, 1, "ML", DAY, 15.0, None),
        ],
    )
    assert_rows(
        spark.read.parquet((out / time_clock.REJECTED_EXPORTS).path).select(
            "file_id", "reason"
        ),
        [(3, "lacks columns: Hours, Pay"), (4, "lacks columns: Date, Hours, Pay")],
    )


def test_range_totals_deduplicate_files_and_use_inclusive_date_bounds(spark, source):
    csv_text = "Date,Hours,Pay\n" + "".join(
        f"8/{day}/2025,1,10\n" for day in (3, 4, 4, 5, 6)
    )
    sites = ["ML", "ml ", "JA", None, ""]
    files = [
        time_export_row(file_id, "daily_pay", csv_text, site=site)
        for file_id, site in enumerate(sites)
    ]
    files.append(
        time_export_row(9, "daily_pay", "Date,Hours,Pay\nsoon,1,1\n", site="WA")
    )
    totals_df = time_clock.pay_range_totals(
        spark, source(time_exports=files), first_day=DAY, last_day=date(2025, 8, 5)
    )
    expected = [(site, 3, 3.0, 30.0) for site in ("ML", "JA", None)]
    assert_rows(totals_df, [*expected, ("WA", 0, 0.0, 0.0)])
