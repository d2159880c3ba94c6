"""Tests for rerunning incremental jobs with no new input, with new input, and after a failure."""

from datetime import date, datetime

import pytest

from percase.plans import incremental
from percase.plans.kpis import site_week_sums
from percase.sources.tables import SCHEMAS, Tables
from percase.storage.versioned import VersionedTable
from tests.building import (
    add_file,
    document_row,
    goal_file,
    corrupt_file,
    payroll_file,
    sale_row,
    week_start_date,
)
from tests.comparing import assert_rows

CUTOFF = date(2025, 2, 1)
AFTER_CUTOFF = datetime(2025, 2, 1)


@pytest.fixture
def merge_sales(spark, source, out):
    """Return a function that writes any given sales files and runs the incremental job.

    Merged files are then corrupted, so a later run fails if it rereads them.
    """
    source_dir = source()

    def run_job(*files, cutoffs=(CUTOFF,)):
        paths = [add_file(source_dir, "fact_sales", lines) for lines in files]
        rows = incremental.weekly_sales_incremental(
            spark, source_dir, out, cutoffs=cutoffs
        ).collect()
        for path in paths:
            corrupt_file(path)
        return rows

    return run_job


def test_each_run_merges_only_new_files(merge_sales):
    lines = [
        sale_row(week_start_date(0), "JA", 0.004, 1),
        sale_row(week_start_date(0), "JA", 0.004, 2, loaded=AFTER_CUTOFF),
    ]
    assert (
        merge_sales(lines)
        == merge_sales()
        == [(week_start_date(0), "JA", 2, 0.01, 3.0, 1, 2)]
    )
    assert merge_sales([sale_row(week_start_date(0), "JA", 1, 4)]) == [
        (week_start_date(0), "JA", 3, 1.01, 7.0, 1, 3)
    ]


def test_future_tied_and_out_of_order_load_times_drop_no_rows(merge_sales):
    for expected_count, loaded_at in enumerate(
        [datetime(2099, 1, 1), AFTER_CUTOFF, AFTER_CUTOFF, datetime(2001, 1, 1)], 1
    ):
        (row,) = merge_sales(
            [sale_row(week_start_date(0), "JA", 1, 1, loaded=loaded_at)]
        )
        assert row.line_count == expected_count


def test_future_cutoff_drops_no_rows(merge_sales):
    merge_sales([sale_row(week_start_date(0), "JA", 1, 1)], cutoffs=[date(2030, 1, 1)])
    (row,) = merge_sales(
        [sale_row(week_start_date(0), "JA", 1, 2, loaded=AFTER_CUTOFF)],
        cutoffs=[date(2030, 1, 1)],
    )
    assert row.cases == 3


def test_interrupted_run_completes_before_new_files_are_merged(
    merge_sales, monkeypatch
):
    early_sale = sale_row(week_start_date(0), "JA", 1, 1)
    original_merge = VersionedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", merge_then_fail)
        merge_sales(
            [early_sale, sale_row(week_start_date(0), "JA", 1, 2, loaded=AFTER_CUTOFF)]
        )
    assert merge_sales([early_sale]) == [(week_start_date(0), "JA", 3, 3.0, 4.0, 1, 3)]


def test_result_matches_full_recompute_after_source_overwrite(
    spark, frame, source, out
):
    tables = Tables(spark, source()).stored_at("fact_sales", (out / "lines").path)
    lines = [
        sale_row(week_start_date(0), "JA", 1, 1),
        sale_row(week_start_date(0), "JA", 2, 2, loaded=AFTER_CUTOFF),
    ]
    for snapshot in (
        lines,
        lines,
        [lines[0], sale_row(week_start_date(1), "ML", 3, None)],
    ):
        frame(SCHEMAS["fact_sales"], snapshot).write.parquet(
            (out / "lines").path, mode="overwrite"
        )
        merged_df = incremental.weekly_sales_incremental(
            spark, tables, out, cutoffs=[CUTOFF]
        )
        expected_df = site_week_sums(
            spark, tables.stored_at("fact_sales", (out / "lines").path)
        )
        assert_rows(merged_df.select(expected_df.columns), expected_df.collect())


def test_payroll_file_from_dataframe_is_reprocessed_only_when_resaved(
    spark, frame, out
):
    def run_upsert(*files):
        tables = Tables(spark, labor_documents=frame(SCHEMAS["labor_documents"], files))
        return incremental.payroll_history_upsert(spark, tables, out, cutoffs=[])

    unchanged_file = payroll_file(
        1, (week_start_date(0), "JA", 1, 1), saved=datetime(2099, 1, 1)
    )
    run_upsert(unchanged_file, payroll_file(2, (week_start_date(0), "ML", 2, 2)))
    assert_rows(
        run_upsert(
            unchanged_file,
            payroll_file(2, (week_start_date(0), "ML", 3, 3), saved=AFTER_CUTOFF),
        ),
        [
            (week_start_date(0), "JA", 1, 1, 1, 1, 1),
            (week_start_date(0), "ML", 3, 3, 2, 1, 2),
        ],
    )


def test_later_payroll_file_replaces_entire_entry(spark, source, out):
    files = [
        payroll_file(
            5, (week_start_date(0), "JA", 1, 1), (week_start_date(0), "ML", 1, 1)
        ),
        payroll_file(1, (week_start_date(0), "JA", 2, None), saved=AFTER_CUTOFF),
        document_row(2, "[5]", saved=AFTER_CUTOFF),
    ]
    source_dir = source(labor_documents=files)
    for _ in range(2):
        assert_rows(
            incremental.payroll_history_upsert(
                spark, source_dir, out, cutoffs=[CUTOFF]
            ),
            [
                (week_start_date(0), "JA", 2.0, None, 1, 1, 2),
                (week_start_date(0), "ML", 1.0, 1.0, 5, 1, 1),
            ],
        )
    rejected_df = spark.read.parquet(
        f"{out.path}/payroll_history/rejected_payroll_files"
    )
    assert_rows(rejected_df.select("file_id", "batch"), [(2, 2)])


def test_interrupted_goal_upsert_is_applied_exactly_once(
    spark, source, out, monkeypatch
):
    files = [
        goal_file(
            1,
            {
                week_start_date(0): {"JA": 1, "ML": 1},
                week_start_date(2): {"WA": None},
                week_start_date(3): {},
            },
        ),
        goal_file(2, {week_start_date(1): {"JA": 2, "LX": 3}}, saved=AFTER_CUTOFF),
    ]
    source_dir = source(labor_documents=files)
    original_replace = VersionedTable.replace

    def run_upsert():
        changes_df = incremental.goal_schedule_upsert(
            spark, source_dir, out, revised_from=CUTOFF
        )
        return [
            (*row[:4], row[-1])
            for row in changes_df.collect()
            if row.week_start <= week_start_date(2)
        ]

    def fail_on_second_batch(table, batch, *args):
        if batch == 2:
            raise InterruptedError
        original_replace(table, batch, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", fail_on_second_batch)
        run_upsert()
    changes = run_upsert()
    assert_rows(
        changes,
        [
            (week_start_date(0), "JA", "same", 1, 1),
            (week_start_date(0), "ML", "same", 1, 1),
            (week_start_date(1), "JA", "update", 2, 1),
            (week_start_date(1), "ML", "delete", None, 1),
            (week_start_date(1), "LX", "insert", 3, None),
            (week_start_date(2), "WA", "same", None, None),
        ],
    )
    remaining = [row for row in changes if row[2] != "delete"]
    assert_rows(
        run_upsert(),
        [(day, site, "same", goal, goal) for day, site, _, goal, _ in remaining],
    )
