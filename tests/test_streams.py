"""Tests for the streaming jobs: incremental file ingestion, injected failures and restarts."""

import itertools
import math
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from percase.operators import joins
from percase.sources.deliveries import FileWatch
from percase.sources.tables import SCHEMAS, Tables
from percase.storage.versioned import VersionedTable, read_current
from percase.streaming import Feed, labor, sales, transfers
from percase.streaming.run import StreamRun
from tests.building import (
    add_file,
    arrow_table,
    document_row,
    time_export_row,
    goal_file,
    payroll_file,
    sale_row,
    week_start_date,
)
from tests.comparing import assert_rows

LATE_LOAD_TIME = datetime(2025, 6, 1)


@pytest.fixture
def deliver(spark, source, out, tmp_path, monkeypatch):
    """Return a function that writes rows to a job's inbox and runs the job on all available input.

    With ``fail_once``, the job first fails after the batch is merged into the table but before
    Spark commits it to the checkpoint, so that the restart replays the same batch.
    """
    source_dir = source(
        labor_documents=[goal_file(0, {week_start_date(0): {"JA": 1.0}})]
    )
    inbox = tmp_path / "inbox"
    file_ids = itertools.count()
    original_merge = VersionedTable.merge
    for name in SCHEMAS:
        (inbox / f"{name}.parquet").mkdir(parents=True)

    def merge_then_fail(*args):
        original_merge(*args)
        raise InterruptedError

    def run(job, fail_once=False, **tables):
        for name, rows in tables.items():
            path = inbox / f"{name}.parquet" / f"{next(file_ids)}.parquet"
            pq.write_table(arrow_table(SCHEMAS[name], rows), path)
        feed = Feed(inbox=str(inbox))
        if fail_once:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(VersionedTable, "merge", merge_then_fail)
                job(spark, source_dir, out, feed=feed)
        return job(spark, source_dir, out, feed=feed)

    return run


def test_weekly_sales_count_each_line_exactly_once(deliver):
    line = sale_row(week_start_date(0), "JA", None, 1)
    open_week = date(2027, 1, 17)
    deliver(
        sales.stream_weekly_sales,
        fact_sales=[line, sale_row(open_week, "JA", 5, math.nan)],
    )
    assert_rows(
        deliver(sales.stream_weekly_sales, fail_once=True, fact_sales=[line]),
        [
            (week_start_date(0), "JA", 2, None, 2.0, True),
            (open_week, "JA", 1, 5.0, None, False),
        ],
    )


def test_late_line_is_routed_to_corrections_once_with_all_columns(spark, deliver, out):
    late_line = sale_row(
        week_start_date(0), "DPT", 1, math.inf, loaded=datetime(2025, 1, 8)
    )
    on_time_line = sale_row(
        week_start_date(0), "DPT", 1, 3, loaded=datetime(2025, 1, 7, 23, 59, 59)
    )
    deliver(sales.stream_late_line_routing, fail_once=True, fact_sales=[late_line])
    totals_df = deliver(sales.stream_late_line_routing, fact_sales=[on_time_line])
    assert_rows(totals_df, [(week_start_date(0), "DPT", 1, 3.0, 1, 0.0)])
    corrections_df = spark.read.parquet(
        f"{out.path}/stream_late_line_routing/corrections"
    )
    assert_rows(corrections_df, [(*late_line, week_start_date(0), "DPT", 0)])


def test_deduplicates_across_batches_and_restarts(deliver):
    job = sales.stream_daily_sales_deduped
    original_line = sale_row(week_start_date(0), "JA", None, 1)
    reloaded_line = sale_row(week_start_date(0), "JA", None, 1, loaded=LATE_LOAD_TIME)
    deliver(job, fact_sales=[original_line, original_line])
    deliver(
        job,
        fail_once=True,
        fact_sales=[sale_row(week_start_date(0), "JA", math.nan, 1), reloaded_line],
    )
    assert_rows(
        deliver(job, fact_sales=[reloaded_line, original_line]),
        [(week_start_date(0), "JA", 2, 0.0, 2.0)],
    )


def test_out_of_order_line_with_old_load_time_is_counted_once(deliver):
    newest, oldest = (
        sale_row(week_start_date(0), "JA", 1, 1, loaded=load_time)
        for load_time in (LATE_LOAD_TIME, None)
    )
    counts = [
        deliver(sales.stream_daily_sales_deduped, fact_sales=[line]).head().line_count
        for line in (newest, newest, oldest, oldest)
    ]
    assert counts == [1, 1, 2, 2]


def test_late_arriving_older_payroll_file_only_increments_file_count(
    spark, deliver, out
):
    newer_file = payroll_file(
        1, (week_start_date(0), "JA", None, 2), saved=LATE_LOAD_TIME
    )
    deliver(labor.stream_payroll_latest, labor_documents=[newer_file])
    older_files = [
        payroll_file(2, (week_start_date(0), "JA", 9, 9)),
        document_row(3, "[5]"),
    ]
    latest_df = deliver(
        labor.stream_payroll_latest, fail_once=True, labor_documents=older_files
    )
    assert_rows(
        latest_df, [(week_start_date(0), "JA", None, 2.0, 1, LATE_LOAD_TIME, 2)]
    )
    rejected_df = spark.read.parquet(
        f"{out.path}/stream_payroll_latest/rejected_payroll_files"
    )
    assert_rows(rejected_df.select("file_id"), [(3,)])


def test_duplicate_clock_file_in_later_batch_is_counted_once(spark, deliver, out):
    text = "Date,Hours,Pay\n12/30/2024,1,10\n12/31/2024,2,\n"
    deliver(
        labor.stream_clock_payroll,
        fail_once=True,
        time_exports=[time_export_row(5, "daily_pay", text)],
    )
    later_exports = [
        time_export_row(1, "daily_pay", text, site=" ml"),
        time_export_row(2, "daily_pay", text + "\n"),
        time_export_row(3, "daily_pay", "Date\n"),
    ]
    weekly_df = deliver(labor.stream_clock_payroll, time_exports=later_exports)
    assert_rows(weekly_df, [(week_start_date(0), "ML", 2, 4, 6, 20)])
    rejected_df = spark.read.parquet(
        f"{out.path}/stream_clock_payroll/rejected_clock_files"
    )
    assert_rows(rejected_df.select("file_id"), [(3,)])


def test_goal_status_requires_sales_and_payroll_and_updates_on_either(deliver):
    job = labor.stream_goal_status
    line = sale_row(week_start_date(0), "JA", 1, 10)
    assert deliver(
        job, labor_documents=[payroll_file(1, (week_start_date(0), "JA", 20, 1))]
    ).isEmpty()
    assert_rows(
        deliver(job, fact_sales=[line]),
        [(week_start_date(0), "JA", 10, 20, 2, 1, "over")],
    )
    corrected_payroll = payroll_file(2, (week_start_date(0), "JA", 15, 1))
    updated_df = deliver(
        job, fail_once=True, fact_sales=[line], labor_documents=[corrected_payroll]
    )
    assert_rows(updated_df, [(week_start_date(0), "JA", 20, 15, 0.75, 1, "met")])


def test_transfer_lines_and_headers_match_in_either_arrival_order(deliver):
    job = transfers.stream_transfer_match
    header = (20250101, "SP", "JA")
    assert_rows(
        deliver(job, transfer_header=[(1, *header)], transfer_detail=[(2, "001", 5.0)]),
        [(1, "no_lines", *header, 0, 0.0), (2, "no_header", None, None, None, 1, 5.0)],
    )
    second_batch = {
        "transfer_header": [(2, None, None, None)],
        "transfer_detail": [(1, None, None)],
    }
    assert_rows(
        deliver(job, fail_once=True, **second_batch),
        [(1, "matched", *header, 1, 0.0), (2, "matched", None, None, None, 1, 5.0)],
    )


def test_job_with_trigger_interval_updates_table_until_stopped(
    spark, frame, source, out
):
    source_dir = source()
    landing_dir = out / "inbox" / "fact_sales.parquet"
    sales_df = frame(SCHEMAS["fact_sales"], [sale_row(week_start_date(0), "JA", 1, 1)])
    sales_df.write.parquet(landing_dir.path)
    feed = Feed(inbox=(out / "inbox").path, interval="100 milliseconds")
    table_dir = out / "stream_weekly_sales" / "table"

    def wait_for(commits):
        deadline = time.monotonic() + 120
        while (
            sum(name.endswith(".json") for name in (table_dir / "_commits").names())
            < commits
        ):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            sales.stream_weekly_sales, spark, source_dir, out, feed=feed
        )
        try:
            wait_for(commits=1)
            assert read_current(spark, table_dir.path).head().line_count == 1
            sales_df.write.parquet(landing_dir.path, mode="append")
            wait_for(commits=2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job_future.result().head().line_count == 2


def test_table_with_many_files_is_replayed_in_place_then_read_incrementally(
    spark, frame, source, out
):
    source_dir = source()
    sales_path = Path(source_dir, "fact_sales.parquet")
    sales_path.unlink()
    sales_df = frame(
        SCHEMAS["fact_sales"], [sale_row(week_start_date(0), "JA", 1, 1)] * 8
    )
    for expected in (8, 16):
        sales_df.write.option("maxRecordsPerFile", 1).parquet(
            str(sales_path), mode="append"
        )
        assert (
            sales.stream_weekly_sales(spark, source_dir, out).head().line_count
            == expected
        )
    assert not (out / "stream_weekly_sales" / "replay").exists()


@pytest.mark.parametrize(
    "job", [sales.stream_weekly_sales, sales.stream_daily_sales_deduped]
)
def test_replay_runs_in_multiple_batches_and_is_idempotent(spark, source, out, job):
    source_dir = source(
        fact_sales=[sale_row(week_start_date(n), "JA", 1, 1) for n in range(30)]
    )
    for _ in range(2):
        assert sum(row.cases for row in job(spark, source_dir, out).collect()) == 30
    assert len((out / job.__name__ / "table" / "_commits").names()) >= 3


@pytest.mark.parametrize(
    ("job", "files"),
    [
        *[(sales.stream_weekly_sales, n) for n in (1, 5, 6)],
        (sales.stream_daily_sales_deduped, 1),
    ],
)
def test_rerun_ingests_new_files_regardless_of_initial_file_count(
    spark, source, out, job, files
):
    source_dir, cases = source(), itertools.count()
    for new_file_count, expected in [(files, files), (3, files + 3), (0, files + 3)]:
        for _ in range(new_file_count):
            add_file(
                source_dir,
                "fact_sales",
                [sale_row(week_start_date(0), "JA", 1, next(cases))],
            )
        assert job(spark, source_dir, out).head().line_count == expected


def test_rerun_fails_if_replayed_file_was_rewritten(spark, source, out):
    line = sale_row(week_start_date(0), "JA", 1, 1)
    sales.stream_weekly_sales(spark, source(fact_sales=[line]), out)
    with pytest.raises(ValueError, match="has changed since it was merged"):
        sales.stream_weekly_sales(spark, source(fact_sales=[line, line]), out)


def test_rerun_ingests_new_labor_documents_from_dataframe_source(spark, frame, out):
    files = [payroll_file(n, (week_start_date(0), "JA", n, 1)) for n in range(2)]
    for count in range(3):
        tables = Tables(
            spark, labor_documents=frame(SCHEMAS["labor_documents"], files[:count])
        )
        latest_rows = labor.stream_payroll_latest(spark, tables, out).collect()
        assert sum(row.file_count for row in latest_rows) == count


def test_large_file_is_split_into_batches_and_failure_keeps_committed_batches(
    spark, source, out, monkeypatch
):
    source_dir = source()
    line_count = 3_000_000
    original_merge = VersionedTable.merge
    table = arrow_table(
        SCHEMAS["fact_sales"], [sale_row(week_start_date(0), "JA", 1, 1)]
    ).take([0] * line_count)
    for name in ("product_key", "net_sales", "case_ship_weight"):
        random_values = pa.array(
            np.random.default_rng(0).integers(2**50, size=line_count), table[name].type
        )
        table = table.set_column(table.column_names.index(name), name, random_values)
    pq.write_table(table, f"{source_dir}/fact_sales.parquet", compression="none")
    assert Path(source_dir, "fact_sales.parquet").stat().st_size > 70e6

    def fail_after_first_batch(table, batch_id, *args):
        if batch_id:
            raise InterruptedError
        original_merge(table, batch_id, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "merge", fail_after_first_batch)
        sales.stream_weekly_sales(spark, source_dir, out)
    assert (
        0
        < read_current(spark, f"{out.path}/stream_weekly_sales/table").head().cases
        < line_count
    )
    assert (
        sales.stream_weekly_sales(spark, source_dir, out).head().line_count
        == line_count
    )


@pytest.mark.parametrize("files", [1, 4])
def test_rerun_fails_if_replayed_table_was_compacted(spark, source, out, files):
    source_dir = source()
    line = sale_row(week_start_date(0), "JA", 1, 1)
    paths = [add_file(source_dir, "fact_sales", [line]) for _ in range(files)]
    sales.stream_weekly_sales(spark, source_dir, out)
    add_file(source_dir, "fact_sales", [line] * files)
    for path in paths:
        path.unlink()
    with pytest.raises(ValueError, match="is gone or has changed"):
        sales.stream_weekly_sales(spark, source_dir, out)
    assert (
        read_current(spark, f"{out.path}/stream_weekly_sales/table").head().line_count
        == files
    )


def test_dimension_broadcast_size_is_checked_once_across_batches(
    spark, source, out, monkeypatch
):
    checked_dimensions = []
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda df: not checked_dimensions.append(df.columns[0])
    )
    sales.stream_weekly_sales(
        spark, source(fact_sales=[sale_row(week_start_date(0), "JA", 1, 1)] * 9), out
    )
    assert checked_dimensions == ["warehouse_key", "customer_key"]


def test_compacted_inbox_fails_job_unless_inbox_expires_is_set(
    spark, source, out, tmp_path
):
    source_dir = source()
    inbox = tmp_path / "inbox"
    line = sale_row(week_start_date(0), "JA", 1, 1)
    inbox.mkdir()

    def run_and_count_lines(**options):
        feed = Feed(inbox=str(inbox), **options)
        return (
            sales.stream_weekly_sales(spark, source_dir, out, feed=feed)
            .head()
            .line_count
        )

    first_file = add_file(inbox, "fact_sales", [line])
    assert run_and_count_lines() == 1
    add_file(inbox, "fact_sales", [line, line])
    first_file.unlink()
    for _ in range(2):
        with pytest.raises(ValueError, match="0.parquet is gone or has changed"):
            run_and_count_lines()
    assert run_and_count_lines(inbox_expires=True) == 3


def test_running_job_detects_missing_file_before_next_batch(
    spark, source, out, tmp_path
):
    inbox, batch_sizes = tmp_path / "inbox", []
    inbox.mkdir()
    first_file = add_file(
        inbox, "fact_sales", [sale_row(week_start_date(0), "JA", 1, 1)]
    )
    run = StreamRun(
        spark, source(), out, "job", Feed(str(inbox), interval="100 milliseconds")
    )

    def count_batch_and_compact(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        first_file.rename(first_file.with_name("compacted.parquet"))

    with pytest.raises(StreamingQueryException, match="is gone or has changed"):
        run.follow(run.open("fact_sales"), count_batch_and_compact)
    assert batch_sizes == [1]


def test_append_only_validator_keeps_two_listings_and_detects_overwritten_file(
    out, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    validator = FileWatch(out / "notes", str(inbox))
    for name in "abc":
        (inbox / name).write_text("rows")
        validator.look()
    assert (out / "notes").names() == ["seen-a", "seen-b"]
    (inbox / "c").write_text("more rows")
    with pytest.raises(ValueError, match="/c is gone or has changed"):
        validator.look()
