"""Tests for closing weeks in event time: exactly-once output, bounded state and recovery."""

import itertools
import math
import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from percase.sources.tables import SCHEMAS
from percase.storage.commits import CommitLog
from percase.streaming import Feed
from percase.streaming.run import StreamRun
from percase.streaming.week_close import ClosedWeekStore, stream_week_close
from tests.building import add_file, arrow_table, data_files, sale_row, week_start_date
from tests.comparing import assert_rows

Q1, Q2, Q3, Q4 = (date(2025, month, 1) for month in (1, 4, 7, 10))


def sale_loaded_in_quarter(day, site, cases, quarter):
    return sale_row(day, site, 1, cases, loaded=datetime(2025, quarter.month + 1, 9))


BATCHES = [
    [
        sale_loaded_in_quarter(week_start_date(0), "JA", 1, Q1),
        sale_loaded_in_quarter(week_start_date(0) + timedelta(6), "JA", 2, Q1),
    ],
    [
        sale_loaded_in_quarter(week_start_date(0), "JA", 4, Q2),
        sale_loaded_in_quarter(week_start_date(2), "ML", 8, Q2),
    ],
    [
        sale_loaded_in_quarter(week_start_date(0), "JA", math.inf, Q3),
        sale_loaded_in_quarter(week_start_date(1), "DPT", 16, Q3),
        sale_loaded_in_quarter(week_start_date(2), "ML", 32, Q3),
    ],
    [sale_loaded_in_quarter(week_start_date(3), "JA", 64, Q4)],
]
EXPECTED_ENTRIES = [
    (week_start_date(0), "JA", Q2, "close", 3, 3, 7),
    (week_start_date(0), "JA", Q3, "correction", 1, 1, 0),
    (week_start_date(1), "DPT", Q3, "correction", 1, 1, 16),
    (week_start_date(2), "ML", Q4, "close", 2, 2, 40),
]


@pytest.fixture
def deliver(spark, source, out, tmp_path):
    """Return a function that adds inbox files and processes the backlog, one file per batch."""
    source_dir = source()
    inbox = tmp_path / "inbox" / "fact_sales.parquet"
    file_ids = itertools.count(1)
    inbox.mkdir(parents=True)

    def run(*batches):
        for rows, file_id in zip(batches, file_ids, strict=False):
            pq.write_table(
                arrow_table(SCHEMAS["fact_sales"], rows), inbox / str(file_id)
            )
            os.utime(inbox / str(file_id), (file_id, file_id))
        feed = Feed(inbox=str(inbox.parent), files_per_batch=1)
        return stream_week_close(spark, source_dir, out, feed=feed, state_partitions=2)

    return run


def test_backlog_is_processed_in_batches_and_late_lines_keep_all_columns(deliver, out):
    assert_rows(deliver(*BATCHES), EXPECTED_ENTRIES)
    late_lines = [
        (*BATCHES[2][0], week_start_date(0), "JA"),
        (*BATCHES[2][1], week_start_date(1), "DPT"),
    ]
    assert_rows(ClosedWeekStore(out / "stream_week_close").corrections(), late_lines)


def test_restarts_do_not_duplicate_entries_or_rewrite_files(deliver, out):
    mtimes = {}
    for batch, entry_count in zip(BATCHES, (0, 1, 3, 4), strict=True):
        assert_rows(deliver(batch), EXPECTED_ENTRIES[:entry_count])
        previous_mtimes = mtimes
        mtimes = data_files(f"{out.path}/stream_week_close/entries")
        assert previous_mtimes.items() <= mtimes.items()
    assert_rows(deliver(), EXPECTED_ENTRIES)


def test_state_store_retains_only_open_weeks(deliver, monkeypatch):
    state_metrics = []
    original_stop = StreamingQuery.stop

    def record_metrics_and_stop(query):
        state_metrics.extend(
            progress.stateOperators[0] for progress in query.recentProgress[-1:]
        )
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_metrics_and_stop)
    for first_week in (0, 40):
        lines = [
            sale_loaded_in_quarter(week_start_date(first_week + n), site, 1, Q1)
            for n in range(40)
            for site in ("JA", "ML")
        ]
        assert deliver(lines).count() == 2 * (first_week + 39)
        assert (
            state_metrics[-1].numRowsTotal == 2
            and "rocksdbSstFileSize" in state_metrics[-1].customMetrics
        )


@pytest.mark.parametrize("committed", [False, True])
def test_mid_batch_failure_causes_no_data_loss_or_duplicates(
    deliver, out, monkeypatch, committed
):
    original_append = CommitLog.append

    def fail_on_third_commit(log, commit):
        is_third = len(log) == 2
        if committed or not is_third:
            original_append(log, commit)
        if is_third:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "append", fail_on_third_commit)
        deliver(*BATCHES)
    assert_rows(
        ClosedWeekStore(out / "stream_week_close").entries(),
        EXPECTED_ENTRIES[: 3 * committed],
    )
    assert_rows(deliver(), EXPECTED_ENTRIES)


def test_replay_batches_by_quarter_and_resumes_after_failure(
    spark, source, out, setting, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    source_dir = source()
    add_file(source_dir, "fact_sales", BATCHES[1] + BATCHES[0])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamRun, "open_idle", raise_interrupted)
        stream_week_close(spark, source_dir, out)
    assert_rows(stream_week_close(spark, source_dir, out), EXPECTED_ENTRIES[:1])
    add_file(source_dir, "fact_sales", BATCHES[3] + BATCHES[2])
    assert_rows(stream_week_close(spark, source_dir, out), EXPECTED_ENTRIES)


def test_excluded_line_does_not_close_any_week(spark, source):
    unknown_site_line = (70, 1, 1, -1, 1.0, 1.0, 1.0, datetime(2025, 3, 9))
    assert stream_week_close(
        spark, source(fact_sales=[*BATCHES[0], unknown_site_line])
    ).isEmpty()
    assert stream_week_close(spark, source()).isEmpty()
