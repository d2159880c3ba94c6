"""Test syncing weekly totals as sales files are added, rewritten, removed and compacted."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from percase.plans.incremental import sync_weekly_sales
from percase.plans.kpis import site_week_sums
from percase.sources.tables import SCHEMAS, Tables
from percase.storage import versioned
from percase.storage.commits import CommitLog
from tests.building import arrow_table, corrupt_file, sale_row, week_start_date


@pytest.fixture
def change(spark, frame, source, out, tmp_path):
    """Write or delete (None) files by name, sync, and assert an exact match with a full recompute.

    Processed files are corrupted after each sync, so rereading an unchanged file fails.
    """
    source_dir = source()
    sales_dir = tmp_path / "sale files"
    rows_by_file = {}
    sales_dir.mkdir()

    def apply_and_sync(**changes):
        rows_by_file.update(changes)
        for name, rows in changes.items():
            if rows is None:
                (sales_dir / name).unlink()
            else:
                pq.write_table(
                    arrow_table(SCHEMAS["fact_sales"], rows), sales_dir / name
                )
        synced_rows = sorted(
            sync_weekly_sales(
                spark, source_dir, out, sales_folder=str(sales_dir)
            ).collect()
        )
        for path in sales_dir.iterdir():
            corrupt_file(path)
        rows = frame(
            SCHEMAS["fact_sales"], sum(filter(None, rows_by_file.values()), [])
        )
        recomputed_df = site_week_sums(
            spark, Tables(spark, source_dir, fact_sales=rows)
        )
        assert synced_rows == sorted(recomputed_df.collect())
        return synced_rows

    return apply_and_sync


def made_up_lines(seed, weeks):
    rng = random.Random(seed)
    return [
        sale_row(
            week_start_date(rng.choice(weeks)),
            rng.choice(["JA", "DPT"]),
            1e4 * rng.random(),
            cases,
        )
        for cases in [None, *[rng.uniform(-5, 50) for _ in range(40)]]
    ]


@pytest.mark.parametrize("rewrite_whole_bytes", [2**30, 0])
def test_sync_handles_added_rewritten_removed_and_compacted_files(
    change, out, monkeypatch, rewrite_whole_bytes
):
    monkeypatch.setattr(versioned, "REWRITE_WHOLE_BYTES", rewrite_whole_bytes)
    initial_rows, corrected_rows, next_year_rows = map(
        made_up_lines, range(3), [[0, 1], [1], [60]]
    )
    change(a=initial_rows, b=made_up_lines(4, [1, 2]), c=next_year_rows)
    assert {row.week_start for row in change(b=corrected_rows, c=None)} == {
        week_start_date(0),
        week_start_date(1),
    }
    compacted_totals = change(a=None, b=None, d=corrected_rows + initial_rows)
    commit_count = len(CommitLog(out / "site_week_sums"))
    assert (
        change() == compacted_totals
        and len(CommitLog(out / "site_week_sums")) == commit_count
    )
    assert change(d=None) == []
    assert len(change(c=next_year_rows)) == 2


def test_correcting_extreme_value_causes_no_precision_loss(change):
    change(
        a=[sale_row(week_start_date(0), "JA", 0.1, 0.7)],
        b=[sale_row(week_start_date(0), "JA", 1e200, 3e17)],
    )
    assert change(b=[sale_row(week_start_date(0), "JA", 0.2, 0.1)]) == [
        (week_start_date(0), "JA", 2, 0.3, 0.8)
    ]


def test_interrupted_sync_preserves_table_and_retry_applies_changes_once(
    spark, change, out, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    change(
        a=[sale_row(week_start_date(0), "JA", 1, 1)],
        b=[sale_row(week_start_date(0), "JA", 2, 2)],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "append", fail_commit)
        change(a=None, b=[sale_row(week_start_date(0), "JA", 4, 4)])
    assert versioned.read_current(spark, f"{out.path}/site_week_sums").head().cases == 3
    assert change(b=[sale_row(week_start_date(0), "JA", 8, 8)] * 2) == [
        (week_start_date(0), "JA", 2, 16, 16)
    ]


def test_sync_fails_on_missing_sales_folder(spark, source, out):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sync_weekly_sales(
            spark, source(), out, sales_folder=str(Path(out.path, "unmounted"))
        )
