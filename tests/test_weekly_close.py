"""Tests for interrupting and resuming the weekly close."""

from datetime import date

import pytest

from percase import ReportConfig
from percase.plans import close
from tests.building import WORKED_CASE, week_start_date
from tests.comparing import assert_rows


def stop(*_):
    raise InterruptedError


def test_close_interrupted_at_each_stage_matches_uninterrupted_run(
    spark, source, out, monkeypatch
):
    source_dir = source(**WORKED_CASE)
    config = ReportConfig(as_of=date(2025, 1, 15))
    for stage in close.STAGES:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setitem(close.STAGES, stage, stop)
            close.weekly_close_run(spark, source_dir, out, config)
    # Empty the source tables: the report stage reads only the output of earlier stages.
    source()
    assert_rows(
        close.weekly_close_run(spark, source_dir, out, config),
        [
            (
                "weekly_sales_extract",
                "extract",
                3,
                week_start_date(0),
                week_start_date(1),
                6_500,
            ),
            (
                "fiscal_weeks_extract",
                "extract",
                157,
                week_start_date(-1),
                week_start_date(155),
                52 + 3 * 1_378,
            ),
            (
                "weekly_transfers_extract",
                "extract",
                2,
                week_start_date(0),
                week_start_date(1),
                1_000,
            ),
            (
                "payroll_load",
                "transform",
                3,
                week_start_date(0),
                week_start_date(1),
                4_700,
            ),
            ("goals_load", "transform", 3, None, None, 10.25),
            (
                "weekly_kpis",
                "transform",
                5,
                week_start_date(0),
                week_start_date(1),
                13_000,
            ),
            (
                "annual_report",
                "report",
                8,
                week_start_date(0),
                week_start_date(1),
                26_000,
            ),
        ],
    )


@pytest.fixture
def stages_run(spark, out, monkeypatch):
    """Return a function that runs the close with stub stages and lists the stages that ran."""
    monkeypatch.setattr(close, "_control_totals", lambda *_: None)

    def run(fail_at=None, **kwargs):
        executed = []
        for name in close.STAGES:
            stage = (
                stop if name == fail_at else lambda *_, name=name: executed.append(name)
            )
            monkeypatch.setitem(close.STAGES, name, stage)
        try:
            close.weekly_close_run(spark, "unused", out, **kwargs)
        except InterruptedError:
            executed.append("stopped")
        return executed

    return run


def test_restart_resumes_from_failed_stage_and_completed_close_is_noop(stages_run):
    assert stages_run(fail_at="transform") == ["extract", "stopped"]
    assert stages_run() == ["transform", "report"]
    assert stages_run() == []


def test_changed_as_of_date_or_config_reruns_all_stages(stages_run):
    all_stages = stages_run()
    assert stages_run(config=ReportConfig(as_of=date(2027, 1, 27))) == all_stages
    assert stages_run() == []
    assert stages_run(config=ReportConfig(load_factor=1.5)) == all_stages


def test_interrupted_recompute_invalidates_previous_output(stages_run):
    all_stages = stages_run()
    assert stages_run(fail_at="extract", recompute=True) == ["stopped"]
    assert stages_run() == all_stages
