"""Weekly close pipeline: extract, transform and report, with outputs persisted between stages."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import RAW_GOAL, WEEK
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.numbers import sum_or_zero
from percase.functions.text import named
from percase.plans import extract
from percase.plans.goals import GOALS_SCHEMA, GOALS_TABLE, goals_load
from percase.plans.kpis import KPI_FILE, kpi_schema, publish_kpis
from percase.plans.payroll import PAYROLL_SCHEMA, PAYROLL_TABLE, payroll_load
from percase.plans.report import read_report
from percase.plans.stages import report_stage
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables
from percase.storage.csv_files import read_csv
from percase.storage.folders import Location, Output, load_table, resolve_output_folder


def weekly_close_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    recompute: bool = False,
    include_transfers: bool = False,
) -> DataFrame:
    """Run the weekly close and return a control total for each output it writes.

    Outputs go to ``<output>/as_of=<date>``, so a new as-of date recomputes every week and picks up
    late-arriving lines. A failed stage stops the run, and a rerun resumes at that stage. Changing
    the rules or source folder forces a full rerun, as does ``recompute``, which should be used
    after correcting source data. With ``include_transfers``, cases sent to other sites count as
    work.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output) / f"as_of={config.as_of}"
    settings = {
        "source": tables.root,
        "include_transfers": include_transfers,
        **asdict(config),
    }
    checkpoints = _StageCheckpoints(folder / "_progress", settings)
    finished = [] if recompute else checkpoints.finished_stages()
    if not finished:
        checkpoints.record([])
    close = CloseContext(tables, folder, config, include_transfers)
    for name, run_stage in STAGES.items():
        if name not in finished:
            run_stage(close)
            finished.append(name)
            checkpoints.record(finished)
    return _control_totals(close)


class CloseContext(NamedTuple):
    """Inputs and settings shared by all stages of a close run."""

    tables: Tables
    folder: Location
    config: ReportConfig
    include_transfers: bool


def _run_extract_stage(close: CloseContext) -> None:
    tables, folder, config, _ = close
    spark = tables.spark
    run_concurrently(
        spark,
        partial(extract.weekly_sales_extract, spark, tables, folder, config),
        partial(extract.fiscal_weeks_extract, spark, tables, folder),
        partial(extract.weekly_transfers_extract, spark, tables, folder, config),
    )


def _run_transform_stage(close: CloseContext) -> None:
    tables, folder, config, include_transfers = close

    def load_payroll_and_publish() -> None:
        payroll = payroll_load(tables.spark, tables, folder)
        publish_kpis(folder, payroll, config, include_transfers=include_transfers)

    load_goals = partial(goals_load, tables.spark, tables, folder)
    run_concurrently(tables.spark, load_payroll_and_publish, load_goals)


def _run_report_stage(close: CloseContext) -> None:
    report_stage(close.tables.spark, close.folder, close.config)


STAGES: dict[str, Callable[[CloseContext], None]] = {
    "extract": _run_extract_stage,
    "transform": _run_transform_stage,
    "report": _run_report_stage,
}


class _StageCheckpoints:
    """Numbered checkpoint files recording finished stages and settings. Only the latest is read.

    A full rerun first writes a checkpoint with no finished stages, so stale output from an
    earlier run is never treated as current.
    """

    def __init__(self, folder: Location, settings: dict) -> None:
        self._folder = folder
        self._settings = json.loads(json.dumps(settings, default=str))

    def finished_stages(self) -> list[str]:
        filenames = self._notes()
        state = (
            json.loads((self._folder / filenames[-1]).read_text()) if filenames else {}
        )
        return state["finished"] if state.get("settings") == self._settings else []

    def record(self, finished: list[str]) -> None:
        state_json = json.dumps(
            {"finished": finished, "settings": self._settings}, indent=1
        )
        self._folder.publish(f"{len(self._notes()):06d}.json", state_json)

    def _notes(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]


def _control_totals(close: CloseContext) -> DataFrame:
    _, folder, config, include_transfers = close
    sales = read_csv(folder / extract.SALES_FILE, extract.SALES_SCHEMA)
    weeks = read_csv(folder / extract.WEEKS_FILE, extract.WEEKS_SCHEMA)
    transfers = read_csv(
        folder / extract.TRANSFERS_FILE, extract.transfers_schema(config)
    )
    payroll = load_table(folder / PAYROLL_TABLE, PAYROLL_SCHEMA)
    goals = load_table(folder / GOALS_TABLE, GOALS_SCHEMA)
    kpis = read_csv(folder / KPI_FILE, kpi_schema(include_transfers))
    total_transferred = sum(map(named, extract.transfer_columns(config).values()))
    totals = [
        _compute_stage_metrics("weekly_sales_extract", "extract", sales, "cases"),
        _compute_stage_metrics(
            "fiscal_weeks_extract", "extract", weeks, "acc_week_number"
        ),
        _compute_stage_metrics(
            "weekly_transfers_extract", "extract", transfers, total_transferred
        ),
        _compute_stage_metrics("payroll_load", "transform", payroll, "raw_labor_cost"),
        _compute_stage_metrics("goals_load", "transform", goals, RAW_GOAL),
        _compute_stage_metrics("weekly_kpis", "transform", kpis, "cases"),
        _compute_stage_metrics(
            "annual_report", "report", read_report(folder.spark, folder), "cases"
        ),
    ]
    return reduce(DataFrame.unionByName, totals)


def _compute_stage_metrics(
    job_name: str, stage: str, df: DataFrame, control_col: Column | str
) -> DataFrame:
    week = F.col(WEEK) if WEEK in df.columns else F.lit(None).cast("date")
    return df.agg(
        F.lit(job_name).alias("job_name"),
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.min(week).alias("first_week"),
        F.max(week).alias("last_week"),
        sum_or_zero(control_col).cast("double").alias("control_total"),
    )
