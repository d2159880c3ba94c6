"""Incremental, atomic publishing of the annual report, so readers always see a full snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import RAW_GOAL
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.plans.report import (
    PARTITION_COLUMNS,
    partition_sort_order,
    build_partition_filter,
    build_report_from_sources,
)
from percase.sources.tables import Source, Tables
from percase.storage.folders import Location, Output, resolve_output_folder
from percase.storage.published import PartitionedReport

PUBLISHED_FOLDER = "published_report"
CONTROL_MEASURES = ["cases", "raw_labor_cost", RAW_GOAL]


def publish_changed_parts(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    year: int | None = None,
) -> DataFrame:
    """Publish the annual report, writing only the (year, site) partitions that have changed.

    If ``year`` is set, other fiscal years are left unchanged. A failed run commits nothing and can
    be safely retried. Updates ``published_report`` and returns the action taken for each partition,
    with its stored row count and year-to-date values as control totals.
    """
    folder = resolve_output_folder(spark, output)
    report = build_report_from_sources(Tables.of(spark, source), config)
    run = _open_report_store(spark, folder).publish(
        report, partition_sort_order(), build_partition_filter(year)
    )
    return publication_record(spark, folder, run=run)


def publication_record(
    spark: SparkSession, output: str | Location, *, run: int | None = None
) -> DataFrame:
    """Return each partition's action and control totals for a publish run (default: latest)."""
    store = _open_report_store(spark, output)
    is_ytd_row = F.col("row_type") == "YTD"
    control_totals = [
        F.max(F.when(is_ytd_row, F.col(name))).alias(name) for name in CONTROL_MEASURES
    ]
    partition_stats = (
        store.read(run=run)
        .groupBy(PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"), *control_totals)
    )
    actions = store.actions(run)
    audit_log = actions.join(partition_stats, PARTITION_COLUMNS, "left").fillna(
        0, "row_count"
    )
    return audit_log.select(*actions.columns, "row_count", *CONTROL_MEASURES)


def published_report(
    spark: SparkSession,
    output: str | Location,
    *,
    year: int | None = None,
    site: str | None = None,
    run: int | None = None,
) -> DataFrame:
    """Read the report as of a publish run (default: latest), with optional year or site filters."""
    return _open_report_store(spark, output).read(
        build_partition_filter(year, site), run
    )


def _open_report_store(
    spark: SparkSession, output: str | Location
) -> PartitionedReport:
    return PartitionedReport(
        resolve_output_folder(spark, output) / PUBLISHED_FOLDER, PARTITION_COLUMNS
    )
