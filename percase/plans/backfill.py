"""Backfill weekly labor data from consolidated archives."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import SITE_WEEK, WEEK
from percase.functions.dates import week_start
from percase.functions.numbers import sum_or_zero
from percase.operators.layout import conform_to_schema
from percase.operators.ordering import latest_per_key
from percase.session import session_setting, run_concurrently
from percase.sources import archives
from percase.storage.folders import (
    Location,
    Output,
    resolve_output_folder,
    save_table,
    stored,
)

WEEKS_TABLE = "archive_weeks"
WEEKS_SCHEMA = (
    "archive_kind string, week_start date, warehouse string, job_title string, entry_count bigint, "
    "hours double, pay double"
)
REJECTED_ENTRIES = "rejected_archive_entries"

# Timecards have a folder per site, and by default Spark starts a task to list each one.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def load_labor_archives(
    spark: SparkSession,
    output: Output = None,
    *,
    records: Sequence[str] = (),
    text: Sequence[str] = (),
    timecard: Sequence[str] = (),
    daily_pay: Sequence[str] = (),
) -> DataFrame:
    """Load weekly hours and pay from payroll and time clock archives too large for one task.

    Each keyword option lists the files or folders of one archive kind, and each file is split
    across tasks. Payroll is deduplicated to the last entry per week and site, even if its values
    are null, with files ordered by path. Time clock entries are summed, by job title for timecards.
    Writes ``archive_weeks`` and quarantines unparseable payroll entries in
    ``rejected_archive_entries``.
    """
    folder = resolve_output_folder(spark, output)
    sources = {
        "records": (records, archives.read_record_archive),
        "text": (text, archives.read_text_archive),
        "timecard": (timecard, archives.read_timecard_archive),
        "daily_pay": (daily_pay, archives.read_daily_pay_archive),
    }

    def load_weekly_labor(kind: str) -> DataFrame:
        paths, reader = sources[kind]
        entries = reduce(
            DataFrame.union, [reader(Location(spark, str(path))) for path in paths]
        )
        if "reason" in entries.columns:
            weekly_df = _latest_weekly_payroll(
                entries, folder / REJECTED_ENTRIES / f"archive_kind={kind}"
            )
        else:
            weekly_df = _aggregate_clock_weeks(entries)
        return conform_to_schema(
            weekly_df.withColumn("archive_kind", F.lit(kind)), WEEKS_SCHEMA
        )

    loaders = [
        partial(load_weekly_labor, kind)
        for kind, (paths, _) in sources.items()
        if paths
    ]
    if not loaders:
        raise ValueError(f"name at least one archive of the kinds {', '.join(sources)}")
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, str(2 * spark.sparkContext.defaultParallelism)
    ):
        weekly_dfs = run_concurrently(spark, *loaders)
    return save_table(reduce(DataFrame.union, weekly_dfs), folder / WEEKS_TABLE)


def _latest_weekly_payroll(
    entries: DataFrame, quarantine_folder: Location
) -> DataFrame:
    entries = stored(entries)
    is_rejected = F.col("reason").isNotNull()
    save_table(
        entries.filter(is_rejected).select("position.file", "reason", "text"),
        quarantine_folder,
    )
    valid_entries = (
        entries.filter(~is_rejected).dropna(subset=SITE_WEEK).drop("reason", "text")
    )
    latest_entries = latest_per_key(
        valid_entries, SITE_WEEK, ["position"], entry_count=F.count("*")
    )
    return latest_entries.withColumnsRenamed(
        {"raw_labor_hours": "hours", "raw_labor_cost": "pay"}
    )


def _aggregate_clock_weeks(entries: DataFrame) -> DataFrame:
    return (
        entries.withColumn(WEEK, week_start("work_date"))
        .dropna(subset=SITE_WEEK)
        .groupBy(*SITE_WEEK, "job_title")
        .agg(
            F.count("*").alias("entry_count"),
            sum_or_zero("total_hours").alias("hours"),
            sum_or_zero("pay_amount").alias("pay"),
        )
    )
