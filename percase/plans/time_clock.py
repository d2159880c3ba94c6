"""Jobs that clean and aggregate time clock exports and join them with sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import PAYROLL_MEASURES, SITE, SITE_WEEK, WEEK
from percase.functions.dates import week_start
from percase.functions.numbers import (
    safe_divide,
    round_even,
    sum_or_zero,
    sum_columns_or_zero,
)
from percase.plans.payroll import load_site_payroll
from percase.plans.star import network_amounts, network_weekly_totals
from percase.sources.clock_files import (
    CLOCK_ENCODING,
    DAILY_PAY,
    TIMECARD,
    explode_clock_entries,
    parse_clock_files,
    deduplicate_exports,
)
from percase.sources.parsed_files import quarantine_rejected
from percase.sources.tables import Source, Tables
from percase.storage.folders import (
    Output,
    checkpoint,
    resolve_output_folder,
    save_table,
)

REJECTED_EXPORTS = "rejected_clock_files"


def timecards_clean(
    spark: SparkSession, source: Source, *, encoding: str = CLOCK_ENCODING
) -> DataFrame:
    """Parse timecards into entries, each labeled with its section's job title.

    Headers, subtotals and unparseable records are dropped. To clean a folder of raw files,
    pass ``Tables(spark, time_exports=read_export_folder(spark, folder, "timecard"))`` as source.
    """
    parsed = parse_clock_files(
        _filter_exports_by_kind(Tables.of(spark, source), TIMECARD), encoding
    )
    entries = explode_clock_entries(parsed).drop("file_kind")
    return entries.withColumnRenamed("pay_amount", "pay_rate_amount")


def daily_pay_read(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    encoding: str = CLOCK_ENCODING,
) -> DataFrame:
    """Read daily pay files, detecting the delimiter, column order and date format.

    Unparseable values become null. Files missing a required column are quarantined in
    ``rejected_clock_files``.
    """
    parsed = parse_clock_files(
        _filter_exports_by_kind(Tables.of(spark, source), DAILY_PAY), encoding
    )
    parsed = quarantine_rejected(
        parsed, resolve_output_folder(spark, output) / REJECTED_EXPORTS
    )
    return explode_clock_entries(parsed).drop("file_kind", "job_title")


def labor_entries_union(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Combine timecard and daily pay entries into one table, dropping duplicate files.

    Writes the ``labor_entries`` table.
    """
    entries = load_labor_entries(Tables.of(spark, source)["time_exports"])
    return save_table(entries, resolve_output_folder(spark, output) / "labor_entries")


def pay_range_totals(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2025, 8, 3),
    last_day: date = date(2025, 8, 9),
) -> DataFrame:
    """Sum each site's hours and pay from its daily pay files over an inclusive date range.

    These totals are entered manually into the weekly payroll. Sites with no entries in range
    get zeros.
    """
    in_range = F.col("work_date").between(first_day, last_day)
    return (
        load_labor_entries(_filter_exports_by_kind(Tables.of(spark, source), DAILY_PAY))
        .groupBy(SITE)
        .agg(
            F.count_if(in_range).alias("entry_count"),
            sum_or_zero(F.when(in_range, F.col("total_hours"))).alias("total_hours"),
            sum_or_zero(F.when(in_range, F.col("pay_amount"))).alias("total_pay"),
        )
    )


def timecard_payroll_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    allowed_share: float = 0.02,
    allowed_hours: float = 0.0501,
) -> DataFrame:
    """Reconcile manually entered payroll hours with time clock hours by site and week.

    The tolerance is ``allowed_share`` of the payroll hours plus ``allowed_hours``, which
    accounts for hours rounded to one decimal place.
    """
    tables = Tables.of(spark, source)
    clock_totals = (
        load_labor_entries(tables["time_exports"])
        .dropna(subset=SITE_WEEK)
        .groupBy(SITE_WEEK)
        .agg(
            _rounded_sum("total_hours").alias("clock_hours"),
            _rounded_sum("pay_amount").alias("clock_pay"),
        )
    )
    payroll_hours = F.col("raw_labor_hours")
    clock_hours = F.col("clock_hours")
    status = (
        F.when(payroll_hours.isNull(), "no_payroll")
        .when(clock_hours.isNull(), "no_clock")
        .when(
            F.abs(clock_hours - payroll_hours)
            <= allowed_share * F.abs(payroll_hours) + allowed_hours,
            "agrees",
        )
        .otherwise("differs")
    )
    payroll = load_site_payroll(tables).select(*SITE_WEEK, *PAYROLL_MEASURES)
    return clock_totals.join(payroll, SITE_WEEK, "full").withColumn("status", status)


def job_title_labor_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute timecard hours, pay and pay per case shipped by site, week and job title."""
    tables = Tables.of(spark, source)
    # Avoid a window: job titles are free text, so their cardinality per site-week is unbounded.
    title_totals = checkpoint(
        load_labor_entries(_filter_exports_by_kind(tables, TIMECARD))
        .dropna(subset=[SITE])
        .groupBy(*SITE_WEEK, "job_title")
        .agg(F.count("*").alias("entry_count"), *_hours_and_pay_aggregates())
    )
    site_week_totals = (
        title_totals.groupBy(SITE_WEEK)
        .agg(_rounded_sum("total_hours").alias("site_hours"))
        .join(network_weekly_totals(tables), SITE_WEEK, "left")
    )
    return title_totals.join(site_week_totals, SITE_WEEK).select(
        *title_totals.columns,
        safe_divide("total_pay", "total_hours").alias("hourly_pay"),
        safe_divide("total_hours", "site_hours").alias("hours_share"),
        safe_divide("total_pay", "cases").alias("pay_per_case"),
    )


def daily_productivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cases per clocked hour and pay per case by site and day."""
    tables = Tables.of(spark, source)
    site_day_keys = ["work_date", SITE]
    daily_cases = (
        network_amounts(tables, period="cal_date")
        .withColumnRenamed("cal_date", "work_date")
        .groupBy(site_day_keys)
        .agg(*sum_columns_or_zero("cases"))
    )
    entries = load_labor_entries(tables["time_exports"]).dropna(subset=site_day_keys)
    daily_labor = entries.groupBy(site_day_keys).agg(*_hours_and_pay_aggregates())
    return daily_cases.join(daily_labor, site_day_keys, "full").withColumns(
        {
            "cases_per_hr": safe_divide("cases", "total_hours"),
            "pay_per_case": safe_divide("total_pay", "cases"),
        }
    )


def load_labor_entries(exports: DataFrame) -> DataFrame:
    """Build the rows of :func:`labor_entries_union`, deduplicating files before parsing."""
    return weekly_clock_entries(parse_clock_files(deduplicate_exports(exports)))


def weekly_clock_entries(parsed: DataFrame) -> DataFrame:
    """Explode parsed clock files into entries and add each entry's week start date."""
    return explode_clock_entries(parsed).select(
        "file_id",
        "entry_no",
        "file_kind",
        SITE,
        "job_title",
        "work_date",
        week_start("work_date").alias(WEEK),
        "total_hours",
        "pay_amount",
    )


def _filter_exports_by_kind(tables: Tables, file_kind: str) -> DataFrame:
    return tables["time_exports"].filter(F.col("file_kind") == file_kind)


def _rounded_sum(column_name: str) -> Column:
    return round_even(sum_or_zero(column_name), 2)


def _hours_and_pay_aggregates() -> list[Column]:
    return [
        _rounded_sum("total_hours").alias("total_hours"),
        _rounded_sum("pay_amount").alias("total_pay"),
    ]
