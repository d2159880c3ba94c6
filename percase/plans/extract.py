"""The extract stage: weekly sales, fiscal weeks and weekly transfers, each saved as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import SITE_WEEK, WEEK, YEAR, double_columns_ddl
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.numbers import sum_columns
from percase.operators.joins import zero_fill_spine
from percase.operators.reshape import pivot_sites
from percase.plans.shipments import (
    outbound_amounts,
    ship_date_calendar,
    ships_in_closed_week,
)
from percase.plans.star import fiscal_weeks, reported_amounts
from percase.sources.tables import Source, Tables
from percase.storage.csv_files import read_csv, write_csv
from percase.storage.folders import Location, Output, resolve_output_folder

SALES_FILE = "weekly_sales.csv"
SALES_SCHEMA = "week_start date, warehouse string, sales double, cases double"
WEEKS_FILE = "fiscal_weeks.csv"
WEEKS_SCHEMA = "acc_year int, week_start date, acc_week_number int"
TRANSFERS_FILE = "weekly_transfers.csv"
TRANSFER_PREFIX = "weekly_receive_quantity_"


def weekly_sales_extract(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extract sales and cases per closed week and main site, excluding bookkeeping accounts.

    Every run recomputes all weeks to pick up late-arriving lines. Writes ``weekly_sales.csv``.
    """
    target = resolve_output_folder(spark, output) / SALES_FILE
    write_csv(
        build_weekly_sales(Tables.of(spark, source), config), target, order_by=SITE_WEEK
    )
    return read_csv(target, SALES_SCHEMA)


def fiscal_weeks_extract(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Extract the accounting calendar as one row per week, with its fiscal year and week number.

    Writes ``fiscal_weeks.csv``.
    """
    target = resolve_output_folder(spark, output) / WEEKS_FILE
    write_csv(fiscal_weeks(Tables.of(spark, source)).sortWithinPartitions(WEEK), target)
    return read_csv(target, WEEKS_SCHEMA)


def weekly_transfers_extract(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extract outbound transfer cases per closed week, with one column per main site.

    Weeks without transfers are zero-filled. Writes ``weekly_transfers.csv``.
    """
    transfers = build_weekly_transfers(Tables.of(spark, source), config)
    return publish_transfers(transfers, resolve_output_folder(spark, output), config)


def publish_transfers(
    transfers: DataFrame, folder: Location, config: ReportConfig
) -> DataFrame:
    """Overwrite the transfer extract in ``folder`` and read it back."""
    write_csv(transfers, folder / TRANSFERS_FILE, order_by=[WEEK])
    return read_csv(folder / TRANSFERS_FILE, transfers_schema(config))


def build_weekly_sales(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the DataFrame for :func:`weekly_sales_extract`. Sums over only nulls stay null."""
    return (
        reported_amounts(tables, config)
        .groupBy(SITE_WEEK)
        .agg(*sum_columns("sales", "cases"))
    )


def build_weekly_transfers(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the DataFrame for :func:`weekly_transfers_extract`, scanning transfer lines once."""
    return pivot_weekly_transfers(outbound_amounts(tables, config), tables, config)


def pivot_weekly_transfers(
    outbound: DataFrame, tables: Tables, config: ReportConfig
) -> DataFrame:
    """Pivot outbound amounts to one row per closed week and one column per main site."""
    weeks = (
        ship_date_calendar(tables)
        .filter(ships_in_closed_week(config))
        .select(WEEK)
        .distinct()
    )
    site_columns = transfer_columns(config)
    pivoted = pivot_sites(outbound, "transfer_cases", site_columns)
    filled = zero_fill_spine(weeks, pivoted, list(site_columns.values()))
    return filled.join(F.broadcast(fiscal_weeks(tables)), WEEK, "left").select(
        YEAR, filled["*"]
    )


def transfer_columns(config: ReportConfig) -> dict[str, str]:
    """Map each main site to its column name in the transfer extract."""
    return {site: TRANSFER_PREFIX + config.label(site).lower() for site in config.sites}


def transfers_schema(config: ReportConfig) -> str:
    """Return the DDL schema of the transfer extract."""
    return f"acc_year int, week_start date, {double_columns_ddl(transfer_columns(config).values())}"
