"""Legacy line-level sales extract and its audit queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import SITE_WEEK, WEEK
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.operators.joins import Dimension, star_join
from percase.operators.layout import conform_to_schema, profile_columns
from percase.operators.ordering import head_tail
from percase.plans import star
from percase.sources.tables import Source, Tables
from percase.storage.csv_files import read_csv, write_csv
from percase.storage.folders import Location, Output, resolve_output_folder

LINES_FILE = "sales_lines.csv"
LINES_SCHEMA = (
    "cal_date date, week_start date, customer_name string, net_sales double, "
    "shipped_cases double, warehouse string, division string"
)

# The audit date range defaults to the first week of the report.
AUDIT_FIRST_DAY = date(2024, 12, 29)
AUDIT_LAST_DAY = date(2025, 1, 4)


def sales_lines_extract(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extract the main sites' sale lines for closed weeks, with date and customer attributes.

    Includes all customers, but only products with a known commodity. Writes ``sales_lines.csv``
    directly from the scan, without sorting.
    """
    folder = resolve_output_folder(spark, output)
    write_csv(sale_lines(Tables.of(spark, source), config), folder / LINES_FILE)
    return read_sale_lines(spark, folder)


def customer_drilldown(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    account: str = "DOCK PASSTHROUGH",
    first_day: date = AUDIT_FIRST_DAY,
    last_day: date = AUDIT_LAST_DAY,
    reuse_extract: bool = False,
) -> DataFrame:
    """Return one account's sale lines from the extract for an inclusive date range.

    With ``reuse_extract``, reads the existing extract in ``output`` instead of regenerating it.
    """
    folder = resolve_output_folder(spark, output)
    if not reuse_extract:
        sales_lines_extract(spark, source, folder, config)
    lines = read_sale_lines(spark, folder)
    return lines.filter(
        _in_date_range(first_day, last_day) & (F.col("customer_name") == account)
    )


def sales_window_profile(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    first_day: date = AUDIT_FIRST_DAY,
    last_day: date = AUDIT_LAST_DAY,
) -> DataFrame:
    """Profile the completeness of each extract column over an inclusive date range."""
    lines = sale_lines(
        Tables.of(spark, source), config, _in_date_range(first_day, last_day)
    )
    return profile_columns(lines, lines.columns)


def sales_lines_head_tail(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    head: int = 100,
    tail: int = 50,
) -> DataFrame:
    """Preview the first and last rows of the extract, sorted by week, site, day and customer."""
    sort_columns = [
        *SITE_WEEK,
        "cal_date",
        "customer_name",
        "division",
        "net_sales",
        "shipped_cases",
    ]
    return head_tail(
        sale_lines(Tables.of(spark, source), config), sort_columns, head, tail
    )


def read_sale_lines(spark: SparkSession, output: str | Location) -> DataFrame:
    """Read the sale line extract from ``output``."""
    return read_csv(resolve_output_folder(spark, output) / LINES_FILE, LINES_SCHEMA)


def sale_lines(
    tables: Tables, config: ReportConfig, date_filter: Column | None = None
) -> DataFrame:
    """Build the rows of :func:`sales_lines_extract`, optionally restricted by ``date_filter``."""
    is_closed = star.is_closed_week(config)
    customers = tables["dim_customers"].select(
        "customer_key", "customer_name", "division"
    )
    dimensions = [
        star.days(
            tables,
            "cal_date",
            WEEK,
            where=is_closed if date_filter is None else is_closed & date_filter,
        ),
        star.main_site_dimension(tables, config),
        star.product_dimension(tables),
        Dimension(customers, "customer_key"),
    ]
    lines = star.with_finite_measures(tables["fact_sales"])
    return conform_to_schema(star_join(lines, dimensions), LINES_SCHEMA)


def _in_date_range(first_day: date, last_day: date) -> Column:
    return F.col("cal_date").between(first_day, last_day)
