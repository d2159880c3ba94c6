"""Sales star schema: fact measures, dimensions and the sale line filters shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import SITE, SITE_WEEK, TOTAL, WEEK, YEAR
from percase.config import ReportConfig
from percase.functions.numbers import finite, round_even, sum_columns_or_zero
from percase.functions.text import not_null_and_not_in, normalize_code
from percase.operators.joins import Dimension, star_join
from percase.sources.tables import Tables

FACT_MEASURES = ["net_sales", "shipped_cases", "case_ship_weight"]
AMOUNT_COLUMNS = ["line_count", "sales", "cases"]


def with_finite_measures(lines: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the fact measures with null."""
    return lines.withColumns({name: finite(name) for name in FACT_MEASURES})


def line_amounts() -> list[Column]:
    """Return the per-line expressions for ``line_count``, ``sales`` and ``cases``."""
    return [
        F.lit(1).cast("long").alias("line_count"),
        finite("net_sales").alias("sales"),
        finite("shipped_cases").alias("cases"),
    ]


def sale_amounts(
    lines: DataFrame, dimensions: Sequence[Dimension], *extra_columns: Column | str
) -> DataFrame:
    """Join sale lines to their dimensions, with measures ``line_count``, ``sales`` and ``cases``.

    Rows may be pre-aggregated by the dimension columns and ``extra_columns``, so sum is the only
    valid downstream aggregation of these measures.
    """
    join_keys = [dimension.key for dimension in dimensions]
    return star_join(
        lines.select(*join_keys, *extra_columns, *line_amounts()),
        dimensions,
        additive=AMOUNT_COLUMNS,
    )


def fiscal_weeks(tables: Tables) -> DataFrame:
    """Return one row per week whose first day is in the fiscal calendar."""
    week_starts = tables["fiscal_calendar"].filter(F.col("week_day_number") == 1)
    return week_starts.select(YEAR, WEEK, "acc_week_number").distinct()


def get_calendar_range(tables: Tables) -> tuple[date, date]:
    """Return the earliest and latest weeks in the date dimension."""
    first_week, last_week = tables["dim_time"].agg(F.min(WEEK), F.max(WEEK)).head()
    return first_week or date.max, last_week or date.min


def days(tables: Tables, *columns: str, where: Column | None = None) -> Dimension:
    """Build the date dimension with ``columns``, optionally filtered by ``where``."""
    calendar = tables["dim_time"] if where is None else tables["dim_time"].filter(where)
    dates_df = calendar.select("time_key", *columns)
    return Dimension(dates_df, "time_key", bounded=True, narrows_scan=where is not None)


def fiscal_day_dimension(
    tables: Tables, *columns: str, years: Sequence[int] | None = None
) -> Dimension:
    """Build a dimension of the days in fiscal weeks, with ``columns`` from :func:`fiscal_weeks`."""
    weeks = fiscal_weeks(tables)
    if years is not None:
        weeks = weeks.filter(F.col(YEAR).isin(list(years)))
    dates_df = (
        tables["dim_time"].join(F.broadcast(weeks), WEEK).select("time_key", *columns)
    )
    return Dimension(dates_df, "time_key", bounded=True, narrows_scan=years is not None)


def is_closed_week(config: ReportConfig) -> Column:
    """Check whether the week is between the report's first week and the last closed week."""
    return F.col(WEEK).between(config.first_week, config.last_closed_week)


def main_site_dimension(tables: Tables, config: ReportConfig) -> Dimension:
    """Build a dimension of warehouses whose code exactly matches a main site."""
    sites = tables["dim_warehouses"].filter(F.col(SITE).isin(*config.sites))
    return Dimension(
        sites.select("warehouse_key", SITE), "warehouse_key", few_values=True
    )


def network_site_dimension(tables: Tables) -> Dimension:
    """Build a dimension of all warehouses with a valid normalized code, including depots."""
    sites = tables["dim_warehouses"].select(
        "warehouse_key", normalize_code(SITE).alias(SITE)
    )
    return Dimension(sites.filter(F.col(SITE) != TOTAL), "warehouse_key")


def customer_dimension(
    tables: Tables, config: ReportConfig, *, keep_key: bool = False
) -> Dimension:
    """Build the customer dimension, excluding null names and bookkeeping accounts."""
    is_included = not_null_and_not_in("customer_name", config.excluded_accounts)
    accounts = tables["dim_customers"].filter(is_included).select("customer_key")
    return Dimension(accounts, "customer_key", keep_key=keep_key)


def is_bookkeeping_account(config: ReportConfig) -> Column:
    """Check whether the customer is an excluded account. Null names evaluate to false."""
    return F.col("customer_name").isin(list(config.excluded_accounts)).eqNullSafe(True)


def product_dimension(tables: Tables) -> Dimension:
    """Build a dimension of products with a known commodity."""
    products = tables["dim_products"].join(
        tables["dim_commodities"], "commodity_key", "left_semi"
    )
    return Dimension(products.select("product_key"), "product_key")


def reported_amounts(
    tables: Tables,
    config: ReportConfig,
    *extra_columns: Column | str,
    by_customer: bool = False,
) -> DataFrame:
    """Return the weekly report's sale amounts: closed weeks, main sites and included customers."""
    dimensions = [
        days(tables, WEEK, where=is_closed_week(config)),
        main_site_dimension(tables, config),
        customer_dimension(tables, config, keep_key=by_customer),
    ]
    return sale_amounts(tables["fact_sales"], dimensions, *extra_columns)


def network_dimensions(tables: Tables, period: str = WEEK) -> list[Dimension]:
    """Return dimensions covering all dates and sites, with the calendar column ``period``."""
    return [days(tables, period), network_site_dimension(tables)]


def network_amounts(
    tables: Tables, *extra_columns: Column | str, period: str = WEEK
) -> DataFrame:
    """Return amounts for all weeks, sites and customers, with the calendar column ``period``."""
    return sale_amounts(
        tables["fact_sales"], network_dimensions(tables, period), *extra_columns
    )


def network_lines(tables: Tables) -> DataFrame:
    """Return the unaggregated lines for :func:`network_amounts`, with their week and site."""
    lines = with_finite_measures(tables["fact_sales"])
    return star_join(lines, network_dimensions(tables))


def network_weekly_totals(tables: Tables) -> DataFrame:
    """Aggregate line count, sales and cases per site and week, rounding sales to cents."""
    weekly_totals = (
        network_amounts(tables)
        .groupBy(SITE_WEEK)
        .agg(*sum_columns_or_zero(*AMOUNT_COLUMNS))
    )
    return weekly_totals.withColumn("sales", round_even("sales", 2))
