"""Sales and case volume analysis by customer, division, commodity and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import SITE, SITE_WEEK, TOTAL, WEEK, YEAR
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.numbers import (
    finite,
    safe_divide,
    round_even,
    sum_or_zero,
    sum_columns_or_zero,
)
from percase.functions.text import normalize_code
from percase.operators.joins import Dimension, star_join
from percase.operators.kpi import KPI_DECIMAL_PLACES, cost_with_pto, loaded_cost
from percase.operators.ordering import top_per_group
from percase.plans import star
from percase.plans.payroll import load_main_site_payroll
from percase.sources.tables import Source, Tables


def customer_cost_to_serve(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate the sites' loaded labor cost to customers by cases shipped, per fiscal year.

    The first pass computes the cost per case for each main site and week. That lookup is bounded by
    sites and weeks, so it is broadcast to the second pass to avoid shuffling lines for the join.
    """
    tables = Tables.of(spark, source)
    shipped_tables = tables.replacing(
        fact_sales=tables["fact_sales"].filter(finite("shipped_cases") > 0)
    )
    amounts = star.reported_amounts(shipped_tables, config, by_customer=True)
    site_cost = round_even(loaded_cost(config), KPI_DECIMAL_PLACES)
    unit_costs = (
        amounts.groupBy(SITE_WEEK)
        .agg(F.sum("cases").alias("site_cases"))
        .join(F.broadcast(star.fiscal_weeks(tables)), WEEK)
        .join(load_main_site_payroll(tables, config), SITE_WEEK, "left")
        .withColumn("labor_cost_with_pto", cost_with_pto(config))
        .select(
            *SITE_WEEK, YEAR, safe_divide(site_cost, "site_cases").alias("case_price")
        )
    )
    unit_cost = F.col("case_price")
    cases = F.col("cases")
    return (
        amounts.join(F.broadcast(unit_costs), SITE_WEEK)
        .groupBy(YEAR, "customer_key")
        .agg(
            *sum_columns_or_zero("cases", "sales"),
            sum_or_zero(F.when(unit_cost.isNotNull(), cases)).alias("costed_cases"),
            sum_or_zero(unit_cost * cases).alias("allocated_cost"),
        )
        .withColumn("cost_per_case", safe_divide("allocated_cost", "costed_cases"))
    )


def division_commodity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Sum yearly sales, cases and weight by customer division and commodity, with all subtotals.

    Subtotals are computed from pre-aggregated rows, so the grouping sets don't expand the fact rows.
    """
    tables = Tables.of(spark, source)
    divisions = tables["dim_customers"].select(
        "customer_key", _normalized_code_column("division")
    )
    products = tables["dim_products"].select("product_key", "commodity_key")
    commodities = tables["dim_commodities"].select(
        "commodity_key", _normalized_code_column("commodity")
    )
    dimensions = [
        star.fiscal_day_dimension(tables, YEAR),
        Dimension(divisions, "customer_key", "left"),
        Dimension(products, "product_key", "left"),
        Dimension(commodities, "commodity_key", "left"),
    ]
    amount_columns = [*star.AMOUNT_COLUMNS, "weight"]
    lines = tables["fact_sales"].select(
        "time_key",
        "customer_key",
        "product_key",
        *star.line_amounts(),
        finite("case_ship_weight").alias("weight"),
    )
    group_columns = ["division", "commodity"]
    detail_totals = (
        star_join(lines, dimensions, additive=amount_columns)
        .fillna("UNKNOWN", group_columns)
        .groupBy(YEAR, *group_columns)
        .agg(*sum_columns_or_zero(*amount_columns))
    )
    # Entries must be ordered by Spark's grouping_id(), which is used to index them.
    grouping_sets = {
        "detail": group_columns,
        "division": ["division"],
        "commodity": ["commodity"],
        "year": [],
    }
    row_level = F.get(F.lit(list(grouping_sets)), F.grouping_id().cast("int"))
    return (
        detail_totals.groupingSets(
            [[YEAR, *columns] for columns in grouping_sets.values()],
            YEAR,
            *group_columns,
        )
        .agg(row_level.alias("row_level"), *sum_columns_or_zero(*amount_columns))
        .fillna(TOTAL, group_columns)
        .select(YEAR, "row_level", *group_columns, *amount_columns)
        .withColumn("sales_per_case", safe_divide("sales", "cases"))
    )


def top_customers_by_site(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    top: int = 10,
) -> DataFrame:
    """Return the top customers by case volume per site and fiscal year, with their volume share."""
    tables = Tables.of(spark, source)
    site_year_keys = [YEAR, SITE]
    customers = tables["dim_customers"].filter(~star.is_bookkeeping_account(config))
    dimensions = [
        star.fiscal_day_dimension(tables, YEAR),
        star.network_site_dimension(tables),
        Dimension(customers.select("customer_key"), "customer_key", keep_key=True),
    ]
    customer_volumes = (
        star.sale_amounts(tables["fact_sales"], dimensions)
        .groupBy(*site_year_keys, "customer_key")
        .agg(*sum_columns_or_zero("cases"))
    )
    top_customers = top_per_group(
        customer_volumes,
        site_year_keys,
        [F.desc("cases"), "customer_key"],
        top,
        "rank_no",
    )
    site_volumes = customer_volumes.groupBy(site_year_keys).agg(
        F.sum("cases").alias("site_cases")
    )
    return (
        top_customers.join(site_volumes, site_year_keys)
        .join(customers, "customer_key")
        .withColumn("case_share", safe_divide("cases", "site_cases"))
        .select(
            *site_year_keys,
            "rank_no",
            "customer_key",
            "customer_name",
            "cases",
            "case_share",
        )
    )


def product_year_over_year(
    spark: SparkSession, source: Source, *, year: int = 2026
) -> DataFrame:
    """Compare each product's weekly sales in ``year`` with the same fiscal week a year earlier."""
    tables = Tables.of(spark, source)
    calendar = star.fiscal_day_dimension(
        tables, YEAR, "acc_week_number", years=[year - 1, year]
    )
    lines = tables["fact_sales"].filter(F.col("product_key").isNotNull())

    def sum_for_year(fiscal_year: int, amount_column: str) -> Column:
        return F.sum(F.when(F.col(YEAR) == fiscal_year, F.col(amount_column)))

    return (
        star.sale_amounts(lines, [calendar], "product_key")
        .groupBy("product_key", "acc_week_number")
        .agg(
            sum_for_year(year, "cases").alias("cases"),
            round_even(sum_for_year(year, "sales"), 2).alias("sales"),
            sum_for_year(year - 1, "cases").alias("prior_cases"),
            round_even(sum_for_year(year - 1, "sales"), 2).alias("prior_sales"),
        )
        .withColumn("case_ratio", safe_divide("cases", "prior_cases"))
    )


def _normalized_code_column(name: str) -> Column:
    return normalize_code(name).alias(name)
