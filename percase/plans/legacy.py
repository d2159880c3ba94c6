"""Legacy version of the report, maintained for existing consumers.

The differences from the current report are intentional. It includes customers without a name,
excludes products without a commodity, outputs a dense grid of weeks and sites, totals sales and
payroll before joining them, and summarizes over the whole input instead of by fiscal year.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import (
    COSTS,
    GOALS,
    LABOR_MEASURES,
    PAYROLL_MEASURES,
    SITE,
    SITE_WEEK,
    TOTAL,
    WEEK,
    double_columns_ddl,
)
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.numbers import safe_divide, sum_columns
from percase.functions.text import named, normalize_code, recode
from percase.operators.comparing import compare_measures
from percase.operators.goals import weight_total_goals, with_goal_statuses
from percase.operators.joins import (
    Dimension,
    build_dense_grid,
    require_unique,
    validated_join,
)
from percase.operators.kpi import (
    KPI_DECIMAL_PLACES,
    cost_with_pto,
    labor_rates,
    loaded_cost,
)
from percase.operators.layout import (
    drop_blank_keys,
    flexible_layout_columns,
    require_columns,
    round_measures,
)
from percase.operators.rollup import (
    add_summary_rows,
    add_total_rows,
    sum_into_total_rows,
)
from percase.plans import star
from percase.plans.extract import build_weekly_sales
from percase.plans.goals import build_goal_schedule, period_goals
from percase.plans.kpis import compute_labor_kpis
from percase.plans.payroll import load_latest_payroll
from percase.plans.report import DISPLAY_HEADERS, week_label
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables
from percase.storage.csv_files import read_csv, read_edited_csv, write_csv
from percase.storage.folders import Location, Output, checkpoint, resolve_output_folder
from percase.storage.report_parts import write_parts

GRID_FILE = "sales_grid.csv"
GRID_MEASURES = ["sales", "cases", "cost_per_case"]
GRID_SCHEMA = f"week_start date, warehouse string, {double_columns_ddl(GRID_MEASURES)}"
LEGACY_KPI_FILE = "legacy_kpis.csv"
LEGACY_KPI_SCHEMA = f"{GRID_SCHEMA}, {double_columns_ddl([*LABOR_MEASURES, *GOALS])}"
SUMMARY_FOLDER = "sales_summary"
LEGACY_REPORT_FOLDER = "all_period_report"
# Some KPI files store transfer cases in this column, which the legacy report excludes.
HIDDEN_COLUMN = "XFER Cases"

# Output columns of the two legacy reports, in display order, mapped to their headers.
SUMMARY_HEADERS = {
    "week_start": "Week Start",
    "sales": "Sales ($)",
    "cases": "Cases",
    "cost_per_case": "Cost/Case ($)",
}
LEGACY_HEADERS = {
    "week_start": "Week Start",
    "warehouse": "Warehouse",
    "cases": "Cases",
    "sales": "Sales ($)",
    "cost_per_case": "Sales/Case ($)",
    **{
        name: header
        for name, header in DISPLAY_HEADERS.items()
        if name in (*LABOR_MEASURES, *GOALS)
    },
}


def sales_grid_extract(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extract sales and cases for every observed week and main site, filling gaps with zeros.

    Despite its name, ``cost_per_case`` is sales divided by cases. Writes ``sales_grid.csv``.
    """
    output_file = resolve_output_folder(spark, output) / GRID_FILE
    write_csv(
        sales_grid(Tables.of(spark, source), config).sortWithinPartitions(SITE_WEEK),
        output_file,
    )
    return read_csv(output_file, GRID_SCHEMA)


def sales_summary_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the sales-only report from the sales grid, adding weekly totals.

    Total rows use the unweighted mean of the site rates. Writes ``sales_summary`` with one CSV per
    site and one for the totals.
    """
    folder = resolve_output_folder(spark, output)
    sales_grid_extract(spark, source, folder, config)
    grid = read_edited_csv(folder / GRID_FILE, GRID_SCHEMA)
    report = checkpoint(
        add_total_rows(
            grid, [WEEK], ["sales", "cases"], averaged=["cost_per_case"], label="Totals"
        )
    )
    formatted = report.select(flexible_layout_columns(report, SUMMARY_HEADERS))
    write_parts(
        formatted, folder / SUMMARY_FOLDER, [SITE], [SUMMARY_HEADERS[WEEK]], "csv"
    )
    return report


def kpis_totals_first(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    strict_periods: bool = False,
) -> DataFrame:
    """Compute legacy KPIs with weekly goals. Weekly totals include depot payroll.

    Runs the grid extract, reads it back and writes ``legacy_kpis.csv``. ``strict_periods`` enables
    legacy goal period validation, which fails the job on an unknown label.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    payroll, goals, _ = run_concurrently(
        spark,
        lambda: checkpoint(load_latest_payroll(tables)),
        partial(
            period_goals, tables, [*config.sites, TOTAL], strict_periods=strict_periods
        ),
        partial(sales_grid_extract, spark, tables, folder, config),
    )
    grid = read_csv(folder / GRID_FILE, GRID_SCHEMA).withColumn(
        SITE, normalize_code(SITE)
    )
    schedule = build_goal_schedule(goals, (config.first_week, config.last_closed_week))
    kpis = validated_join(
        compute_kpis_from_totals(grid, payroll, config),
        round_measures(schedule.select(*SITE_WEEK, *GOALS), KPI_DECIMAL_PLACES),
        SITE_WEEK,
        "the goal schedule",
    )
    write_csv(kpis.sortWithinPartitions(SITE_WEEK), folder / LEGACY_KPI_FILE)
    return read_csv(folder / LEGACY_KPI_FILE, LEGACY_KPI_SCHEMA)


def all_period_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the legacy labor report, with goal status and one all-period summary row per site.

    Runs the legacy extract, KPI job and report in sequence, and writes ``all_period_report``.
    """
    folder = resolve_output_folder(spark, output)
    kpis_totals_first(spark, source, folder, config)
    return publish_legacy_report(folder / LEGACY_KPI_FILE, folder, config)


def generation_differences(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return mismatches between current and legacy KPIs, for consumers migrating between them."""
    tables = Tables.of(spark, source)
    payroll, grid = run_concurrently(
        spark,
        lambda: checkpoint(load_latest_payroll(tables)),
        partial(sales_grid, tables, config),
    )
    current = compute_labor_kpis(
        build_weekly_sales(tables, config), payroll, star.fiscal_weeks(tables), config
    )
    legacy = compute_kpis_from_totals(grid, payroll, config).withColumn(
        SITE, recode(SITE, config.site_aliases)
    )
    measure_cols = ["sales", "cases", *PAYROLL_MEASURES, "loaded_labor_cost"]
    return compare_measures(
        SITE_WEEK, measure_cols, tolerance, current_value=current, legacy_value=legacy
    )


def sales_grid(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the dense week-by-site sales grid written by :func:`sales_grid_extract`."""
    customers = (
        tables["dim_customers"]
        .filter(~star.is_bookkeeping_account(config))
        .select("customer_key")
    )
    dimensions = [
        star.days(tables, WEEK, where=star.is_closed_week(config)),
        star.main_site_dimension(tables, config),
        star.product_dimension(tables),
        Dimension(customers, "customer_key"),
    ]
    amounts = star.sale_amounts(tables["fact_sales"], dimensions)
    weekly_sales = checkpoint(
        amounts.groupBy(SITE_WEEK).agg(*sum_columns("sales", "cases"))
    )
    grid = build_dense_grid(weekly_sales, WEEK, SITE, config.sites, ["sales", "cases"])
    return grid.withColumn("cost_per_case", safe_divide("sales", "cases"))


def compute_kpis_from_totals(
    grid: DataFrame, payroll: DataFrame, config: ReportConfig
) -> DataFrame:
    """Compute rounded KPIs, totaling sales and payroll separately before joining them.

    As a result, wages and hours in total rows cover every payroll site, while cost with paid time
    off covers only the sites in the grid. Fails if the payroll has duplicate (week, site) keys.
    """
    filtered_grid = grid.filter(~F.col(WEEK).isin(list(config.legacy_skipped_weeks)))
    validated_payroll = require_unique(
        payroll.select(*SITE_WEEK, *PAYROLL_MEASURES), SITE_WEEK, "payroll"
    )
    joined = (
        add_total_rows(filtered_grid, [WEEK], ["sales", "cases"])
        .join(
            add_total_rows(validated_payroll, [WEEK], PAYROLL_MEASURES),
            SITE_WEEK,
            "left",
        )
        .withColumn("labor_cost_with_pto", cost_with_pto(config))
        .transform(sum_into_total_rows, [WEEK], "labor_cost_with_pto")
        .withColumn("loaded_labor_cost", loaded_cost(config))
    )
    kpis = joined.withColumns(labor_rates(joined.columns, "cases", "cost_per_case"))
    return round_measures(
        kpis.select(*SITE_WEEK, *GRID_MEASURES, *LABOR_MEASURES), KPI_DECIMAL_PLACES
    )


def publish_legacy_report(
    kpi_file: Location, folder: Location, config: ReportConfig
) -> DataFrame:
    """Build the legacy report from a comma- or tab-separated KPI file and write one CSV per site.

    Only the week and site columns are required, so a sales grid is also valid input. Empty rows and
    rows without a site are dropped. Output files list known columns first, followed by unknown
    ones. Returns the report with its internal column names rather than display headers.
    """
    kpis = read_edited_csv(kpi_file, LEGACY_KPI_SCHEMA).drop(HIDDEN_COLUMN)
    require_columns(kpis, SITE_WEEK, kpi_file.path)
    weekly_kpis = drop_blank_keys(kpis, [SITE]).withColumn(
        SITE, recode(SITE, config.site_aliases)
    )
    report = checkpoint(_with_summary_rows(weekly_kpis))
    labeled = report.withColumn(WEEK, week_label()).drop("row_type")
    formatted = labeled.select(
        F.col(SITE).alias("part"), *flexible_layout_columns(labeled, LEGACY_HEADERS)
    )
    write_parts(
        formatted,
        folder / LEGACY_REPORT_FOLDER,
        ["part"],
        [LEGACY_HEADERS[WEEK]],
        "csv",
    )
    return report


def _with_summary_rows(kpis: DataFrame) -> DataFrame:
    input_cols = kpis.columns
    goal_cols = [name for name in GOALS if name in input_cols]
    sum_cols = [
        name
        for name in ("sales", "cases", "raw_labor_hours", *COSTS)
        if name in input_cols
    ]
    cases = F.col("cases") if "cases" in input_cols else F.lit(None).cast("double")
    weekly_kpis = weight_total_goals(kpis, cases, goal_cols, without_goals=0.0)
    rates = labor_rates(sum_cols, "cases", "cost_per_case")
    report = add_summary_rows(
        weekly_kpis, [SITE], sum_cols, rates, goal_cols, weight=cases
    )
    other_cols = [named(name) for name in input_cols if name != SITE]
    return with_goal_statuses(report.select(SITE, "row_type", *other_cols))
