"""Report stage: weekly KPIs with goals, statuses and a year-to-date row per year and site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from percase.columns import (
    COPY,
    COSTS,
    GOALS,
    SITE,
    SITE_WEEK,
    STATUSES,
    WEEK,
    YEAR,
    double_columns_ddl,
)
from percase.config import DEFAULT_CONFIG, GoalPolicy, ReportConfig
from percase.functions.arrays import record
from percase.functions.fiscal import fiscal_calendar_bounds
from percase.functions.text import named
from percase.operators import goals as goal_rules
from percase.operators.kpi import labor_rates
from percase.operators.layout import (
    conform_to_schema,
    drop_blank_keys,
    fixed_layout_columns,
    profile_columns,
    require_columns,
)
from percase.operators.rollup import add_summary_rows
from percase.plans.extract import build_weekly_transfers
from percase.plans.goals import (
    GOALS_TABLE,
    build_goal_schedule,
    period_goals,
    load_site_period_goals,
)
from percase.plans.kpis import (
    KPI_FILE,
    KPI_MEASURES,
    kpi_schema,
    build_main_site_kpis,
    weekly_kpis,
)
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables
from percase.storage.csv_files import read_edited_csv
from percase.storage.folders import (
    Location,
    Output,
    checkpoint,
    resolve_output_folder,
    save_table,
)
from percase.storage.report_parts import read_partitions, write_parts

REPORT_FOLDER = "annual_report"
DISPLAY_FOLDER = "annual_report_display"
PARTITION_COLUMNS = [YEAR, SITE]
CASE_COUNTS = ["transfer_cases", "all_cases", "cases"]
REPORT_COLUMNS = [
    *PARTITION_COLUMNS,
    "row_type",
    WEEK,
    *KPI_MEASURES,
    *GOALS,
    *STATUSES,
]
REPORT_SCHEMA = (
    "acc_year int, warehouse string, row_type string, week_start date, "
    f"{double_columns_ddl([*KPI_MEASURES, *GOALS])}, "
    "raw_status string, pto_status string, loaded_status string"
)

# Maps column names to display headers, in export order.
DISPLAY_HEADERS = {
    "week_start": "Week Start",
    "warehouse": "Warehouse",
    "all_cases": "Total Cases",
    "cases": "Sale Cases",
    "sales": "Sales ($)",
    "sales_per_case": "Sales/Case ($)",
    "raw_labor_hours": "Raw Labor Hours",
    "cases_per_hr": "Cases/Hr",
    "raw_labor_cost": "Raw Labor Cost ($)",
    "raw_labor_cost_per_case": "Raw Labor Cost/Case ($)",
    "raw_labor_cost_per_case_goal": "Raw Labor Cost/Case Goal ($)",
    "labor_cost_with_pto": "Labor Cost w/ PTO ($)",
    "labor_cost_with_pto_per_case": "Labor Cost w/ PTO/Case ($)",
    "labor_cost_with_pto_per_case_goal": "Labor Cost w/ PTO/Case Goal ($)",
    "loaded_labor_cost": "Loaded Labor Cost ($)",
    "loaded_labor_cost_per_case": "Loaded Labor Cost/Case ($)",
    "loaded_labor_cost_per_case_goal": "Loaded Labor Cost/Case Goal ($)",
}


def annual_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    include_transfers: bool = False,
) -> DataFrame:
    """Publish the annual report: weekly KPIs with goals, statuses and year-to-date rows.

    Writes the extracts and the main sites' payroll and goals, then derives ``weekly_kpis.csv`` and
    ``annual_report``, partitioned by fiscal year and site. Each year's goals follow its policy in
    ``config``. With ``include_transfers``, outbound transfers count toward case volume.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    goals, _ = run_concurrently(
        spark,
        lambda: save_table(
            load_site_period_goals(tables, config.sites), folder / GOALS_TABLE
        ),
        lambda: weekly_kpis(
            spark, tables, folder, config, include_transfers=include_transfers
        ),
    )
    return publish_report(folder / KPI_FILE, goals, folder, config).drop(COPY)


def total_case_report(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the annual report based on total cases handled (sales plus outbound transfers).

    Planned goals are rebased to match, and year-to-date rows also sum ``transfer_cases``. Uses the
    same output paths as :func:`annual_report`, so each overwrites the other's partitions.
    """
    return annual_report(spark, source, output, config, include_transfers=True)


def report_readback_profile(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the report, read it back, and profile each metric's completeness per partition."""
    folder = resolve_output_folder(spark, output)
    _write_report(build_report_from_sources(Tables.of(spark, source), config), folder)
    profile = profile_columns(
        read_report(spark, folder),
        [*KPI_MEASURES, *GOALS],
        by=PARTITION_COLUMNS,
        first_week=F.min(WEEK),
        last_week=F.max(WEEK),
    )
    return profile.drop("data_type")


def report_display_export(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the report as one CSV per year and site, with display headers.

    Writes ``annual_report_display`` and returns its contents unpivoted to one row per cell.
    """
    folder = resolve_output_folder(spark, output)
    write_display_partitions(
        build_report_from_sources(Tables.of(spark, source), config), folder
    )
    return _read_display_cells(folder / DISPLAY_FOLDER)


def planned_goals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return goals for years with the ``PLANNED`` policy, with total goals weighted by cases."""
    kpis = _build_planned_year_kpis(
        Tables.of(spark, source), config, with_transfers=False
    )
    return kpis.select(*SITE_WEEK, "cases", "all_cases", *GOALS)


def rebased_goals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return planned goals rebased to total cases, comparable with KPIs that include transfers."""
    kpis = _build_planned_year_kpis(
        Tables.of(spark, source), config, with_transfers=True
    )
    sale_share = goal_rules.sale_share().alias("sale_share")
    return kpis.select(*SITE_WEEK, "cases", "all_cases", sale_share, *GOALS)


def prior_year_goals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return goals for ``PRIOR_YEAR`` policy years, from the same fiscal week a year earlier."""
    return (
        goal_rules.with_prior_year_goals(
            build_main_site_kpis(Tables.of(spark, source), config), config
        )
        .filter(goal_rules.uses_goal_policy(GoalPolicy.PRIOR_YEAR, config))
        .select(*SITE_WEEK, "week_number", "all_cases", *GOALS)
    )


def publish_report(
    kpi_file: Location, goals: DataFrame, folder: Location, config: ReportConfig
) -> DataFrame:
    """Build the report from a KPI file and the period goals, write it, and read it back."""
    report = build_report(read_kpi_file(kpi_file), goals, config)
    _write_report(report, folder)
    return read_partitions(folder / REPORT_FOLDER, report.schema.toDDL()).select(
        report.columns
    )


def read_kpi_file(source: Location) -> DataFrame:
    """Read a possibly hand-edited KPI file, dropping rows with no year or site.

    The three key columns are required. Missing case count columns are omitted, and other missing
    measures are filled with null. ``copy_no`` numbers the rows of each week and site in file order.
    """
    schema = kpi_schema(include_transfers=True)
    raw_df = read_edited_csv(source, schema, position="_position")
    require_columns(raw_df, [YEAR, *SITE_WEEK], source.path)
    file_order_window = Window.partitionBy(SITE_WEEK).orderBy("_position")
    numbered_df = drop_blank_keys(raw_df, PARTITION_COLUMNS).withColumn(
        COPY, F.row_number().over(file_order_window)
    )
    return conform_to_schema(numbered_df, f"{schema}, {COPY} int").drop(
        *set(CASE_COUNTS) - set(raw_df.columns)
    )


def build_report(kpis: DataFrame, goals: DataFrame, config: ReportConfig) -> DataFrame:
    """Add goals, year-to-date rows and statuses to the weekly KPIs that have a fiscal year.

    ``copy_no`` and ``transfer_cases`` are passed through if present in ``kpis``.
    """
    schedule = build_goal_schedule(goals, fiscal_calendar_bounds(config.year_starts))
    weekly_df = checkpoint(
        goal_rules.apply_goal_policies(kpis.dropna(subset=[YEAR]), schedule, config)
    )
    missing_columns = {
        name: F.lit(None).cast("double")
        for name in CASE_COUNTS
        if name not in kpis.columns
    }
    additive_columns = [*CASE_COUNTS, "sales", "raw_labor_hours", *COSTS]
    rates = labor_rates(additive_columns, "all_cases", "sales_per_case")
    report = add_summary_rows(
        weekly_df.withColumns(missing_columns),
        PARTITION_COLUMNS,
        additive_columns,
        rates,
        GOALS,
        "all_cases",
    )
    optional_columns = {
        COPY: F.coalesce(COPY, F.lit(1)),
        "transfer_cases": F.col("transfer_cases"),
    }
    passthrough_columns = [
        column.alias(name)
        for name, column in optional_columns.items()
        if name in kpis.columns
    ]
    columns = (
        *PARTITION_COLUMNS,
        "row_type",
        WEEK,
        *passthrough_columns,
        *KPI_MEASURES,
        *GOALS,
        *STATUSES,
    )
    return goal_rules.with_goal_statuses(report).select(*columns)


def read_report(
    spark: SparkSession,
    output: str | Location,
    year: int | None = None,
    site: str | None = None,
) -> DataFrame:
    """Read the report published in ``output``, optionally filtered by year, site or both."""
    folder = resolve_output_folder(spark, output) / REPORT_FOLDER
    return read_partitions(
        folder, REPORT_SCHEMA, build_partition_filter(year, site)
    ).select(REPORT_COLUMNS)


def build_partition_filter(
    year: int | None = None, site: str | None = None
) -> dict[str, int | str]:
    """Build a partition filter on year, site or both. An empty filter matches all partitions."""
    return {
        name: value
        for name, value in {YEAR: year, SITE: site}.items()
        if value is not None
    }


def week_label() -> Column:
    """Return the week as a string, or ``YTD`` for summary rows, which sorts after every date."""
    return F.when(F.col("row_type") == "YTD", "YTD").otherwise(
        F.col(WEEK).cast("string")
    )


def write_display_partitions(report: DataFrame, folder: Location) -> None:
    """Write one CSV per year and site with display headers, leaving missing columns blank."""
    labeled_df = report.withColumn(WEEK, week_label())
    display_df = labeled_df.select(
        YEAR,
        F.col(SITE).alias("site"),
        *fixed_layout_columns(labeled_df, DISPLAY_HEADERS),
    )
    write_parts(
        display_df,
        folder / DISPLAY_FOLDER,
        [YEAR, "site"],
        [DISPLAY_HEADERS[WEEK]],
        "csv",
    )


def partition_sort_order() -> list[Column]:
    """Return the sort order within a partition: by week, with the year-to-date row last."""
    return [F.col("row_type"), F.asc_nulls_last(WEEK)]


def build_report_from_sources(tables: Tables, config: ReportConfig) -> DataFrame:
    """Build the rows of :func:`annual_report` without intermediate output files."""
    kpis, goals = run_concurrently(
        tables.spark,
        lambda: checkpoint(build_main_site_kpis(tables, config)),
        lambda: period_goals(tables, config.sites),
    )
    return build_report(kpis, goals, config)


def _write_report(report: DataFrame, folder: Location) -> None:
    write_parts(
        report, folder / REPORT_FOLDER, PARTITION_COLUMNS, partition_sort_order()
    )


def _build_planned_year_kpis(
    tables: Tables, config: ReportConfig, *, with_transfers: bool
) -> DataFrame:
    def build_kpis() -> DataFrame:
        transfers = build_weekly_transfers(tables, config) if with_transfers else None
        return build_main_site_kpis(tables, config, transfers)

    kpis, goals = run_concurrently(
        tables.spark, build_kpis, lambda: period_goals(tables, config.sites)
    )
    planned_year_kpis = kpis.filter(
        goal_rules.uses_goal_policy(GoalPolicy.PLANNED, config)
    )
    schedule = build_goal_schedule(goals, fiscal_calendar_bounds(config.year_starts))
    return goal_rules.with_planned_goals(planned_year_kpis, schedule, config)


def _read_display_cells(source: Location) -> DataFrame:
    week_header, site_header, *metric_headers = DISPLAY_HEADERS.values()
    schema = f"`{week_header}` string, `{site_header}` string, {double_columns_ddl(metric_headers)}, acc_year int, site string"
    cells = [
        record(
            column_no=F.lit(column_no),
            header=F.lit(header),
            text_value=(
                F.lit(None).cast("string")
                if header in metric_headers
                else named(header)
            ),
            number_value=(
                named(header)
                if header in metric_headers
                else F.lit(None).cast("double")
            ),
        )
        for column_no, header in enumerate(DISPLAY_HEADERS.values(), start=1)
    ]
    row_no = F.row_number().over(
        Window.partitionBy(YEAR, "site").orderBy(named(week_header))
    )
    return (
        read_partitions(source, schema, file_format="csv")
        .withColumn("row_no", row_no)
        .select(YEAR, F.col("site").alias(SITE), "row_no", F.inline(F.array(*cells)))
    )
