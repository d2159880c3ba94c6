"""Sales lines partitioned by sale week, and drilldown jobs that read selected weeks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import RAW_GOAL, SITE, TOTAL, WEEK, YEAR
from percase.config import DEFAULT_CONFIG, GoalPolicy, ReportConfig
from percase.functions.numbers import sum_or_zero
from percase.functions.text import not_null_and_not_in, recode
from percase.operators.joins import star_join
from percase.operators.ordering import top_per_group
from percase.plans import star
from percase.plans.report import build_report_from_sources
from percase.session import RUNTIME_FILTER_SETTINGS, session_settings
from percase.sources.tables import Source, Tables
from percase.storage.copies import IncrementalCopy
from percase.storage.folders import (
    Location,
    Output,
    checkpoint,
    load_table,
    resolve_output_folder,
    replace_output,
    save_table,
    stored,
)

STORE_FOLDER = "sales_by_week"
DRILLDOWN_TABLE = "worst_week_drilldown"


class WeeklySalesStore:
    """An incremental copy of all sales lines, partitioned by sale week regardless of load time.

    Rows are sorted by warehouse within each week. Lines whose date is missing from the calendar at
    ingestion are stored with a null week.
    """

    def __init__(self, tables: Tables, folder: Location) -> None:
        self._tables = tables
        self._copy = IncrementalCopy(folder, tables, "fact_sales")

    def refresh(self) -> None:
        """Sync added, modified and deleted source files without reading unchanged files."""
        self._copy.refresh(self._lay_out)

    def lines(self) -> DataFrame:
        """Return all lines with their ``week_start``. Filters on that column prune partitions."""
        stored_lines = load_table(
            self._copy.rows_folder, f"{self._copy.schema}, {WEEK} date"
        )
        return self._copy.current(stored_lines)

    def lines_of(self, weeks: DataFrame) -> DataFrame:
        """Return the lines for each ``week_start`` in ``weeks``, scanning only those partitions."""
        # Dynamic partition pruning only applies if Spark sees a filter on this side of the join.
        selected_weeks = checkpoint(weeks.select(WEEK).distinct()).filter(
            F.dayofweek(WEEK) > 0
        )
        lines = self.lines()
        return lines.join(F.broadcast(selected_weeks), WEEK, "left_semi").select(
            lines.columns
        )

    def _lay_out(self, lines: DataFrame, target: Location) -> None:
        calendar = replace(star.days(self._tables, WEEK), how="left", keep_key=True)
        rebalanced = star_join(lines, [calendar]).hint("rebalance", WEEK)
        writer = rebalanced.sortWithinPartitions(WEEK, "warehouse_key").write.format(
            "parquet"
        )
        replace_output(writer.partitionBy(WEEK), target)


def worst_week_drilldown(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    year: int = 2026,
) -> DataFrame:
    """Compare each main site's worst week with the prior-year week that set its goal, by customer.

    The worst week has the largest excess of labor cost over goal times cases, with ties going to
    the earliest week. ``year`` must use prior-year goals. Refreshes ``sales_by_week``, reads only
    the selected weeks for the customer breakdown, and writes ``worst_week_drilldown``.
    """
    if (
        year not in config.years_with(GoalPolicy.PRIOR_YEAR)
        or year - 1 not in config.year_starts
    ):
        raise ValueError(
            f"fiscal {year} does not take its goals from the weeks of {year - 1}"
        )
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    store = WeeklySalesStore(tables, folder / STORE_FOLDER)
    store.refresh()

    closed_tables = tables.replacing(
        fact_sales=store.lines().filter(star.is_closed_week(config))
    )
    worst_weeks = checkpoint(
        find_worst_weeks(build_report_from_sources(closed_tables, config), config, year)
    )
    comparison_weeks = worst_weeks.select(
        F.explode(F.array(WEEK, "goal_week")).alias(WEEK)
    )
    pruned_tables = tables.replacing(fact_sales=store.lines_of(comparison_weeks))
    amounts = stored(_customer_amounts(pruned_tables, worst_weeks, config))

    is_valid_customer = not_null_and_not_in("customer_name", config.excluded_accounts)
    customers = (
        tables["dim_customers"]
        .filter(is_valid_customer)
        .select("customer_key", "customer_name")
    )
    has_lines = (F.col("line_count") > 0) | (F.col("goal_week_lines") > 0)
    enriched = customers.join(amounts.filter(has_lines), "customer_key")
    measures = "line_count", "cases", "goal_week_lines", "goal_week_cases"
    with session_settings(spark, RUNTIME_FILTER_SETTINGS):
        drilldown = enriched.select(*worst_weeks.columns, *customers.columns, *measures)
        return save_table(drilldown, folder / DRILLDOWN_TABLE)


def find_worst_weeks(report: DataFrame, config: ReportConfig, year: int) -> DataFrame:
    """Return the worst week, ``goal_week`` and ``excess_cost`` per site that missed a raw goal."""
    prior_year_days = (config.year_starts[year] - config.year_starts[year - 1]).days
    misses = report.filter(
        (F.col(YEAR) == year)
        & (F.col("row_type") == "WEEK")
        & (F.col(SITE) != TOTAL)
        & (F.col("raw_status") == "over")
        & (F.col("cases") > 0)
    ).select(
        SITE,
        WEEK,
        F.date_sub(WEEK, prior_year_days).alias("goal_week"),
        (F.col("raw_labor_cost") - F.col(RAW_GOAL) * F.col("cases")).alias(
            "excess_cost"
        ),
    )
    return top_per_group(misses, [SITE], [F.desc("excess_cost"), WEEK], 1, "rank").drop(
        "rank"
    )


def _customer_amounts(
    tables: Tables, worst_weeks: DataFrame, config: ReportConfig
) -> DataFrame:
    """Sum line counts and cases per customer and site for the site's worst week and goal week."""
    dimensions = [star.days(tables, WEEK), star.main_site_dimension(tables, config)]
    amounts = star.sale_amounts(tables["fact_sales"], dimensions, "customer_key")
    sale_week = F.col("sold_in")
    aggregates = []
    for week_col, lines_col, cases_col in [
        (WEEK, "line_count", "cases"),
        ("goal_week", "goal_week_lines", "goal_week_cases"),
    ]:
        in_week = sale_week == F.col(week_col)
        aggregates.append(
            F.zeroifnull(F.sum(F.when(in_week, F.col("line_count")))).alias(lines_col)
        )
        aggregates.append(sum_or_zero(F.when(in_week, F.col("cases"))).alias(cases_col))
    return (
        amounts.withColumnRenamed(WEEK, "sold_in")
        .withColumn(SITE, recode(SITE, config.site_aliases))
        .join(F.broadcast(worst_weeks), SITE)
        .filter(sale_week.isin(F.col(WEEK), F.col("goal_week")))
        .groupBy(*worst_weeks.columns, "customer_key")
        .agg(*aggregates)
    )
