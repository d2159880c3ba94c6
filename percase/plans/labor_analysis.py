"""Labor cost trends and goal attainment by site.

These jobs read the network-wide weekly KPIs, which have one row per site and week. Window
partitions by site are therefore bounded by the number of weeks, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from percase.columns import COSTS_PER_CASE, GOALS, RAW_GOAL, SITE, SITE_WEEK, WEEK, YEAR
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.fiscal import period_number
from percase.functions.numbers import (
    all_positive,
    exact_sum,
    finite,
    safe_divide,
    round_even,
    sum_or_zero,
    sum_columns_or_zero,
    weighted_mean,
)
from percase.functions.text import normalize_code
from percase.operators.goals import goal_status
from percase.operators.kpi import KPI_DECIMAL_PLACES, loaded_cost
from percase.operators.ordering import latest_per_key
from percase.operators.rollup import add_total_rows, is_total
from percase.plans.goals import build_goal_schedule, period_goals
from percase.plans.kpis import all_site_kpis
from percase.plans.star import get_calendar_range, fiscal_weeks
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables


def network_loaded_cost(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute fully loaded labor cost and goal status per site and week, with weekly totals.

    Each site uses its latest paid-time-off (PTO) factor for the fiscal year, falling back to the
    most recent earlier year. Factors that are non-finite or below 1 are ignored as data entry
    errors. A site without a factor has a null loaded cost and adds only its cases and wages to the
    total.
    """
    tables = Tables.of(spark, source)
    weekly_kpis, goals = _load_panel_and_goals(tables)
    rate_col, goal_col = COSTS_PER_CASE[-1], GOALS[-1]
    with_pto = (
        weekly_kpis.join(F.broadcast(fiscal_weeks(tables)), WEEK)
        .join(_yearly_site_factors(tables), [YEAR, SITE], "left")
        .withColumn(
            "labor_cost_with_pto", F.col("raw_labor_cost") * F.col("pto_factor")
        )
    )
    sum_cols = ["cases", "raw_labor_cost", "pto_factor", "labor_cost_with_pto"]
    schedule = build_goal_schedule(goals, get_calendar_range(tables)).filter(
        ~is_total()
    )
    return (
        add_total_rows(with_pto, [YEAR, WEEK], sum_cols)
        .withColumn("pto_factor", F.when(~is_total(), F.col("pto_factor")))
        .withColumn("loaded_labor_cost", loaded_cost(config))
        .withColumn(
            rate_col,
            round_even(safe_divide("loaded_labor_cost", "cases"), KPI_DECIMAL_PLACES),
        )
        .join(schedule, SITE_WEEK, "left")
        .select(YEAR, *SITE_WEEK, *sum_cols, "loaded_labor_cost", rate_col, goal_col)
        .withColumn("loaded_status", goal_status(rate_col, goal_col))
    )


def running_ytd_labor(
    spark: SparkSession, source: Source, *, trailing_weeks: int = 4
) -> DataFrame:
    """Compute year-to-date and trailing-window cost per case for each site and week.

    Cost and cases are summed independently, so a week without payroll lowers both rates.
    """
    tables = Tables.of(spark, source)
    trailing_window = (
        Window.partitionBy(SITE)
        .orderBy(F.unix_date(WEEK))
        .rangeBetween(-7 * (trailing_weeks - 1), Window.currentRow)
    )
    ytd_window = Window.partitionBy(SITE, YEAR).orderBy(WEEK)
    cost_sum = F.sum(F.zeroifnull("raw_labor_cost"))
    ytd_cases = exact_sum("cases", ytd_window)
    trailing_rate = safe_divide(
        cost_sum.over(trailing_window), exact_sum("cases", trailing_window)
    )
    return (
        all_site_kpis(spark, tables)
        .withColumn("trailing_cost_per_case", trailing_rate)
        .join(F.broadcast(fiscal_weeks(tables)), WEEK)
        .select(
            YEAR,
            *SITE_WEEK,
            ytd_cases.alias("ytd_cases"),
            cost_sum.over(ytd_window).alias("ytd_cost"),
            safe_divide(cost_sum.over(ytd_window), ytd_cases).alias(
                "ytd_cost_per_case"
            ),
            "trailing_cost_per_case",
        )
    )


def fiscal_period_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each site's raw cost per case with its goal by fiscal period and quarter.

    Goals are set per period, and weekly values are too noisy to evaluate small sites. Unlike the
    year-to-date metrics, these rates use only the ``costed_cases`` of weeks with payroll. A week
    with payroll is included even if nothing shipped. Quarterly rows have a null ``period_no``.
    """
    tables = Tables.of(spark, source)
    period = period_number("acc_week_number")
    quarter_keys = [YEAR, SITE, "quarter_no"]
    costed_cases = F.when(F.col("raw_labor_cost").isNotNull(), F.col("cases"))
    cost_per_case = safe_divide(F.sum("raw_labor_cost"), exact_sum(costed_cases))
    return (
        _panel_with_goal(tables)
        .join(F.broadcast(fiscal_weeks(tables)), WEEK)
        .withColumns(
            {"quarter_no": F.ceil(period / 3).cast("int"), "period_no": period}
        )
        .groupingSets(
            [[*quarter_keys, "period_no"], quarter_keys], *quarter_keys, "period_no"
        )
        .agg(
            F.count("*").alias("week_count"),
            exact_sum("cases").alias("cases"),
            sum_or_zero(costed_cases).alias("costed_cases"),
            sum_or_zero("raw_labor_cost").alias("raw_labor_cost"),
            round_even(cost_per_case, KPI_DECIMAL_PLACES).alias(
                "raw_labor_cost_per_case"
            ),
            round_even(weighted_mean(RAW_GOAL, costed_cases), KPI_DECIMAL_PLACES).alias(
                RAW_GOAL
            ),
        )
        .withColumn("raw_status", goal_status("raw_labor_cost_per_case", RAW_GOAL))
    )


def annual_goal_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each site's annual raw cost per case with its annual and weighted weekly goals."""
    tables = Tables.of(spark, source)
    weekly_kpis, goals = _load_panel_and_goals(tables)
    annual_goals = goals.filter(F.col("period_kind") == "year").select(
        F.col("period_label").try_cast("int").alias(YEAR),
        SITE,
        F.col(RAW_GOAL).alias("year_goal"),
    )
    cost_per_case = round_even(
        safe_divide("raw_labor_cost", "cases"), KPI_DECIMAL_PLACES
    )
    return (
        weekly_kpis.join(
            build_goal_schedule(goals, get_calendar_range(tables)), SITE_WEEK, "left"
        )
        .join(F.broadcast(fiscal_weeks(tables)), WEEK)
        .groupBy(YEAR, SITE)
        .agg(
            *sum_columns_or_zero("cases", "raw_labor_cost"),
            weighted_mean(RAW_GOAL, "cases").alias("weighted_goal"),
        )
        .join(annual_goals, [YEAR, SITE], "left")
        .select(
            YEAR,
            SITE,
            "cases",
            "raw_labor_cost",
            cost_per_case.alias("raw_labor_cost_per_case"),
            "year_goal",
            "weighted_goal",
        )
        .withColumn("year_status", goal_status("raw_labor_cost_per_case", "year_goal"))
    )


def goal_miss_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each site's streaks of consecutive weeks above its raw labor goal, with excess cost."""
    # Gaps and islands: subtracting the row number in weeks maps a whole streak to the same date.
    miss_number = F.row_number().over(Window.partitionBy(SITE).orderBy(WEEK))
    return (
        weeks_with_goal(Tables.of(spark, source))
        .filter("missed")
        .withColumn("streak", F.date_sub(WEEK, 7 * miss_number))
        .groupBy(SITE, "streak")
        .agg(
            F.min(WEEK).alias("first_week"),
            F.max(WEEK).alias("last_week"),
            F.count("*").cast("int").alias("week_count"),
            F.sum(F.col("raw_labor_cost") - F.col(RAW_GOAL) * F.col("cases")).alias(
                "excess_cost"
            ),
        )
        .drop("streak")
    )


def labor_cost_variance(
    spark: SparkSession, source: Source, *, year: int = 2026
) -> DataFrame:
    """Decompose each site's year-over-year labor cost change into volume, efficiency and wages.

    Only week numbers with positive cases, hours and cost in both years are compared. The prior cost
    multiplied by the three factors equals the current cost.
    """
    tables = Tables.of(spark, source)
    measures = {"cases": "cases", "hours": "raw_labor_hours", "cost": "raw_labor_cost"}
    sums_by_year = [
        F.sum(F.when(F.col(YEAR) == target_year, F.col(column))).alias(
            f"{prefix}_{measure}"
        )
        for prefix, target_year in {"prior": year - 1, "current": year}.items()
        for measure, column in measures.items()
    ]

    def yoy_ratio(measure: str) -> Column:
        return safe_divide(f"current_{measure}", f"prior_{measure}")

    comparison_weeks = fiscal_weeks(tables).filter(F.col(YEAR).isin(year - 1, year))
    return (
        all_site_kpis(spark, tables)
        .filter(all_positive(*measures.values()))
        .join(F.broadcast(comparison_weeks), WEEK)
        .withColumn(
            "years",
            F.collect_set(YEAR).over(Window.partitionBy(SITE, "acc_week_number")),
        )
        .filter(F.size("years") == 2)
        .groupBy(SITE)
        .agg(
            F.size(F.collect_set("acc_week_number")).alias("week_count"), *sums_by_year
        )
        .select(
            SITE,
            "week_count",
            "prior_cost",
            (F.col("prior_cost") * yoy_ratio("cases")).alias("cost_at_new_volume"),
            (F.col("prior_cost") * yoy_ratio("hours")).alias("cost_at_new_hours"),
            "current_cost",
            yoy_ratio("cases").alias("volume_factor"),
            safe_divide(yoy_ratio("hours"), yoy_ratio("cases")).alias(
                "efficiency_factor"
            ),
            safe_divide(yoy_ratio("cost"), yoy_ratio("hours")).alias("wage_factor"),
        )
    )


def weeks_with_goal(tables: Tables) -> DataFrame:
    """Return the weekly KPI rows with positive cases, joined to their raw labor goals.

    ``missed`` indicates whether cost per case exceeded the goal, and is null if either is null.
    """
    missed = F.col("raw_labor_cost_per_case") > F.col(RAW_GOAL)
    return (
        _panel_with_goal(tables).filter(F.col("cases") > 0).withColumn("missed", missed)
    )


def _panel_with_goal(tables: Tables) -> DataFrame:
    weekly_kpis, goals = _load_panel_and_goals(tables)
    schedule = build_goal_schedule(goals, get_calendar_range(tables))
    return weekly_kpis.join(schedule.select(*SITE_WEEK, RAW_GOAL), SITE_WEEK, "left")


def _yearly_site_factors(tables: Tables) -> DataFrame:
    """Return the effective PTO factor for each site and year in the accounting calendar."""
    years = [
        row[YEAR] for row in fiscal_weeks(tables).select(YEAR).distinct().collect()
    ]
    valid_factors = tables["pto_factors"].filter(finite("pto_factor") >= 1)
    candidate_factors = valid_factors.select(
        F.explode(F.lit(years).cast("array<int>")).alias(YEAR),
        normalize_code(SITE).alias(SITE),
        F.col(YEAR).alias("entered_for"),
        "factor_id",
        "pto_factor",
    ).filter(F.col("entered_for") <= F.col(YEAR))
    return latest_per_key(candidate_factors, [YEAR, SITE], ["entered_for", "factor_id"])


def _load_panel_and_goals(tables: Tables) -> list[DataFrame]:
    spark = tables.spark
    return run_concurrently(
        spark, lambda: all_site_kpis(spark, tables), lambda: period_goals(tables)
    )
