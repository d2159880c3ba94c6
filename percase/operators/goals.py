"""Assign goals to weekly KPI rows and evaluate actuals against them.

KPI rows contain only the configured main sites, identified by their reporting codes, so a window
partitioned by week is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percase.columns import (
    COPY,
    COSTS_PER_CASE,
    GOALS,
    SITE,
    SITE_WEEK,
    STATUSES,
    WEEK,
    YEAR,
)
from percase.config import GoalPolicy, ReportConfig
from percase.functions.fiscal import fiscal_year, week_number
from percase.functions.numbers import safe_divide, ordered_window_sum
from percase.functions.text import as_column, recode
from percase.operators.rollup import is_total


def apply_goal_policies(
    kpis: DataFrame, schedule: DataFrame, config: ReportConfig
) -> DataFrame:
    """Add the three goal columns using each year's policy. Years without one get null goals."""
    return with_prior_year_goals(with_planned_goals(kpis, schedule, config), config)


def uses_goal_policy(policy: GoalPolicy, config: ReportConfig) -> Column:
    """Return whether a row's fiscal year uses the given goal policy."""
    return F.col(YEAR).isin(config.years_with(policy))


def with_planned_goals(
    kpis: DataFrame, schedule: DataFrame, config: ReportConfig
) -> DataFrame:
    """Add goals from the weekly schedule for planned years, leaving other years null.

    Goals are planned per case sold, so totals are weighted by ``cases`` before all are rebased.
    """
    site_goals = (
        schedule.filter(F.col(SITE).isin(*config.sites))
        .withColumn(YEAR, fiscal_year(WEEK, config.year_starts))
        .filter(uses_goal_policy(GoalPolicy.PLANNED, config))
        .select(YEAR, WEEK, recode(SITE, config.site_aliases).alias(SITE), *GOALS)
    )
    joined = kpis.join(site_goals, [YEAR, *SITE_WEEK], "left")
    return rebase_goals(weight_total_goals(joined, _column_or_null(joined, "cases")))


def with_prior_year_goals(kpis: DataFrame, config: ReportConfig) -> DataFrame:
    """Use each site's prior-year actuals as its goals in years with the prior-year policy.

    Weeks are matched on an added ``week_number``, so gaps and 53-week years do not misalign them.
    In those years and the years preceding them, the job fails if a week precedes its year's start
    or is off the seven-day boundary. Among duplicate rows, the one with the lowest ``copy_no``
    supplies the goals. Other years keep any existing goals.
    """
    years = config.years_with(GoalPolicy.PRIOR_YEAR)
    compared_years = [
        year for year in config.year_starts if year in years or year + 1 in years
    ]
    week_no = F.when(
        F.col(YEAR).isin(compared_years), week_number(YEAR, WEEK, config.year_starts)
    )
    prior_year_window = (
        Window.partitionBy(SITE, "week_number").orderBy(YEAR).rangeBetween(-1, -1)
    )
    prior_row = F.min(F.struct(_column_or_null(kpis, COPY), *COSTS_PER_CASE)).over(
        prior_year_window
    )
    actuals = {f"prior_{actual}": prior_row[actual] for actual in COSTS_PER_CASE}
    df = kpis.withColumn("week_number", week_no).withColumns(actuals)

    def resolve_goal(goal: str, actual: str) -> Column:
        existing_goal = F.col(goal) if goal in kpis.columns else None
        return F.when(
            uses_goal_policy(GoalPolicy.PRIOR_YEAR, config), F.col(actual)
        ).otherwise(existing_goal)

    goals = {
        goal: resolve_goal(goal, actual)
        for goal, actual in zip(GOALS, actuals, strict=True)
    }
    weighted = weight_total_goals(df, _column_or_null(df, "all_cases"), list(actuals))
    return weighted.withColumns(goals).drop(*actuals)


def weight_total_goals(
    df: DataFrame,
    weight: Column | str,
    goals: Sequence[str] = tuple(GOALS),
    without_goals: float | None = None,
) -> DataFrame:
    """Set each total row's goals to the weighted sum of site goals divided by its own weight.

    A site without a goal therefore lowers the total's goal. If no site has one, the weighted sum
    defaults to ``without_goals``.
    """
    weight, week_window, is_total_row = (
        as_column(weight),
        Window.partitionBy(WEEK),
        is_total(),
    )

    def compute_weighted_goal(goal: str) -> Column:
        budget = ordered_window_sum(
            F.when(~is_total_row, weight * F.col(goal)), week_window
        )
        total_goal = safe_divide(F.coalesce(budget, F.lit(without_goals)), weight)
        return F.when(is_total_row, total_goal).otherwise(F.col(goal))

    return df.withColumns({goal: compute_weighted_goal(goal) for goal in goals})


def sale_share() -> Column:
    """Return the fraction of a row's cases that were sold rather than transferred."""
    return safe_divide("cases", "all_cases")


def rebase_goals(df: DataFrame) -> DataFrame:
    """Convert goals per case sold to goals per case handled, preserving each week's budget.

    Return ``df`` unchanged if ``cases`` or ``all_cases`` is missing.
    """
    if not {"cases", "all_cases"} <= set(df.columns):
        return df
    return df.withColumns({goal: F.col(goal) * sale_share() for goal in GOALS})


def goal_status(actual: str, goal: str) -> Column:
    """Return ``over`` if the actual exceeds the goal, ``met`` if not, or null if either is null."""
    return F.when(F.col(actual) > F.col(goal), "over").when(
        F.col(actual) <= F.col(goal), "met"
    )


def with_goal_statuses(df: DataFrame) -> DataFrame:
    """Add a status for each cost per case whose actual and goal columns are both present."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            status: goal_status(actual, goal)
            for status, actual, goal in zip(
                STATUSES, COSTS_PER_CASE, GOALS, strict=True
            )
            if {actual, goal} <= existing_columns
        }
    )


def _column_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("double")
