"""Estimate each site's staffing standard: fixed weekly hours plus hours per case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import SITE
from percase.functions.numbers import all_positive


def fit_staffing_regressions(panel: DataFrame, min_weeks: int) -> DataFrame:
    """Fit an OLS regression of hours on cases for each site with enough weeks and varying cases.

    A single aggregation fits all sites, so a site's rows never have to be collected in one task.
    """
    hours = F.col("raw_labor_hours")
    cases = F.col("cases")

    def has_variance(value: Column) -> Column:
        return F.min(value) < F.max(value)

    return (
        panel.filter(all_positive(hours, cases))
        .groupBy(SITE)
        .agg(
            F.count("*").alias("week_count"),
            F.regr_intercept(hours, cases).alias("fixed_hours"),
            F.regr_slope(hours, cases).alias("hours_per_case"),
            F.when(
                has_variance(hours) & has_variance(cases), F.regr_r2(hours, cases)
            ).alias("r_squared"),
            has_variance(cases).alias("has_slope"),
        )
        .filter(F.col("has_slope") & (F.col("week_count") >= min_weeks))
        .drop("has_slope")
    )


def standard_hours() -> Column:
    """Return the predicted hours for a row's cases, floored at 0, or null without a regression."""
    hours = F.col("fixed_hours") + F.col("hours_per_case") * F.col("cases")
    return F.when(hours < 0, 0.0).otherwise(hours)
