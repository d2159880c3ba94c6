"""Project cost per case for each site and period of an upcoming fiscal year.

Cost per case is hourly cost times hours per case. Hourly cost trends upward with wages. Hours per
case are seasonal, because fixed work is spread over fewer cases in a slow month. Reusing last
year's actuals would ignore the wage trend and carry over all the noise in the seasonal pattern.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percase.columns import PAYROLL_MEASURES, SITE, WEEK
from percase.functions.arrays import record
from percase.functions.fiscal import WEEKS_BEFORE_PERIOD, period_number
from percase.functions.numbers import all_positive, safe_divide
from percase.functions.text import map_lookup
from percase.storage.folders import checkpoint

# A week is an outlier if its hourly cost or productivity is off the site median by over this factor.
OUTLIER_FACTOR = 3.0
# Observed weeks in a period at which the site and network seasonal indices get equal weight.
SEASONAL_SHRINKAGE_WEEKS = 24
# Wage trend equivalent, as a sum of squared deviations in years; a year of weekly data gives about 4.
TREND_SHRINKAGE_SPREAD = 4.0


def project_labor(
    history: DataFrame, year_start: date, outlier_factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Project ``hourly_cost`` and ``cases_per_hr`` for each site and period of a fiscal year.

    ``history`` is the weekly panel, including ``acc_week_number``. All weeks before ``year_start``
    are used, weighted with a one-year half-life when estimating a site's baseline. Only sites active
    in the preceding year are projected. The fewer ``history_weeks`` a site has, the more its
    seasonal indices and annual ``wage_growth`` shrink toward the network estimates.
    ``slipped_weeks`` lists the outlier weeks excluded as data entry errors.
    """
    flagged = checkpoint(_flag_plausible_weeks(history, year_start, outlier_factor))
    valid_weeks = flagged.filter("plausible")
    outlier_week = F.when(~F.col("plausible"), F.col(WEEK))
    outliers = flagged.groupBy(SITE).agg(
        F.sort_array(F.collect_list(outlier_week)).alias("slipped_weeks")
    )
    observed_index = safe_divide(F.sum("raw_labor_hours"), F.sum("hours_at_usual_pace"))
    # Collects only one seasonal index for each of the twelve periods.
    network_indices = dict(
        valid_weeks.groupBy("period_no").agg(observed_index).collect()
    )
    network_index = F.coalesce(map_lookup("period_no", network_indices), F.lit(1.0))

    recency_weight = F.pow(2.0, "years")
    site_weight = F.count("*") / (F.count("*") + SEASONAL_SHRINKAGE_WEEKS)
    detrended_log_wage = F.col("log_wage") - F.col("trend") * F.col("years")
    site_stats = (
        valid_weeks.withColumn("trend", _wage_trend(valid_weeks))
        .groupBy(SITE, "trend", "period_no")
        .agg(
            F.count("*").alias("weeks"),
            (site_weight * observed_index + (1 - site_weight) * network_index).alias(
                "season"
            ),
            F.max("years").alias("latest"),
            F.sum(recency_weight).alias("weight"),
            F.sum(recency_weight * detrended_log_wage).alias("log_wage"),
            F.sum(recency_weight * F.col("raw_labor_hours") / network_index).alias(
                "hours"
            ),
            F.sum(recency_weight * F.col("cases")).alias("cases"),
        )
        .groupBy(SITE, "trend")
        .agg(
            F.sum("weeks").alias("history_weeks"),
            F.max("latest").alias("latest"),
            safe_divide(F.sum("log_wage"), F.sum("weight")).alias("log_wage"),
            safe_divide(F.sum("cases"), F.sum("hours")).alias("pace"),
            F.map_from_entries(F.collect_list(F.struct("period_no", "season"))).alias(
                "seasons"
            ),
        )
        .filter(F.col("latest") >= -1)
        .join(outliers, SITE)
    )

    periods = [
        record(
            period_no=F.lit(period_no),
            period_start=F.lit(year_start + timedelta(weeks=offset)),
        )
        for period_no, offset in enumerate(WEEKS_BEFORE_PERIOD, start=1)
    ]
    midpoint_years = _years_since(year_start, F.date_add("period_start", 14))
    seasonal_index = F.coalesce(F.try_element_at("seasons", "period_no"), network_index)
    return site_stats.select("*", F.inline(F.array(*periods))).select(
        "period_no",
        "period_start",
        SITE,
        "history_weeks",
        F.expm1("trend").alias("wage_growth"),
        F.exp(F.col("log_wage") + F.col("trend") * midpoint_years).alias("hourly_cost"),
        (F.col("pace") / seasonal_index).alias("cases_per_hr"),
        F.array_join(F.col("slipped_weeks").cast("array<string>"), ", ").alias(
            "slipped_weeks"
        ),
    )


def _wage_trend(weeks: DataFrame) -> Column:
    """Return the annual slope of a site's log hourly cost, shrunk toward the network slope."""
    # Use within-site deviations so a low-cost site opening late does not look like falling wages.
    wage_dev = F.col("wage_deviation")
    time_dev = F.col("time_deviation")
    network_slope = weeks.agg(F.zeroifnull(F.regr_slope(wage_dev, time_dev))).head()[0]
    site_window = Window.partitionBy(SITE)
    numerator = (
        F.sum(wage_dev * time_dev).over(site_window)
        + TREND_SHRINKAGE_SPREAD * network_slope
    )
    return numerator / (
        F.sum(time_dev * time_dev).over(site_window) + TREND_SHRINKAGE_SPREAD
    )


def _years_since(start: date, day: Column | str) -> Column:
    return F.datediff(day, F.lit(start)) / 364


def _flag_plausible_weeks(
    history: DataFrame, year_start: date, outlier_factor: float
) -> DataFrame:
    """Flag prior non-outlier weeks as ``plausible`` and add deviations from their site means."""
    site_window = Window.partitionBy(SITE)
    wage = safe_divide(*PAYROLL_MEASURES)
    productivity = safe_divide("cases", "raw_labor_hours")

    def is_plausible(value: Column) -> Column:
        return (value / F.median(value).over(site_window)).between(
            1 / outlier_factor, outlier_factor
        )

    def site_mean(name: str) -> Column:
        return F.avg(F.when(F.col("plausible"), F.col(name))).over(site_window)

    baseline_hours_per_case = site_mean("raw_labor_hours") / site_mean("cases")
    return (
        history.filter(all_positive("cases", *PAYROLL_MEASURES))
        .withColumns({"years": _years_since(year_start, WEEK), "log_wage": F.log(wage)})
        .filter(F.col("years") < 0)
        .withColumn("plausible", is_plausible(wage) & is_plausible(productivity))
        .withColumns(
            {
                "period_no": period_number("acc_week_number"),
                "wage_deviation": F.col("log_wage") - site_mean("log_wage"),
                "time_deviation": F.col("years") - site_mean("years"),
                "hours_at_usual_pace": F.col("cases") * baseline_hours_per_case,
            }
        )
    )
