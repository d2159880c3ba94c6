"""Modeling jobs: staffing standards, forecasts, risk scoring, segmentation and goal proposals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import GOALS, PAYROLL_MEASURES, SITE, SITE_WEEK, WEEK, YEAR
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.numbers import all_positive, safe_divide
from percase.functions.text import map_lookup
from percase.models.demand import MIN_SEASONAL_WEEKS, SPIKE_LIMIT, forecast_cases
from percase.models.goal_setting import OUTLIER_FACTOR, project_labor
from percase.models.miss_risk import MissRiskModel, with_features
from percase.models.segments import SegmentModel
from percase.models.staffing import fit_staffing_regressions, standard_hours
from percase.models.week_effects import fit_site_and_week_effects
from percase.operators.layout import round_measures
from percase.plans import star
from percase.plans.kpis import all_site_kpis
from percase.plans.labor_analysis import weeks_with_goal
from percase.sources.tables import Source, Tables
from percase.storage.folders import (
    Output,
    checkpoint,
    resolve_output_folder,
    save_table,
)
from percase.storage.model_files import load_model, save_model

MIN_STAFFING_WEEKS = 8
RISK_MODEL = "goal_miss_model"
SEGMENT_MODEL = "customer_segment_model"

_DIAGNOSTIC_COLUMNS = ["damped_weeks", "seasonal"]


def labor_hours_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    min_weeks: int = MIN_STAFFING_WEEKS,
) -> DataFrame:
    """Fit a linear staffing regression per site: fixed weekly hours plus hours per case.

    Writes the ``staffing_lines`` table.
    """
    regressions = fit_staffing_regressions(all_site_kpis(spark, source), min_weeks)
    return save_table(
        regressions, resolve_output_folder(spark, output) / "staffing_lines"
    )


def payroll_gap_fill(
    spark: SparkSession, source: Source, *, min_weeks: int = MIN_STAFFING_WEEKS
) -> DataFrame:
    """Impute hours and cost for weeks where missing payroll understates cost per case.

    Hours are estimated from the site's staffing regression and cost from its average hourly cost.
    Reported values are preserved.
    """
    weekly_kpis = checkpoint(all_site_kpis(spark, source))
    hourly_costs = (
        weekly_kpis.filter(all_positive(*PAYROLL_MEASURES))
        .groupBy(SITE)
        .agg(
            safe_divide(F.sum("raw_labor_cost"), F.sum("raw_labor_hours")).alias(
                "hourly_cost"
            )
        )
    )
    hours = F.coalesce("raw_labor_hours", standard_hours())
    return (
        weekly_kpis.filter(F.isnull("raw_labor_cost") | F.isnull("raw_labor_hours"))
        .join(fit_staffing_regressions(weekly_kpis, min_weeks), SITE, "left")
        .join(hourly_costs, SITE, "left")
        .select(
            *SITE_WEEK,
            "cases",
            hours.alias("filled_hours"),
            "hourly_cost",
            F.coalesce("raw_labor_cost", hours * F.col("hourly_cost")).alias(
                "filled_cost"
            ),
        )
    )


def site_week_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekly cost per case with the value predicted by site and week fixed effects.

    A ``cost_index`` far from 1 indicates a site-specific anomaly in that week.
    """
    weekly_costs = checkpoint(
        all_site_kpis(spark, source)
        .filter(all_positive("cases", "raw_labor_cost"))
        .select(
            *SITE_WEEK, safe_divide("raw_labor_cost", "cases").alias("cost_per_case")
        )
    )
    log_costs = weekly_costs.withColumn("log_cost", F.log("cost_per_case"))
    return fit_site_and_week_effects(log_costs, "log_cost").select(
        *weekly_costs.columns,
        F.exp("fitted").alias("expected_cost_per_case"),
        safe_divide("cost_per_case", F.exp("fitted")).alias("cost_index"),
    )


def weekly_cases_forecast(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    first_week: date | None = None,
    weeks: int = 13,
    min_history: int = 26,
    spike_limit: float = SPIKE_LIMIT,
    min_pattern_weeks: int = MIN_SEASONAL_WEEKS,
) -> DataFrame:
    """Forecast each site's weekly cases from ``first_week`` onward, using only earlier weeks.

    The horizon defaults to the latest closed weeks, so the forecast can be backtested against
    actual cases and a site-mean baseline. A site needs ``min_history`` weeks of history, including
    at least one of the last four. Weekly cases are capped at ``spike_limit`` times the site median,
    and network seasonality requires at least ``min_pattern_weeks`` weeks. Writes the
    ``case_forecasts`` table, which also includes each site's ``damped_weeks`` and a ``seasonal``
    flag.
    """
    first_week = first_week or config.last_closed_week - timedelta(weeks=weeks - 1)
    weekly_cases = checkpoint(
        star.network_weekly_totals(Tables.of(spark, source)).select(*SITE_WEEK, "cases")
    )
    history = weekly_cases.filter(F.col(WEEK) < first_week)
    is_active = F.max(WEEK) >= first_week - timedelta(weeks=4)
    site_stats = history.groupBy(SITE).agg(
        F.avg("cases").alias("baseline_cases"),
        (is_active & (F.count("*") >= min_history)).alias("qualifies"),
    )
    forecasts = (
        forecast_cases(history, first_week, weeks, spike_limit, min_pattern_weeks)
        .join(site_stats.filter("qualifies"), SITE)
        .join(weekly_cases, SITE_WEEK, "left")
        .withColumn("actual_cases", F.zeroifnull("cases"))
        .select(
            *SITE_WEEK,
            "forecast_cases",
            "actual_cases",
            "baseline_cases",
            *_DIAGNOSTIC_COLUMNS,
        )
    )
    return save_table(
        forecasts, resolve_output_folder(spark, output) / "case_forecasts"
    ).drop(*_DIAGNOSTIC_COLUMNS)


def goal_miss_risk(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    score_from: date = date(2025, 12, 28),
) -> DataFrame:
    """Predict the probability that a site will exceed its weekly raw labor goal.

    Features use only data available before the week begins. The model is trained on weeks before
    ``score_from`` and saved as ``goal_miss_model``, then reloaded to score the remaining weeks.
    Each prediction is returned with the actual outcome.
    """
    features = with_features(weeks_with_goal(Tables.of(spark, source)))
    examples = checkpoint(features.filter(F.col("missed").isNotNull()))
    model_path = resolve_output_folder(spark, output) / RISK_MODEL
    save_model(MissRiskModel.fit(examples.filter(F.col(WEEK) < score_from)), model_path)
    miss_probability = (
        load_model(MissRiskModel, model_path).probability().alias("miss_probability")
    )
    return examples.filter(F.col(WEEK) >= score_from).select(
        *SITE_WEEK, miss_probability, "missed"
    )


def customer_handling_segments(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    segments: int = 4,
    min_sales: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by handling workload: cases per line, sales per case and return rate.

    Saves the scaling parameters and centroids as ``customer_segment_model`` to score new customers.
    """
    tables = Tables.of(spark, source)
    sales = F.col("net_sales")
    cases = F.col("shipped_cases")
    is_sale = all_positive(sales, cases)
    sale_count = F.count_if(is_sale)
    return_count = F.count_if(cases < 0)
    sold_cases = F.sum(F.when(is_sale, cases))
    customer_features = checkpoint(
        star.with_finite_measures(tables["fact_sales"])
        .filter(sales.isNotNull() & cases.isNotNull())
        .groupBy("customer_key")
        .agg(
            safe_divide(sold_cases, sale_count).alias("cases_per_line"),
            safe_divide(F.sum(F.when(is_sale, sales)), sold_cases).alias(
                "sales_per_case"
            ),
            safe_divide(return_count, sale_count + return_count).alias("return_share"),
            sale_count.alias("sale_count"),
        )
        .filter(F.col("sale_count") >= max(min_sales, 1))
        .drop("sale_count")
        .join(tables["dim_customers"], "customer_key", "left_semi")
    )
    model = SegmentModel.fit(customer_features, segments, seed)
    save_model(model, resolve_output_folder(spark, output) / SEGMENT_MODEL)
    return customer_features.withColumn("segment", model.segment())


def next_year_goal_proposal(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    year: int | None = None,
    stretch: float = 0.0,
    slip_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Propose period goals for each site from its wage trend, productivity and seasonality.

    ``year`` defaults to the latest fiscal year with a configured start, and only earlier weeks are
    used. ``stretch`` is the fraction by which goals are set below the expected cost. A site without
    a paid-time-off factor gets only a raw goal. Weeks whose hourly cost or productivity differs
    from the site median by a factor of ``slip_factor`` are treated as data entry errors and listed
    in ``slipped_weeks``. Writes the ``proposed_goals`` table.
    """
    tables = Tables.of(spark, source)
    year = year or max(config.year_starts)
    history = all_site_kpis(spark, tables).join(
        F.broadcast(star.fiscal_weeks(tables)), WEEK
    )
    raw_goal = (1 - stretch) * F.col("hourly_cost") / F.col("cases_per_hr")
    pto_goal = raw_goal * map_lookup(SITE, config.pto_factors)
    proposal = (
        project_labor(history, config.year_starts[year], slip_factor)
        .select(F.lit(year).alias(YEAR), "*")
        .withColumns(
            dict(
                zip(
                    GOALS,
                    [raw_goal, pto_goal, pto_goal * config.load_factor],
                    strict=True,
                )
            )
        )
    )
    return save_table(
        round_measures(proposal, 4),
        resolve_output_folder(spark, output) / "proposed_goals",
    )
