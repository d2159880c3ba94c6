"""Forecast cases as a per-site level multiplied by a network-wide seasonal index.

A single site's weekly data is too noisy to estimate seasonality, so it is estimated across the
network. The index combines a trend, annual harmonics and holiday peaks that recur in the same week
each year.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from percase.columns import SITE, WEEK
from percase.functions.numbers import safe_divide, round_even
from percase.functions.text import map_lookup

WEEKS_PER_YEAR = 52
HARMONICS = 2
# Half-life of the exponentially decaying weights used to estimate a site's level.
LEVEL_HALF_LIFE_WEEKS = 26
# Cap weekly cases at this multiple of the site median, so bulk loads are not treated as demand.
SPIKE_LIMIT = 3.0
# With fewer weeks than this, seasonality cannot be separated from trend, so the forecast is flat.
MIN_SEASONAL_WEEKS = WEEKS_PER_YEAR + 1


def forecast_cases(
    history: DataFrame,
    first_week: date,
    horizon_weeks: int,
    spike_limit: float = SPIKE_LIMIT,
    min_seasonal_weeks: int = MIN_SEASONAL_WEEKS,
) -> DataFrame:
    """Return each site's ``forecast_cases`` for ``horizon_weeks`` weeks from ``first_week``.

    ``history`` holds past ``cases``, one row per site and week. It is scanned twice and should be
    materialized. Only the network index, one value per calendar week, is collected to the driver.

    ``damped_weeks`` lists the site's weeks that were capped at the spike limit or floored at zero.
    ``seasonal`` is false if the history was too short and the forecast is therefore flat.
    """
    site_window = Window.partitionBy(SITE)
    age = F.col("age")
    cap = spike_limit * F.median(F.when(F.col("cases") > 0, F.col("cases"))).over(
        site_window
    )
    clipped_cases = F.greatest(F.least("cases", cap), F.lit(0.0))
    clipped_history = history.select(
        SITE,
        F.ceil(F.datediff(F.lit(first_week), WEEK) / 7).alias("age"),
        F.when(clipped_cases != F.col("cases"), F.col(WEEK)).alias("damped_week"),
        clipped_cases.alias("cases"),
    )
    # Normalize by the active sites' average cases so openings and closures do not skew the index.
    weekly_index = (
        clipped_history.withColumn("usual", F.avg("cases").over(site_window))
        .groupBy("age")
        .agg(safe_divide(F.sum("cases"), F.sum("usual")).alias("index"))
    )
    index = dict(sorted(weekly_index.dropna().collect()))

    is_seasonal = len(index) >= max(min_seasonal_weeks, 1)
    forecast_index = _forecast_seasonal_index(index, horizon_weeks, is_seasonal)
    clipped_weeks = F.sort_array(F.collect_list("damped_week")).alias("damped_weeks")
    weight = F.pow(0.5, age / LEVEL_HALF_LIFE_WEEKS)
    level = safe_divide(
        F.sum(weight * F.col("cases")), F.sum(weight * map_lookup(age, index))
    )
    return (
        clipped_history.groupBy(SITE)
        .agg(F.zeroifnull(level).alias("level"), clipped_weeks)
        .select("*", F.posexplode(F.lit(forecast_index)).alias("ahead", "index"))
        .select(
            F.date_add(F.lit(first_week), 7 * F.col("ahead")).alias(WEEK),
            SITE,
            round_even(F.col("level") * F.col("index"), 2).alias("forecast_cases"),
            "damped_weeks",
            F.lit(is_seasonal).alias("seasonal"),
        )
    )


def _forecast_seasonal_index(
    index_by_age: dict[int, float], horizon_weeks: int, is_seasonal: bool
) -> np.ndarray:
    """Forecast the network index over the horizon. The forecast is flat unless ``is_seasonal``."""
    if not is_seasonal:
        recent = list(index_by_age.values())[: WEEKS_PER_YEAR // 4]
        return np.full(horizon_weeks, np.mean(recent or [1.0]))

    def build_design_matrix(weeks: np.ndarray) -> np.ndarray:
        years = weeks / WEEKS_PER_YEAR
        angles = 2 * np.pi * np.outer(years, np.arange(1, HARMONICS + 1))
        return np.column_stack(
            [np.ones(len(weeks)), years, np.sin(angles), np.cos(angles)]
        )

    past_weeks = -np.array(list(index_by_age))
    future_weeks = np.arange(horizon_weeks)
    index = np.array(list(index_by_age.values()))
    coefficients = np.linalg.lstsq(build_design_matrix(past_weeks), index, rcond=None)[
        0
    ]
    residuals = index - build_design_matrix(past_weeks) @ coefficients
    # Divide by the number of observed years plus one to shrink peaks that may be noise.
    same_week = (future_weeks[:, None] - past_weeks) % WEEKS_PER_YEAR == 0
    holiday_effects = same_week @ residuals / (same_week.sum(axis=1) + 1)
    return np.maximum(
        build_design_matrix(future_weeks) @ coefficients + holiday_effects, 0.0
    )
