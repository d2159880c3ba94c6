"""Decompose panel values into two-way fixed effects for site and week."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from percase.columns import SITE, WEEK

# The fit has converged when no week's absolute mean residual exceeds this.
TOLERANCE = 1e-13


def fit_site_and_week_effects(panel: DataFrame, value_col: str) -> DataFrame:
    """Add ``fitted``, the sum of the least-squares site and week effects for ``value_col``.

    Given the week effects, a site's effect is its mean residual. Substituting this into the normal
    equations leaves one equation per week, regardless of the number of sites. Spark aggregates the
    system in sparse form, and the conjugate gradient method solves it. This works even when sites
    barely overlap in time, where alternating between site and week effects would converge slowly.
    The data collected to the driver is bounded by the size of the calendar.

    ``panel`` has one row per site and week. It is read three times and should be materialized.
    """
    site_window = Window.partitionBy(SITE)
    weeks = (
        panel.withColumn(
            "deviation", F.col(value_col) - F.avg(value_col).over(site_window)
        )
        .groupBy(WEEK)
        .agg(F.count("*").alias("sites"), F.sum("deviation").alias("deviation"))
        .toArrow()
        .sort_by(WEEK)
    )

    def join_weekly_values(name: str, values: np.ndarray) -> DataFrame:
        lookup_df = panel.sparkSession.createDataFrame(
            pa.table({WEEK: weeks[WEEK], name: values})
        )
        return panel.join(F.broadcast(lookup_df), WEEK)

    coupling = _compute_week_coupling(
        join_weekly_values("week_no", np.arange(len(weeks)))
    )
    effects = _solve_week_effects(
        weeks["sites"].to_numpy(), coupling, weeks["deviation"].to_numpy()
    )
    fitted = F.col("effect") + F.avg(F.col(value_col) - F.col("effect")).over(
        site_window
    )
    return join_weekly_values("effect", effects).select(
        *panel.columns, fitted.alias("fitted")
    )


def _compute_week_coupling(panel: DataFrame) -> pa.Table:
    """Return the week-to-week coupling matrix as a sparse 2D difference array.

    A site couples every pair of its weeks, but that dense block is the 2D cumulative sum of a few
    terms at the boundaries of its runs of consecutive weeks. A site without gaps contributes four.
    """
    weeks = F.col("weeks")
    next_weeks = F.transform(weeks, lambda week: week + 1)
    boundaries = F.concat(
        F.transform(
            F.array_except(weeks, next_weeks), lambda week: F.array(week, F.lit(1))
        ),
        F.transform(
            F.array_except(next_weeks, weeks), lambda week: F.array(week, F.lit(-1))
        ),
    )
    row_boundary = F.col("one")
    col_boundary = F.col("other")
    return (
        panel.groupBy(SITE)
        .agg(F.collect_list("week_no").alias("weeks"))
        .select(F.size(weeks).alias("size"), boundaries.alias("edges"))
        .withColumn("one", F.explode("edges"))
        .withColumn("other", F.explode("edges"))
        .groupBy(row_boundary[0].alias("row"), col_boundary[0].alias("column"))
        .agg(F.sum(row_boundary[1] * col_boundary[1] / F.col("size")).alias("term"))
        .toArrow()
    )


def _solve_week_effects(
    site_counts: np.ndarray, coupling: pa.Table, deviations: np.ndarray
) -> np.ndarray:
    """Solve for the week effects, up to an additive constant that the site effects absorb."""
    rows, columns, terms = (column.to_numpy() for column in coupling.columns)

    def matvec(vector: np.ndarray) -> np.ndarray:
        suffix_sums = np.append(np.cumsum(vector[::-1])[::-1], 0)
        increments = np.bincount(rows, terms * suffix_sums[columns], len(suffix_sums))
        return site_counts * vector - np.cumsum(increments)[:-1]

    effects = best_effects = np.zeros(len(site_counts))
    residual = deviations
    direction = deviations / site_counts
    min_error = np.inf
    for _ in range(10 * len(site_counts)):
        error = np.abs(residual / site_counts).max()
        if error < min_error:
            best_effects, min_error = effects, error
        product = matvec(direction)
        norm_sq = residual @ (residual / site_counts)
        if error <= TOLERANCE or direction @ product <= 0:
            break
        step = norm_sq / (direction @ product)
        effects = effects + step * direction
        residual = residual - step * product
        direction = (
            residual / site_counts
            + residual @ (residual / site_counts) / norm_sq * direction
        )
    return best_effects
