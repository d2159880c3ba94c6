"""Estimate the probability that a site exceeds its raw labor goal in the coming week.

Each feature measures how often the weeks in a lookback window would have missed the coming week's
goal. This needs no scaling for site size, and a tenfold data entry error counts no more than any
other miss. Logistic regression then learns a weight for each window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percase.columns import RAW_GOAL, SITE, WEEK
from percase.functions.numbers import safe_divide

LOOKBACK_WEEKS = (1, 2, 4, 13, 52)
FEATURES = [f"over_in_last_{weeks}" for weeks in LOOKBACK_WEEKS]
REGULARIZATION_STRENGTH = 0.02


def with_features(panel: DataFrame) -> DataFrame:
    """Add the lookback features, from -1 (no misses) to 1 (all misses), or 0 for an empty window.

    Window frames end the day before a row's week to prevent leakage from that week or later ones.
    """
    site_window = Window.partitionBy(SITE).orderBy(F.unix_date(WEEK))
    prior_rates = {
        name: F.collect_list("raw_labor_cost_per_case").over(
            site_window.rangeBetween(-7 * weeks, -1)
        )
        for name, weeks in zip(FEATURES, LOOKBACK_WEEKS, strict=True)
    }

    def score_misses(rates_col: str) -> Column:
        miss_count = F.size(F.filter(rates_col, lambda rate: rate > F.col(RAW_GOAL)))
        return F.zeroifnull(2 * safe_divide(miss_count, F.size(rates_col)) - 1)

    return panel.withColumns(prior_rates).withColumns(
        {name: score_misses(name) for name in FEATURES}
    )


@dataclass(frozen=True)
class MissRiskModel:
    """A logistic model: log-odds are the intercept plus the weighted sum of the features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> MissRiskModel:
        """Fit the model on rows containing the features and the ``missed`` label.

        If either class is absent, return an intercept-only model of the smoothed base rate.
        """
        n_missed, n_met = examples.agg(
            F.count_if("missed"), F.count_if(~F.col("missed"))
        ).head()
        if not (n_missed and n_met):
            return cls(
                math.log((n_missed + 1) / (n_met + 1)), dict.fromkeys(FEATURES, 0.0)
            )
        training_df = examples.select(
            array_to_vector(F.array(*FEATURES)).alias("features"),
            F.col("missed").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=REGULARIZATION_STRENGTH, tol=1e-5).fit(
            training_df
        )
        # Round away floating-point noise caused by task completion order.
        weights = [round(float(weight), 6) for weight in model.coefficients]
        return cls(round(model.intercept, 6), dict(zip(FEATURES, weights, strict=True)))

    def probability(self) -> Column:
        """Return the miss probability predicted from a row's features."""
        terms = [weight * F.col(name) for name, weight in self.weights.items()]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
