"""Cluster customers by their warehouse workload profile."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMERS_PER_TASK = 250_000
MIN_TASKS = 8
# A standard deviation at or below this is rounding error, so the feature is treated as constant.
MIN_SPREAD = 1e-12


def _feature_columns() -> list[Column]:
    """Return the features, log-scaling line size and sales per case as they vary multiplicatively."""
    return [F.log("cases_per_line"), F.log("sales_per_case"), F.col("return_share")]


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and the cluster centers in standardized units."""

    means: list[float]
    spreads: list[float]
    centers: list[list[float]]

    @classmethod
    def fit(cls, customers: DataFrame, num_segments: int, seed: int) -> SegmentModel:
        """Fit segments with k-means, numbered in ascending order of line size.

        ``customers`` is read twice and should be materialized.
        """
        count, means, stddevs = customers.agg(
            F.count("*"),
            F.array(*[F.zeroifnull(F.avg(feature)) for feature in _feature_columns()]),
            F.array(
                *[F.zeroifnull(F.stddev_pop(feature)) for feature in _feature_columns()]
            ),
        ).head()
        scaler = cls(means, stddevs, centers=[[0.0] * len(means)])
        if max(stddevs) <= MIN_SPREAD:
            return scaler
        # Seeded initialization depends on partition layout, so derive the layout from the data alone.
        num_partitions = max(MIN_TASKS, math.ceil(count / CUSTOMERS_PER_TASK))
        features_df = (
            customers.repartition(num_partitions, "customer_key")
            .sortWithinPartitions("customer_key")
            .select(array_to_vector(F.array(*scaler._standardized())).alias("features"))
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=2e-3).fit(
            features_df
        )
        return replace(
            scaler, centers=sorted(center.tolist() for center in model.clusterCenters())
        )

    def segment(self) -> Column:
        """Return the index of the nearest cluster center. Also works for unseen customers."""
        point = self._standardized()
        distances = F.array(
            *[
                sum(
                    (value - coord) ** 2
                    for value, coord in zip(point, center, strict=True)
                )
                for center in self.centers
            ]
        )
        return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

    def _standardized(self) -> list[Column]:
        return [
            (feature - mean) / stddev if stddev > MIN_SPREAD else F.lit(0.0)
            for feature, mean, stddev in zip(
                _feature_columns(), self.means, self.spreads, strict=True
            )
        ]
