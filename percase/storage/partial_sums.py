"""Per-file partial sums for updating totals incrementally as source files change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.functions.fixed_point import STORED_TYPE, FixedPoint
from percase.operators.sizing import broadcast_if_small
from percase.sources.deliveries import DELIVERY, SOURCE_FILE, delivery_folder
from percase.storage.folders import Location, replace_output

LINE_COUNT = "line_count"

# Each delivery's partial sums are bucketed by source file, so retracting a file scans little data.
_BUCKET = "bucket"
_BUCKETS = 64


class PartialSums:
    """Exact sums per source file and grouping key, partitioned by delivery.

    A group's total is the sum of its *signed* partial sums: those of every delivered file, plus the
    negated ones of every retracted file. A file's rows can therefore be subtracted even after they
    are deleted, and the result is bit-for-bit identical to recomputing from the remaining files.

    Args:
        folder: Storage location of the partial sums.
        key_schema: DDL schema of the grouping columns.
        measures: Columns to sum in addition to ``line_count``.
    """

    def __init__(
        self, folder: Location, key_schema: str, measures: Sequence[str]
    ) -> None:
        self._folder = folder
        self._exact = {name: f"exact_{name}" for name in measures}
        self._schema = f"{key_schema}, {LINE_COUNT} bigint, {self.exact_schema}"

    @property
    def exact_schema(self) -> str:
        """DDL of the fixed-point columns a table of :meth:`totals` must store with its measures."""
        return ", ".join(f"{name} {STORED_TYPE}" for name in self._exact.values())

    def store(self, delivery: int, amounts_df: DataFrame) -> None:
        """Write a delivery's sums by grouping key and ``source_file``. A rerun overwrites them."""
        grain = [
            name
            for name in amounts_df.columns
            if name not in (LINE_COUNT, *self._exact)
        ]
        fixed_points = {
            exact: FixedPoint.of(name) for name, exact in self._exact.items()
        }
        sums_df = (
            amounts_df.groupBy(grain)
            .agg(*_sum_expressions(fixed_points))
            .withColumn(_BUCKET, _bucket())
        )
        writer = (
            sums_df.hint("rebalance", _BUCKET)
            .write.format("parquet")
            .partitionBy(_BUCKET)
        )
        replace_output(writer, delivery_folder(self._folder, delivery))

    def of_delivery(self, delivery: int) -> DataFrame:
        """Return the partial sums of a delivery's new files."""
        return self._read([delivery]).drop(SOURCE_FILE, DELIVERY, _BUCKET)

    def taken_back(self, retracted_df: DataFrame) -> DataFrame:
        """Return the negated partial sums for each retracted (``source_file``, ``delivery``)."""
        deliveries, buckets = retracted_df.agg(
            *map(F.collect_set, [DELIVERY, _bucket()])
        ).head()
        negated = {
            c: FixedPoint.from_stored(c).negated().stored()
            for c in self._exact.values()
        }
        return (
            self._read(deliveries)
            .filter(F.col(_BUCKET).isin(buckets))
            .join(
                broadcast_if_small(retracted_df), [SOURCE_FILE, DELIVERY], "left_semi"
            )
            .drop(SOURCE_FILE, DELIVERY, _BUCKET)
            .withColumns({LINE_COUNT: -F.col(LINE_COUNT), **negated})
        )

    def totals(
        self, signed_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Aggregate signed sums and previous totals. A fully retracted group totals 0."""
        fixed_points = {
            exact: FixedPoint.from_stored(exact) for exact in self._exact.values()
        }
        measures = {
            name: F.zeroifnull(fixed_points[exact].value())
            for name, exact in self._exact.items()
        }
        return (
            signed_df.groupBy(*keys)
            .agg(*_sum_expressions(fixed_points), *extra_aggs)
            .withColumns(measures)
        )

    def _read(self, deliveries: Sequence[int]) -> DataFrame:
        schema = f"{self._schema}, {SOURCE_FILE} bigint, {DELIVERY} int, {_BUCKET} int"
        reader = self._folder.spark.read.schema(schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(
            *[delivery_folder(self._folder, d).path for d in deliveries]
        )


def _bucket() -> Column:
    return F.pmod(SOURCE_FILE, _BUCKETS).cast("int")


def _sum_expressions(fixed_points: dict[str, FixedPoint]) -> list[Column]:
    exact_sums = [
        value.summed().stored().alias(name) for name, value in fixed_points.items()
    ]
    return [F.sum(LINE_COUNT).alias(LINE_COUNT), *exact_sums]
