"""Distributed running totals that avoid a single-partition window over the whole dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percase.llm.scratch import ScratchDir


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_cols: Sequence[str],
    scratch: ScratchDir,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows in each group as ``output_col``.

    ``order_cols`` must have no ties. Rows are range-partitioned, and each partition is offset by
    the totals of the preceding partitions. The offsets are broadcast with one row per partition
    and group, so ``group_cols`` must be low-cardinality and non-null.
    """
    partition_col = f"{output_col}_range"
    offset_col = f"{output_col}_base"
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        partition_col, F.spark_partition_id()
    )
    partitioned = scratch.store(partitioned)

    def exclusive_sum(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    totals = partitioned.groupBy(*group_cols, partition_col).agg(
        F.sum(weight).alias(offset_col)
    )
    offsets = totals.withColumn(
        offset_col, exclusive_sum(F.col(offset_col), group_cols, [partition_col])
    )
    with_offsets = partitioned.join(F.broadcast(offsets), [*group_cols, partition_col])
    total = F.col(offset_col) + exclusive_sum(
        weight, [*group_cols, partition_col], order_cols
    )
    return with_offsets.withColumn(output_col, total).drop(partition_col, offset_col)
