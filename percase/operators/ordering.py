"""Select rows by sort order. Each task prunes its candidates locally before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, preserving its null values.

    Each of ``aggregates`` is computed over all rows for the key and adds or replaces that column.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_by, *value_cols)).alias("_latest"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .select(*keys, "_latest.*", *aggregates)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    A skewed group is never sent to a single task in full. Spark pushes a small limit down to each
    map task. For a larger limit, each group is first pruned per input partition.
    """

    def take_top(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_share", F.spark_partition_id())
        df = take_top(with_partition_id, [*keys, "_share"]).drop("_share")
    return take_top(df, keys)


def head_tail(
    df: DataFrame, order_by: Sequence[str], head: int, tail: int
) -> DataFrame:
    """Return the first and last rows in ascending order, nulls last, without a full sort.

    ``side`` labels each row as head or tail, and ``row_no`` numbers each side's rows from 1.
    """
    ascending = [F.asc_nulls_last(name) for name in order_by]
    descending = [F.desc_nulls_first(name) for name in order_by]
    head_df = df.orderBy(ascending).limit(head).withColumn("side", F.lit("head"))
    tail_df = df.orderBy(descending).limit(tail).withColumn("side", F.lit("tail"))
    row_no = F.row_number().over(Window.partitionBy("side").orderBy(ascending))
    return head_df.unionByName(tail_df).select(
        "side", row_no.alias("row_no"), *df.columns
    )
