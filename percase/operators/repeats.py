"""Find duplicate rows with bounded memory per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.storage.folders import checkpoint

ROWS_PER_TASK = 500_000

# Rows sampled per task. A row whose sample count reaches a fifth of this is treated as a hot key.
_SAMPLE_ROWS_PER_TASK = 100
_SAMPLE_FREQUENCY_THRESHOLD = 20


def find_duplicate_rows(
    df: DataFrame, count_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each row that occurs more than once, with its occurrence count in ``count_col``.

    When most rows are distinct, partial aggregation holds a task's entire input in memory and
    barely reduces it. Rows are therefore hash-partitioned first, with the partition count scaled
    to the row count. Only hot keys, which would skew a partition, skip this repartitioning.
    They are detected by sampling, which affects where a row is aggregated but never its count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / rows_per_task))
    row_hash = F.xxhash64(*df.columns)
    sample = df.sample(min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task), seed=0)
    sample_counts = sample.groupBy(row_hash.alias("_digest")).count()
    hot_keys = checkpoint(
        sample_counts.filter(F.col("count") >= _SAMPLE_FREQUENCY_THRESHOLD).select(
            "_digest"
        )
    )

    def join_hot_keys(how: str) -> DataFrame:
        return df.join(F.broadcast(hot_keys), row_hash == F.col("_digest"), how)

    def count_duplicates(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(df.columns)
            .agg(F.count("*").alias(count_col))
            .filter(F.col(count_col) > 1)
        )

    non_skewed_df = join_hot_keys("left_anti").repartition(num_partitions, *df.columns)
    return count_duplicates(non_skewed_df).union(
        count_duplicates(join_hot_keys("left_semi"))
    )
