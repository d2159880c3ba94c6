"""Deterministic stratified sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.operators.ordering import top_per_group


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping smaller groups in full.

    ``sample_no`` is the draw order, and ``line_weight`` is the number of rows each draw represents.

    Each row gets an exponential arrival time from a hash of its content, and the earliest rows are
    selected. The sample therefore depends only on the data and the seed, not on files, partitions
    or retries. Duplicates are counted first, and each copy is as likely to be drawn as any other
    row: the n-th of c copies arrives after the previous one with an exponential delay scaled by
    1 / (c - n + 1). Only the first ``size`` copies are generated, regardless of how many exist.
    """
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, got {size}")
    input_cols, copies = df.columns, F.col("copies")
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(F.lit(seed), *input_cols, *map(F.isnull, input_cols))

    def draw_delay(copy_no: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("identity", copy_no), 11) + 1
        ) / 2.0**53
        return -F.log(uniform) / (copies - copy_no + 1)

    def append_arrival(acc: Column, copy_no: Column) -> Column:
        return F.array_append(acc, F.array_max(acc) + draw_delay(copy_no))

    initial = F.array(draw_delay(F.lit(1)))
    max_draws = F.least(copies, F.lit(size))
    later_copies = F.sequence(F.lit(2), max_draws)
    arrivals = F.when(max_draws == 1, initial).otherwise(
        F.aggregate(later_copies, initial, append_arrival)
    )
    distinct_df = df.groupBy(input_cols).agg(F.count("*").alias("copies"))
    candidates = distinct_df.withColumn("identity", row_hash).withColumn(
        "time", F.explode(arrivals)
    )
    sampled_df = top_per_group(candidates, keys, ["time"], size, "sample_no")

    weight = F.sum(copies) / F.least(F.sum(copies), F.lit(size))
    weights = distinct_df.groupBy(*keys).agg(weight.alias("line_weight"))
    return sampled_df.join(weights, list(keys)).select(
        *input_cols, "sample_no", "line_weight"
    )
