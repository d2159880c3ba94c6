"""Find runs of equal values (gaps and islands) in histories that may not fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from percase.storage.folders import checkpoint


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per run of consecutive rows with equal ``value_cols`` within each key.

    Each run has a 1-based ``run_no``, its values and a ``row_count``. The ``opened`` and ``closed``
    structs hold the ``order_by`` columns of its first row and of the next run's first row. Keys
    must be non-null, and the ordering must have no ties within a key. Null values compare equal.

    A window partitioned by key would put a hot key's entire history in one task. Instead, the rows
    are range-partitioned evenly and runs are found within each partition. A second window over
    just one summary row per partition and key then computes the run number offsets.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).select(
        *keys,
        F.spark_partition_id().alias("range_no"),
        F.struct(*order_by).alias("at"),
        F.struct(*value_cols).alias("value"),
    )
    partition_keys = [*keys, "range_no"]
    partition_window = Window.partitionBy(partition_keys).orderBy("at")
    is_run_start = ~F.col("value").eqNullSafe(F.lag("value").over(partition_window))
    local_runs = checkpoint(
        partitioned_df.withColumn("opens_run", is_run_start.cast("long"))
        .withColumn("local_no", F.sum("opens_run").over(partition_window))
        .groupBy(*partition_keys, "local_no", "value")
        .agg(F.min("at").alias("at"), F.count("*").alias("row_count"))
    )

    key_window = Window.partitionBy(*keys).orderBy("range_no")
    continues_previous_run = F.col("first_value").eqNullSafe(
        F.lag("last_value").over(key_window)
    )
    offsets = (
        local_runs.groupBy(partition_keys)
        .agg(
            F.count("*").alias("runs"),
            F.min_by("value", "local_no").alias("first_value"),
            F.max_by("value", "local_no").alias("last_value"),
        )
        .withColumn("new_runs", F.col("runs") - continues_previous_run.cast("long"))
        .select(
            *partition_keys,
            (F.sum("new_runs").over(key_window) - F.col("runs")).alias("runs_before"),
        )
    )

    # Emit each local run twice: for its own run, and to supply the previous run's end boundary.
    is_current_run = F.col("step_back") == 0
    return (
        local_runs.join(offsets, partition_keys)
        .withColumn("step_back", F.explode(F.lit([0, 1])))
        .withColumn(
            "run_no", F.col("runs_before") + F.col("local_no") - F.col("step_back")
        )
        .groupBy(*keys, "run_no")
        .agg(
            F.min(F.when(is_current_run, F.col("value"))).alias("value"),
            F.sum(F.when(is_current_run, F.col("row_count"))).alias("row_count"),
            F.min(F.when(is_current_run, F.col("at"))).alias("opened"),
            F.min(F.when(~is_current_run, F.col("at"))).alias("closed"),
        )
        .filter(F.col("run_no") > 0)
        .select(*keys, "run_no", "value.*", "row_count", "opened", "closed")
    )
