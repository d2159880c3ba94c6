"""Size-balanced sharding with a k-d tree over document metadata, using only the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from percase.llm.corpus import deduplicate_rows
from percase.llm.running_totals import with_exclusive_running_total
from percase.llm.scratch import ScratchDir

# Duplicate-text groups are light up to this fraction of a shard or the largest document's size.
_SMALL_GROUP_FRACTION = 0.01


def assign_kd_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each doc's ``doc_id``, ``size``, ``shard``, ``slot``, ``split_group`` and ``carry``.

    Shards are the leaves of a k-d tree. Each node is split at the exact size-weighted median of
    its widest dimension, until the average leaf is at most ``target_bytes`` or there are ``shards``
    leaves (a power of two). Width is the range of a numeric column, or the distinct count of any
    other, relative to the whole corpus. Ties are broken by text hash and then by id, so hot values
    are split like any other.

    Documents with identical text are assigned as a group, using the metadata of the lowest id.
    Heavy groups are partitioned at their own median, and the split point for light groups shifts
    to compensate. Only a group larger than a whole shard is broken up, flagged by ``split_group``.

    ``size`` is the text's UTF-8 byte length plus 1, with null text counted as empty. Documents are
    never split, so a shard may deviate from the average by about the largest document (or group,
    if light groups run out), and may be empty if there are too few documents. Slots are numbered
    from 0 in id order within each shard. Null metadata sorts first. Other columns are ignored.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the largest size.
    Empty input returns no rows.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either target_bytes or shards"
        )
    if (shards or target_bytes or 0) < 1 or shards and shards.bit_count() != 1:
        raise ValueError("shards must be a power of two, and target_bytes positive")
    spark = docs.sparkSession
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    with ScratchDir(spark) as scratch:
        metadata = docs.select(
            "doc_id",
            (F.zeroifnull(F.octet_length("text")).cast("long") + 1).alias("size"),
            F.xxhash64("text").alias("text_hash"),
            F.struct(*map(Column.alias, map(F.col, dimensions), axes)).alias("point"),
            F.struct(F.col("doc_id"), *carry).alias("carried"),
        )
        deduplicated, _, total_bytes = deduplicate_rows(
            scratch.store(metadata), "doc_id", "size", F.col("size")
        )
        depth = ((shards or max(1, -(-total_bytes // target_bytes))) - 1).bit_length()
        doc_units = scratch.store(
            _assign_units(deduplicated, total_bytes / 2**depth, scratch)
        )
        units = doc_units.groupBy("text_hash", "unit", "heavy").agg(
            F.sum("size").alias("size"), F.first("point").alias("point")
        )
        units = scratch.store(
            units.select("*", "point.*", F.lit(0).alias("shard")).drop("point")
        )
        global_widths = units.agg(*(_axis_range(units, axis) for axis in axes)).head()
        for _ in range(depth):
            units = _split_nodes(
                units, dict(zip(axes, global_widths, strict=True)), scratch
            )

        assignments = doc_units.join(units.select("unit", "shard"), "unit")
        assignments = assignments.select(
            "doc_id", "size", "shard", "split_group", "carried"
        )
        with_slots = with_exclusive_running_total(
            assignments, "slot", F.lit(1), ["doc_id"], ScratchDir(spark), ["shard"]
        )
    base_cols = "doc_id", "size", "shard", "slot", "split_group"
    passthrough_cols = [
        F.col("carried")[name].alias(name) for name in carry if name not in base_cols
    ]
    return with_slots.select(*base_cols, *passthrough_cols)


def _assign_units(
    docs: DataFrame, shard_bytes: float, scratch: ScratchDir
) -> DataFrame:
    """Add each document's shard assignment ``unit`` and its duplicate group's ``point``."""
    heavy_threshold = max(
        _SMALL_GROUP_FRACTION * shard_bytes, docs.agg(F.max("size")).head()[0] or 0
    )
    fits_in_shard = (F.sum("size") <= shard_bytes) | (F.count("*") == 1)
    groups = docs.groupBy("text_hash").agg(
        F.when(fits_in_shard, F.min("doc_id")).alias("unit"),
        (~fits_in_shard).alias("split_group"),
        (fits_in_shard & (F.sum("size") > heavy_threshold)).alias("heavy"),
        F.min_by("point", "doc_id").alias("point"),
    )
    doc_units = docs.drop("point").join(scratch.store(groups), "text_hash")
    return doc_units.withColumn("unit", F.coalesce("unit", "doc_id"))


def _axis_range(units: DataFrame, axis: str) -> Column:
    if not isinstance(units.schema[axis].dataType, NumericType):
        return F.approx_count_distinct(F.xxhash64(axis)) - 1.0
    half = F.col(axis).cast("double") / 2
    finite = F.when(F.abs(half) < float("inf"), half)
    return F.zeroifnull(F.max(finite) - F.min(finite))


def _split_nodes(
    units: DataFrame, global_widths: dict[str, float], scratch: ScratchDir
) -> DataFrame:
    """Bisect every node at one tree level. Node stats, at most one row per shard, are broadcast."""
    is_heavy = F.col("heavy")
    twice_midpoint = 2 * F.col("before") + F.col("size")
    widths = [
        F.struct(
            (_axis_range(units, axis) / (global_width or 1)).alias("width"),
            F.lit(-index).alias("rank"),
        )
        for index, (axis, global_width) in enumerate(global_widths.items())
    ]
    nodes = units.groupBy("shard").agg(
        F.sum("size").alias("node_size"),
        F.sum(F.when(is_heavy, F.col("size"))).alias("heavy_size"),
        (-F.array_max(F.array(widths))["rank"]).alias("widest"),
    )
    sort_keys = {
        f"along_{axis}": F.when(F.col("widest") == index, F.col(axis))
        for index, axis in enumerate(global_widths)
    }
    with_sort_keys = units.join(F.broadcast(nodes), "shard").withColumns(sort_keys)
    order_cols = [*sort_keys, "text_hash", "unit"]
    group_cols = ["shard", "heavy"]
    with_offsets = with_exclusive_running_total(
        with_sort_keys, "before", F.col("size"), order_cols, scratch, group_cols
    )

    heavy_upper = twice_midpoint > F.col("heavy_size")
    lower_heavy_sizes = (
        with_offsets.filter(is_heavy & ~heavy_upper)
        .groupBy("shard")
        .agg(F.sum("size").alias("taken"))
    )
    light_upper = twice_midpoint + 2 * F.zeroifnull("taken") > F.col("node_size")
    child_index = F.when(is_heavy, heavy_upper).otherwise(light_upper).cast("int")
    with_heavy_sizes = with_offsets.join(
        F.broadcast(lower_heavy_sizes), "shard", "left"
    )
    reassigned = with_heavy_sizes.withColumn("shard", 2 * F.col("shard") + child_index)
    return scratch.store(reassigned.select(units.columns))
