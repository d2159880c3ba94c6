"""Build a prefix trie of conversation turns and compute the prefix-sharing savings per subtree.

Turns are encoded as symbols map-side, and each conversation becomes a path of symbols. The distinct
paths are range-partitioned into shards, :mod:`percase.llm.trie_shards` derives each shard's nodes
from its balanced parentheses, and the few nodes that span several shards are aggregated.

To keep paths short, the trie is also split by depth into *bands* of levels. The roots of a band are
the deepest nodes of the band above, and their totals are rolled up into that band.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from percase.llm.conversations import (
    TURN_ORDER,
    segment_conversations,
    normalize_turns,
    find_empty_conversations,
)
from percase.llm.scratch import ScratchDir
from percase.llm.tasks import map_batches
from percase.llm.trie_shards import DIGEST_BYTES, NODE_SCHEMA, SIZE_BYTES, shard_nodes
from percase.operators.sizing import broadcast_if_small

_METRIC_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
_SUBTREE_COLUMNS = ["children_below", "leaves_below", "saved_below"]
_SYMBOL_DIGITS = 2 * (DIGEST_BYTES + SIZE_BYTES)
_ROOT = bytes(DIGEST_BYTES)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct turn prefix. Conversations with that prefix are its members.

    Attributes:
        nodes: One row per node, with the ``node`` and ``parent`` keys, ``depth``, the minimum
            member ``conv_id``, ``parent_conv_id``, ``n_convs`` and ``n_children``. Two metrics
            cover the subtree, including the node itself: ``n_leaves``, and ``saved_bytes``, the
            UTF-8 bytes saved if each node's last turn is processed once instead of once per member.
        ends: One row per conversation, with its ``conv_id`` and terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, band_levels: int = 256
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number, nulls first, with ties broken by role and then text. They are
    compared by 160 bits of the SHA-256 of their role and full text. A null role or text is treated
    as empty, and a duplicate row as an additional turn. Rows without a ``conv_id`` and extra
    columns are ignored. An id that appears only in ``conversations`` has no turns and ends at the
    root, at depth 0. With no conversations, the trie has no nodes. ``band_levels`` affects only the
    node keys.
    """
    if band_levels < 1:
        raise ValueError("a band has at least one level")
    turns, output_dir = normalize_turns(turns), ScratchDir(turns.sparkSession)
    with ScratchDir(turns.sparkSession) as scratch:
        unsplit, split = segment_conversations(
            _encode_turn_symbols(turns), F.lit(1), band_levels, scratch
        )
        segments = _concat_segment_symbols(unsplit)
        if conversations is not None:
            defaults = {"band": F.lit(0), "symbols": F.lit("")}
            segments = segments.unionByName(
                find_empty_conversations(conversations, turns).withColumns(defaults)
            )
        paths = segments.select(
            "conv_id", "band", _path(F.lit("")), _fills_band(band_levels)
        )
        paths = paths.withColumn("root", F.lit(_ROOT))
        if split is not None:
            long_paths = _paths_by_band(
                _concat_segment_symbols(split), band_levels, scratch
            )
            paths = paths.unionByName(long_paths, allowMissingColumns=True)
        paths = output_dir.store(paths)
        nodes = _merge_path_nodes(paths, scratch, output_dir)

    depth = (F.col("band") * band_levels + F.col("level")).alias("depth")
    nodes = nodes.filter((F.col("level") > 0) | (F.col("band") == 0))
    return PrefixTrie(
        nodes.select(
            "node", "parent", "conv_id", depth, "parent_conv_id", *_METRIC_COLUMNS
        ),
        paths.filter(~F.col("goes_on")).select("conv_id", _last_node().alias("node")),
    )


def _digest(value: Column) -> Column:
    return F.substring(F.sha2(value, 256), 1, 2 * DIGEST_BYTES)


def _last_node() -> Column:
    has_turns = 2 * F.length("path") > _SYMBOL_DIGITS
    return F.when(has_turns, F.unhex(_digest(F.col("path")))).otherwise(F.col("root"))


def _encode_turn_symbols(turns: DataFrame) -> DataFrame:
    """Encode each turn as a hex ``symbol``, keeping the text only if needed for tie-breaking."""
    content = F.concat_ws(":", F.length("role"), "role", "text")
    size = F.lpad(F.hex(F.octet_length("text")), 2 * SIZE_BYTES, "0")
    has_unique_turns = (
        turns.groupBy("conv_id", "turn").count().filter("count > 1").isEmpty()
    )
    sort_columns = ["turn"] if has_unique_turns else TURN_ORDER
    return turns.select(
        "conv_id", *sort_columns, F.concat(_digest(content), size).alias("symbol")
    )


def _concat_segment_symbols(segments: DataFrame) -> DataFrame:
    symbols = F.array_join("turns.symbol", "").alias("symbols")
    return segments.select("conv_id", F.col("segment").alias("band"), symbols)


def _path(prefix: Column) -> Column:
    return F.unhex(F.concat(F.rpad(prefix, _SYMBOL_DIGITS, "0"), "symbols")).alias(
        "path"
    )


def _fills_band(band_levels: int) -> Column:
    return (F.length("symbols") == band_levels * _SYMBOL_DIGITS).alias("goes_on")


def _paths_by_band(
    segments: DataFrame, band_levels: int, scratch: ScratchDir
) -> DataFrame:
    """Build per-band paths, with subtree totals, for conversations that extend past the first band.

    Each path starts with a digest of all preceding segments. A band root's totals are attributed to
    its minimum ``conv_id``, so they roll up to every ancestor exactly once.
    """
    join_keys = ["conv_id", "band"]
    band_window = Window.partitionBy("conv_id").orderBy("band")
    digest = _digest(F.concat_ws(":", "band", "symbols")).alias("digest")
    full_segments = segments.filter(_fills_band(band_levels))
    words = [F.substring("digest", start, 8) for start in range(1, 2 * DIGEST_BYTES, 8)]
    running_xor = [
        F.bit_xor(F.conv(word, 16, 10).cast("long")).over(band_window) for word in words
    ]
    next_band = "conv_id", (F.col("band") + 1).alias("band")
    prefixes = full_segments.select(*next_band, digest).select(
        *join_keys,
        F.concat(*[F.lpad(F.hex(word), 8, "0") for word in running_xor]).alias(
            "prefix"
        ),
    )
    prefixed = segments.join(prefixes, join_keys, "full").fillna(
        "", ["prefix", "symbols"]
    )
    paths = scratch.store(
        prefixed.select(*join_keys, _path(F.col("prefix")), _fills_band(band_levels))
    )
    roots = paths.select(*next_band, F.unhex(_digest(F.col("path"))).alias("root"))
    paths = paths.join(roots, join_keys, "left").withColumn(
        "root", F.coalesce("root", F.lit(_ROOT))
    )

    root_nodes = _merge_path_nodes(paths.filter("band > 0"), scratch, scratch).filter(
        "level = 0"
    )
    reverse_band_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    root_totals = paths.select(join_keys).join(root_nodes, join_keys, "left")
    subtree_totals = root_totals.select(
        *join_keys,
        F.col("n_children").alias("children_below"),
        F.sum("n_leaves").over(reverse_band_window).alias("leaves_below"),
        F.sum("saved_bytes").over(reverse_band_window).alias("saved_below"),
    )
    return paths.join(
        subtree_totals.withColumn("band", F.col("band") - 1), join_keys, "left"
    )


def _merge_path_nodes(
    paths: DataFrame, scratch: ScratchDir, output_dir: ScratchDir
) -> DataFrame:
    """Return one row per node, merged across shards. The result reads only from ``output_dir``."""
    partial_nodes = output_dir.store(
        map_batches(_range_partition_paths(paths, scratch), shard_nodes, NODE_SCHEMA)
    )
    spine_nodes = output_dir.store(
        partial_nodes.filter("on_spine")
        .groupBy("node", "parent", "band", "level")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _METRIC_COLUMNS],
        )
    )
    parents = spine_nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("merged_id")
    )
    return (
        partial_nodes.filter(~F.col("on_spine"))
        .unionByName(spine_nodes, allowMissingColumns=True)
        .join(broadcast_if_small(parents), "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id"))
    )


def _range_partition_paths(paths: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Deduplicate and range-partition paths, adding the previous and next path in global order."""
    subtree_sums = [
        F.zeroifnull(F.sum(name if name in paths.columns else F.lit(0))).alias(name)
        for name in _SUBTREE_COLUMNS
    ]
    distinct_paths = paths.groupBy("path", "band", "root", "goes_on").agg(
        F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"), *subtree_sums
    )
    partitioned = distinct_paths.repartitionByRange("path").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = scratch.store(partitioned)
    range_window = Window.orderBy("range")
    boundaries = partitioned.groupBy("range").agg(
        F.lag(F.max("path")).over(range_window).alias("previous"),
        F.lead(F.min("path")).over(range_window).alias("following"),
    )
    path_window = Window.partitionBy("range").orderBy("path")
    return partitioned.join(
        broadcast_if_small(scratch.store(boundaries)), "range"
    ).withColumns(
        {
            "previous": F.coalesce(F.lag("path").over(path_window), "previous"),
            "following": F.coalesce(F.lead("path").over(path_window), "following"),
        }
    )
