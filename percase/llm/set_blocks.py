"""Blocked similarity join of shingle sets, with prefix filtering under multiple token orderings.

Candidate pairs are never materialized as rows. Only *candidate sets* are compared: those whose
prefixes overlap another component's under every ordering. Similar sets are grouped into blocks of
bounded size. A *tile* is one task's unit of work: a build block (``host``) and a bounded subset of
the probe blocks (``guest``) it must be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from percase.llm import arrays
from percase.llm.components import spanning_edges
from percase.llm.scratch import ScratchDir
from percase.llm.shingle_sets import JaccardThreshold
from percase.llm.tasks import Batches, map_batches

_LINKS_SCHEMA = pa.schema(
    {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)
# A set's weight is its shingle count, floored at this value to bound the number of sets per block.
_MIN_SET_WEIGHT = 512
_TARGET_BLOCK_COUNT = 32
_MIN_BLOCK_WEIGHT = 16 * _MIN_SET_WEIGHT
_PROBE_BLOCKS_PER_TILE = 4
_PROBE_BATCH_WEIGHT = 1 << 19
_MATRIX_COLUMNS = 2048


def partition_into_tiles(
    distinct_sets: DataFrame,
    sets: DataFrame,
    bar: JaccardThreshold,
    orders: int,
    block_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Partition sets so that every potential match with different ``first`` ids shares a tile."""
    distinct_sets = distinct_sets.select(
        "doc_id", F.col("first").alias("component"), "size", "landmarks"
    )
    contested = _find_cross_component_tokens(
        distinct_sets.select("doc_id", "component"), sets, bar, scratch
    )
    candidates = _keys_in_all_orders(contested, ["doc_id"], orders)
    candidates = scratch.store(distinct_sets.join(candidates, "doc_id", "left_semi"))
    block_shingles = _choose_max_block_weight(candidates, block_shingles)
    doc_blocks = _assign_blocks(candidates, block_shingles, scratch)
    block_tokens = contested.join(doc_blocks.select("doc_id", "block"), "doc_id")
    block_pairs = scratch.store(_block_visits(block_tokens, orders, scratch))
    tiled = doc_blocks.join(
        _assign_tiles(block_pairs, block_shingles, scratch), "block"
    ).join(sets, "doc_id")
    return (
        tiled.select(*_ShingleSet._fields)
        .repartition("tile")
        .sortWithinPartitions("tile", "guest")
    )


def find_all_links(tiles: DataFrame, bar: JaccardThreshold) -> DataFrame:
    """Return all links as ``one`` and ``other`` (the sets' ``first`` ids) and ``similarity``."""
    return map_batches(
        tiles, partial(_find_tile_links, bar), from_arrow_schema(_LINKS_SCHEMA)
    ).distinct()


def enough_links(tiles: DataFrame, bar: JaccardThreshold) -> DataFrame:
    """Return about one edge per set and tile, with the connectivity of :func:`find_all_links`."""
    return map_batches(
        tiles, partial(_find_spanning_edges, bar), "one long, other long"
    )


def _find_cross_component_tokens(
    components: DataFrame, sets: DataFrame, bar: JaccardThreshold, scratch: ScratchDir
) -> DataFrame:
    """Return each ``order`` and ``token`` where a set's prefix overlaps another component's."""
    entries = components.join(sets, "doc_id")
    entries = entries.select("*", F.posexplode("prefixes").alias("order", "prefix"))
    entries = entries.withColumn("token", F.explode("prefix"))
    min_size = F.when(_has_multiple_components(), F.min("size")).alias("least")
    tokens = entries.groupBy("order", "token").agg(min_size)
    # Per token, prune sets with too many unshared shingles to match even its smallest set.
    # This removes the many templated texts that each differ slightly too much to match.
    may_link = bar.is_met(
        F.col("size") - F.col("unshared"), F.col("size"), F.col("least")
    )
    contested = entries.join(scratch.store(tokens.dropna()), ["order", "token"]).filter(
        may_link
    )
    return scratch.store(contested.select("order", "token", "doc_id", "component"))


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _keys_in_all_orders(df: DataFrame, key: list[str], orders: int) -> DataFrame:
    """Return the values of ``key`` that have a row for every ``order``."""
    order_count = F.bit_count(F.bit_or(F.expr("shiftleft(1, order)"))).alias("orders")
    return (
        df.groupBy(key)
        .agg(order_count)
        .filter(F.col("orders") == orders)
        .drop("orders")
    )


def _total_set_weight() -> Column:
    return F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT))).alias("weight")


def _choose_max_block_weight(candidates: DataFrame, max_weight: int) -> int:
    """Return ``max_weight``, or a lower limit if it would concentrate the work in a few tiles."""
    total = candidates.agg(_total_set_weight()).first()["weight"] or 0
    return min(max_weight, max(total // _TARGET_BLOCK_COUNT, _MIN_BLOCK_WEIGHT))


def _assign_blocks(
    candidates: DataFrame, block_shingles: int, scratch: ScratchDir
) -> DataFrame:
    """Group sets by their first landmark into blocks of bounded weight.

    The high bits of a block id encode its landmark's total weight, so lighter blocks sort first.
    """
    df = candidates.withColumn("landmark", F.col("landmarks")[0])
    weights = scratch.store(df.groupBy("landmark").agg(_total_set_weight()))
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("weight") / block_shingles))
    magnitude = F.shiftleft(F.floor(F.log2("weight")), 56)
    block = magnitude + F.shiftrightunsigned(F.xxhash64("landmark", salt), 8)
    columns = "doc_id", "component", block.alias("block")
    return scratch.store(df.join(weights, "landmark").select(*columns))


def _block_visits(contested: DataFrame, orders: int, scratch: ScratchDir) -> DataFrame:
    """Return (``host``, ``block``) pairs with cross-component prefix overlap in every ordering."""
    # ``party`` is the only component in a block that contains the token, or null if several do.
    party = F.array(F.when(~_has_multiple_components(), F.min("component"))).alias(
        "party"
    )
    postings = scratch.store(contested.groupBy("order", "token", "block").agg(party))

    # Pair parties before blocks to avoid self-joining the many blocks of a single component.
    parties = postings.drop("block").distinct()
    party_pairs = parties.join(
        parties.withColumnRenamed("party", "rival"), ["order", "token"]
    )
    party_pairs = party_pairs.filter(
        F.coalesce(F.col("party")[0] != F.col("rival")[0], F.lit(True))
    )
    build_postings = postings.withColumnsRenamed({"party": "rival", "block": "host"})
    matches = party_pairs.join(postings, ["order", "token", "party"]).join(
        build_postings, ["order", "token", "rival"]
    )
    block_pairs = matches.filter(F.col("block") <= F.col("host"))
    return _keys_in_all_orders(block_pairs, ["host", "block"], orders)


def _assign_tiles(
    block_pairs: DataFrame, block_shingles: int, scratch: ScratchDir
) -> DataFrame:
    """Assign blocks to tiles, each with a build block and a bounded subset of its probe blocks."""
    weight = F.least(F.pow(2, F.shiftright("block", 56) + 1), F.lit(block_shingles))
    num_tiles = F.ceil(F.sum(weight) / (_PROBE_BLOCKS_PER_TILE * block_shingles)).alias(
        "shares"
    )
    tile = F.xxhash64("host", F.pmod(F.xxhash64("block"), "shares")).alias("tile")
    is_probe = (F.col("block") != F.col("host")).alias("guest")
    tiles = (
        block_pairs.join(
            scratch.store(block_pairs.groupBy("host").agg(num_tiles)), "host"
        )
        .select(tile, "host", F.explode(F.array("host", "block")).alias("block"))
        .select("tile", "block", is_probe)
    )
    return scratch.store(tiles.distinct())


class _ShingleSet(NamedTuple):
    tile: int
    guest: bool
    component: int
    size: int
    tokens: np.ndarray
    prefixes: np.ndarray


def _find_tile_links(bar: JaccardThreshold, batches: Batches) -> Batches:
    """Compare each tile's build sets with each other, then with its streamed probe sets."""
    rows = (
        row
        for batch in batches
        for row in map(
            _ShingleSet,
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in _ShingleSet._fields
            ),
        )
    )
    for (_, is_probe), group in groupby(rows, lambda row: (row.tile, row.guest)):
        if not is_probe:
            build_sets = list(group)
        for probe_sets in _batch_sets_by_weight(group) if is_probe else [build_sets]:
            if len(links := _find_links(bar, build_sets, probe_sets)):
                yield links


def _find_spanning_edges(bar: JaccardThreshold, batches: Batches) -> Batches:
    for links in _find_tile_links(bar, batches):
        src, dst = spanning_edges(links["one"].to_numpy(), links["other"].to_numpy())
        yield pa.record_batch({"one": src, "other": dst})


def _batch_sets_by_weight(sets: Iterator[_ShingleSet]) -> Iterator[list[_ShingleSet]]:
    batch, weight = [], 0
    for row in sets:
        batch.append(row)
        weight += max(row.size, _MIN_SET_WEIGHT)
        if weight >= _PROBE_BATCH_WEIGHT:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


def _find_links(
    bar: JaccardThreshold, left: list[_ShingleSet], right: list[_ShingleSet]
) -> pa.RecordBatch:
    """Return the component ids and similarity of each left/right pair that meets the threshold."""
    (left_ids, left_sizes), (right_ids, right_sizes) = (
        np.array([(row.component, row.size) for row in side]).T
        for side in (left, right)
    )
    candidates = (
        left_ids[:, None] < right_ids
        if left is right
        else left_ids[:, None] != right_ids
    )
    candidates &= bar.is_met(
        np.minimum(left_sizes[:, None], right_sizes), left_sizes[:, None], right_sizes
    )
    for order in range(len(left[0].prefixes)):
        prefixes = ([row.prefixes[order] for row in side] for side in (left, right))
        candidates &= _intersection_sizes(*prefixes, candidates) > 0
    overlaps = _intersection_sizes(
        *([row.tokens for row in side] for side in (left, right)), candidates
    )
    left_idx, right_idx = np.nonzero(
        candidates & bar.is_met(overlaps, left_sizes[:, None], right_sizes)
    )
    endpoints = np.sort([left_ids[left_idx], right_ids[right_idx]], axis=0)
    intersection = overlaps[left_idx, right_idx]
    similarity = intersection / (
        left_sizes[left_idx] + right_sizes[right_idx] - intersection
    )
    return pa.record_batch([*endpoints, similarity], schema=_LINKS_SCHEMA)


def _intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray], mask: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for the pairs in ``mask`` by multiplying incidence matrices."""
    sizes = np.zeros(mask.shape, np.int64)
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    if not len(rows):
        return sizes
    token_sets = [left[row] for row in rows] + [right[column] for column in columns]
    set_indices = arrays.parent_indices(
        np.array([len(token_set) for token_set in token_sets])
    )
    tokens = np.concatenate(token_sets)
    order = np.argsort(tokens)
    offsets = arrays.run_offsets(tokens[order])
    counts = np.zeros((len(rows), len(columns)))
    for start in range(0, len(offsets) - 1, _MATRIX_COLUMNS):
        bounds = offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(token_sets), len(bounds) - 1), np.float32)
        incidence[
            set_indices[order[bounds[0] : bounds[-1]]],
            arrays.parent_indices(np.diff(bounds)),
        ] = 1
        counts += incidence[: len(rows)] @ incidence[len(rows) :].T
    sizes[np.ix_(rows, columns)] = counts
    return sizes
