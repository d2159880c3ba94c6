"""Build the nodes of a trie shard, which is a contiguous range of sorted paths.

A path is a sequence of fixed-width symbols whose first symbol identifies its root. The nodes a
shard shares with adjacent shards form its left and right *spines*. Their statistics are additive
across shards, because only the first shard that contains a node counts the node itself.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from percase.llm import arrays
from percase.llm.parentheses import BalancedParentheses
from percase.llm.tasks import Batches

# A symbol is a digest followed by the size of the text it represents.
DIGEST_BYTES, SIZE_BYTES = 20, 4
_SYMBOL_BYTES = DIGEST_BYTES + SIZE_BYTES

NODE_SCHEMA = (
    "node binary, parent binary, band long, level long, on_spine boolean, conv_id long, "
    "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
)


def shard_nodes(batches: Batches) -> Batches:
    """Yield the trie nodes of sorted, distinct paths. Each ``range`` within a batch is one shard.

    Each row has a path, its ``previous`` and ``following`` paths, its ``band``, its ``root`` key,
    its number of ``copies`` and their minimum ``conv_id``. If the trie continues past the path
    (``goes_on``), ``children_below``, ``leaves_below`` and ``saved_below`` summarize that subtree.
    """
    for batch in batches:
        for start, end in pairwise(
            arrays.run_offsets(batch["range"].to_numpy()).tolist()
        ):
            yield _build_trie_nodes(batch[start:end])


def _build_trie_nodes(paths: pa.RecordBatch) -> pa.RecordBatch:
    with_neighbours = [paths["previous"][:1], paths["path"], paths["following"][-1:]]
    data, offsets = arrays.flatten_bytes(pa.concat_arrays(with_neighbours))
    symbols = data.reshape(-1, _SYMBOL_BYTES)
    starts = offsets // _SYMBOL_BYTES
    left_spine_len, *prefix_lengths, right_spine_len = _common_prefix_lengths(
        symbols, starts
    ).tolist()
    starts, lengths, prefix_lengths = (
        starts[1:-2],
        np.diff(starts)[1:-1],
        np.array([0, *prefix_lengths]),
    )

    # In the balanced-parentheses encoding, a path opens the nodes it does not share with the
    # previous path and closes those it does not share with the next.
    open_counts = lengths - prefix_lengths
    close_counts = lengths - np.append(prefix_lengths[1:], 0)
    bits = np.repeat(
        np.tile([True, False], len(paths)),
        np.column_stack([open_counts, close_counts]).ravel(),
    )
    tree = BalancedParentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    path_idx = arrays.parent_indices(open_counts)
    level = tree.excess_before(opens)
    subtree_ends = tree.opens.rank(closes)
    terminal_idx = arrays.counts_to_offsets(open_counts)[1:] - 1
    parent_idx = _find_parent_indices(level)

    def scatter_to_terminals(column: str) -> np.ndarray:
        values = np.zeros(len(opens), np.int64)
        values[terminal_idx] = paths[column].to_numpy(zero_copy_only=False)
        return values

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.counts_to_offsets(values)
        return prefix_sums[subtree_ends] - prefix_sums[:-1]

    is_owned = (path_idx > 0) | (level >= left_spine_len)
    on_right_spine = (subtree_ends == len(opens)) & (level < right_spine_len)
    is_false_leaf = (closes == opens + 1) & (
        on_right_spine | (scatter_to_terminals("goes_on") > 0)
    )
    local_leaf_counts = tree.leaves.rank(closes) - tree.leaves.rank(opens)
    owned_child_counts = np.bincount(
        parent_idx[is_owned & (level > 0)], minlength=len(opens)
    )
    n_convs = sum_subtrees(scatter_to_terminals("copies"))
    sizes = symbols[starts[path_idx] + level, DIGEST_BYTES:].view(">u4").ravel()
    conv_id = _range_minimums(
        paths["conv_id"].to_numpy(), path_idx, path_idx[subtree_ends - 1] + 1
    )
    node_keys = _digests(
        data, starts[path_idx] * _SYMBOL_BYTES, (level + 1) * _SYMBOL_BYTES
    )
    node_keys = pc.if_else(level == 0, paths["root"].take(path_idx), node_keys)
    return pa.record_batch(
        {
            "node": node_keys,
            "parent": node_keys.take(pa.array(parent_idx, mask=level == 0)),
            "band": paths["band"].take(path_idx),
            "level": level,
            "on_spine": ~is_owned | on_right_spine,
            "conv_id": conv_id,
            "parent_conv_id": pa.array(conv_id[parent_idx], mask=level == 0),
            "n_convs": n_convs,
            "n_children": owned_child_counts + scatter_to_terminals("children_below"),
            "n_leaves": local_leaf_counts
            + sum_subtrees(scatter_to_terminals("leaves_below") - is_false_leaf),
            "saved_bytes": sum_subtrees(
                (n_convs - is_owned) * sizes + scatter_to_terminals("saved_below")
            ),
        }
    )


def _common_prefix_lengths(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in symbols, of each pair of adjacent paths."""
    lengths = np.diff(starts)
    prefix_lengths = np.minimum(lengths[:-1], lengths[1:])
    pair_idx = arrays.parent_indices(prefix_lengths)
    pos = arrays.concat_ranges(0, prefix_lengths)
    mismatch = (
        symbols[starts[pair_idx] + pos] != symbols[starts[pair_idx + 1] + pos]
    ).any(axis=1)
    np.minimum.at(prefix_lengths, pair_idx[mismatch], pos[mismatch])
    return prefix_lengths


def _find_parent_indices(level: np.ndarray) -> np.ndarray:
    """Return each node's parent index, given node levels in preorder. Undefined for roots."""
    keys = level * len(level) + np.arange(len(level))
    sorted_keys = np.sort(keys)
    return sorted_keys[np.searchsorted(sorted_keys, keys - len(level)) - 1] % len(level)


def _range_minimums(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.minimum.reduceat(
        np.append(values, 0), np.column_stack([starts, ends]).ravel()
    )[::2]


def _digests(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    view = memoryview(data)
    spans = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    digests = [
        hashlib.sha256(view[start:end]).digest()[:DIGEST_BYTES] for start, end in spans
    ]
    return pa.array(digests, pa.binary())
