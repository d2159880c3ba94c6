"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from percase.llm.arrays import uint64_windows, slice_by_size, concat_ranges, run_offsets

# Length of the q-grams used for the initial buckets: the number of bytes in a uint64.
QGRAM_BYTES = 8

_REFINED_AT_ONCE = 1 << 15


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of zero-padded ``data``, sorted by the first ``depth`` bytes.

    Suffixes are first bucketed by q-gram, each pointing to its bucket's last index. A bucket is
    refined by sorting on the pointers of the suffixes at offset q, then 2q, and so on. Pointers are
    updated immediately, so buckets refined later reuse that work and need fewer passes.
    """
    qgrams = uint64_windows(data)[:-1].byteswap()
    order = np.argsort(qgrams)
    offsets = run_offsets(qgrams[order])
    sizes = np.diff(offsets)
    pointers = np.full(len(data) + depth, -1)
    pointers[order] = np.repeat(offsets[1:] - 1, sizes)
    starts = offsets[:-1][sizes > 1]
    sizes = sizes[sizes > 1]
    for buckets in slice_by_size(sizes, _REFINED_AT_ONCE):
        indices = concat_ranges(starts[buckets], sizes[buckets])
        offset = QGRAM_BYTES
        while len(indices) and offset < depth:
            indices = _refine_buckets(order, pointers, indices, offset)
            offset = offset + QGRAM_BYTES
    return order


def _refine_buckets(
    order: np.ndarray, pointers: np.ndarray, indices: np.ndarray, offset: int
) -> np.ndarray:
    """Split the buckets at ``indices`` of ``order`` in place and return the indices still tied."""
    suffixes = order[indices]
    keys = (pointers[suffixes] << 32) + pointers[suffixes + offset]
    permutation = np.argsort(keys)
    suffixes = suffixes[permutation]
    offsets = run_offsets(keys[permutation])
    sizes = np.diff(offsets)
    order[indices] = suffixes
    pointers[suffixes] = np.repeat(indices[offsets[1:] - 1], sizes)
    return indices[np.repeat(sizes > 1, sizes)]


def shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of suffixes whose first ``length`` bytes match those of the previous suffix."""
    qgrams = uint64_windows(data)
    matches = np.arange(1, len(suffixes))
    for offset in [length - QGRAM_BYTES, *range(0, length - QGRAM_BYTES, QGRAM_BYTES)]:
        matches = matches[
            qgrams[suffixes[matches] + offset] == qgrams[suffixes[matches - 1] + offset]
        ]
    is_match = np.zeros(len(suffixes), bool)
    is_match[matches] = True
    return is_match
