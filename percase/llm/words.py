"""Word splitting and hashing. A word is a maximal run of bytes other than ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from percase.llm.arrays import uint64_windows, mix64, counts_to_offsets, concat_ranges

# Typical word length including the trailing space. Used only to choose task counts.
BYTES_PER_WORD = 6

# Base of the Rabin-Karp polynomial. It must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


class WordSpans(NamedTuple):
    """Byte spans and hashes of the words in concatenated texts, and each text's word offset."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split the concatenated texts in ``data`` into words."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = find_true_runs(is_word_byte, offsets)
    return WordSpans(
        starts, ends, hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    windows = uint64_windows(data)

    def read_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return windows[start] << (8 * np.maximum(start + 8 - end, 0)).view(np.uint64)

    lengths = ends - starts
    hashes = mix64(
        read_chunk(starts, ends) + lengths.view(np.uint64) * np.uint64(_HASH_BASE)
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    chunk_hashes = mix64(
        read_chunk(starts[span_idx] + offsets, ends[span_idx])
        + mix64(offsets.view(np.uint64))
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, counts_to_offsets(extra_chunks)[:-1]
    )
    return hashes


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, width: np.ndarray | int
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of the ``width`` token hashes at each start.

    The rolling hash is computed as a difference of prefix sums, so the cost per window is
    independent of its width.
    """
    powers = np.cumprod(np.full(len(tokens), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(tokens), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
