"""Build per-document word shingle sets and their prefixes under several global token orderings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from percase.llm import arrays
from percase.llm.corpus import select_text_bytes
from percase.llm.occurrences import (
    RepeatedHashRule,
    matches_by_document,
    make_occurrences,
    shuffle_matches_by_document,
)
from percase.llm.tasks import (
    Batches,
    map_batches,
    compute_num_partitions,
    split_text_batches,
)
from percase.llm.words import rabin_karp, split_words

Sizes = np.ndarray | Column

# A token is a shingle hash whose low byte is replaced by its document frequency, capped at this
# mask. The top three bits encode average word length (higher means shorter). They break ties when
# the frequency saturates, e.g. in heavily duplicated texts, since longer words tend to be rarer.
_FREQUENCY_MASK = 63

# ``tokens`` holds the shingles shared with at least one other document, and ``prefixes`` the subset
# in the set's prefix under each ordering. Near-duplicates tend to have the same ``landmarks``.
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "unshared": pa.int64(),
        "landmarks": pa.list_(pa.int64()),
        "tokens": pa.list_(pa.int64()),
        "prefixes": pa.list_(pa.list_(pa.int64())),
    }
)
_MAX_BATCH_WEIGHT = 1 << 19
# Approximate memory overhead of a row's Python objects, measured in tokens.
_MIN_ROW_WEIGHT = 128


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold as an integer ratio, usable with NumPy arrays and Spark columns."""

    above: int
    below: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("expected a threshold above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length: the most tokens a matching set can lack, plus one."""
        return size * (self.below - self.above) // self.below + 1

    def within_reach(self, overlap: Sizes, size: Sizes) -> Sizes:
        """Return whether a set sharing at most ``overlap`` tokens can still meet the threshold."""
        return overlap * self.below >= size * self.above

    def is_met(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Return whether two sets with this overlap meet the threshold."""
        return overlap * (self.below + self.above) >= (size + other_size) * self.above


def count_distinct_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``size``, the number of distinct shingles of ``width`` words."""
    if width < 1:
        raise ValueError("a shingle has at least one word")

    def count_shingles(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            sizes = _hash_shingle_sets(width, batch["text"])[1]
            yield pa.record_batch({"doc_id": batch["doc_id"], "size": sizes})

    return map_batches(
        select_text_bytes(docs), count_shingles, "doc_id long, size long"
    )


def build_candidate_sets(
    docs: DataFrame,
    sizes: DataFrame,
    width: int,
    bar: JaccardThreshold,
    orders: int,
    shingles_per_task: int,
) -> DataFrame:
    """Return the sets with enough shared shingles to match, with their prefixes and landmarks."""
    if not 1 <= orders <= 30:
        raise ValueError("expected 1 to 30 orders")
    num_partitions = compute_num_partitions(
        docs.sparkSession, sizes.agg(F.sum("size")).head()[0] or 0, shingles_per_task
    )
    extract = partial(_extract_shingles, width)
    rule = RepeatedHashRule(_FREQUENCY_MASK)
    shared_df = shuffle_matches_by_document(
        select_text_bytes(docs), sizes, extract, rule, num_partitions
    )
    return map_batches(
        shared_df, partial(_with_prefixes, bar, orders), from_arrow_schema(_SETS_SCHEMA)
    )


def _hash_shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    data, text_offsets = arrays.flatten_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words = split_words(data | is_upper * np.uint8(0x20), text_offsets)
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    widths = np.repeat(np.minimum(lengths, width), counts)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    cum_bytes = arrays.counts_to_offsets(words.ends - words.starts)
    length_buckets = np.clip(
        10 - (cum_bytes[starts + widths] - cum_bytes[starts]) // width, 0, 7
    )
    hashes = (
        length_buckets.view(np.uint64) << 61
        | rabin_karp(words.hashes, starts, widths) >> 3
    )
    offsets = arrays.counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    duplicate_counts = np.diff(np.searchsorted(np.flatnonzero(~is_first), offsets))
    return hashes[is_first[:-1]], counts - duplicate_counts


def _extract_shingles(width: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    hashes, sizes = _hash_shingle_sets(width, batch["text"])
    # The low byte is reserved for the frequency, so it does not need to be shuffled.
    yield make_occurrences(
        hashes >> 8 << 8, np.repeat(batch["doc_id"].to_numpy(), sizes), 0
    )


def _with_prefixes(bar: JaccardThreshold, orders: int, parcels: Batches) -> Batches:
    salts = arrays.mix64(np.arange(1, orders + 1, dtype=np.uint64))[:, None]

    def build_row(doc_id: int, size: int, tokens: np.ndarray) -> tuple:
        bits = tokens.view(np.uint64)
        frequencies = bits & _FREQUENCY_MASK
        ranks = frequencies << 56 | bits >> 61 << 53 | arrays.mix64(bits ^ salts) >> 11
        # Shingles unique to this document sort first under every ordering.
        num_unshared = size - len(tokens)
        length = bar.prefix_length(size) - num_unshared
        prefixes = tokens[np.argpartition(ranks, length - 1)[:, :length]]
        has_median_frequency = frequencies == np.sort(frequencies)[len(tokens) // 2]
        landmarks = ranks[:, has_median_frequency].min(axis=1).view(np.int64)
        fingerprint_input = tokens if not num_unshared else np.array([doc_id, 0])
        fingerprint = xxhash.xxh3_128_digest(fingerprint_input.tobytes())
        return (
            doc_id,
            size,
            fingerprint,
            num_unshared,
            landmarks,
            tokens,
            list(prefixes),
        )

    rows, batch_weight = [], 0
    for doc_id, size, tokens in matches_by_document(parcels):
        if bar.within_reach(len(tokens), size):
            rows.append(build_row(doc_id, size, np.sort(tokens)))
            batch_weight += max(size, _MIN_ROW_WEIGHT)
        if batch_weight >= _MAX_BATCH_WEIGHT:
            yield _to_record_batch(rows)
            rows, batch_weight = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_SETS_SCHEMA)))
