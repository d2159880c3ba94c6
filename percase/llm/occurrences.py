"""Group occurrences by hash, at the scale of one occurrence per word in a corpus.

As Spark rows, occurrences would be several times larger than the text, so they are shuffled in
packed blocks, one per hash range. A *rule* resolves every occurrence whose outcome is already
known. Like a combiner, it runs before the shuffle and again as blocks arrive, so a hash found in a
third of all documents uses no more task memory than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from percase.llm.arrays import run_offsets
from percase.llm.parcels import (
    OCCURRENCE_DTYPE,
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleRouter,
    coalesce_records,
    concat_records,
    opened,
)
from percase.llm.tasks import Batches, map_batches, split_text_batches

OCCURRENCES_PER_TASK = 1_500_000

_SATURATED = -1

MatchRule = Callable[[np.ndarray, bool], tuple[np.ndarray, np.ndarray]]
Extractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def make_occurrences(
    hashes: np.ndarray, doc_ids: ArrayLike, tags: ArrayLike
) -> np.ndarray:
    """Build a structured array of occurrences from hashes, document ids and tags."""
    records = np.empty(len(hashes), OCCURRENCE_DTYPE)
    records["hash"], records["doc_id"], records["tag"] = hashes, doc_ids, tags
    return records


def after_first_document(
    records: np.ndarray, final: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Match each hash in every document that contains it, except the one with the lowest id.

    If a hash occurs several times in a matching document, at least one occurrence is emitted.
    """
    unique_hashes, group = np.unique(records["hash"], return_inverse=True)
    min_doc_ids = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group, records["doc_id"])
    is_duplicate = records["doc_id"] > min_doc_ids[group]
    canonical_idx = np.empty(len(unique_hashes), np.int64)
    canonical_idx[group[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    return records.compress(is_duplicate), records.compress(
        canonical_idx[group] == np.arange(len(records))
    )


@dataclass(frozen=True)
class RepeatedHashRule:
    """Match rule that emits each occurrence of a repeated hash exactly once.

    If ``count_to`` is set, the tag is replaced with the hash's count, capped at that value.
    """

    count_to: int | None = None

    def __call__(
        self, records: np.ndarray, final: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        max_count = self.count_to or 2
        unique_hashes, group, totals = np.unique(
            records["hash"], return_inverse=True, return_counts=True
        )
        is_occurrence = records["tag"] != _SATURATED
        totals[group[~is_occurrence]] = max_count
        counts = np.minimum(totals, max_count)[group]
        is_match = is_occurrence & (counts >= (2 if final else max_count))
        matches = records.compress(is_match)
        if self.count_to:
            matches["tag"] = counts[is_match]
        markers = make_occurrences(unique_hashes[totals >= max_count], 0, _SATURATED)
        return matches, concat_records([records.compress(counts < max_count), markers])


def find_matching_occurrences(
    texts: DataFrame, extract: Extractor, rule: MatchRule, num_tasks: int
) -> DataFrame:
    """Return ``hash``, ``doc_id`` and ``tag`` for the occurrences in ``texts`` that match ``rule``.

    ``extract`` yields the occurrences in a batch of texts. ``rule(records, final)`` splits records
    into matches and pending records; ``final`` means no more records with those hashes will arrive.
    """
    blocks = _shuffle_occurrences(texts, extract, rule, num_tasks)
    return map_batches(
        blocks, partial(_emit_matches, rule), "hash long, doc_id long, tag long"
    )


def shuffle_matches_by_document(
    texts: DataFrame,
    sizes: DataFrame,
    extract: Extractor,
    rule: MatchRule,
    num_tasks: int,
) -> DataFrame:
    """Find matches as in :func:`find_matching_occurrences` and partition them by document.

    Read the result with :func:`matches_by_document`. ``sizes`` holds the ``doc_id`` and ``size`` of
    every document. With many tasks, each has only a few matches per document, so matches are also
    shuffled in packed blocks. Sizes are included in the same shuffle to avoid another for a join.
    """
    blocks = _shuffle_occurrences(texts, extract, rule, num_tasks)
    doc_router = ShuffleRouter.among(num_tasks, "doc_id")
    match_blocks = map_batches(
        blocks, partial(_pack_matches, rule, doc_router), SHUFFLE_BLOCK_SCHEMA
    )
    size_blocks = map_batches(
        sizes.filter("size > 0"),
        partial(_pack_document_sizes, doc_router),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return doc_router.deliver(match_blocks.union(size_blocks))


def matches_by_document(blocks: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the id, size and matches of each document that has at least one match.

    ``blocks`` is one partition of :func:`shuffle_matches_by_document`. Each match is encoded as the
    sum of the occurrence's hash and tag.
    """
    doc_ids, matches, sizes = [], [], {}
    for is_match_block, records in opened(blocks):
        if is_match_block:
            doc_ids.append(records["doc_id"].copy())
            matches.append(records["hash"].view(np.int64) + records["tag"])
        else:
            sizes.update(
                zip(records["doc_id"].tolist(), records["tag"].tolist(), strict=True)
            )
    if matches:
        doc_ids = np.concatenate(doc_ids)
        matches = np.concatenate(matches)
        order = np.argsort(doc_ids, kind="stable")
        for start, end in pairwise(run_offsets(doc_ids[order]).tolist()):
            doc_id = int(doc_ids[order[start]])
            yield doc_id, sizes[doc_id], matches[order[start:end]]


def _shuffle_occurrences(
    texts: DataFrame, extract: Extractor, rule: MatchRule, num_tasks: int
) -> DataFrame:
    # Sort for determinism: map-side matches depend on input order, and a task retried after
    # executor loss must produce the same shuffle blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    route = ShuffleRouter.among(num_tasks, "hash")
    return route.deliver(
        map_batches(
            sorted_texts,
            partial(_map_occurrences, extract, rule, route),
            SHUFFLE_BLOCK_SCHEMA,
        )
    )


def _map_occurrences(
    extract: Extractor, rule: MatchRule, route: ShuffleRouter, batches: Batches
) -> Batches:
    occurrences = (
        records for batch in split_text_batches(batches) for records in extract(batch)
    )
    for records in coalesce_records(occurrences):
        matches, pending = rule(records, False)
        yield route.pack(matches, settled=True)
        yield route.pack(pending, settled=False)


def _reduce_occurrences(rule: MatchRule, batches: Batches) -> Iterator[np.ndarray]:
    buffer = []
    num_buffered = 0
    capacity = 2 * OCCURRENCES_PER_TASK
    for is_match_block, records in opened(batches):
        if is_match_block:
            yield records
            continue
        buffer.append(records)
        num_buffered += len(records)
        if num_buffered > capacity:
            matches, pending = rule(concat_records(buffer), False)
            buffer = [pending]
            num_buffered = len(pending)
            capacity = max(capacity, 2 * len(pending))
            yield matches
    if buffer:
        buffer = concat_records(buffer)
        yield rule(buffer, True)[0]


def _emit_matches(rule: MatchRule, batches: Batches) -> Batches:
    for records in _reduce_occurrences(rule, batches):
        yield pa.record_batch(
            {name: records[name].astype(np.int64) for name in OCCURRENCE_DTYPE.names}
        )


def _pack_matches(rule: MatchRule, route: ShuffleRouter, batches: Batches) -> Batches:
    for records in coalesce_records(_reduce_occurrences(rule, batches)):
        yield route.pack(records, settled=True)


def _pack_document_sizes(route: ShuffleRouter, batches: Batches) -> Batches:
    """Pack document sizes as record tags. ``settled=False`` distinguishes them from match blocks."""
    size_records = (
        make_occurrences(np.zeros(len(batch)), batch["doc_id"], batch["size"])
        for batch in batches
    )
    for records in coalesce_records(size_records):
        yield route.pack(records, settled=False)
