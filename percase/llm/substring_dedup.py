"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.llm import arrays
from percase.llm.corpus import select_text_bytes, deduplicate_documents
from percase.llm.occurrences import (
    OCCURRENCES_PER_TASK,
    after_first_document,
    find_matching_occurrences,
    make_occurrences,
)
from percase.llm.scratch import stored
from percase.llm.tasks import apply_text_udf, compute_num_partitions
from percase.llm.words import BYTES_PER_WORD, rabin_karp, split_words

_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "intervals": arrays.INTERVALS,
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, *, windows_per_task: int = OCCURRENCES_PER_TASK
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    All windows are hashed and grouped by hash in a single shuffle, then each document's duplicate
    windows are merged into maximal intervals. Duplicates are detected on the original input by
    comparing 64-bit hashes. Passages repeated only within one document are kept.

    Returns the input columns with the deduplicated ``text``, plus ``n_words``, ``n_removed`` and
    the removed ``intervals`` of word indices (zero-based, end-exclusive), replacing any columns
    with those names. Whitespace following an interval is removed with it; all other bytes are
    preserved. Null and empty texts have no words and are unchanged. Long texts are not split. Rows
    with a null id are dropped, and duplicate ids are reduced to the row with the maximum text.
    Empty input produces no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = deduplicate_documents(docs)
    num_partitions = compute_num_partitions(
        docs.sparkSession, corpus.size // BYTES_PER_WORD, windows_per_task
    )
    repeats_df = find_matching_occurrences(
        select_text_bytes(corpus.rows),
        partial(_extract_windows, window),
        after_first_document,
        num_partitions,
    )
    doc_repeats_df = stored(
        repeats_df.groupBy("doc_id").agg(F.collect_list("tag").alias("intervals"))
    )

    joined_df = corpus.rows.drop(*_RESULT_TYPE.names[1:]).join(
        doc_repeats_df, "doc_id", "left"
    )
    text = F.col("text").cast("binary")
    result = apply_text_udf(
        partial(_deduplicate_texts, window), _RESULT_TYPE, text, F.col("intervals")
    )
    fields = {name: F.col("intervals")[name] for name in _RESULT_TYPE.names}
    fields["text"] = fields["text"].cast("string")
    # explode blocks predicate pushdown, so a downstream filter cannot re-evaluate the UDF.
    return joined_df.withColumn("intervals", F.explode(F.array(result))).withColumns(
        fields
    )


def _extract_windows(window: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    words = split_words(*arrays.flatten_bytes(batch["text"]))
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    hashes = rabin_karp(
        words.hashes, arrays.concat_ranges(words.offsets[:-1], counts), window
    )
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    yield make_occurrences(hashes, doc_ids, arrays.concat_ranges(0, counts))


def _deduplicate_texts(window: int, texts: pa.Array, repeats: pa.Array) -> pa.Array:
    positions, offsets = arrays.flatten_lists(repeats)
    pairs = zip(
        arrays.to_python_list(texts), np.split(positions, offsets[1:-1]), strict=True
    )
    return pa.array([_deduplicate_text(window, *pair) for pair in pairs], _RESULT_TYPE)


def _deduplicate_text(
    window: int, text: bytes | None, match_positions: np.ndarray
) -> tuple:
    if not len(match_positions):
        return text, len(text.split()) if text else 0, 0, []
    words = split_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    num_words = len(words.starts)
    # A window that occurs several times in this document may have been reported only once.
    hashes = rabin_karp(words.hashes, np.arange(num_words - window + 1), window)
    duplicate_starts = np.flatnonzero(
        arrays.find(np.sort(hashes[match_positions]), hashes) >= 0
    )
    starts, ends = arrays.merge_intervals(duplicate_starts, duplicate_starts + window)
    byte_offsets = np.append(words.starts, len(text))
    deduplicated_text = arrays.remove_intervals(
        text, byte_offsets[starts], byte_offsets[ends]
    )
    intervals = list(zip(starts.tolist(), ends.tolist(), strict=True))
    return deduplicated_text, num_words, int((ends - starts).sum()), intervals
