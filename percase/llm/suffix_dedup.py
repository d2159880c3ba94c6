"""Deduplicate exact byte substrings using partitioned suffix arrays.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned. The
*anchor* of a substring is its minimizer, the n-gram with the smallest hash; equal substrings have
equal anchors. Consecutive suffixes of a document that share an anchor are shuffled together as one
*segment* of its bytes.

1. Count the anchors. A segment whose anchor occurs only once cannot contain a duplicate.
2. Shuffle the remaining segments by anchor. Skewed anchors are split further using the bytes
   around them.
3. Sort the suffixes within each task. Equal substrings become adjacent, and all but the first
   occurrence are reported.

Hashes are used only for partitioning. Equality is determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.llm import arrays
from percase.llm.corpus import select_text_bytes, deduplicate_documents
from percase.llm.occurrences import (
    RepeatedHashRule,
    find_matching_occurrences,
    make_occurrences,
)
from percase.llm.scratch import ScratchDir, stored
from percase.llm.suffix_sort import (
    QGRAM_BYTES,
    shares_prefix_with_previous,
    build_suffix_array,
)
from percase.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    compute_num_partitions,
    split_text_batches,
)

# A segment covers bytes ``start`` to ``end`` of its document; ``anchor`` is relative to ``start``.
# Null ``bytes`` marks an exact duplicate of an earlier segment, so its entire span is a repeat.
_SEGMENTS_SCHEMA = "doc_id long, start long, end long, anchor long, bytes binary"
_SPAN_COLUMNS = ["doc_id", "start", "end"]
_RESULT_TYPE = pa.struct({"kept": pa.binary(), "spans": arrays.INTERVALS})

# An occurrence's tag packs the segment's start, suffix count and anchor offset.
_TAG_SHAPE = (1 << 31, 1 << 15, 1 << 15)
_HASH_BATCH_SIZE = 1 << 16
_SEGMENT_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 19
_ANCHORS_PER_SEGMENT = 8
_SAMPLES_PER_TASK = 400


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, *, segments_per_task: int = 150_000
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings may overlap, never cross documents, and are matched against the original input.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, end-exclusive) and
    the ``kept`` bytes, which are binary because a span may end inside a multi-byte character. Other
    columns are ignored. Null texts are treated as empty, and long texts are processed whole. Rows
    with a null id are dropped, and duplicate ids are reduced to the row with the maximum text.
    Empty input produces no rows.
    """
    if not QGRAM_BYTES <= length < _TAG_SHAPE[1]:
        raise ValueError(f"length must be from {QGRAM_BYTES} to {_TAG_SHAPE[1] - 1}")
    spark = docs.sparkSession
    corpus = deduplicate_documents(docs)
    texts_df = select_text_bytes(corpus.rows)
    with ScratchDir(spark) as scratch:
        estimated_anchors = 2 * corpus.size // (_max_anchor_offset(length) + 2)
        num_partitions = compute_num_partitions(
            spark, estimated_anchors, _ANCHORS_PER_SEGMENT * segments_per_task
        )
        repeats_df = find_matching_occurrences(
            texts_df,
            partial(_extract_anchors, length),
            RepeatedHashRule(),
            num_partitions,
        )
        tags_df = scratch.store(
            repeats_df.groupBy("doc_id").agg(F.collect_list("tag").alias("tags"))
        )
        extracted_df = map_batches(
            texts_df.join(tags_df, "doc_id"),
            partial(_extract_segments, length),
            _SEGMENTS_SCHEMA,
        )
        segments_df = scratch.store(extracted_df)

        candidates_df = segments_df.filter(F.col("bytes").isNotNull())
        num_candidates = candidates_df.count()
        num_partitions = compute_num_partitions(
            spark, num_candidates, segments_per_task
        )
        partition_size = max(
            num_candidates // num_partitions, segments_per_task // 50, 1
        )
        partitioned_df = _keyed(
            candidates_df, length, partition_size, scratch
        ).repartition(num_partitions, "key")
        matches_df = map_batches(
            partitioned_df,
            partial(_find_repeated_spans, length),
            "doc_id long, start long, end long",
        )
        spans_df = matches_df.unionByName(
            segments_df.filter(F.col("bytes").isNull()).select(_SPAN_COLUMNS)
        )
        packed_span = F.shiftleft("start", 32) + F.col("end")
        doc_spans_df = stored(
            spans_df.groupBy("doc_id").agg(F.collect_list(packed_span).alias("spans"))
        )

    text = F.coalesce("text", F.lit(b""))
    result_df = texts_df.join(doc_spans_df, "doc_id", "left").select(
        "doc_id",
        F.length(text).cast("long").alias("n_bytes"),
        apply_text_udf(_remove_spans, _RESULT_TYPE, text, F.col("spans")).alias(
            "result"
        ),
    )
    return result_df.select("doc_id", "n_bytes", "result.spans", "result.kept")


def _max_anchor_offset(length: int) -> int:
    """Return the maximum anchor offset in a substring. An anchor spans about a third of it."""
    return length - QGRAM_BYTES * max(1, length // (3 * QGRAM_BYTES))


def _extract_anchors(length: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Emit one occurrence per segment, keyed by its anchor hash."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    # Also split segments where substrings start or stop fitting within a single document.
    boundaries = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for base in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        hashes, anchors = _find_minimizers(
            data[base : base + _HASH_BATCH_SIZE + length - 1], length
        )
        local_boundaries = (
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        )
        edges = np.sort(np.concatenate([arrays.run_offsets(anchors), local_boundaries]))
        starts, counts = edges[:-1], np.diff(edges)
        doc_idx = np.searchsorted(offsets, base + starts, "right") - 1
        is_valid = (counts > 0) & (base + starts + length <= offsets[doc_idx + 1])
        starts = starts[is_valid]
        counts = counts[is_valid]
        doc_idx = doc_idx[is_valid]
        fields = base + starts - offsets[doc_idx], counts, anchors[starts] - starts
        tags = np.ravel_multi_index(fields, _TAG_SHAPE)
        yield make_occurrences(hashes[anchors[starts]], doc_ids[doc_idx], tags)


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each position and the anchor position of each substring."""
    max_offset = _max_anchor_offset(length)
    num_ngrams = len(data) - (length - max_offset) + 1
    qgram_hashes = arrays.mix64(arrays.uint64_windows(data).copy())
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, length - max_offset, QGRAM_BYTES):
        hashes += qgram_hashes[offset : offset + num_ngrams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    # Pack the position into the low 32 bits so the sliding minimum picks the leftmost on ties.
    minima = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(
        num_ngrams, dtype=np.uint64
    )
    window_size = 1
    while window_size <= max_offset:
        step = min(window_size, max_offset + 1 - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return hashes, minima.astype(np.uint32)


def _extract_segments(length: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        data, offsets = arrays.flatten_bytes(batch["text"])
        tags, tag_offsets = arrays.flatten_lists(batch["tags"])
        text, tag_doc_idx = data.tobytes(), arrays.parent_indices(np.diff(tag_offsets))
        tags = tags[np.lexsort((tags, tag_doc_idx))]
        for base in range(0, len(tags), _SEGMENT_BATCH_SIZE):
            doc_idx = tag_doc_idx[base : base + _SEGMENT_BATCH_SIZE]
            start, count, anchor = np.unravel_index(
                tags[base : base + _SEGMENT_BATCH_SIZE], _TAG_SHAPE
            )
            end = start + count + length - 1
            bounds = map(
                slice,
                (offsets[doc_idx] + start).tolist(),
                (offsets[doc_idx] + end).tolist(),
            )
            contents = pa.array([text[bound] for bound in bounds], pa.binary())
            columns = [batch["doc_id"].take(doc_idx), start, end, anchor, contents]
            segments = pa.record_batch(columns, [*_SPAN_COLUMNS, "anchor", "bytes"])
            distinct, duplicates = _split_off_duplicates(segments)
            yield distinct
            yield duplicates.set_column(
                4, "bytes", pa.nulls(len(duplicates), pa.binary())
            )


def _split_off_duplicates(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into first occurrences and byte-identical duplicates, both in corpus order."""
    order = np.lexsort((segments["start"].to_numpy(), segments["doc_id"].to_numpy()))
    content_ids = pc.dictionary_encode(segments["bytes"]).indices.to_numpy()
    is_first = np.zeros(len(order), bool)
    is_first[np.unique(content_ids[order], return_index=True)[1]] = True
    return segments.take(order[is_first]), segments.take(order[~is_first])


def _keyed(
    segments: DataFrame, length: int, per_task: int, scratch: ScratchDir
) -> DataFrame:
    """Add a partition ``key`` that co-locates equal substrings without overloading a task.

    Suffixes are grouped into classes by distance from the anchor, and the key hashes the bytes that
    every substring in a class covers. Initially there is one class, so only the anchor is hashed.
    Hot keys are split into progressively narrower classes, at most until the key covers the whole
    substring. Hot keys are detected by sampling, and there are at most a few per task.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / per_task)
    width = _max_anchor_offset(length) + 1
    keyed_dfs = []
    while True:
        segments = segments.withColumn("key", _class_key(length, width))
        if width == 1:
            break
        counts_df = (
            segments.sample(fraction, seed=0)
            .groupBy("key")
            .agg(F.count_distinct("bytes"))
        )
        hot_keys_df = counts_df.toDF("key", "variants").filter(
            F.col("variants") > fraction * per_task / 4
        )
        hot_keys_df = F.broadcast(scratch.store(hot_keys_df.select("key")))
        if hot_keys_df.isEmpty():
            break
        keyed_dfs.append(segments.join(hot_keys_df, "key", "left_anti"))
        width = 1 << max(0, (width - 1).bit_length() - 2)
        split_df = _split_by_class(
            segments.join(hot_keys_df, "key", "left_semi"), length, width
        )
        segments = scratch.store(split_df)
    return reduce(DataFrame.unionByName, keyed_dfs, segments).drop("anchor")


def _class_key(length: int, width: int) -> Column:
    min_offset = F.col("anchor") - F.col("anchor") % width
    max_offset = F.least(min_offset + width - 1, F.lit(_max_anchor_offset(length)))
    shared_bytes = F.substring(
        "bytes", F.col("anchor") - min_offset + 1, length - max_offset + min_offset
    )
    return F.xxhash64(min_offset, shared_bytes)


def _split_by_class(segments: DataFrame, length: int, width: int) -> DataFrame:
    anchor = F.col("anchor")
    last_start = F.col("end") - F.col("start") - length
    classes = F.sequence(
        F.floor((anchor - last_start) / width), F.floor(anchor / width)
    )
    start_offset = F.greatest(anchor - (F.col("class") + 1) * width + 1, F.lit(0))
    end_offset = F.least(anchor - F.col("class") * width, last_start) + length
    return segments.withColumn("class", F.explode(classes)).select(
        "doc_id",
        (F.col("start") + start_offset).alias("start"),
        (F.col("start") + end_offset).alias("end"),
        (anchor - start_offset).alias("anchor"),
        F.substring("bytes", start_offset + 1, end_offset - start_offset).alias(
            "bytes"
        ),
    )


def _find_repeated_spans(length: int, batches: Batches) -> Batches:
    """Yield a partition's repeated spans, emitting duplicate segments early to save memory."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > max(2 * len(buffered[0]), _SEGMENT_BATCH_SIZE):
            distinct, duplicates = _split_off_duplicates(pa.concat_batches(buffered))
            buffered = [distinct]
            yield duplicates.select(_SPAN_COLUMNS)
    if buffered:
        distinct, duplicates = _split_off_duplicates(pa.concat_batches(buffered))
        yield duplicates.select(_SPAN_COLUMNS)
        order = np.argsort(distinct["key"].to_numpy(), kind="stable")
        key_offsets = arrays.run_offsets(distinct["key"].to_numpy()[order])
        sizes = np.add.reduceat(
            pc.binary_length(distinct["bytes"]).to_numpy()[order], key_offsets[:-1]
        )
        for chunk in arrays.slice_by_size(sizes, _SORT_BATCH_SIZE):
            segments = distinct.take(
                order[key_offsets[chunk.start] : key_offsets[chunk.stop]]
            )
            yield _find_duplicate_runs(length, segments)


def _find_duplicate_runs(length: int, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return runs of substrings that occur earlier. Each key's segments must be in corpus order."""
    data, offsets = arrays.flatten_bytes(segments["bytes"])
    is_candidate = np.zeros(len(data), bool)
    is_candidate[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = (
        True
    )
    suffixes = build_suffix_array(data, length)
    suffixes = suffixes[is_candidate[suffixes]]
    group_starts = np.flatnonzero(~shares_prefix_with_previous(data, suffixes, length))
    is_candidate[np.minimum.reduceat(suffixes, group_starts)] = False
    duplicates = np.flatnonzero(is_candidate)
    runs = arrays.run_offsets(duplicates - np.arange(len(duplicates)))
    segment_idx = np.searchsorted(offsets, duplicates[runs[:-1]], "right") - 1
    start = (
        segments["start"].to_numpy()[segment_idx]
        + duplicates[runs[:-1]]
        - offsets[segment_idx]
    )
    columns = [
        segments["doc_id"].take(segment_idx),
        start,
        start + np.diff(runs) + length - 1,
    ]
    return pa.record_batch(columns, _SPAN_COLUMNS)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    packed, offsets = arrays.flatten_lists(spans)
    results = []
    for text, doc_spans in zip(
        arrays.to_python_list(texts), np.split(packed, offsets[1:-1]), strict=True
    ):
        starts, ends = arrays.merge_intervals(doc_spans >> 32, doc_spans & 0xFFFFFFFF)
        merged = list(zip(starts.tolist(), ends.tolist(), strict=True))
        results.append((arrays.remove_intervals(text, starts, ends), merged))
    return pa.array(results, _RESULT_TYPE)
