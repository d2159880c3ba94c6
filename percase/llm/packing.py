"""Pack tokenized documents into training sequences with little padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from percase.llm import arrays
from percase.llm.corpus import deduplicate_documents
from percase.llm.packing_plan import Plan, plan_sequences
from percase.llm.running_totals import with_exclusive_running_total
from percase.llm.scratch import ScratchDir, stored
from percase.llm.tasks import Batches, map_batches, split_text_batches
from percase.llm.tokenizing import TOKEN_IDS_TYPE, TextEncoder
from percase.operators.sizing import broadcast_if_small

_PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens"]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 1024,
    *,
    max_padding: float = 0.005,
    convert_ids: Callable[[pa.Array], pa.Array] = lambda ids: ids,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``. Documents longer than the window are
    split into full-length pieces and a remainder. Non-negative least squares on the length
    histogram selects which lengths share a sequence, and the remaining pieces use best-fit packing.
    Pieces whose sequence would still exceed the ``max_padding`` fraction are concatenated instead,
    and split at most once at a sequence boundary. Only the last sequence can have more padding.

    The output columns are ``doc_id``, ``start`` (within the document), ``length``, ``doc_tokens``,
    ``ids``, ``sequence_id`` (consecutive from 0) and ``offset`` (within the sequence).
    ``convert_ids`` can convert the Arrow token id lists for storage, e.g. to a narrower type.
    Equal-length pieces are assigned in ``doc_id`` and ``start`` order. A null or empty text yields
    only ``end_id``, and empty input returns no rows. Other columns are ignored. Rows with a null id
    are dropped, and duplicate ids keep the maximum text.
    """
    if window < 1 or not 0 <= max_padding <= 1:
        raise ValueError("a window holds at least one id, and padding is a share of it")
    spark = docs.sparkSession
    texts = deduplicate_documents(docs).rows.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    fields = dict.fromkeys(_PIECE_COLUMNS, pa.int64()) | {
        "ids": convert_ids(pa.array([[0]], TOKEN_IDS_TYPE)).type
    }
    split_args = TextEncoder(spark, tokenizer_file, end_id), window, convert_ids
    pieces = stored(
        map_batches(texts, partial(_split_into_pieces, *split_args), _schema(fields))
    )

    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    # The window bounds the slot table's size, since each length appears in few packing patterns.
    slots = _build_slot_table(
        plan_sequences(histogram), window, (1 - max_padding) * window
    )

    keys = pieces.select("length", "doc_id", "start")
    key_cols = ["doc_id", "start"]
    ranked = with_exclusive_running_total(
        keys, "rank", F.lit(1), key_cols, ScratchDir(spark), ["length"]
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    position = F.expr(
        f"first_position + turn div per_run * {window:d} + turn % per_run * length"
    )
    assignments = stored(
        ranked.join(F.broadcast(spark.createDataFrame(slots)), "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < F.col("pieces")))
        .withColumn("turn", rank_in_slot)
        .select(*key_cols, "length", position.alias("position"))
    )
    offset = F.col("position") % window
    fits = offset + F.col("length") <= window
    # Build the hash table from the narrow side to avoid sorting or spilling the token ids.
    intact_pieces = pieces.join(
        assignments.filter(fits).drop("length").hint("shuffle_hash"), key_cols
    )
    overflowing = texts.join(broadcast_if_small(assignments.filter(~fits)), "doc_id")
    split_schema = _schema(fields | {"position": pa.int64()})
    split_pieces = map_batches(
        overflowing, partial(_split_at_sequence_boundaries, *split_args), split_schema
    )
    sequence_cols = {
        "sequence_id": F.expr(f"position div {window:d}"),
        "offset": offset,
    }
    return (
        intact_pieces.unionByName(split_pieces)
        .withColumns(sequence_cols)
        .drop("position")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: unpadded ``ids``, and piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.flatten("members.ids").alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def _schema(fields: dict[str, pa.DataType]) -> StructType:
    return from_arrow_schema(pa.schema(fields))


def _split_into_pieces(
    encode: TextEncoder, window: int, convert_ids: Callable, batches: Batches
) -> Batches:
    for batch in split_text_batches(batches):
        token_ids, offsets = arrays.flatten_lists(encode(batch["text"]))
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // window)
        doc_idx = arrays.parent_indices(piece_counts)
        start = window * arrays.concat_ranges(0, piece_counts)
        length = np.minimum(doc_lengths[doc_idx] - start, window)
        converted_ids = convert_ids(
            arrays.list_array(token_ids, arrays.counts_to_offsets(length))
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            start,
            length,
            doc_lengths[doc_idx],
            converted_ids,
        ]
        yield pa.record_batch(columns, [*_PIECE_COLUMNS, "ids"])


def _split_at_sequence_boundaries(
    encode: TextEncoder, window: int, convert_ids: Callable, batches: Batches
) -> Batches:
    """Split each piece in two at the sequence boundary.

    The text is re-tokenized because ``convert_ids`` may have transformed the stored ids.
    """
    for batch in split_text_batches(batches):
        token_ids, offsets = arrays.flatten_lists(encode(batch["text"]))
        doc_idx = np.repeat(np.arange(len(batch)), 2)
        start, length, position = (
            batch[name].to_numpy()[doc_idx]
            for name in [*_PIECE_COLUMNS[1:3], "position"]
        )
        head_length = window - position % window
        is_tail = np.arange(len(doc_idx)) % 2
        start = start + is_tail * head_length
        position = position + is_tail * head_length
        length = np.where(is_tail, length - head_length, head_length)
        piece_tokens = token_ids[arrays.concat_ranges(offsets[doc_idx] + start, length)]
        converted_ids = convert_ids(
            arrays.list_array(piece_tokens, arrays.counts_to_offsets(length))
        )
        columns = [
            batch["doc_id"].take(doc_idx),
            start,
            length,
            np.diff(offsets)[doc_idx],
            converted_ids,
        ]
        yield pa.record_batch(
            [*columns, position], [*_PIECE_COLUMNS, "ids", "position"]
        )


def _build_slot_table(plan: Plan, window: int, min_tokens: float) -> pa.Table:
    """Build a lookup table from piece length and rank range to output positions.

    A position is a global token offset across all sequences. Each slot's pieces are laid out in
    contiguous runs, one run per sequence.
    """
    names = "length", "first_rank", "pieces", "per_run", "first_position"
    slots = []
    next_rank = Counter()
    unassigned = Counter()
    position = 0
    for lengths, repeats in plan:
        if sum(lengths) < min_tokens:
            unassigned.update(
                {
                    length: per_sequence * repeats
                    for length, per_sequence in Counter(lengths).items()
                }
            )
            continue
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * repeats,
                    per_sequence,
                    position + offset,
                )
            )
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        position += repeats * window
    for length, count in sorted(unassigned.items(), reverse=True):
        slots.append((length, next_rank[length], count, count, position))
        position += count * length
    return pa.table(list(np.array(slots, np.int64).reshape(-1, len(names)).T), names)
