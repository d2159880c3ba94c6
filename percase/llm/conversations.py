"""Utilities for splitting conversations of any length into ordered segments of bounded size."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.llm.running_totals import with_exclusive_running_total
from percase.llm.scratch import ScratchDir
from percase.operators.sizing import broadcast_if_small

# Sort keys for the rows of a conversation. Null turns sort first.
TURN_ORDER = ["turn", "role", "text"]


class Segments(NamedTuple):
    """DataFrames with ``conv_id``, ``segment`` and ``turns``, a sorted array of the other input columns.

    Attributes:
        whole: Conversations that fit in a single segment, numbered 0.
        split: Segments of the remaining conversations, with numbers increasing from 0, or None if
            there are none.
    """

    whole: DataFrame
    split: DataFrame | None


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, dropping rows with a null ``conv_id``.

    A null role or text becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    numeric_cols = [F.col(name).cast("long") for name in ("conv_id", "turn")]
    text_cols = [
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    ]
    return turns.select(*numeric_cols, *text_cols).dropna(subset="conv_id")


def find_empty_conversations(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Return the distinct ``conv_id`` values in ``conversations`` that have no turns."""
    conv_ids = conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
    return conv_ids.join(turns.select("conv_id").distinct(), "conv_id", "left_anti")


def segment_conversations(
    turns: DataFrame, row_size: Column, segment_size: int, scratch: ScratchDir
) -> Segments:
    """Group each conversation's rows into segments, sorted by all columns except ``conv_id``.

    A row belongs to segment ``n`` if the total size of the preceding rows is at least ``n`` and less
    than ``n + 1`` times ``segment_size``. Conversations of ``segment_size`` or more use a
    distributed sort.
    """
    sort_cols = [name for name in turns.columns if name != "conv_id"]
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")

    def to_single_segment(df: DataFrame) -> DataFrame:
        return df.groupBy("conv_id").agg(
            F.lit(0).cast("long").alias("segment"), sorted_turns
        )

    conv_sizes = turns.groupBy("conv_id").agg(F.sum(row_size).alias("weight"))
    large_conv_ids = scratch.store(
        conv_sizes.filter(F.col("weight") >= segment_size).select("conv_id")
    )
    if large_conv_ids.isEmpty():
        return Segments(to_single_segment(turns), None)

    large_conv_ids = broadcast_if_small(large_conv_ids)
    turns_with_offsets = with_exclusive_running_total(
        turns.join(large_conv_ids, "conv_id", "left_semi"),
        "before",
        row_size,
        ["conv_id", *sort_cols],
        scratch,
    )
    start_offsets = scratch.store(
        turns_with_offsets.groupBy("conv_id").agg(F.min("before").alias("start"))
    )
    segment = F.expr(f"(before - start) div {segment_size:d}").alias("segment")
    by_segment = turns_with_offsets.join(
        broadcast_if_small(start_offsets), "conv_id"
    ).groupBy("conv_id", segment)
    small_conv_turns = turns.join(large_conv_ids, "conv_id", "left_anti")
    return Segments(
        to_single_segment(small_conv_turns), scratch.store(by_segment.agg(sorted_turns))
    )
