"""Fault detection and minimum-cost structural repair for conversations.

Most conversations fit in one segment and are repaired in a single step after one shuffle. Long
conversations are repaired across multiple tasks: each segment's cost is computed for every possible
entry state, those costs alone determine the minimum-cost path, and each segment is then edited
according to its part of that path.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from percase.llm import repair_edits
from percase.llm.conversations import (
    segment_conversations,
    normalize_turns,
    find_empty_conversations,
)
from percase.llm.repair_edits import OPEN_STATES, Fault, Row, State
from percase.llm.scratch import ScratchDir, stored
from percase.llm.tasks import Batches, map_batches

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
# Allowed (previous, next) pairs of role initials.
_LEGAL_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
# Estimated per-row overhead, excluding the role and text.
_ROW_BYTES = 256
_MAX_COUNT = 2**63 - 1

_SEGMENT_KEY = ["conv_id", "segment"]
_TURN_TYPE = pa.struct(
    {"edit": pa.string(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
)
_REPAIRED_SCHEMA = pa.schema(
    dict.fromkeys([*_SEGMENT_KEY, *COUNTS], pa.int64())
    | {"is_whole": pa.bool_(), "audit": pa.string(), "turns": pa.list_(_TURN_TYPE)}
)
_OPTIONS_SCHEMA = pa.schema(
    dict.fromkeys(_SEGMENT_KEY, pa.int64())
    | {"options": pa.list_(pa.list_(pa.int32()))}
)

# Cache edits for short conversations, which have few distinct role and fault patterns.
_MAX_CACHED_ROWS = 16
_cached_cheapest_edits = lru_cache(1 << 16)(repair_edits.cheapest_edits)


class Repairs(NamedTuple):
    """Repaired conversations, materialized as ``segments`` that each have a ``turns`` array."""

    segments: DataFrame

    def report(self) -> DataFrame:
        """Return the fault counts, repair ``cost`` and ``audit`` trail for each ``conv_id``."""
        sorted_audits = F.sort_array(F.collect_list(F.struct("segment", "audit")))[
            "audit"
        ]
        aggregated = (
            self.segments.filter(~F.col("is_whole"))
            .groupBy("conv_id")
            .agg(
                *map(_saturating_sum, COUNTS),
                F.array_join(sorted_audits, "").alias("audit"),
            )
        )
        return (
            self.segments.filter("is_whole")
            .select(aggregated.columns)
            .unionByName(aggregated)
        )

    def turns(self) -> DataFrame:
        """Return one row per repaired turn, with ``segment`` and ``place`` as sort keys.

        ``edit`` is the operation that produced the turn. Inserted turns have a null ``turn``.
        """
        exploded = self.segments.select(
            *_SEGMENT_KEY, F.posexplode("turns").alias("place", "repaired")
        )
        return exploded.select(*_SEGMENT_KEY, "place", "repaired.*")


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    segment_bytes: int = 128 << 10,
) -> Repairs:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` into well-formed conversations.

    A conversation is well formed if it is empty, or if its role initials are an optional ``s``
    followed by pairs of ``u`` and ``a``. Only the first matching fault is counted for each row:
    ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an earlier row) or
    ``truncated`` (no sentence-ending punctuation). ``illegal`` counts invalid role transitions, and
    ``gaps`` counts missing turn numbers, capped at the maximum long value. See
    :mod:`percase.llm.repair_edits` for the edit operations.

    Rows are sorted by turn (nulls first), then role, then text. A null role or text is treated as
    empty, and a repeated row is a duplicate. Texts are checked in full regardless of length. Extra
    columns and rows with a null ``conv_id`` are ignored. IDs that appear only in ``conversations``
    get zero counts and an empty audit trail. Empty input produces no rows. ``segment_bytes`` does
    not affect which edits are chosen.
    """
    if segment_bytes < 1:
        raise ValueError("segment_bytes must be positive")
    turns = normalize_turns(turns)
    row_size = F.octet_length("role").cast("long") + F.octet_length("text") + _ROW_BYTES
    with ScratchDir(turns.sparkSession) as scratch:
        segments, split_segments = segment_conversations(
            turns, row_size, segment_bytes, scratch
        )
        if conversations is not None:
            empty_conversations = find_empty_conversations(conversations, turns)
            empty_segment = {"segment": F.lit(0), "turns": F.array()}
            segments = segments.unionByName(
                empty_conversations.withColumns(empty_segment)
            )
        boundary_states = {
            "entry": F.lit(State.START.value),
            "exit": F.lit(State.END.value),
        }
        segments = segments.withColumns(boundary_states)
        if split_segments is not None:
            segments = segments.unionByName(
                _add_segment_context(split_segments, scratch), allowMissingColumns=True
            )
        return Repairs(
            stored(
                map_batches(
                    segments, _repair_batches, from_arrow_schema(_REPAIRED_SCHEMA)
                )
            )
        )


def _saturating_sum(name: str) -> Column:
    total = F.sum(F.col(name).cast("decimal(20)"))
    return F.least(total, F.lit(_MAX_COUNT)).cast("long").alias(name)


def _add_segment_context(segments: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add cross-segment duplicates, boundary states and the previous turn to segments of long conversations."""
    annotated = segments.join(
        scratch.store(_find_cross_segment_duplicates(segments)), _SEGMENT_KEY, "left"
    )
    segment_costs = map_batches(
        annotated, _compute_segment_costs, from_arrow_schema(_OPTIONS_SCHEMA)
    )
    boundary_states = segment_costs.groupBy("conv_id").applyInArrow(
        _resolve_boundary_states, "conv_id long, segment long, entry int, exit int"
    )
    last_turn = F.element_at("turns", -1)
    last_turn = F.struct(
        last_turn["turn"].alias("turn"),
        F.substring(last_turn["role"], 1, 1).alias("role"),
    )
    previous = F.lag("last").over(Window.partitionBy("conv_id").orderBy("segment"))
    previous_turns = segments.select(*_SEGMENT_KEY, last_turn.alias("last")).select(
        *_SEGMENT_KEY, previous.alias("previous")
    )
    return annotated.join(
        boundary_states.join(previous_turns, _SEGMENT_KEY), _SEGMENT_KEY
    )


def _find_cross_segment_duplicates(segments: DataFrame) -> DataFrame:
    """For each segment, return the first position of each turn that duplicates one in an earlier segment."""
    content_hash = F.sha2(
        F.concat_ws(":", F.length("col.role"), "col.role", "col.text"), 256
    )
    first_segment = F.min("segment").over(Window.partitionBy("conv_id", "said"))
    return (
        segments.select(*_SEGMENT_KEY, F.posexplode("turns"))
        .groupBy(*_SEGMENT_KEY, F.unhex(content_hash).alias("said"))
        .agg(F.min("pos").alias("place"))
        .withColumn("first_segment", first_segment)
        .filter(F.col("segment") > F.col("first_segment"))
        .groupBy(_SEGMENT_KEY)
        .agg(F.collect_list("place").alias("said_earlier"))
    )


def _compute_segment_costs(batches: Batches) -> Batches:
    for batch in batches:
        segment_costs = [
            {**segment, "options": _get_repair_options(_rows(segment))}
            for segment in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(segment_costs, _OPTIONS_SCHEMA)


def _get_repair_options(rows: tuple[Row, ...]) -> list[list[int]]:
    candidates = sorted(
        (audit, entry_state, exit_state, cost)
        for entry_state in OPEN_STATES
        for exit_state, (cost, audit) in repair_edits.cheapest_edits(
            rows, entry_state
        ).items()
    )
    return [option for _, *option in candidates]


def _resolve_boundary_states(segments: pa.Table) -> pa.Table:
    segments = segments.sort_by("segment")
    path = pa.array(
        repair_edits.find_min_cost_path(segments["options"].to_pylist()), pa.int32()
    )
    return pa.table(
        {name: segments[name] for name in _SEGMENT_KEY}
        | {"entry": path[:-1], "exit": path[1:]}
    )


def _repair_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_repair_segment, batch.to_pylist())), _REPAIRED_SCHEMA
        )


def _repair_segment(segment: dict) -> dict:
    rows = _rows(segment)
    entry_state = State(segment["entry"])
    exit_state = State(segment["exit"])
    find_edits = (
        _cached_cheapest_edits
        if len(rows) <= _MAX_CACHED_ROWS
        else repair_edits.cheapest_edits
    )
    cost, audit = find_edits(rows, entry_state)[exit_state]
    turns = []
    for edit, row_index, role in repair_edits.apply_edits(
        (initial for initial, _ in rows), audit, entry_state
    ):
        turn = {"text": ""} if row_index is None else segment["turns"][row_index]
        turns.append({**turn, "edit": edit, "role": role or turn["role"]})

    turns_with_previous = [*filter(None, [segment.get("previous")]), *segment["turns"]]
    turn_numbers = {turn["turn"] for turn in turns_with_previous} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    faults = [fault for _, fault in rows]
    return segment | {
        "gaps": min(gaps, _MAX_COUNT),
        "blank": faults.count(Fault.BLANK),
        "duplicate": faults.count(Fault.DUPLICATE),
        "truncated": faults.count(Fault.TRUNCATED),
        "illegal": sum(
            pair not in _LEGAL_TRANSITIONS
            for pair in pairwise(turn["role"][:1] for turn in turns_with_previous)
        ),
        "cost": cost,
        "is_whole": segment["segment"] == 0 and exit_state == State.END,
        "audit": audit,
        "turns": turns,
    }


def _rows(segment: dict) -> tuple[Row, ...]:
    """Return the role initial and first matching fault for each turn."""
    turns = [(turn["role"], turn["text"]) for turn in segment["turns"]]
    seen = {turns[index] for index in segment.get("said_earlier") or ()}
    rows = []
    for role, text in turns:
        last_char = text.rstrip(_WHITE_SPACE)[-1:]
        if not last_char:
            fault = Fault.BLANK
        elif (role, text) in seen:
            fault = Fault.DUPLICATE
        else:
            fault = Fault.NONE if last_char in _SENTENCE_ENDS else Fault.TRUNCATED
        seen.add((role, text))
        rows.append((role[:1], fault))
    return tuple(rows)
