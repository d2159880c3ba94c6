"""Exact top-k by integer inner product, with block-max pruning (Mallia et al., 2024)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.llm import arrays
from percase.llm.scratch import stored
from percase.llm.tasks import prepare_workers
from percase.llm.vectors import (
    NO_FLOOR,
    QUERIES_PER_TASK,
    SHARD_ROWS,
    Search,
    Shards,
    Vectors,
    best,
    finite_vectors,
    padded,
    top_ranked,
    unique_vectors,
)

_LONG = np.iinfo(np.int64)
# A shard's outline has two rows, of greatest and least components, for each of so many ranges.
_RANGES = 32
_OUTLINE_ROWS = 2 * _RANGES


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    scale: float = 64,
    block_rows: int = 16,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERIES_PER_TASK,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest scores.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. A component x is the
    weight ``floor(scale * x)`` of a term, and a score is the exact inner product of the weights.
    Shards and their blocks are ranges of ids. A query visits a shard's blocks by falling upper
    bound and stops when the bound is below its kth score. It begins with the shard of its highest
    bound, and then goes only to those whose bound reaches the kth score found there. A task serves
    up to ``query_rows`` queries.

    A query never finds its own id, and ties go to the smaller id. Vectors that are null, hold a
    null or non-finite component, or have no id take no part. Shorter and empty vectors are padded
    with zeros. A score beyond the range of a long counts as that range's end. Rows with the same id
    count once, with their greatest vector. If either table is empty, there are no rows.
    """
    if min(k, block_rows, shard_rows, query_rows) < 1:
        raise ValueError(
            "k, the sizes of blocks and shards, and a task's queries must be positive"
        )

    def by(step: Callable) -> Search:
        return Search(lambda stock: partial(step, stock), pa.int64(), query_rows)

    shards = Shards.ranged(finite_vectors(vectors), shard_rows)
    asked, count = unique_vectors(finite_vectors(queries))
    search = by(partial(_search, k, scale, block_rows))
    if shards.count == 1:
        return top_ranked(shards.ask_all(asked, count, search), k)

    outlines = _outlines(shards, shard_rows)
    query = F.col("query_id").alias("vec_id")
    shard = F.expr(f"vec_id div {_OUTLINE_ROWS}").cast("int")
    promising = top_ranked(
        outlines.ask_all(asked, count, by(partial(_best_shard, scale))), 1
    )
    first = stored(promising.select(query, shard.alias("shard")))
    found = stored(shards.ask(asked.join(first, "vec_id"), search))

    kth = F.when(F.count("*") == k, F.min("score")).alias("floor")
    asked = stored(asked.join(found.groupBy(query).agg(kth), "vec_id", "left"))
    reaching = outlines.ask_all(asked, count, by(partial(_shards_in_reach, scale)))
    rest = reaching.select(query, shard.alias("shard")).join(
        first, first.columns, "left_anti"
    )
    return top_ranked(
        found.union(shards.ask(asked.join(stored(rest), "vec_id"), search)), k
    )


class BlockIndex:
    """Per block of consecutive rows, a forward index of their weights and each term's extremes."""

    def __init__(self, weights: np.ndarray, block_rows: int) -> None:
        self._size = len(weights)
        filled = np.pad(weights, ((0, -len(weights) % block_rows), (0, 0)), "edge")
        self._forward = filled.reshape(-1, block_rows, weights.shape[1])
        self._rows = np.arange(len(filled)).reshape(-1, block_rows)
        # A negative query weight gains most from the least weight: the maximum of a negated term.
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """For each block, a score that none of its rows exceeds."""
        return _as_long(self._maxima @ np.maximum(np.concatenate([query, -query]), 0))

    def top(
        self, query: np.ndarray, k: int, skipped: int = -1, floor: int = NO_FLOOR
    ) -> tuple[np.ndarray, np.ndarray]:
        """The best rows other than ``skipped`` that score ``floor`` or more, and their scores."""
        bounds = self.bounds(query)
        waiting = np.argsort(bounds)[::-1][: np.count_nonzero(bounds >= floor)]
        rows = scores = np.empty(0, np.int64)
        step = k + 1
        while len(waiting):
            blocks = waiting[:step]
            waiting = waiting[step:]
            step = 2 * step
            self.blocks_scored += len(blocks)
            new_rows = self._rows[blocks].ravel()
            new_scores = _as_long(
                self._forward[blocks].reshape(len(new_rows), -1) @ query
            )
            real = (
                (new_rows < self._size) & (new_rows != skipped) & (new_scores >= floor)
            )
            rows = np.append(rows, new_rows[real])
            scores = np.append(scores, new_scores[real])
            rows, scores = best(rows, scores, k)
            if len(rows) == k:
                waiting = waiting[bounds[waiting] >= scores[-1]]
        return rows, scores


def _search(
    k: int, scale: float, block_rows: int, stock: Vectors, asked: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    weights, queries = _weights(scale, stock, asked)
    index = BlockIndex(weights, block_rows)
    own_rows = arrays.find(stock.ids, asked.ids)
    for query, own_row, floor in zip(queries, own_rows, asked.floors, strict=True):
        yield index.top(query, k, own_row, floor)


def _outlines(shards: Shards, shard_rows: int) -> Shards:
    """All shards' outlines, in shards of their own. Their rows are numbered shard by shard."""
    prepare_workers(shards.rows.sparkSession)
    by_shard = shards.rows.groupBy("shard")
    together = max(1, shard_rows // _OUTLINE_ROWS)
    rows = by_shard.applyInArrow(
        lambda it: _outline(it), "vec_id long, embedding array<double>"
    )
    shard = F.expr(f"vec_id div {together * _OUTLINE_ROWS:d}").cast("int")
    return Shards(stored(rows).withColumn("shard", shard), -(-shards.count // together))


def _outline(shard: pa.Table) -> pa.Table:
    matrix = padded(shard.sort_by("vec_id").combine_chunks().to_batches()[0]).matrix
    starts = np.arange(_RANGES) * len(matrix) // _RANGES
    extremes = np.hstack(
        [np.maximum.reduceat(matrix, starts), np.minimum.reduceat(matrix, starts)]
    )
    offsets = matrix.shape[1] * np.arange(_OUTLINE_ROWS + 1)
    ids = _OUTLINE_ROWS * shard["shard"][0].as_py() + np.arange(_OUTLINE_ROWS)
    return pa.table(
        {"vec_id": ids, "embedding": arrays.list_array(extremes.ravel(), offsets)}
    )


def _shards_in_reach(
    scale: float, outlines: Vectors, asked: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per query, the first row of each outline whose bound reaches its floor, and those bounds."""
    extremes, queries = _weights(scale, outlines, asked)
    ranges = BlockIndex(extremes, 2)
    for query, floor in zip(queries, asked.floors, strict=True):
        bounds = ranges.bounds(query).reshape(-1, _RANGES).max(axis=1)
        yield _OUTLINE_ROWS * np.flatnonzero(bounds >= floor), bounds[bounds >= floor]


def _best_shard(
    scale: float, outlines: Vectors, asked: Vectors
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (best(*shards, 1) for shards in _shards_in_reach(scale, outlines, asked))


def _weights(scale: float, stock: Vectors, asked: Vectors) -> list[np.ndarray]:
    with np.errstate(over="ignore"):
        sides = [
            np.nan_to_num(np.floor(scale * side.matrix)) for side in (stock, asked)
        ]
    return _in_exact_type(*sides)


def _in_exact_type(weights: np.ndarray, queries: np.ndarray) -> list[np.ndarray]:
    """Whole numbers in the fastest type that holds every sum of their products exactly."""
    sides = weights, queries
    most, other = (max(1, int(np.abs(side).max())) for side in sides)
    for kind, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if most * other * weights.shape[1] < 1 << bits:
            return [side.astype(kind) for side in sides]
    return [np.frompyfunc(int, 1, 1)(side) for side in sides]


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _LONG.min + 1, _LONG.max)
    return scores.astype(np.int64)
