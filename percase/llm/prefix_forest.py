"""Approximate nearest neighbours from a forest of hash prefixes (Bawa et al., 2005)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.llm import arrays
from percase.llm.vectors import (
    QUERIES_PER_TASK,
    SHARD_ROWS,
    Search,
    Shards,
    Vectors,
    best,
    finite_vectors,
    top_ranked,
    unique_vectors,
)

_BITS = 32
# For each prefix length from 0 to all bits, the bits of a hash string that lie beyond it.
_BEYOND = ((1 << np.arange(_BITS, -1, -1)) - 1).astype(np.uint32)
_PROBED_AT_ONCE = 256


def approximate_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    trees: int = 192,
    target_recall: float = 0.95,
    calibration_queries: int = 128,
    shard_rows: int = SHARD_ROWS,
    query_rows: int = QUERIES_PER_TASK,
    seed: int = 0,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the largest inner products found.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Every vector is
    indexed, in the forest of its shard, which a task builds once for up to ``query_rows`` queries.
    A query descends to its longest prefix match and ascends in all trees at once until it has
    enough candidates, which are then scored exactly, as doubles. How many are enough is measured:
    the fewest with which up to ``calibration_queries`` of the task's queries reach
    ``target_recall`` against brute force on the shard.

    A query never finds its own id, and ties go to the smaller id. Vectors that are null, empty or
    zero, hold a null or non-finite component, or have no id take no part. Shorter vectors are
    padded with zeros. Rows with the same id count once, with their greatest vector. If either table
    is empty, there are no rows.
    """
    if trees < 1 or calibration_queries < 1 or not 0 < target_recall <= 1:
        raise ValueError(
            "expected a tree or more, a query or more, and a recall in (0, 1]"
        )
    if min(k, shard_rows, query_rows) < 1:
        raise ValueError(
            "k, the size of a shard and a task's share of queries must be positive"
        )
    vectors, queries = (
        finite_vectors(side).filter(F.exists("embedding", lambda x: x != 0))
        for side in (vectors, queries)
    )
    open_shard = partial(
        _ShardSearch, k, trees, target_recall, calibration_queries, seed
    )
    shards = Shards.dealt(vectors, shard_rows)
    search = Search(open_shard, pa.float64(), query_rows)
    return top_ranked(shards.ask_all(*unique_vectors(queries), search), k)


class PrefixForest:
    """Per tree, the vectors' strings of hyperplane signs as a sorted array.

    The vectors under a prefix are a range of that array. One more component brings all vectors to
    the same norm, so that a larger inner product means a smaller angle.
    """

    def __init__(self, matrix: np.ndarray, trees: int, seed: int) -> None:
        matrix = matrix / np.abs(matrix).max()
        norms = np.einsum("ij,ij->i", matrix, matrix)
        lifted = np.column_stack([matrix, np.sqrt(norms.max() - norms)])
        planes = np.random.default_rng(seed).standard_normal(
            (trees, lifted.shape[1], _BITS)
        )
        self._planes = np.linalg.qr(planes)[0] if lifted.shape[1] >= _BITS else planes
        strings = self._strings(lifted)
        self._rows = np.argsort(strings, axis=1).astype(np.int32)
        self._sorted = np.take_along_axis(strings, self._rows, axis=1)

    def _strings(self, matrix: np.ndarray) -> np.ndarray:
        signs = (matrix @ planes[: matrix.shape[1]] > 0 for planes in self._planes)
        return np.stack([np.packbits(tree).view(">u4") for tree in signs]).astype(
            np.uint32
        )

    def candidates(self, queries: np.ndarray, entries: int) -> Iterator[np.ndarray]:
        """Per query, the rows under the longest prefixes that hold ``entries`` over all trees."""
        trees, size = self._rows.shape
        for first in range(0, len(queries), _PROBED_AT_ONCE):
            starts, counts = self._ascend(
                queries[first : first + _PROBED_AT_ONCE], entries
            )
            for start, count in zip(
                starts + size * np.arange(trees), counts, strict=True
            ):
                found = np.zeros(size, bool)
                found[self._rows.take(arrays.ranges(start, count))] = True
                yield np.flatnonzero(found)

    def _ascend(
        self, queries: np.ndarray, entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The start and size of each query's range in each tree. The last level may stop early."""
        strings = self._strings(queries)
        depths = self._descend(strings)
        starts, counts = np.zeros((2, len(queries), len(strings)), np.int64)
        short = np.arange(len(queries))
        missing = np.full(len(queries), entries)
        while len(short):
            for tree, keys in enumerate(self._sorted):
                wanted = strings[tree, short]
                beyond = _BEYOND[depths[short]]
                start = np.searchsorted(keys, wanted & ~beyond)
                count = np.searchsorted(keys, wanted | beyond, "right") - start
                missing[short] -= count - counts[short, tree]
                starts[short, tree], counts[short, tree] = start, count
                short = short[missing[short] > 0]
            short = short[depths[short] > 0]
            depths[short] -= 1
        return starts, counts

    def _descend(self, strings: np.ndarray) -> np.ndarray:
        """Each query's longest prefix match in any tree. It is with a neighbour in sorted order."""
        least = np.full(strings.shape[1], _BEYOND[0])
        for keys, wanted in zip(self._sorted, strings, strict=True):
            neighbours = keys.take(
                np.searchsorted(keys, wanted) - [[0], [1]], mode="clip"
            )
            least = np.minimum(least, (neighbours ^ wanted).min(axis=0))
        return _BITS - np.frexp(least)[1]


class _ShardSearch:
    """One shard's forest. The first block of queries, a fair sample of them all, calibrates it."""

    def __init__(
        self, k: int, trees: int, recall: float, sample: int, seed: int, stock: Vectors
    ) -> None:
        self._k = k
        self._recall = recall
        self._sample = sample
        self._seed = seed
        self._stock = stock
        self._forest = PrefixForest(stock.matrix, trees, seed)
        # With this many entries over all trees, some tree holds k rows besides the query's own.
        self._entries = trees * (k + 1)
        self._calibrated = False

    def __call__(self, asked: Vectors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not self._calibrated:
            self._calibrate(asked)
        for number, rows in enumerate(
            self._forest.candidates(asked.matrix, self._entries)
        ):
            yield _nearest(
                self._stock, rows, asked.ids[number], asked.matrix[number], self._k
            )

    def _calibrate(self, asked: Vectors) -> None:
        chosen = np.random.default_rng(self._seed).permutation(len(asked.ids))[
            : self._sample
        ]
        queries = asked.matrix[chosen]
        everything = np.arange(len(self._stock.ids))
        truth = [
            _nearest(self._stock, everything, query_id, query, self._k)[0]
            for query_id, query in zip(asked.ids[chosen], queries, strict=True)
        ]
        entries = self._entries
        while (
            reached := _recall(self._forest.candidates(queries, entries), truth)
        ) < self._recall:
            entries += entries if reached < 0.8 * self._recall else entries // 4 + 1
        self._entries, self._calibrated = entries, True


def _recall(candidates: Iterator[np.ndarray], truth: list[np.ndarray]) -> float:
    found = np.concatenate(list(map(arrays.find, candidates, truth))) >= 0
    return found.mean() if len(found) else 1.0


def _nearest(
    stock: Vectors, rows: np.ndarray, query_id: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = rows[stock.ids[rows] != query_id]
    # Unlike a BLAS product, einsum rounds every row alike, so copies of a vector tie exactly.
    return best(rows, np.einsum("ij,j->i", stock.matrix.take(rows, axis=0), query), k)
