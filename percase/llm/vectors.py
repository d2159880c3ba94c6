"""Searching vectors in shards. A task indexes its shard once, and queries stream through it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from percase.llm import arrays
from percase.llm.corpus import unique_rows
from percase.llm.running_totals import with_total_before
from percase.llm.scratch import Scratch, stored
from percase.llm.tasks import Batches, map_batches

SHARD_ROWS = 16_384
# A shard with more queries than this is copied to several tasks. It bounds their time, not memory.
QUERIES_PER_TASK = 262_144
NO_FLOOR = np.iinfo(np.int64).min

_QUERIES_AT_ONCE = 4_096
_STOCK = -1


class Vectors(NamedTuple):
    """Ascending ids, their vectors as rows of doubles, and the least score that each asks for."""

    ids: np.ndarray
    matrix: np.ndarray
    floors: np.ndarray


# Takes a block of queries. Gives, for each, rows of one shard and their scores.
BlockSearch = Callable[[Vectors], Iterable[tuple[np.ndarray, np.ndarray]]]


class Search(NamedTuple):
    """What opens a shard for searching, the type of its scores, and a task's share of queries."""

    open_shard: Callable[[Vectors], BlockSearch]
    score_type: pa.DataType
    query_rows: int


def finite_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector is there and wholly finite."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return rows.select(F.col("vec_id").cast("long"), "embedding").filter(finite)


def unique_vectors(rows: DataFrame) -> tuple[DataFrame, int]:
    """One row for each id, with its greatest vector, and their number."""
    unique = unique_rows(rows, "vec_id", "embedding", F.size("embedding"))
    return unique.rows, unique.count


@dataclass(frozen=True)
class Shards:
    """``vec_id`` and ``embedding`` of vectors, each with a ``shard`` below ``count``.

    Both ways of asking give ``query_id``, ``vec_id`` and ``score`` of what each shard finds. A
    query may have a ``floor``, which is handed to the search.
    """

    rows: DataFrame
    count: int

    @classmethod
    def dealt(cls, vectors: DataFrame, shard_rows: int) -> Shards:
        """Shards by a hash of the id, so that each is a fair sample of the whole."""
        rows, total = unique_vectors(vectors)
        count = _parts(total, shard_rows)
        return cls(rows.withColumn("shard", _own("shard", F.lit(count))), count)

    @classmethod
    def ranged(cls, vectors: DataFrame, shard_rows: int) -> Shards:
        """Shards of ``shard_rows`` consecutive ids."""
        rows, total = unique_vectors(vectors)
        if total <= shard_rows:
            return cls(rows.withColumn("shard", F.lit(0)), 1)
        with Scratch(rows.sparkSession) as scratch:
            numbered = with_total_before(rows, "row", F.lit(1), ["vec_id"], scratch)
            shard = F.expr(f"row div {shard_rows:d}").cast("int").alias("shard")
            rows = stored(numbered.select("vec_id", "embedding", shard))
        return cls(rows, _parts(total, shard_rows))

    def ask_all(self, queries: DataFrame, count: int, search: Search) -> DataFrame:
        """Put each of ``count`` queries to every shard."""
        visitors = F.lit(count).alias("visitors")
        visits = queries.select("*", _every(F.lit(self.count)).alias("shard"), visitors)
        tasks = self.count * _parts(count, search.query_rows)
        return self._answers(self.rows.select("*", visitors), visits, search, tasks)

    def ask(self, visits: DataFrame, search: Search) -> DataFrame:
        """Put each query to the ``shard`` that it names. Other shards are not searched.

        ``visits`` is read twice, once without its vectors.
        """
        loads = stored(visits.groupBy("shard").agg(F.count("*").alias("visitors")))
        turns = _turns(search.query_rows)
        tasks = max(self.count, loads.agg(F.zeroifnull(F.sum(turns))).head()[0])
        stock, visits = (side.join(loads, "shard") for side in (self.rows, visits))
        return self._answers(stock, visits, search, tasks)

    def _answers(
        self, stock: DataFrame, visits: DataFrame, search: Search, tasks: int
    ) -> DataFrame:
        """A shard's ``visitors`` take turns. In each, its vectors come before the queries."""
        turns = _turns(search.query_rows)
        blocks = F.greatest(
            F.ceil(F.col("visitors") / turns / _QUERIES_AT_ONCE), F.lit(1)
        )
        stock = stock.withColumn("turn", _every(turns))
        stock = stock.withColumns(
            {"block": F.lit(_STOCK), "floor": F.lit(None).cast("long")}
        )
        visits = visits.withColumns(
            {"turn": _own("turn", turns), "block": _own("block", blocks)}
        )
        tile = (F.col("turn").cast("long") * self.count + F.col("shard")).alias("tile")
        lined_up = (
            stock.unionByName(visits, allowMissingColumns=True)
            .select(tile, "block", "vec_id", "embedding", "floor")
            .repartitionById(tasks, (F.col("tile") % tasks).cast("int"))
            .sortWithinPartitions("tile", "block", "vec_id")
        )
        found = {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": search.score_type,
        }
        step = partial(_answer, search.open_shard, pa.schema(found))
        return map_batches(lined_up, step, from_arrow_schema(pa.schema(found)))


def top_ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best answers."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = found.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _parts(total: int, size: int) -> int:
    return max(1, -(-total // size))


def _turns(query_rows: int) -> Column:
    return F.greatest(F.ceil(F.col("visitors") / query_rows), F.lit(1)).cast("int")


def _own(purpose: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(purpose), "vec_id"), parts).cast("int")


def _every(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))


def _answer(
    open_shard: Callable[[Vectors], BlockSearch], schema: pa.Schema, batches: Batches
) -> Batches:
    open_tile = stock = search = None
    for (tile, block), runs in groupby(_runs(batches), itemgetter(0)):
        rows = pa.concat_batches([run for _, run in runs])
        if block == _STOCK:
            open_tile, stock = tile, padded(rows)
            search = open_shard(stock)
        elif tile == open_tile:
            # Components beyond the shard's widest vector would only meet zeros.
            asked = padded(rows, stock.matrix.shape[1])
            found, scores = zip(*search(asked), strict=True)
            query_ids = np.repeat(asked.ids, list(map(len, found)))
            columns = [
                query_ids,
                stock.ids[np.concatenate(found)],
                np.concatenate(scores),
            ]
            yield pa.record_batch(columns, schema=schema)


def _runs(batches: Batches) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        blocks = batch["block"].to_numpy()
        edges = np.union1d(arrays.run_offsets(tiles), arrays.run_offsets(blocks))
        for start, end in pairwise(edges.tolist()):
            yield (tiles[start], blocks[start]), batch[start:end]


def padded(rows: pa.RecordBatch, width: int | None = None) -> Vectors:
    """The vectors padded with zeros or cut to ``width``, by default that of the widest."""
    values, offsets = arrays.flat_lists(rows["embedding"])
    widest = max(width or 1, np.diff(offsets).max())
    matrix = np.zeros((len(rows), widest))
    matrix[np.arange(widest) < np.diff(offsets)[:, None]] = values
    floors = (
        rows["floor"]
        if "floor" in rows.column_names
        else pa.nulls(len(rows), pa.int64())
    )
    ids = rows["vec_id"].to_numpy()
    floors = floors.fill_null(NO_FLOOR).to_numpy()
    return Vectors(ids, np.ascontiguousarray(matrix[:, :width]), floors)


def best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of highest score with their scores, best first, ties to the smaller row."""
    if len(rows) > k:
        contenders = scores >= np.partition(scores, -k)[-k]
        rows = rows[contenders]
        scores = scores[contenders]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
