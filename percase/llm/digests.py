"""Incremental SHA-256 hashing of arbitrarily long texts that are stored in parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from percase.llm.tasks import Batches, map_batches

EMPTY_SHA256 = hashlib.sha256().hexdigest()

_ID_BITS_PER_PART = 16
_DIGESTS_PER_BATCH = 10_000


def concat_sha256(parts: DataFrame, key: str, separator: str) -> DataFrame:
    """Return the hex ``sha256`` of each ``key``'s ``text`` values, joined in ``part`` order.

    SHA-256 is inherently sequential, so a single task streams all parts of a key one at a time.
    """
    schema = StructType([parts.schema[key]]).add("sha256", "string")
    sorted_parts = parts.repartition(key).sortWithinPartitions(key, "part")
    hash_partition = partial(_hash_runs, separator.encode(), to_arrow_schema(schema))
    return map_batches(
        sorted_parts.select(key, F.col("text").cast("binary")), hash_partition, schema
    )


def id_list_sha256(members: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the hex ``sha256`` of each ``key``'s comma-separated integer ids, sorted ascending.

    Ids are bucketed by range so that sorting and string conversion run in parallel.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list(id_col)).cast("array<string>"), ","
    )
    part = F.shiftright(id_col, _ID_BITS_PER_PART).alias("part")
    return concat_sha256(
        members.groupBy(key, part).agg(joined_ids.alias("text")), key, ","
    )


def _hash_runs(separator: bytes, schema: pa.Schema, batches: Batches) -> Batches:
    digests = _digests(separator, batches)
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema)


def _digests(separator: bytes, batches: Batches) -> Iterator[tuple]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for key, group in groupby(rows, itemgetter(0)):
        hasher = hashlib.sha256(next(group)[1])
        for _, text in group:
            hasher.update(separator + text)
        yield key, hasher.hexdigest()
