"""Shuffle small records in packed binary blocks that stay large regardless of the task count.

Partitioning a batch directly across a million tasks would produce one block per record. Instead, a
sender partitions across at most ``FAN_OUT`` task ranges, and a task in each range buffers the
records it receives and repartitions them. Each hop is a shuffle; two reach sixteen million tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from percase.llm.arrays import mix64, run_offsets
from percase.llm.tasks import Batches, map_batches

# ``tag`` is caller-defined, for example a position, and must not be negative.
OCCURRENCE_DTYPE = np.dtype([("hash", "u8"), ("doc_id", "i8"), ("tag", "i8")])
SHUFFLE_BLOCK_SCHEMA = "task int, settled boolean, parcel binary"
FAN_OUT = 4_096

_DEALT_AT_ONCE = 500_000


@dataclass(frozen=True)
class ShuffleRouter:
    """Hash-partition records across ``tasks``, by ``doc_id`` if settled, else by the field ``key``.

    Each hop routes a record to a narrower range of tasks containing its destination; ``widths``
    holds the range size per hop. Routing depends only on the record and the sender's partition id,
    so a retried task sends every receiver the same records regardless of input order.
    """

    tasks: int
    key: str
    widths: tuple[int, ...]

    @classmethod
    def among(cls, num_tasks: int, key: str) -> ShuffleRouter:
        """Create a router with the fewest hops and roughly equal fan-out per hop."""
        hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_tasks)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= num_tasks)
        return cls(
            num_tasks,
            key,
            tuple(fan_out**hops_left for hops_left in reversed(range(hops))),
        )

    def pack(self, records: np.ndarray, *, settled: bool) -> pa.RecordBatch:
        """Serialize the records into one block per receiver of the next hop."""
        task_ids = self._receivers(
            records["doc_id" if settled else self.key].view(np.uint64)
        )
        order = np.argsort(task_ids, kind="stable")
        task_ids, offsets = task_ids[order], run_offsets(task_ids[order])
        # Store by byte plane so that the high bytes of ids and tags compress to almost nothing.
        planes = (
            records.take(order).view(np.uint8).reshape(-1, OCCURRENCE_DTYPE.itemsize).T
        )
        blocks = [planes[:, start:end].tobytes() for start, end in pairwise(offsets)]
        return pa.record_batch(
            {
                "task": pa.array(task_ids[offsets[:-1]], pa.int32()),
                "settled": np.full(len(blocks), settled),
                "parcel": pa.array(blocks, pa.binary()),
            }
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle the output of :meth:`pack` until each record is in its destination partition."""
        shuffled = blocks.repartitionById(self.tasks, "task")
        if len(self.widths) == 1:
            return shuffled
        next_router = replace(self, widths=self.widths[1:])
        return next_router.deliver(
            map_batches(shuffled, next_router.repack, SHUFFLE_BLOCK_SCHEMA)
        )

    def repack(self, batches: Batches) -> Batches:
        """Unpack the previous hop's blocks and repack their records for the next hop."""
        buffers = {True: [], False: []}
        sizes = {True: 0, False: 0}
        for settled, records in opened(batches):
            buffers[settled].append(records)
            sizes[settled] += len(records)
            if sizes[settled] >= _DEALT_AT_ONCE:
                yield self.pack(concat_records(buffers[settled]), settled=settled)
                buffers[settled], sizes[settled] = [], 0
        for settled, buffer in buffers.items():
            if buffer:
                yield self.pack(concat_records(buffer), settled=settled)

    def _receivers(self, keys: np.ndarray) -> np.ndarray:
        task_ids = mix64(keys) % np.uint64(self.tasks)
        width = self.widths[0]
        if width > 1:
            sender_id = context.partitionId() if (context := TaskContext.get()) else 0
            task_ids -= task_ids % width
            task_ids += sender_id % np.minimum(width, self.tasks - task_ids)
        return task_ids.astype(np.min_scalar_type(self.tasks))


def opened(batches: Batches) -> Iterator[tuple[bool, np.ndarray]]:
    """Deserialize each block and yield its ``settled`` flag and records."""
    for batch in batches:
        for settled, block in zip(
            batch["settled"].to_pylist(), batch["parcel"], strict=True
        ):
            planes = np.frombuffer(block.as_buffer(), np.uint8).reshape(
                OCCURRENCE_DTYPE.itemsize, -1
            )
            yield settled, planes.T.copy().view(OCCURRENCE_DTYPE).ravel()


def coalesce_records(record_arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small record arrays into batches large enough to pack."""
    buffer, size = [], 0
    for records in record_arrays:
        buffer.append(records)
        size += len(records)
        if size >= _DEALT_AT_ONCE:
            yield concat_records(buffer)
            buffer, size = [], 0
    if size:
        yield concat_records(buffer)


def concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays into a single array."""
    return np.concatenate([part.view(np.uint64) for part in parts]).view(
        OCCURRENCE_DTYPE
    )
