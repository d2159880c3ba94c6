"""Run this package's NumPy functions inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache, wraps
from importlib.resources import files
from types import SimpleNamespace
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from percase.llm.arrays import slice_by_size
from percase.storage.folders import resolve_output_folder

Batches = Iterable[pa.RecordBatch]
Source = TypeVar("Source")
Built = TypeVar("Built")

# Bytes of text per vectorized call. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORKER_CACHE = SimpleNamespace(key=None, value=None, asked=False)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the workers first."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: _run_task(func, batches), schema)


def _run_task(func: Callable[[Batches], Batches], batches: Batches) -> Batches:
    _WORKER_CACHE.asked = False
    yield from func(batches)
    if not _WORKER_CACHE.asked:
        _WORKER_CACHE.key = _WORKER_CACHE.value = None
    pa.default_memory_pool().release_unused()


def kept_by_worker(build: Callable[[Source], Built]) -> Callable[[Source], Built]:
    """Cache one large object per worker until a ``map_batches`` task finishes without using it."""

    @wraps(build)
    def get_or_build(source: Source) -> Built:
        if _WORKER_CACHE.key != (build, source):
            _WORKER_CACHE.value, _WORKER_CACHE.key = build(source), (build, source)
        _WORKER_CACHE.asked = True
        return _WORKER_CACHE.value

    return get_or_build


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: pa.DataType,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to ``text`` and any extra columns, in size-bounded chunks."""
    prepare_workers(SparkSession.active())

    def apply_in_chunks(*columns):
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in _text_batch_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))(text, *extra_cols)


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches to bound their total ``text`` size. Individual texts are never split."""
    for batch in batches:
        for chunk in _text_batch_slices(batch["text"]):
            yield batch[chunk]


def _text_batch_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = (
        texts.value_lengths()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slice_by_size(sizes.fill_null(0).to_numpy(), CHUNK_BYTES)


def compute_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return ``ceil(total_size / partition_size)``, or the shuffle partition count if greater."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-total_size // partition_size),
    )


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors and limit the Arrow batch size unless already configured.

    Spark's default allows text batches of up to 64 MB, and the JVM and each Python worker would
    both hold several copies in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        stack = [("percase", files("percase"))]
        while stack:
            name, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith((".py", ".sql")):
                zip_file.writestr(name, entry.read_bytes())
    folder = resolve_output_folder(spark)
    name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.publish(name, archive.getvalue())
    spark.sparkContext.addPyFile((folder / name).uri)
