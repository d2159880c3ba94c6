"""Path, output and checkpoint helpers for the cluster's shared file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d{5}-|\w+=")


@dataclass(frozen=True)
class Location:
    """A file or folder on a Hadoop-compatible file system. Use ``/`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    @property
    def uri_path(self) -> str:
        """Like :attr:`uri`, but without percent-encoding."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        """Read a small metadata file as UTF-8 text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def head(self, size: int) -> bytes:
        """Read the first ``size`` bytes of this file or the folder's first non-empty data file."""
        if not self.is_file():
            heads = (
                (self / name).head(size) for name in self.names() if name[0] not in "_."
            )
            return next(filter(None, heads), b"")
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this folder."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()
        if target.exists() or not self._file_system.rename(
            temp_file._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} was written by another run")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)


Output = str | Location | None


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the cluster's configured folder for checkpoints and intermediate data.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="percase-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return Location(spark, path)


def resolve_output_folder(spark: SparkSession, output: Output = None) -> Location:
    """Return the given output folder, defaulting to a new one inside the shared folder."""
    if output is None:
        return get_shared_folder(spark) / f"percase-{uuid.uuid4().hex}"
    return output if isinstance(output, Location) else Location(spark, str(output))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so downstream steps read only what they need."""
    return save_table(rows, resolve_output_folder(rows.sparkSession))


def require_replaceable(target: Location) -> None:
    """Raise if ``target`` is non-empty and does not look like previous Spark output."""
    is_output = (target / "_SUCCESS").exists() or (target / "_temporary").exists()
    if not is_output and not all(map(_SPARK_OUTPUT_PATTERN.match, target.names())):
        raise FileExistsError(f"{target.path} is not the output of an earlier run")


def replace_output(writer: DataFrameWriter, target: Location) -> None:
    """Fully overwrite any previous output at ``target``. Refuse to overwrite anything else."""
    require_replaceable(target)
    writer.save(target.path, mode="overwrite", partitionOverwriteMode="static")


def save_table(rows: DataFrame, target: Location) -> DataFrame:
    """Overwrite the Parquet table at ``target`` and return the stored copy."""
    replace_output(rows.write.format("parquet"), target)
    return load_table(target, rows.schema)


def load_table(source: Location, schema: StructType | str) -> DataFrame:
    """Read the Parquet table at ``source``, raising if it does not exist."""
    return source.spark.read.schema(schema).parquet(source.path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    )
