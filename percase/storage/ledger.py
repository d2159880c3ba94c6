"""Streaming deduplication state, stored as Parquet so that it never has to expire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from percase.storage.folders import Location, checkpoint, save_table

BUCKETS = 4_096
# Compact this many folders with equal batch counts into one, keeping the folder count logarithmic.
FAN_IN = 8

_BUCKET = "_bucket"


class DeduplicationStore:
    """Stores the distinct rows of a stream's batches, whose IDs are consecutive from 0.

    Files are sorted by bucket, so a batch reads only the row groups and pages for its own buckets.
    After compaction, the store deletes input folders that it wrote, but not those of earlier runs.

    Args:
        folder: The store's root folder.
        bucket: An integer expression computed per row. It should have low cardinality per batch.
    """

    def __init__(self, folder: Location, bucket: Column) -> None:
        self._folder = folder
        self._bucket = F.zeroifnull(F.pmod(bucket, BUCKETS)).cast("int")
        self._own: set[range] = set()

    def first_sightings(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Store and return the distinct rows not seen in any earlier batch. Nulls compare equal.

        Replaying the last batch, as happens after a restart, returns the same rows.
        """
        new_df = checkpoint(df.distinct().withColumn(_BUCKET, self._bucket))
        if batch_id:
            seen_df = self._read(_compaction_ranges(batch_id), new_df.schema)
            buckets = [
                str(row[0]) for row in new_df.select(_BUCKET).distinct().collect()
            ]
            new_df = new_df.subtract(
                seen_df.filter(f"{_BUCKET} IN ({', '.join(buckets) or 'NULL'})")
            )
        return self._write(range(batch_id, batch_id + 1), new_df).drop(_BUCKET)

    def _read(self, spans: list[range], schema: StructType) -> DataFrame:
        for span in spans:
            if len(span) > 1 and not (self._location(span) / "_SUCCESS").exists():
                self._merge(span, schema)
        paths = [self._location(span).path for span in spans]
        return self._folder.spark.read.schema(schema).parquet(*paths)

    def _merge(self, span: range, schema: StructType) -> None:
        size = len(span) // FAN_IN
        subspans = [range(start, start + size) for start in span[::size]]
        df = self._read(subspans, schema)
        self._write(span, df.repartitionByRange(_BUCKET, F.xxhash64(*df.columns)))
        for subspan in self._own.intersection(subspans):
            self._location(subspan).remove()
        self._own.difference_update(subspans)

    def _write(self, span: range, df: DataFrame) -> DataFrame:
        self._own.add(span)
        return save_table(df.sortWithinPartitions(_BUCKET), self._location(span))

    def _location(self, span: range) -> Location:
        return self._folder / f"batches-{span[0]}-{span[-1]}"


def _compaction_ranges(batches: int) -> list[range]:
    """Split ``range(batches)`` into the fewest ranges whose lengths are powers of ``FAN_IN``."""
    spans, size = [], 1
    while batches:
        if batches % (size * FAN_IN):
            spans.append(range(batches - size, batches))
            batches -= size
        else:
            size *= FAN_IN
    return spans
