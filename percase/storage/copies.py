"""Read-optimized copies of source tables, refreshed incrementally as source files change."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.operators.sizing import broadcast_if_small
from percase.sources.deliveries import (
    DELIVERY,
    SOURCE_FILE,
    DeliveryLog,
    delivery_folder,
)
from percase.sources.tables import SCHEMAS, Tables
from percase.storage.commits import CommitLog
from percase.storage.folders import Location


class IncrementalCopy:
    """A source table copied to a new layout one delivery at a time. Each row is written only once.

    Rows from source files that are later rewritten or deleted stay in storage but are filtered out
    on read. An interrupted refresh leaves the copy unchanged.

    Attributes:
        rows_folder: The data folder, partitioned by ``delivery``.
        schema: The source columns plus the source file and delivery lineage columns.
    """

    def __init__(self, folder: Location, tables: Tables, name: str) -> None:
        self.rows_folder = folder / "rows"
        self.schema = f"{SCHEMAS[name]}, {SOURCE_FILE} bigint, {DELIVERY} int"
        self._deliveries = DeliveryLog(folder / "deliveries", tables, name)
        self._log = CommitLog(folder)

    def refresh(self, write_delivery: Callable[[DataFrame, Location], None]) -> None:
        """Ingest source changes. ``write_delivery`` overwrites a given folder with the new rows."""
        delivery_number = len(self._log) + 1
        if (
            self._deliveries.record(delivery_number, revisable=True)
            or delivery_number == 1
        ):
            delivery_df = self._deliveries.rows(delivery_number, with_file=True)
            write_delivery(
                delivery_df, delivery_folder(self.rows_folder, delivery_number)
            )
            has_withdrawn_files = (
                delivery_number > 1
                and not self._deliveries.withdrawn(1, delivery_number).isEmpty()
            )
            self._log.append({"hides_rows": has_withdrawn_files})

    def current(self, stored_df: DataFrame) -> DataFrame:
        """Filter rows read from ``rows_folder`` to the source snapshot as of the last refresh."""
        df = stored_df.filter(F.col(DELIVERY) <= len(self._log))
        if self._log.last().get("hides_rows"):
            withdrawn_files = broadcast_if_small(
                self._deliveries.withdrawn(1, len(self._log))
            )
            df = df.join(withdrawn_files, [SOURCE_FILE, DELIVERY], "left_anti")
        return df.drop(SOURCE_FILE, DELIVERY)
