"""Transfer headers and lines bucketed by shipment key for shuffle-free joins."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.operators.joins import (
    SALT_COLUMN,
    find_hot_keys,
    with_all_salts,
    with_salt,
)
from percase.operators.sizing import estimate_size_bytes
from percase.plans.extract import publish_transfers, pivot_weekly_transfers
from percase.plans.shipments import SHIPMENT_KEY, outbound_amounts_from_joined
from percase.session import run_concurrently
from percase.sources.deliveries import DELIVERY
from percase.sources.tables import Source, Tables
from percase.storage.buckets import Bucketing
from percase.storage.commits import CommitLog
from percase.storage.copies import IncrementalCopy
from percase.storage.folders import Location, Output, resolve_output_folder

STORE_FOLDER = "shipments"
BUCKET_BYTES = 256 * 2**20
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000

_SALT_FUNCTIONS = {"transfer_detail": with_salt, "transfer_header": with_all_salts}


def bucketed_transfers_extract(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Build the weekly transfer extract from a bucketed store, shuffling each line only once.

    Incrementally loads changed source files into ``shipments`` and writes ``weekly_transfers.csv``.
    ``buckets`` is fixed on the first run and defaults to a count derived from the input size.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    store = ShipmentStore(tables, folder / STORE_FOLDER)
    store.refresh(buckets)
    outbound = outbound_amounts_from_joined(store.matched_lines(), tables, config)
    return publish_transfers(
        pivot_weekly_transfers(outbound, tables, config), folder, config
    )


class ShipmentStore:
    """Co-bucketed transfer header and detail tables, each sorted by shipment key.

    Shipments that would fill half a bucket when the store is created are treated as hot keys. To
    avoid join skew, their lines are salted across all buckets and their headers replicated to each.
    """

    def __init__(self, tables: Tables, folder: Location) -> None:
        self._tables = tables
        self._layout = CommitLog(folder)
        self._copies = {
            name: IncrementalCopy(folder / name, tables, name)
            for name in _SALT_FUNCTIONS
        }

    def refresh(self, buckets: int | None = None) -> None:
        """Incrementally load both source tables. Supports late-arriving headers."""
        if not self._layout:
            lines = self._tables["transfer_detail"]
            estimated_buckets = min(
                estimate_size_bytes(lines) // BUCKET_BYTES, MAX_BUCKETS
            )
            buckets = buckets or max(
                estimated_buckets, self._tables.spark.sparkContext.defaultParallelism
            )
            hot_keys = find_hot_keys(lines, SHIPMENT_KEY, buckets)
            self._layout.append(
                {"id": uuid.uuid4().hex, "buckets": buckets, "salted": hot_keys}
            )
        layout = self._layout.last()
        if buckets not in (None, layout["buckets"]):
            raise ValueError(
                f"the store has {layout['buckets']} buckets; use a new folder"
            )

        def write_bucketed(name: str, df: DataFrame, target: Location) -> None:
            salted_df = _SALT_FUNCTIONS[name](
                df, SHIPMENT_KEY, layout["salted"], layout["buckets"]
            )
            self._bucketing().write(salted_df, target)

        refresh_tasks = [
            partial(table_copy.refresh, partial(write_bucketed, name))
            for name, table_copy in self._copies.items()
        ]
        run_concurrently(self._tables.spark, *refresh_tasks)

    def matched_lines(self) -> DataFrame:
        """Inner join lines to their headers using a bucketed sort-merge join."""
        lines, headers = map(self._table, _SALT_FUNCTIONS)
        return lines.join(headers.hint("merge"), [SHIPMENT_KEY, SALT_COLUMN]).drop(
            SALT_COLUMN
        )

    def _table(self, name: str) -> DataFrame:
        table_copy = self._copies[name]
        catalog_table_name = f"percase_{name}_{self._layout.last()['id']}"
        schema = f"{SALT_COLUMN} int, {table_copy.schema}"
        return table_copy.current(
            self._bucketing().read(
                table_copy.rows_folder, schema, DELIVERY, catalog_table_name
            )
        )

    def _bucketing(self) -> Bucketing:
        return Bucketing((SHIPMENT_KEY, SALT_COLUMN), self._layout.last()["buckets"])
