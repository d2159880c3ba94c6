"""Finalize weekly aggregates by event time (sale date) and record late data as corrections.

Spark aggregates open weeks in a watermarked window and emits each week once, in the micro-batch
after the one that closed it. The aggregation drops late rows, so the raw lines are also unioned
with its output, and the batch writer uses the same watermark to identify the late ones.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from percase.columns import SITE, SITE_WEEK, WEEK
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.dates import week_start
from percase.functions.numbers import round_even, sum_columns_or_zero
from percase.operators.joins import (
    MAX_HOT_KEYS,
    Dimension,
    resolve_dimension_stats,
    star_join,
)
from percase.operators.layout import conform_to_schema
from percase.plans import star
from percase.session import run_concurrently
from percase.sources.tables import SCHEMAS, Source, Tables
from percase.storage.commits import CommitLog
from percase.storage.folders import (
    Location,
    Output,
    checkpoint,
    empty_table,
    load_table,
    save_table,
)
from percase.storage.versioned import batch_folder
from percase.streaming.run import REPLAY_FEED, Feed, StreamRun

ENTRY_SCHEMA = (
    "week_start date, warehouse string, batch_start date, entry_kind string, line_count bigint, "
    "sales double, cases double"
)
CORRECTION_SCHEMA = f"{SCHEMAS['fact_sales']}, week_start date, warehouse string"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # By default, a window still accepts rows from the micro-batch that emits it.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Spark would not run a no-data batch after a restart, so marker files trigger one instead.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# Spark's initial watermark. The epoch is a Thursday, three days before the start of a week.
_EPOCH = date(1970, 1, 1)


def stream_week_close(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    feed: Feed = REPLAY_FEED,
    *,
    period: str = "quarter",
    state_partitions: int | None = None,
) -> DataFrame:
    """Publish each week's totals per site once when it closes, followed by any corrections.

    A week closes for all sites after the first batch containing a sale from a later week. A replay
    runs one batch per ``period`` (week, month, quarter or year) of load dates, oldest first, and
    ``batch_start`` is the batch's earliest load date truncated to that period. ``state_partitions``
    is fixed by the first run and defaults to one per core. Appends totals to
    ``stream_week_close/entries`` and the full late-arriving rows to the sibling ``corrections``.
    """
    run = StreamRun(spark, source, output, "stream_week_close", feed)
    store = ClosedWeekStore(run.folder)
    dimensions = _build_dimensions(run.tables, config)
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}

    def run_query(sales_df: DataFrame) -> None:
        sales_df = sales_df.unionByName(store.notices(), allowMissingColumns=True)
        line_struct = F.struct(*sales_df.columns).alias("line")
        fact_df = sales_df.select(
            "time_key", "warehouse_key", line_struct, *star.line_amounts()
        )
        enriched_df = star_join(fact_df, dimensions)
        combined_df = _aggregate_closed_weeks(enriched_df).unionByName(
            enriched_df, allowMissingColumns=True
        )
        run.follow(combined_df, partial(store.take_batch, period=period), settings)

    for sales_df in run.open_by_period("fact_sales", "loaded_at", period):
        run_query(sales_df)
    if not feed.interval:
        run_query(run.open_idle("fact_sales"))
    return store.entries()


class ClosedWeekStore:
    """Append-only tables for closed weeks, with one commit per micro-batch."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._log = CommitLog(folder)

    def entries(self) -> DataFrame:
        """Return one ``close`` per closed week and site, plus one ``correction`` per late batch."""
        return self._read("entries", ENTRY_SCHEMA)

    def corrections(self) -> DataFrame:
        """Return the sales lines that arrived after their week closed, with their week and site."""
        return self._read("corrections", CORRECTION_SCHEMA)

    def notices(self) -> DataFrame:
        """Return an empty stream that triggers an extra micro-batch after any that closes weeks."""
        markers_df = self._folder.spark.readStream.text(
            (self._folder / "notices" / "after-*").path
        )
        return markers_df.filter(F.lit(False)).drop("value")

    def take_batch(self, batch_df: DataFrame, batch_id: int, period: str) -> None:
        """Append the weeks closed by the previous batch and the late rows in this batch."""
        prev_commit = (
            self._log[batch_id - 1] if batch_id else {"latest_sale": _EPOCH.isoformat()}
        )
        watermark = date.fromisoformat(prev_commit["latest_sale"])
        is_close = F.col("cal_date").isNull()
        is_late = F.date_add(week_start("cal_date"), 7) <= watermark
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            F.greatest(F.max("cal_date"), F.lit(watermark))
            .cast("string")
            .alias("latest_sale"),
            _period_start(F.min("line.loaded_at"), period)
            .cast("string")
            .alias("batch_start"),
            F.count_if(is_close).alias("closes"),
            F.count_if(is_late).alias("late_lines"),
        )
        # Materialize even an already committed batch, or Spark will not advance its state.
        output_df = checkpoint(observed_df.filter(is_close | is_late))
        if batch_id < len(self._log):
            return
        commit = observation.get
        late_df = output_df.filter(~is_close)
        corrections_df = late_df.groupBy(SITE_WEEK).agg(
            *sum_columns_or_zero(*star.AMOUNT_COLUMNS)
        )
        entries_df = _entries(
            output_df.filter(is_close), "close", prev_commit.get("batch_start")
        ).union(_entries(corrections_df, "correction", commit["batch_start"]))
        tables = (
            {"entries": entries_df} if commit["closes"] or commit["late_lines"] else {}
        )
        if commit["late_lines"]:
            tables["corrections"] = late_df.select("line.*", *SITE_WEEK)
        append_tasks = [
            partial(self._append, batch_id, *table) for table in tables.items()
        ]
        run_concurrently(batch_df.sparkSession, *append_tasks)

        marker_dir = self._folder / "notices"
        marker_name = f"after-{batch_id}"
        if (
            commit["latest_sale"] != prev_commit["latest_sale"]
            and not (marker_dir / marker_name).exists()
        ):
            marker_dir.publish(marker_name, commit["latest_sale"])
        self._log.append(commit)

    def _append(self, batch_id: int, table: str, df: DataFrame) -> None:
        save_table(df, batch_folder(self._folder / table, batch_id))

    def _read(self, table: str, schema: str) -> DataFrame:
        if not (self._folder / table).exists():
            return empty_table(self._folder.spark, schema)
        df = load_table(self._folder / table, f"{schema}, batch bigint")
        return df.filter(F.col("batch") < len(self._log)).drop("batch")


def _build_dimensions(tables: Tables, config: ReportConfig) -> list[Dimension]:
    """Build the date and site dimensions, salting the configured sites if too many to broadcast."""
    date_dim, site_dim = resolve_dimension_stats(
        [star.days(tables, "cal_date", WEEK), star.network_site_dimension(tables)]
    )
    if not site_dim.is_small:
        hot_sites = site_dim.rows.filter(F.col(SITE).isin(*config.sites)).head(
            MAX_HOT_KEYS
        )
        site_dim = replace(site_dim, hot=tuple(row[site_dim.key] for row in hot_sites))
    return [date_dim, site_dim]


def _aggregate_closed_weeks(sales_df: DataFrame) -> DataFrame:
    sold_at = F.timestamp_seconds(F.unix_date("cal_date").cast("long") * 86_400)
    return (
        sales_df.select(*SITE_WEEK, *star.AMOUNT_COLUMNS, sold_at.alias("sold_at"))
        .withWatermark("sold_at", "0 days")
        .groupBy(F.window("sold_at", "7 days", startTime="3 days"), *SITE_WEEK)
        .agg(*sum_columns_or_zero(*star.AMOUNT_COLUMNS))
        .drop("window")
    )


def _period_start(loaded_at: Column, period: str) -> Column:
    return F.trunc(loaded_at.cast("date"), period)


def _entries(
    totals_df: DataFrame, entry_kind: str, batch_start: str | None
) -> DataFrame:
    metadata_cols = {
        "entry_kind": F.lit(entry_kind),
        "batch_start": F.lit(batch_start).cast("date"),
    }
    return conform_to_schema(
        totals_df.withColumns({**metadata_cols, "sales": round_even("sales", 2)}),
        ENTRY_SCHEMA,
    )
