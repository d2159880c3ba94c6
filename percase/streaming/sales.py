"""Streaming jobs that process sale lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import SITE, SITE_WEEK, WEEK
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.numbers import (
    finite,
    round_even,
    sum_columns,
    sum_columns_or_zero,
)
from percase.operators.joins import resolve_dimension_stats, star_join
from percase.plans import star
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables
from percase.storage.folders import Output, save_table
from percase.storage.ledger import DeduplicationStore
from percase.storage.versioned import VersionedTable, batch_folder, by_quarter
from percase.streaming.run import REPLAY_FEED, Feed, StreamRun

_AMOUNT_FIELDS = "line_count bigint, sales double, cases double"


def stream_weekly_sales(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Incrementally aggregate weekly sales and cases for the main sites, including the open week.

    Late-arriving lines are always counted. Maintains ``stream_weekly_sales/table``.
    """
    run = StreamRun(spark, source, output, "stream_weekly_sales", feed)
    table = VersionedTable(
        run.folder / "table",
        f"week_start date, warehouse string, {_AMOUNT_FIELDS}",
        by_quarter(WEEK),
    )
    dimensions = resolve_dimension_stats(
        [
            star.days(run.tables, WEEK, where=F.col(WEEK) >= config.first_week),
            star.main_site_dimension(run.tables, config),
            star.customer_dimension(run.tables, config),
        ]
    )

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(SITE_WEEK).agg(*sum_columns(*star.AMOUNT_COLUMNS))

    def apply_batch(tables: Tables, batch_id: int) -> None:
        table.merge(
            batch_id, star.sale_amounts(tables["fact_sales"], dimensions), combine
        )

    sales_stream = run.open("fact_sales").drop(
        "product_key", "case_ship_weight", "loaded_at"
    )
    run.consume(apply_batch, fact_sales=sales_stream)
    return table.read().withColumn("is_closed", star.is_closed_week(config))


def stream_late_line_routing(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    feed: Feed = REPLAY_FEED,
    *,
    close_after_days: int = 10,
) -> DataFrame:
    """Aggregate each week's lines and cases as of its close, with late arrivals totaled separately.

    A week closes at midnight, ``close_after_days`` after its start. Lateness depends only on a
    line's ``loaded_at``. Maintains ``stream_late_line_routing/table`` and appends the full record
    of each late line to the sibling ``corrections`` folder.
    """
    run = StreamRun(spark, source, output, "stream_late_line_routing", feed)
    table = VersionedTable(
        run.folder / "table",
        "week_start date, warehouse string, on_time_lines bigint, on_time_cases double, "
        "late_lines bigint, late_cases double",
        by_quarter(WEEK),
    )
    is_late = F.col("line.loaded_at").cast("date") >= F.date_add(WEEK, close_after_days)
    cases = finite("line.shipped_cases")
    measures = {
        "on_time_lines": (~is_late).cast("long"),
        "on_time_cases": F.when(~is_late, cases),
        "late_lines": is_late.cast("long"),
        "late_cases": F.when(is_late, cases),
    }
    dimensions = resolve_dimension_stats(star.network_dimensions(run.tables))

    def apply_batch(tables: Tables, batch_id: int) -> None:
        line_struct = F.struct("*").alias("line")
        keyed_df = tables["fact_sales"].select("time_key", "warehouse_key", line_struct)
        lines_df = star_join(keyed_df, dimensions)
        corrections_df = lines_df.filter(is_late).select("line.*", *SITE_WEEK)
        changes_df = lines_df.withColumns(measures).drop("line")
        run_concurrently(
            spark,
            lambda: save_table(
                corrections_df, batch_folder(run.folder / "corrections", batch_id)
            ),
            lambda: table.merge(
                batch_id, changes_df, _make_sum_aggregator(SITE_WEEK, list(measures))
            ),
        )

    run.consume(apply_batch, fact_sales=run.open("fact_sales"))
    return table.read()


def stream_daily_sales_deduped(
    spark: SparkSession, source: Source, output: Output = None, feed: Feed = REPLAY_FEED
) -> DataFrame:
    """Deduplicate an at-least-once stream of sale lines and aggregate daily sales per site.

    Lines may arrive out of order and arbitrarily late. Duplicates share the same ``loaded_at``, so
    a batch is checked only against stored lines with the same load dates. Maintains
    ``stream_daily_sales_deduped/table`` and the sibling ``seen_lines`` folder.
    """
    run = StreamRun(spark, source, output, "stream_daily_sales_deduped", feed)
    table = VersionedTable(
        run.folder / "table",
        f"cal_date date, warehouse string, {_AMOUNT_FIELDS}",
        by_quarter("cal_date"),
    )
    dedup_store = DeduplicationStore(
        run.folder / "seen_lines", F.unix_date(F.col("loaded_at").cast("date"))
    )
    dimensions = resolve_dimension_stats(
        star.network_dimensions(run.tables, "cal_date")
    )

    def apply_batch(tables: Tables, batch_id: int) -> None:
        deduped_df = dedup_store.first_sightings(
            batch_id, star.with_finite_measures(tables["fact_sales"])
        )
        changes_df = star.sale_amounts(deduped_df, dimensions)
        table.merge(
            batch_id,
            changes_df,
            _make_sum_aggregator(["cal_date", SITE], star.AMOUNT_COLUMNS),
        )

    run.consume(apply_batch, fact_sales=run.open("fact_sales"))
    return table.read().withColumn("sales", round_even("sales", 2))


def _make_sum_aggregator(
    keys: Sequence[str], measures: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*keys).agg(*sum_columns_or_zero(*measures))
