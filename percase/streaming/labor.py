"""Streaming jobs that ingest payroll files and time clock exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import RAW_GOAL, SITE_WEEK, WEEK
from percase.functions.numbers import (
    safe_divide,
    round_even,
    sum_or_zero,
    sum_columns_or_zero,
)
from percase.operators.goals import goal_status
from percase.operators.joins import resolve_dimension_stats
from percase.operators.kpi import KPI_DECIMAL_PLACES
from percase.operators.layout import round_measures
from percase.operators.ordering import latest_per_key
from percase.operators.sizing import broadcast_if_small
from percase.plans import star
from percase.plans.goals import build_goal_schedule, period_goals
from percase.plans.payroll import PAYROLL_SCHEMA, REJECTED_PAYROLL
from percase.plans.time_clock import REJECTED_EXPORTS, weekly_clock_entries
from percase.session import run_concurrently
from percase.sources.clock_files import export_fingerprint, parse_clock_files
from percase.sources.parsed_files import (
    FILE_ORDER,
    explode_entries,
    quarantine_rejected,
)
from percase.sources.payroll_files import parse_payroll_files
from percase.sources.tables import Source, Tables
from percase.storage.folders import Output, checkpoint, save_table
from percase.storage.ledger import DeduplicationStore
from percase.storage.versioned import VersionedTable, batch_folder, by_quarter
from percase.streaming.run import REPLAY_FEED, Feed, StreamRun


def stream_payroll_latest(
    spark: SparkSession, source: Source, output: Output = None, feed: Feed = REPLAY_FEED
) -> DataFrame:
    """Track the latest wages and hours per week and site, handling out-of-order payroll files.

    Maintains ``stream_payroll_latest/table`` and quarantines unparseable files in the sibling
    ``rejected_payroll_files`` folder.
    """
    run = StreamRun(spark, source, output, "stream_payroll_latest", feed)
    table = VersionedTable(
        run.folder / "table",
        f"{PAYROLL_SCHEMA}, saved_at timestamp_ntz, file_count bigint",
        by_quarter(WEEK),
    )

    def combine(df: DataFrame) -> DataFrame:
        return latest_per_key(df, SITE_WEEK, FILE_ORDER, file_count=F.sum("file_count"))

    def apply_batch(tables: Tables, batch_id: int) -> None:
        quarantine = batch_folder(run.folder / REJECTED_PAYROLL, batch_id)
        parsed_df = quarantine_rejected(
            parse_payroll_files(tables["labor_documents"]), quarantine
        )
        entries_df = explode_entries(parsed_df, *FILE_ORDER).withColumn(
            "file_count", F.lit(1)
        )
        table.merge(batch_id, entries_df, combine)

    run.consume(apply_batch, labor_documents=run.open("labor_documents"))
    return table.read()


def stream_clock_payroll(
    spark: SparkSession, source: Source, output: Output = None, feed: Feed = REPLAY_FEED
) -> DataFrame:
    """Aggregate weekly hours and pay per site directly from incoming time clock files.

    Resent files are deduplicated, however late they arrive, using the fingerprints stored in
    ``seen_files``. Maintains ``stream_clock_payroll/table`` and quarantines unparseable files in
    the sibling ``rejected_clock_files`` folder.
    """
    run = StreamRun(spark, source, output, "stream_clock_payroll", feed)
    table = VersionedTable(
        run.folder / "table",
        "week_start date, warehouse string, file_count bigint, entry_count bigint, "
        "total_hours double, total_pay double",
        by_quarter(WEEK),
    )
    dedup_store = DeduplicationStore(run.folder / "seen_files", F.hash("fingerprint"))

    def combine(df: DataFrame) -> DataFrame:
        sum_aggs = sum_columns_or_zero(
            "file_count", "entry_count", "total_hours", "total_pay"
        )
        return df.groupBy(SITE_WEEK).agg(*sum_aggs)

    def apply_batch(tables: Tables, batch_id: int) -> None:
        exports_df = tables["time_exports"]
        deduped_df = checkpoint(
            exports_df.groupBy(export_fingerprint()).agg(
                F.min("file_id").alias("file_id")
            )
        )
        unseen_df = deduped_df.join(
            dedup_store.first_sightings(batch_id, deduped_df.drop("file_id")),
            "fingerprint",
        )
        new_ids_df = broadcast_if_small(checkpoint(unseen_df.select("file_id")))
        new_files_df = exports_df.join(new_ids_df, "file_id", "left_semi")
        quarantine = batch_folder(run.folder / REJECTED_EXPORTS, batch_id)
        parsed_df = quarantine_rejected(parse_clock_files(new_files_df), quarantine)
        weekly_file_totals_df = (
            weekly_clock_entries(parsed_df)
            .dropna(subset=SITE_WEEK)
            .distinct()
            .groupBy(*SITE_WEEK, "file_id")
            .agg(
                F.lit(1).alias("file_count"),
                F.count("*").alias("entry_count"),
                F.sum("total_hours").alias("total_hours"),
                F.sum("pay_amount").alias("total_pay"),
            )
        )
        table.merge(batch_id, weekly_file_totals_df, combine)

    run.consume(apply_batch, time_exports=run.open("time_exports"))
    return round_measures(table.read(), 2)


def stream_goal_status(
    spark: SparkSession, source: Source, output: Output = None, feed: Feed = REPLAY_FEED
) -> DataFrame:
    """Update each site's status against its raw goal as sale lines and payroll files arrive.

    Maintains ``stream_goal_status/table``, which also stores weeks that are still missing sales or
    payroll data. Goals are read once, at job startup.
    """
    run = StreamRun(spark, source, output, "stream_goal_status", feed)
    output_cols = [
        "cases",
        "raw_labor_cost",
        "raw_labor_cost_per_case",
        RAW_GOAL,
        "raw_status",
    ]
    table = VersionedTable(
        run.folder / "table",
        "week_start date, warehouse string, cases double, raw_labor_cost double, "
        f"raw_labor_cost_per_case double, {RAW_GOAL} double, raw_status string, "
        "line_count bigint, saved_at timestamp_ntz, file_id bigint",
        by_quarter(WEEK),
    )
    goals_df, sales_stream, payroll_stream = run_concurrently(
        spark,
        lambda: period_goals(run.tables),
        lambda: run.open("fact_sales"),
        lambda: run.open("labor_documents"),
    )
    weekly_goals_df = build_goal_schedule(goals_df, star.get_calendar_range(run.tables))
    schedule_df = save_table(
        weekly_goals_df.select(*SITE_WEEK, RAW_GOAL), run.folder / "goals"
    )
    dimensions = resolve_dimension_stats(star.network_dimensions(run.tables))

    def combine(df: DataFrame) -> DataFrame:
        # Sales rows have null file columns, so they sort before all payroll entries.
        merged_df = latest_per_key(
            df.select(*SITE_WEEK, *FILE_ORDER, "raw_labor_cost", "line_count", "cases"),
            SITE_WEEK,
            FILE_ORDER,
            line_count=F.zeroifnull(F.sum("line_count")),
            cases=sum_or_zero("cases"),
        )
        cost_per_case = round_even(
            safe_divide("raw_labor_cost", "cases"), KPI_DECIMAL_PLACES
        )
        return (
            merged_df.join(schedule_df, SITE_WEEK, "left")
            .withColumn("raw_labor_cost_per_case", cost_per_case)
            .withColumn("raw_status", goal_status("raw_labor_cost_per_case", RAW_GOAL))
        )

    def apply_batch(tables: Tables, batch_id: int) -> None:
        payroll_df = explode_entries(
            parse_payroll_files(tables["labor_documents"]), *FILE_ORDER
        )
        sales_df = star.sale_amounts(tables["fact_sales"], dimensions)
        table.merge(
            batch_id,
            sales_df.unionByName(payroll_df, allowMissingColumns=True),
            combine,
        )

    projected_stream = sales_stream.select(
        "time_key", "warehouse_key", "net_sales", "shipped_cases"
    )
    run.consume(
        apply_batch, fact_sales=projected_stream, labor_documents=payroll_stream
    )
    has_sales_and_payroll = (F.col("line_count") > 0) & F.col("file_id").isNotNull()
    return table.read().filter(has_sales_and_payroll).select(*SITE_WEEK, *output_cols)
