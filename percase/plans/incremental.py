"""Incremental jobs that merge batches into stored tables instead of recomputing them.

Input is tracked per file. The initial load splits the existing data into batches at ``cutoffs``.
Each later run reads only new or modified files and merges them as one batch, regardless of their
row timestamps. Jobs are idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import GOALS, RAW_GOAL, SITE_WEEK, WEEK, double_columns_ddl
from percase.functions.numbers import round_even
from percase.operators.layout import conform_to_schema
from percase.operators.ordering import latest_per_key
from percase.plans.goals import (
    GOAL_KEY,
    GOALS_SCHEMA,
    REJECTED_GOALS,
    build_goal_schedule,
)
from percase.plans.payroll import PAYROLL_SCHEMA, REJECTED_PAYROLL
from percase.plans.star import network_amounts
from percase.sources.deliveries import SOURCE_FILE, DeliveryLog
from percase.sources.goal_files import parse_goal_files, with_goal_columns
from percase.sources.parsed_files import (
    FILE_ORDER,
    explode_entries,
    quarantine_rejected,
)
from percase.sources.payroll_files import parse_payroll_files
from percase.sources.tables import Source, Tables
from percase.storage.folders import Output, resolve_output_folder, save_table
from percase.storage.partial_sums import PartialSums
from percase.storage.versioned import VersionedTable, batch_folder, by_quarter

DELIVERIES_FOLDER = "deliveries"
BATCH_RANGE_SCHEMA = "first_batch int, last_batch int"
WEEKLY_TOTALS_SCHEMA = (
    "week_start date, warehouse string, line_count bigint, sales double, cases double"
)
SCHEDULE_SCHEMA = f"week_start date, warehouse string, valid_from date, valid_to date, {double_columns_ddl(GOALS)}"


class MergeBatch(NamedTuple):
    """Rows to merge, and the bookmark that the table must commit with them."""

    number: int
    rows: DataFrame
    bookmark: dict


def weekly_sales_incremental(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoffs: Sequence[date] = (date(2026, 12, 30), date(2027, 1, 13)),
) -> DataFrame:
    """Incrementally update the weekly totals per site from changed sales files.

    Late-arriving lines are added to their sale week regardless of its age. Previous contributions
    from modified or deleted files are retracted. ``first_batch`` and ``last_batch`` record the
    range of batches that changed a row. Maintains the ``site_week_sums`` table.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output) / "site_week_sums"
    deliveries = DeliveryLog(folder / DELIVERIES_FOLDER, tables, "fact_sales")
    key_schema = "week_start date, warehouse string, stretch int"
    partial_sums = PartialSums(folder / "partial_sums", key_schema, ["sales", "cases"])
    schema = f"{WEEKLY_TOTALS_SCHEMA}, {BATCH_RANGE_SCHEMA}"
    table = VersionedTable(
        folder, f"{schema}, {partial_sums.exact_schema}", by_quarter(WEEK)
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        batch_range = [
            expr.alias(name) for name, expr in _batch_range_aggregates().items()
        ]
        return partial_sums.totals(df, SITE_WEEK, *batch_range)

    def prepare_deltas(delivery: int, cutoff_dates: Sequence[str]) -> DataFrame:
        if not table.bookmark or table.bookmark["delivery"] < delivery:
            incoming = tables.replacing(
                fact_sales=deliveries.rows(delivery, with_file=True)
            )
            amounts = network_amounts(
                incoming,
                _arrival_interval_index("loaded_at", cutoff_dates),
                SOURCE_FILE,
            )
            partial_sums.store(delivery, amounts)
        if delivery == 1:
            return partial_sums.of_delivery(delivery)
        retractions = partial_sums.taken_back(deliveries.withdrawn(delivery, delivery))
        return partial_sums.of_delivery(delivery).unionByName(
            retractions.withColumn("stretch", F.lit(0))
        )

    for batch_number, deltas, bookmark in iter_pending_batches(
        deliveries, cutoffs, table, prepare_deltas
    ):
        table.merge(
            batch_number,
            _with_batch_range(deltas, batch_number),
            aggregate_totals,
            bookmark,
            F.col("line_count") > 0,
        )
    return conform_to_schema(table.read(), schema).withColumn(
        "sales", round_even("sales", 2)
    )


def sync_weekly_sales(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    sales_folder: str | None = None,
) -> DataFrame:
    """Sync the stored weekly totals with added, modified and deleted sales files.

    ``sales_folder`` overrides the source's sales file location. Only new and modified files are
    read, and compaction does not affect the totals. An interrupted run leaves the table unchanged.
    Maintains the ``site_week_sums`` table and returns its snapshot as of the end of this run.
    """
    tables = Tables.of(spark, source)
    tables = tables.stored_at("fact_sales", sales_folder) if sales_folder else tables
    return conform_to_schema(
        weekly_sales_incremental(spark, tables, output, cutoffs=()),
        WEEKLY_TOTALS_SCHEMA,
    )


def payroll_history_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    cutoffs: Sequence[date] = (date(2026, 1, 1), date(2027, 1, 1)),
) -> DataFrame:
    """Upsert entries from new and corrected files into the payroll history.

    Previously processed files are not parsed again. Maintains the ``payroll_history`` table.
    """
    folder = resolve_output_folder(spark, output) / "payroll_history"
    table = VersionedTable(
        folder,
        f"{PAYROLL_SCHEMA}, saved_at timestamp_ntz, {BATCH_RANGE_SCHEMA}",
        by_quarter(WEEK),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, SITE_WEEK, FILE_ORDER, **_batch_range_aggregates())

    for batch in _iter_pending_file_batches(Tables.of(spark, source), cutoffs, table):
        quarantine_folder = batch_folder(folder / REJECTED_PAYROLL, batch.number)
        parsed = quarantine_rejected(parse_payroll_files(batch.rows), quarantine_folder)
        entries = _with_batch_range(explode_entries(parsed, *FILE_ORDER), batch.number)
        table.merge(batch.number, entries, deduplicate, batch.bookmark)
    return table.read().drop("saved_at")


def goal_schedule_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    revised_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Apply revised goal files to the weekly schedule and report inserts, updates and deletes.

    Files saved before ``revised_from`` form the initial schedule. The result compares the schedule
    before and after the later files merged in this run. A new period shortens the previous one for
    every site, so a file can affect sites it does not list. Maintains the period goals, the weekly
    schedule and each batch's changes under ``goal_schedule``.
    """
    folder = resolve_output_folder(spark, output) / "goal_schedule"
    periods = VersionedTable(
        folder / "periods", f"{GOALS_SCHEMA}, saved_at timestamp_ntz"
    )
    schedule = VersionedTable(folder / "weeks", SCHEDULE_SCHEMA)

    baseline = schedule.read()
    # The schedule commits last, so any batch it has committed is fully processed.
    for batch in _iter_pending_file_batches(
        Tables.of(spark, source), [revised_from], schedule
    ):
        quarantine_folder = batch_folder(folder / REJECTED_GOALS, batch.number)
        parsed = quarantine_rejected(parse_goal_files(batch.rows), quarantine_folder)
        # A retried batch may include new files, so merge it again. The upsert is idempotent.
        periods.merge(
            len(periods.applied_batches) + 1,
            with_goal_columns(explode_entries(parsed, *FILE_ORDER)),
            lambda df: latest_per_key(df, GOAL_KEY, FILE_ORDER),
        )
        changes = save_table(
            diff_schedules(schedule.read(), build_goal_schedule(periods.read())),
            batch_folder(folder / "changes", batch.number),
        )
        updated_schedule = changes.filter(F.col("change_kind") != "delete")
        schedule.replace(batch.number, updated_schedule, batch.bookmark)
        if batch.number == 1:
            baseline = schedule.read()

    diff = diff_schedules(baseline, schedule.read())
    return diff.select(*SITE_WEEK, "change_kind", *GOALS, "previous_raw_goal")


def diff_schedules(old_schedule: DataFrame, new_schedule: DataFrame) -> DataFrame:
    """Return the new values and ``change_kind`` for every week and site in either schedule."""
    old_goals = old_schedule.select(*SITE_WEEK, F.struct(*GOALS).alias("before"))
    change_kind = (
        F.when(F.col("before").isNull(), "insert")
        .when(F.col("valid_from").isNull(), "delete")
        .when(F.col("before") == F.struct(*GOALS), "same")
        .otherwise("update")
    )
    return new_schedule.join(old_goals, SITE_WEEK, "full").select(
        *new_schedule.columns,
        change_kind.alias("change_kind"),
        F.col("before")[RAW_GOAL].alias("previous_raw_goal"),
    )


def iter_pending_batches(
    deliveries: DeliveryLog,
    cutoffs: Sequence[date],
    table: VersionedTable,
    prepare_delivery: Callable[[int, Sequence[str]], DataFrame],
) -> Iterator[MergeBatch]:
    """Yield batches not yet applied to ``table``: any left by an interrupted run, then new changes.

    ``prepare_delivery`` takes a delivery number and cutoffs, and returns the rows to merge with
    their interval index in the ``stretch`` column. The caller must merge each batch before
    requesting the next.
    """

    def split_delivery(
        delivery: int, cuts: list[str], merged: int
    ) -> Iterator[MergeBatch]:
        pending_intervals = range(merged, len(cuts) + 1)
        delivery_rows = prepare_delivery(delivery, cuts) if pending_intervals else None
        for interval in pending_intervals:
            bookmark = {"delivery": delivery, "cuts": cuts, "merged": interval + 1}
            batch_rows = delivery_rows.filter(F.col("stretch") == interval).drop(
                "stretch"
            )
            yield MergeBatch(len(table.applied_batches) + 1, batch_rows, bookmark)

    delivery, cutoff_dates = 1, sorted(map(date.isoformat, cutoffs))
    if table.bookmark:
        yield from split_delivery(**table.bookmark)
        delivery, cutoff_dates = table.bookmark["delivery"] + 1, []
    if deliveries.record(delivery, revisable=True):
        yield from split_delivery(delivery, cutoff_dates, 0)


def _iter_pending_file_batches(
    tables: Tables, cutoffs: Sequence[date], table: VersionedTable
) -> Iterator[MergeBatch]:
    """Yield pending payroll and goal file batches. The latest entry wins, so redelivery is safe."""
    deliveries = DeliveryLog(
        table.folder / DELIVERIES_FOLDER, tables, "labor_documents"
    )

    def prepare_delivery(delivery: int, cutoff_dates: Sequence[str]) -> DataFrame:
        return deliveries.rows(delivery).withColumn(
            "stretch", _arrival_interval_index("saved_at", cutoff_dates)
        )

    return iter_pending_batches(deliveries, cutoffs, table, prepare_delivery)


def _arrival_interval_index(timestamp_col: str, cutoff_dates: Sequence[str]) -> Column:
    cutoff_flags = [
        (F.col(timestamp_col) >= F.lit(cutoff).cast("timestamp_ntz")).cast("int")
        for cutoff in cutoff_dates
    ]
    return F.zeroifnull(sum(cutoff_flags, F.lit(0))).alias("stretch")


def _with_batch_range(df: DataFrame, batch_number: int) -> DataFrame:
    return df.withColumns(
        {"first_batch": F.lit(batch_number), "last_batch": F.lit(batch_number)}
    )


def _batch_range_aggregates() -> dict[str, Column]:
    return {"first_batch": F.min("first_batch"), "last_batch": F.max("last_batch")}
