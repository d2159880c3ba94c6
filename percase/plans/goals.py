"""Load manually maintained goal files and expand period goals into a weekly schedule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import GOALS, SITE, SITE_WEEK, double_columns_ddl
from percase.functions.dates import parse_date
from percase.functions.text import strip
from percase.operators.ordering import latest_per_key
from percase.operators.reshape import DateRange, expand_periods_to_weeks
from percase.sources import goal_files
from percase.sources.parsed_files import (
    FILE_ORDER,
    explode_entries,
    quarantine_rejected,
)
from percase.sources.tables import Source, Tables
from percase.storage.folders import (
    Output,
    checkpoint,
    resolve_output_folder,
    save_table,
)

GOALS_TABLE = "goals"
GOAL_KEY = ["period_label", "period_kind", SITE]
GOALS_SCHEMA = f"period_label string, period_kind string, warehouse string, {double_columns_ddl(GOALS)}, file_id bigint"
REJECTED_GOALS = "rejected_goal_files"


def goals_load(spark: SparkSession, source: Source, output: Output = None) -> DataFrame:
    """Load the latest values of the three cost-per-case goals for each period and site.

    The entry from the most recently saved file fully replaces earlier ones. Writes the ``goals``
    table and quarantines unparseable files in ``rejected_goal_files``.

    To load a folder of raw files, pass
    ``Tables(spark, labor_documents=read_document_folder(spark, folder, "goals"))`` as the source.
    """
    folder = resolve_output_folder(spark, output)
    parsed = goal_files.parse_goal_files(Tables.of(spark, source)["labor_documents"])
    parsed = quarantine_rejected(parsed, folder / REJECTED_GOALS)
    return save_table(_latest_goals(parsed), folder / GOALS_TABLE)


def goal_metrics_long(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest goal entries in long format, so new metrics need no code changes."""
    parsed = goal_files.parse_goal_files(Tables.of(spark, source)["labor_documents"])
    return goal_files.explode_metrics(_latest_entries(parsed), "period_label", SITE)


def goal_period_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each period key in the goal files under both the lenient and strict rules."""
    label = F.col("raw_label")
    kind = goal_files.period_kind(label)
    return goal_files.extract_period_keys(
        Tables.of(spark, source)["labor_documents"]
    ).withColumns(
        {
            "period_kind": kind,
            "goal_year": F.when(kind == "year", strip(label).try_cast("int")),
            "anchor_date": parse_date(label),
            "strict_kind": goal_files.classify_period_strict(label),
        }
    )


def weekly_goals(spark: SparkSession, source: Source) -> DataFrame:
    """Return goals per week and site, forward-filled from the first week of each period."""
    return build_goal_schedule(period_goals(Tables.of(spark, source)))


def period_goals(
    tables: Tables, sites: Sequence[str] = (), *, strict_periods: bool = False
) -> DataFrame:
    """Checkpoint :func:`load_site_period_goals`, since building a schedule reads it twice."""
    return checkpoint(
        load_site_period_goals(tables, sites, strict_periods=strict_periods)
    )


def load_site_period_goals(
    tables: Tables, sites: Sequence[str] = (), *, strict_periods: bool = False
) -> DataFrame:
    """Return the same rows as :func:`goals_load` without writing any output.

    If ``sites`` is given, all other sites collapse to one row per period with a null site, which
    preserves the period's start.
    """
    parsed = goal_files.parse_goal_files(
        tables["labor_documents"], strict_periods=strict_periods
    )
    return _latest_goals(parsed, sites)


def build_goal_schedule(
    goals: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Expand dated goals to weekly rows, optionally within ``date_range``. Ignores annual goals."""
    schedule = expand_periods_to_weeks(filter_dated_goals(goals), date_range)
    return schedule.select(*SITE_WEEK, "valid_from", "valid_to", *GOALS)


def filter_dated_goals(goals: DataFrame) -> DataFrame:
    """Keep goals whose period label is a date, and add that date as ``valid_from``."""
    dated_goals = goals.filter(F.col("period_kind") == "date")
    return dated_goals.withColumn("valid_from", F.col("period_label").try_cast("date"))


def _latest_entries(parsed: DataFrame, sites: Sequence[str] = ()) -> DataFrame:
    entries = explode_entries(parsed, *FILE_ORDER)
    if sites:
        entries = entries.withColumn(
            SITE, F.when(F.col(SITE).isin(*sites), F.col(SITE))
        )
    return latest_per_key(entries, GOAL_KEY, FILE_ORDER)


def _latest_goals(parsed: DataFrame, sites: Sequence[str] = ()) -> DataFrame:
    goals = goal_files.with_goal_columns(_latest_entries(parsed, sites))
    return goals.select(*GOAL_KEY, *GOALS, "file_id")
