"""Run individual pipeline stages on output from a previous run or on hand-edited files.

These stages never read the sales fact table or modify their inputs. Missing inputs raise an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import RAW_GOAL, WEEK
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.plans.goals import GOALS_SCHEMA, GOALS_TABLE
from percase.plans.kpis import KPI_FILE, publish_kpis
from percase.plans.legacy import LEGACY_KPI_FILE, publish_legacy_report
from percase.plans.payroll import (
    PAYROLL_SCHEMA,
    PAYROLL_TABLE,
    payroll_load,
    read_payroll_file,
)
from percase.plans.report import PARTITION_COLUMNS, publish_report, read_report
from percase.sources.tables import Source
from percase.storage.folders import (
    Location,
    checkpoint,
    load_table,
    resolve_output_folder,
)

# Columns that a payroll correction can change, and the aliases for their previous values.
REPUBLISHED_COLUMNS = [
    "raw_labor_hours",
    "raw_labor_cost",
    "loaded_labor_cost",
    "raw_labor_cost_per_case",
    RAW_GOAL,
    "raw_status",
]
PREVIOUS_COLUMN_NAMES = {
    "raw_labor_cost": "previous_raw_cost",
    RAW_GOAL: "previous_raw_goal",
    "raw_status": "previous_raw_status",
}


def kpi_stage(
    spark: SparkSession,
    output: str | Location,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    payroll_file: str | None = None,
    include_transfers: bool = False,
    match_null_keys: bool = False,
) -> DataFrame:
    """Replace ``weekly_kpis.csv``, from the extracts and the payroll stored in ``output``.

    ``payroll_file`` is a CSV file to use instead of the stored ``payroll`` table. With
    ``match_null_keys``, sales without a week or site take the payroll that lacks the same.
    """
    folder = resolve_output_folder(spark, output)
    payroll = (
        read_payroll_file(Location(spark, payroll_file))
        if payroll_file
        else load_table(folder / PAYROLL_TABLE, PAYROLL_SCHEMA)
    )
    options = {
        "include_transfers": include_transfers,
        "match_null_keys": match_null_keys,
    }
    return publish_kpis(folder, payroll, config, edited=True, **options)


def report_stage(
    spark: SparkSession,
    output: str | Location,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    kpi_file: str | None = None,
    goals_table: str | None = None,
) -> DataFrame:
    """Rebuild ``annual_report`` from a KPI file and goals table, defaulting to those in ``output``.

    Weekly metrics are not recomputed. Duplicate rows for a week and site are kept and numbered in
    file order by ``copy_no``. The first one is used for the next year's goals.
    """
    folder = resolve_output_folder(spark, output)
    kpi_location = Location(spark, kpi_file) if kpi_file else folder / KPI_FILE
    goals_location = (
        Location(spark, goals_table) if goals_table else folder / GOALS_TABLE
    )
    return publish_report(
        kpi_location, load_table(goals_location, GOALS_SCHEMA), folder, config
    )


def legacy_report_stage(
    spark: SparkSession,
    output: str | Location,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    kpi_file: str | None = None,
) -> DataFrame:
    """Rebuild ``all_period_report`` from a legacy KPI file, defaulting to the one in ``output``."""
    folder = resolve_output_folder(spark, output)
    kpi_location = Location(spark, kpi_file) if kpi_file else folder / LEGACY_KPI_FILE
    return publish_legacy_report(kpi_location, folder, config)


def republish(
    spark: SparkSession,
    source: Source,
    output: str | Location,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    include_transfers: bool = False,
) -> DataFrame:
    """Load corrected payroll into a completed period close and rerun the KPI and report stages.

    Reads only the payroll files from ``source``. Returns every row of the new report, along with
    the previously published raw cost, goal and status.
    """
    folder = resolve_output_folder(spark, output)
    key_columns = [*PARTITION_COLUMNS, "row_type", WEEK]
    previous_columns = [
        F.col(name).alias(alias) for name, alias in PREVIOUS_COLUMN_NAMES.items()
    ]
    # Use a struct as the join key so that rows with a null week still match.
    previous_report = checkpoint(
        read_report(spark, folder).select(
            F.struct(*key_columns).alias("key"), *previous_columns
        )
    )
    payroll_load(spark, source, folder)
    kpi_stage(spark, folder, config, include_transfers=include_transfers)
    report = report_stage(spark, folder, config).withColumn(
        "key", F.struct(*key_columns)
    )
    return report.join(previous_report, "key", "left").select(
        *key_columns, *REPUBLISHED_COLUMNS, *PREVIOUS_COLUMN_NAMES.values()
    )
