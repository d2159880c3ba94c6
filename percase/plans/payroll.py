"""Ingestion of manually maintained payroll files, and payroll-only analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from percase.columns import PAYROLL_MEASURES, SITE, SITE_WEEK, TOTAL, WEEK, YEAR
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.fiscal import fiscal_year, week_number, week_start_error
from percase.functions.numbers import all_positive, safe_divide
from percase.functions.text import normalize_code
from percase.operators.kpi import cost_with_pto, loaded_cost
from percase.operators.layout import require_columns
from percase.operators.ordering import latest_per_key
from percase.operators.rollup import add_total_rows
from percase.operators.runs import find_consecutive_runs
from percase.sources.parsed_files import (
    FILE_ORDER,
    explode_entries,
    quarantine_rejected,
)
from percase.sources.payroll_files import may_contain_sites, parse_payroll_files
from percase.sources.tables import Source, Tables
from percase.storage.csv_files import read_edited_csv
from percase.storage.folders import (
    Location,
    Output,
    checkpoint,
    resolve_output_folder,
    save_table,
)

PAYROLL_TABLE = "payroll"
PAYROLL_SCHEMA = (
    "week_start date, warehouse string, raw_labor_cost double, raw_labor_hours double, "
    "file_id bigint"
)
REJECTED_PAYROLL = "rejected_payroll_files"


def payroll_load(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Load the latest wages and hours per week and site from payroll files of any layout.

    Deduplicates by keeping the entire record from the most recently saved file, including nulls.
    Writes the ``payroll`` table and quarantines unparseable files in ``rejected_payroll_files``.
    To load a folder of raw files, pass
    ``Tables(spark, labor_documents=read_document_folder(spark, folder, "payroll"))`` as the source.
    """
    folder = resolve_output_folder(spark, output)
    parsed = parse_payroll_files(Tables.of(spark, source)["labor_documents"])
    parsed = quarantine_rejected(parsed, folder / REJECTED_PAYROLL)
    return save_table(_latest_entries(parsed), folder / PAYROLL_TABLE)


def payroll_nested_read(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Read payroll entries from nested JSON objects keyed by week, site and metric.

    Quarantines unparseable files in ``rejected_nested_files``.
    """
    return _read_layout(spark, source, output, "nested")


def payroll_records_read(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Read payroll entries from JSON arrays of records with varying field names.

    Quarantines unparseable files in ``rejected_records_files``.
    """
    return _read_layout(spark, source, output, "records")


def payroll_text_read(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Read free-text payroll files, in which each date applies to the entries that follow it.

    Quarantines files that have an entry under an invalid date in ``rejected_text_files``.
    """
    return _read_layout(spark, source, output, "text")


def payroll_burden_totals(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all payroll with paid-time-off (PTO) and loaded costs, plus computed weekly totals.

    Manually entered totals are replaced. A site without a PTO factor adds only to the raw total.
    """
    payroll = load_latest_payroll(Tables.of(spark, source))
    with_pto = payroll.withColumn("labor_cost_with_pto", cost_with_pto(config))
    with_totals = add_total_rows(
        with_pto, [WEEK], [*PAYROLL_MEASURES, "labor_cost_with_pto"]
    )
    return with_totals.withColumn("loaded_labor_cost", loaded_cost(config))


def fiscal_week_numbering(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    strict: bool = False,
) -> DataFrame:
    """Assign each payroll entry a fiscal year and week, or the reason it matches no report week.

    With ``strict``, any such validation error fails the job.
    """
    year_starts = config.year_starts
    with_year = load_latest_payroll(Tables.of(spark, source)).withColumn(
        YEAR, fiscal_year(WEEK, year_starts)
    )
    numbered = with_year.select(
        *SITE_WEEK,
        YEAR,
        week_number(YEAR, WEEK, year_starts, strict=strict).alias("week_number"),
        week_start_error(YEAR, WEEK, year_starts).alias("problem"),
    )
    # The filter drops no rows; it stops Spark from pruning the validation if week_number is unused.
    return numbered.filter(F.col("week_number") > 0) if strict else numbered


def payroll_revision_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build the payroll version history per week and site, with validity intervals (SCD Type 2).

    A file with unchanged values creates no new version, but reverting to older values does.
    """
    parsed = parse_payroll_files(Tables.of(spark, source)["labor_documents"])
    entries = checkpoint(explode_entries(parsed, *FILE_ORDER))
    return find_consecutive_runs(
        entries, SITE_WEEK, FILE_ORDER, PAYROLL_MEASURES
    ).select(
        *SITE_WEEK,
        F.col("run_no").cast("int").alias("version_no"),
        *PAYROLL_MEASURES,
        "opened.file_id",
        F.col("opened.saved_at").alias("valid_from"),
        F.col("closed.saved_at").alias("valid_to"),
        F.col("row_count").alias("file_count"),
    )


def payroll_outliers(
    spark: SparkSession,
    source: Source,
    *,
    min_weeks: int = 8,
    deviations: float = 6.0,
    min_share: float = 0.01,
) -> DataFrame:
    """Flag hourly cost outliers in each site's payroll to detect data entry errors.

    The baseline is the site's exact median, which is robust to a few order-of-magnitude errors. An
    outlier differs from it by more than both ``deviations`` times the median absolute deviation
    (MAD) and ``min_share`` times the median. Each site has one entry per date, so window partitions
    are bounded by the number of dates.
    """
    site_window = Window.partitionBy(SITE)
    abs_deviation = F.abs(F.col("hourly_cost") - F.col("usual_hourly_cost"))
    threshold = F.greatest(
        deviations * F.col("usual_deviation"), min_share * F.col("usual_hourly_cost")
    )
    return (
        load_site_payroll(Tables.of(spark, source))
        .filter(all_positive(*PAYROLL_MEASURES))
        .select(
            *SITE_WEEK,
            safe_divide("raw_labor_cost", "raw_labor_hours").alias("hourly_cost"),
        )
        .withColumn("weeks", F.count("*").over(site_window))
        .withColumn("usual_hourly_cost", F.median("hourly_cost").over(site_window))
        .withColumn("usual_deviation", F.median(abs_deviation).over(site_window))
        .withColumn("is_outlier", abs_deviation > threshold)
        .filter(F.col("weeks") >= min_weeks)
        .drop("weeks")
    )


def load_latest_payroll(tables: Tables) -> DataFrame:
    """Return the same rows as :func:`payroll_load` without writing any output."""
    return _latest_entries(parse_payroll_files(tables["labor_documents"]))


def read_payroll_file(source: Location) -> DataFrame:
    """Read a manually maintained payroll CSV with week, site, wages and hours columns."""
    payroll = read_edited_csv(source, PAYROLL_SCHEMA)
    require_columns(payroll, [*SITE_WEEK, *PAYROLL_MEASURES], source.path)
    return payroll.dropna(how="all").select(
        WEEK, normalize_code(SITE).alias(SITE), *PAYROLL_MEASURES
    )


def load_main_site_payroll(tables: Tables, config: ReportConfig) -> DataFrame:
    """Load the latest payroll for the main sites, without parsing the many depot-only files."""
    documents = tables["labor_documents"].filter(may_contain_sites(config.sites))
    return _latest_entries(parse_payroll_files(documents)).filter(
        F.col(SITE).isin(*config.sites)
    )


def load_site_payroll(tables: Tables) -> DataFrame:
    """Load the latest payroll, excluding manually entered totals."""
    return load_latest_payroll(tables).filter(F.col(SITE) != TOTAL)


def _latest_entries(parsed: DataFrame) -> DataFrame:
    latest = latest_per_key(explode_entries(parsed, *FILE_ORDER), SITE_WEEK, FILE_ORDER)
    return latest.select(*SITE_WEEK, *PAYROLL_MEASURES, "file_id")


def _read_layout(
    spark: SparkSession, source: Source, output: Output, layout: str
) -> DataFrame:
    parsed = parse_payroll_files(Tables.of(spark, source)["labor_documents"], layout)
    quarantine_folder = (
        resolve_output_folder(spark, output) / f"rejected_{layout}_files"
    )
    return explode_entries(quarantine_rejected(parsed, quarantine_folder), "file_id")
