"""The transform stage: weekly labor KPIs for the main sites and for the whole network."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from percase.columns import (
    LABOR_MEASURES,
    PAYROLL_MEASURES,
    SITE,
    SITE_WEEK,
    WEEK,
    YEAR,
    double_columns_ddl,
)
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.numbers import exact_add, safe_divide, round_even
from percase.functions.text import recode
from percase.operators.joins import validated_join
from percase.operators.kpi import (
    KPI_DECIMAL_PLACES,
    cost_with_pto,
    labor_rates,
    loaded_cost,
)
from percase.operators.layout import conform_to_schema, require_columns, round_measures
from percase.operators.reshape import unpivot_sites
from percase.operators.rollup import add_total_rows
from percase.plans import extract
from percase.plans.payroll import (
    PAYROLL_TABLE,
    load_latest_payroll,
    load_main_site_payroll,
)
from percase.plans.star import fiscal_weeks, network_weekly_totals
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables
from percase.storage.csv_files import read_csv, read_edited_csv, write_csv
from percase.storage.folders import (
    Location,
    Output,
    checkpoint,
    resolve_output_folder,
    save_table,
)

KPI_FILE = "weekly_kpis.csv"
KPI_MEASURES = ["all_cases", "cases", "sales", "sales_per_case", *LABOR_MEASURES]
KPI_SCHEMA = f"acc_year int, week_start date, warehouse string, {double_columns_ddl(KPI_MEASURES)}"


def weekly_kpis(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    include_transfers: bool = False,
) -> DataFrame:
    """Compute productivity and labor cost per case for each closed week and main site, with totals.

    Saves the sales and fiscal week extracts and the main sites' ``payroll``, reads them back and
    writes ``weekly_kpis.csv``. With ``include_transfers``, also runs the transfer extract and adds
    its cases to the case volume.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    extract_jobs = [
        partial(extract.weekly_sales_extract, spark, tables, folder, config),
        partial(extract.fiscal_weeks_extract, spark, tables, folder),
    ]
    if include_transfers:
        extract_jobs.append(
            partial(extract.weekly_transfers_extract, spark, tables, folder, config)
        )

    def store_payroll() -> DataFrame:
        return save_table(
            load_main_site_payroll(tables, config), folder / PAYROLL_TABLE
        )

    payroll, *_ = run_concurrently(spark, store_payroll, *extract_jobs)
    return publish_kpis(folder, payroll, config, include_transfers=include_transfers)


def kpis_with_transfers(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute weekly KPIs with case volume covering both cases sold and outbound transfers.

    Runs the transfer extract and reads its site columns back by their prefix.
    """
    tables = Tables.of(spark, source)
    folder = resolve_output_folder(spark, output)
    extract.weekly_transfers_extract(spark, tables, folder, config)
    return build_main_site_kpis(tables, config, _read_transfers_extract(folder, config))


def site_week_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Return line counts, sales and cases per week and site, including depots and all customers."""
    return network_weekly_totals(Tables.of(spark, source))


def all_site_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly sales, payroll, cost per case and productivity for every site in the network.

    Payroll rows without matching sales are dropped. Fails if the payroll has duplicate
    (week, site) keys.
    """
    tables = Tables.of(spark, source)
    joined = validated_join(
        network_weekly_totals(tables), load_latest_payroll(tables), SITE_WEEK, "payroll"
    )
    return joined.select(
        *SITE_WEEK,
        "sales",
        "cases",
        *PAYROLL_MEASURES,
        round_even(safe_divide("raw_labor_cost", "cases"), KPI_DECIMAL_PLACES).alias(
            "raw_labor_cost_per_case"
        ),
        round_even(safe_divide("cases", "raw_labor_hours"), KPI_DECIMAL_PLACES).alias(
            "cases_per_hr"
        ),
    )


def kpi_schema(include_transfers: bool) -> str:
    """Return the DDL schema of the KPI file, with or without ``transfer_cases``."""
    measures = ["transfer_cases", *KPI_MEASURES] if include_transfers else KPI_MEASURES
    return f"acc_year int, week_start date, warehouse string, {double_columns_ddl(measures)}"


def publish_kpis(
    folder: Location,
    payroll: DataFrame,
    config: ReportConfig,
    *,
    include_transfers: bool = False,
    match_null_keys: bool = False,
    edited: bool = False,
) -> DataFrame:
    """Compute the KPIs from the extracts in ``folder`` and write them to the same folder.

    Set ``edited`` if the input may have been edited manually. Columns are then matched by header,
    and the existing KPI file is only overwritten once the new KPIs are computed successfully.
    """

    def read_extract(file_name: str, schema: str) -> DataFrame:
        if not edited:
            return read_csv(folder / file_name, schema)
        df = read_edited_csv(folder / file_name, schema)
        require_columns(df, StructType.fromDDL(schema).names, file_name)
        return conform_to_schema(df, schema)

    sales = read_extract(extract.SALES_FILE, extract.SALES_SCHEMA)
    weeks = read_extract(extract.WEEKS_FILE, extract.WEEKS_SCHEMA)
    transfers = _read_transfers_extract(folder, config) if include_transfers else None
    kpis = compute_labor_kpis(
        sales, payroll, weeks, config, transfers, match_null_keys=match_null_keys
    )
    write_kpi_file(checkpoint(kpis) if edited else kpis, folder)
    return read_csv(folder / KPI_FILE, kpi_schema(include_transfers))


def write_kpi_file(kpis: DataFrame, folder: Location) -> None:
    """Overwrite the KPI file in ``folder``."""
    write_csv(kpis.sortWithinPartitions(SITE_WEEK), folder / KPI_FILE)


def build_main_site_kpis(
    tables: Tables, config: ReportConfig, transfers: DataFrame | None = None
) -> DataFrame:
    """Build the result of :func:`weekly_kpis` in one query plan, without intermediate files."""
    sales = extract.build_weekly_sales(tables, config)
    payroll = load_main_site_payroll(tables, config)
    return compute_labor_kpis(sales, payroll, fiscal_weeks(tables), config, transfers)


def compute_labor_kpis(
    sales: DataFrame,
    payroll: DataFrame,
    weeks: DataFrame,
    config: ReportConfig,
    transfers: DataFrame | None = None,
    *,
    match_null_keys: bool = False,
) -> DataFrame:
    """Join weekly sales, payroll and fiscal weeks into rounded KPIs, using the report's site codes.

    Totals are computed after the join, so payroll without matching sales is excluded, and weeks
    without a fiscal year get no total row. If the wide ``transfers`` extract is given, its cases
    are added to the case volume. Fails if the payroll has duplicate (week, site) keys.
    """
    wages = payroll.select(*SITE_WEEK, *PAYROLL_MEASURES)
    joined = (
        validated_join(sales, wages, SITE_WEEK, "payroll", null_safe=match_null_keys)
        .join(F.broadcast(weeks.select(WEEK, YEAR)), WEEK, "left")
        .withColumn("labor_cost_with_pto", cost_with_pto(config))
    )
    all_cases = F.zeroifnull("cases")
    transfer_cols = []
    if transfers is not None:
        sites_by_label = {config.label(site): site for site in config.sites}
        site_transfers = unpivot_sites(
            transfers, extract.TRANSFER_PREFIX, sites_by_label, "transfer_cases"
        )
        joined = joined.join(site_transfers, SITE_WEEK, "left")
        all_cases = exact_add(all_cases, F.zeroifnull("transfer_cases"))
        transfer_cols = ["transfer_cases"]

    additive_cols = [
        "sales",
        "cases",
        *transfer_cols,
        *PAYROLL_MEASURES,
        "labor_cost_with_pto",
    ]
    with_totals = add_total_rows(joined, [YEAR, WEEK], additive_cols).withColumns(
        {"all_cases": all_cases, "loaded_labor_cost": loaded_cost(config)}
    )
    kpis = with_totals.withColumns(
        labor_rates(with_totals.columns, "all_cases", "sales_per_case")
    )
    site_label = recode(SITE, config.site_aliases).alias(SITE)
    return round_measures(
        kpis.select(YEAR, WEEK, site_label, *transfer_cols, *KPI_MEASURES),
        KPI_DECIMAL_PLACES,
    )


def _read_transfers_extract(folder: Location, config: ReportConfig) -> DataFrame:
    return read_edited_csv(
        folder / extract.TRANSFERS_FILE, extract.transfers_schema(config)
    )
