"""Data quality audits for excluded, duplicate and late-arriving report data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from percase.columns import (
    GOALS,
    PAYROLL_MEASURES,
    RAW_GOAL,
    SITE,
    SITE_WEEK,
    WEEK,
    YEAR,
)
from percase.config import DEFAULT_CONFIG, GoalPolicy, ReportConfig
from percase.functions.fiscal import fiscal_year, week_number
from percase.functions.numbers import sum_or_zero, sum_columns, sum_columns_or_zero
from percase.functions.text import normalize_code, recode
from percase.operators.comparing import compare_measures
from percase.operators.goals import apply_goal_policies, uses_goal_policy
from percase.operators.joins import Dimension, star_join
from percase.operators.network import RECEIVER, SENDER
from percase.operators.ordering import latest_per_key
from percase.operators.repeats import find_duplicate_rows
from percase.operators.reshape import build_validity_intervals
from percase.operators.rollup import is_total
from percase.plans import shipments, star
from percase.plans.goals import filter_dated_goals, build_goal_schedule, period_goals
from percase.plans.kpis import compute_labor_kpis, build_main_site_kpis
from percase.plans.payroll import load_site_payroll
from percase.plans.shipments import SHIPMENT_KEY, TRANSFER_AMOUNTS
from percase.session import run_concurrently
from percase.sources.goal_files import parse_goal_files
from percase.sources.parsed_files import (
    FILE_ORDER,
    explode_entries,
    quarantine_rejected,
)
from percase.sources.payroll_files import may_contain_sites, parse_payroll_files
from percase.sources.tables import Source, Tables
from percase.storage.folders import Output, checkpoint, resolve_output_folder


def document_quarantine(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return the layout, load status and entry count of every payroll and goal file.

    Rejected files are written to the ``quarantine`` table with their text and rejection reason.
    """
    documents = Tables.of(spark, source)["labor_documents"]
    entry_count = F.zeroifnull(F.array_size("entries")).cast("long")
    payroll, goals = (
        parsed.withColumn("entry_count", entry_count).drop("entries")
        for parsed in (parse_payroll_files(documents), parse_goal_files(documents))
    )
    status = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("entry_count") > 0, "loaded")
        .otherwise("empty")
    )
    quarantine_folder = resolve_output_folder(spark, output) / "quarantine"
    files = quarantine_rejected(payroll.unionByName(goals), quarantine_folder)
    return files.select(
        "file_id", "layout", status.alias("status"), "entry_count", "reason"
    )


def sales_exclusion_audit(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum the lines, dollars and cases excluded by each sales extract rule."""
    tables = Tables.of(spark, source)
    calendar = tables["dim_time"].select("time_key", WEEK)
    sites = tables["dim_warehouses"].select(
        "warehouse_key", _is_true(F.col(SITE).isin(*config.sites)).alias("is_main")
    )
    customers = tables["dim_customers"].select(
        "customer_key",
        F.col("customer_name").isNotNull().alias("is_named"),
        star.is_bookkeeping_account(config).alias("is_bookkeeping"),
    )
    dimensions = [
        Dimension(calendar, "time_key", "left", bounded=True),
        Dimension(sites, "warehouse_key", "left"),
        Dimension(customers, "customer_key", "left"),
    ]
    outcome = _first_failed_rule(
        {
            "no_time": F.col(WEEK).isNotNull(),
            "no_customer": F.col("is_named").isNotNull(),
            "no_warehouse": F.col("is_main").isNotNull(),
            "before_start": F.col(WEEK) >= config.first_week,
            "open_week": F.col(WEEK) <= config.last_closed_week,
            "other_site": F.col("is_main"),
            "unnamed_customer": F.col("is_named"),
            "excluded_customer": ~F.col("is_bookkeeping"),
        }
    )
    amounts = star.sale_amounts(tables["fact_sales"], dimensions)
    return amounts.groupBy(outcome).agg(*sum_columns_or_zero(*star.AMOUNT_COLUMNS))


def transfer_exclusion_audit(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum each sender's transfer lines by outcome: credited as work, or the exclusion reason."""
    tables = Tables.of(spark, source)
    products = tables["product_master"].select(
        "product",
        shipments.is_included_commodity(config).alias("counts_commodity"),
        shipments.is_included_product_class(config).alias("counts_class"),
    )
    headers = tables["transfer_header"].select(
        SHIPMENT_KEY, "ship_date", SENDER, RECEIVER, F.lit(True).alias("has_header")
    )
    dimensions = [
        Dimension(products, "product", "left"),
        Dimension(headers, SHIPMENT_KEY, "left"),
        Dimension(
            shipments.ship_date_calendar(tables),
            "ship_date",
            "left",
            keep_key=True,
            bounded=True,
        ),
    ]
    outcome = _first_failed_rule(
        {
            "no_header": F.col("has_header"),
            "no_product": F.col("counts_class").isNotNull(),
            "bad_date": F.col(WEEK).isNotNull(),
            "outside_window": shipments.ships_in_closed_week(config),
            "other_site": shipments.is_from_main_site(config),
            "not_outbound": shipments.is_inter_site_transfer(),
            "excluded_commodity": F.col("counts_commodity"),
            "excluded_class": F.col("counts_class"),
        }
    )
    lines = shipments.transfer_amounts(tables["transfer_detail"], "product")
    amounts = star_join(lines, dimensions, additive=TRANSFER_AMOUNTS)
    return amounts.groupBy(SENDER, outcome).agg(*sum_columns_or_zero(*TRANSFER_AMOUNTS))


def repeated_sale_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate sale lines and the extra cases they contribute."""
    lines = star.with_finite_measures(Tables.of(spark, source)["fact_sales"])
    extra_cases = F.col("shipped_cases") * (F.col("copies") - 1)
    return find_duplicate_rows(lines, "copies").withColumn("extra_cases", extra_cases)


def payroll_coverage_gaps(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find closed weeks where a site's cost is distorted by missing sales or payroll data."""
    tables = Tables.of(spark, source)
    is_closed = star.is_closed_week(config)
    gap_kind = (
        F.when(F.col("file_id").isNull(), "no_payroll")
        .when(F.col("cases").isNull(), "no_sales")
        .when(
            F.isnull("raw_labor_cost") | F.isnull("raw_labor_hours"), "partial_payroll"
        )
    )
    return (
        star.network_weekly_totals(tables)
        .filter(is_closed)
        .join(load_site_payroll(tables).filter(is_closed), SITE_WEEK, "full")
        .select(*SITE_WEEK, gap_kind.alias("gap_kind"), "cases", *PAYROLL_MEASURES)
        .dropna(subset=["gap_kind"])
    )


def late_sales_restatement(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    run_day: str = "Wednesday",
) -> DataFrame:
    """Track how late-arriving sale lines changed each closed week's cases between weekly runs.

    A run starts at midnight on ``run_day`` and includes closed-week lines loaded before then.
    """
    loaded_on = F.col("loaded_at").cast("date").alias("loaded_on")
    run_date = F.next_day(F.greatest("loaded_on", F.date_add(WEEK, 6)), run_day)
    run_window = Window.partitionBy(SITE_WEEK).orderBy("run_date")
    return (
        star.reported_amounts(Tables.of(spark, source), config, loaded_on)
        .groupBy(*SITE_WEEK, run_date.alias("run_date"))
        .agg(
            F.sum("line_count").alias("added_lines"),
            sum_or_zero("cases").alias("added_cases"),
        )
        .select(
            *SITE_WEEK,
            "run_date",
            (F.row_number().over(run_window) - 1).alias("revision_no"),
            "added_lines",
            "added_cases",
            F.sum("added_cases").over(run_window).alias("reported_cases"),
        )
    )


def kpi_restatements(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    *,
    weeks_back: int = 4,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Find KPIs changed by late-arriving lines or payroll corrections since an earlier report.

    The earlier report is rebuilt from data loaded or saved before its as-of date, ``weeks_back``
    weeks before the current one, so historical output does not need to be retained.
    """
    tables = Tables.of(spark, source)
    prior_config = replace(config, as_of=config.as_of - timedelta(weeks=weeks_back))
    published_at = F.lit(prior_config.as_of).cast("timestamp_ntz")
    was_loaded = (F.col("loaded_at") < published_at).alias("known")
    amounts = star.reported_amounts(tables, prior_config, was_loaded)
    documents = tables["labor_documents"].filter(may_contain_sites(config.sites))
    parsed_entries = explode_entries(parse_payroll_files(documents), *FILE_ORDER)
    entries = parsed_entries.withColumn("known", F.col("saved_at") < published_at)
    # Scan each source once and reuse the result for both reports.
    sales, payroll = run_concurrently(
        spark,
        lambda: checkpoint(
            amounts.groupBy(*SITE_WEEK, "known").agg(*sum_columns("sales", "cases"))
        ),
        lambda: checkpoint(latest_per_key(entries, [*SITE_WEEK, "known"], FILE_ORDER)),
    )

    def compute_kpis(condition: Column) -> DataFrame:
        weekly_sales = (
            sales.filter(condition)
            .groupBy(SITE_WEEK)
            .agg(*sum_columns("sales", "cases"))
        )
        latest_payroll = latest_per_key(
            payroll.filter(condition), SITE_WEEK, FILE_ORDER
        )
        return compute_labor_kpis(
            weekly_sales, latest_payroll, star.fiscal_weeks(tables), prior_config
        )

    return compare_measures(
        SITE_WEEK,
        ["sales", "cases", *PAYROLL_MEASURES, "loaded_labor_cost_per_case"],
        tolerance,
        published_value=compute_kpis(F.col("known")),
        restated_value=compute_kpis(F.lit(True)),
    )


def goal_coverage_gaps(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find closed weeks in which a site shipped without a raw labor goal, and classify the cause.

    These weeks get no status. Rows flagged ``in_report`` are exactly the annual report's site weeks
    without a goal, using its site codes and yearly policies; each silently lowers the total's goal.
    Their cause may be ``no_policy``, ``no_prior_year_actual`` or ``outside_year``. Weeks excluded
    from the report are listed as ``no_fiscal_year``. Depots, and main sites in a planned year, get
    a schedule-based cause: ``outside_schedule``, ``period_starts_midweek``,
    ``site_not_in_period`` or ``no_value``. ``no_cases`` means a planned goal could not be restated
    per case handled.
    """
    tables = Tables.of(spark, source)
    date_range = (config.first_week, config.last_closed_week)
    goals = period_goals(tables)
    kpis_with_goals = apply_goal_policies(
        build_main_site_kpis(tables, config),
        build_goal_schedule(goals, date_range),
        config,
    )
    source_site_code = recode(SITE, {config.label(site): site for site in config.sites})
    main_site_gaps = kpis_with_goals.filter(
        ~is_total() & F.col(RAW_GOAL).isNull()
    ).withColumns({"code": source_site_code, "is_main": F.lit(True)})
    depot_weeks = (
        star.network_weekly_totals(tables)
        .filter(star.is_closed_week(config) & ~F.col(SITE).isin(*config.sites))
        .withColumns({"code": F.col(SITE), "is_main": F.lit(False)})
    )
    site_weeks = main_site_gaps.drop(*GOALS).unionByName(
        depot_weeks, allowMissingColumns=True
    )

    planned_goals = filter_dated_goals(goals).select(
        "valid_from", F.col(SITE).alias("code"), RAW_GOAL, "file_id"
    )
    first_day = F.greatest("valid_from", F.lit(date_range[0]))
    last_day = F.date_sub("valid_to", 1)
    covered_days = build_validity_intervals(planned_goals, date_range).withColumn(
        WEEK, F.explode(F.sequence(first_day, F.least(last_day, F.lit(date_range[1]))))
    )
    is_main, year = F.col("is_main"), F.col(YEAR)
    policy_cause = (
        F.when(year.isNull(), "no_fiscal_year")
        .when(uses_goal_policy(GoalPolicy.PRIOR_YEAR, config), "no_prior_year_actual")
        .when(~uses_goal_policy(GoalPolicy.PLANNED, config), "no_policy")
        .when(~year.eqNullSafe(fiscal_year(WEEK, config.year_starts)), "outside_year")
    )
    schedule_cause = (
        F.when(F.col("valid_from").isNull(), "outside_schedule")
        .when(F.datediff(WEEK, "valid_from") % 7 != 0, "period_starts_midweek")
        .when(F.col("file_id").isNull(), "site_not_in_period")
        .when(F.col(RAW_GOAL).isNull(), "no_value")
        .when(is_main, "no_cases")
    )
    return (
        site_weeks.join(F.broadcast(covered_days), WEEK, "left")
        .join(planned_goals, ["valid_from", "code"], "left")
        .select(
            *SITE_WEEK,
            F.coalesce(F.when(is_main, policy_cause), schedule_cause).alias("cause"),
            F.col("valid_from").alias("period_start"),
            F.zeroifnull("cases").alias("cases"),
            (is_main & year.isNotNull()).alias("in_report"),
        )
        .dropna(subset=["cause"])
    )


def fiscal_calendar_audit(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find sales weeks with fiscal calendar errors and count the affected lines.

    ``no_first_day`` drops the week from the annual report. ``misnumbered`` means the calendar
    conflicts with the configured year starts, so goals may be matched to the wrong week.
    ``missing_days`` and ``repeated_days`` affect no job here, but would break a day-level join.
    """
    tables = Tables.of(spark, source)
    year_starts = config.year_starts
    day_counts = (
        tables["fiscal_calendar"]
        .groupBy(WEEK)
        .agg(
            F.count_distinct("week_day_number").alias("days"),
            F.count("*").alias("rows"),
        )
    )
    expected_year = fiscal_year(WEEK, year_starts)
    matches_config = (F.col(YEAR) == expected_year) & (
        F.col("acc_week_number").eqNullSafe(
            week_number(expected_year, WEEK, year_starts, strict=False)
        )
    )
    problem = (
        F.when(F.col(YEAR).isNull(), "no_first_day")
        .when(expected_year.isNotNull() & ~matches_config, "misnumbered")
        .when(F.col("days") < 7, "missing_days")
        .when(F.col("rows") > F.col("days"), "repeated_days")
    )
    return (
        star.sale_amounts(tables["fact_sales"], [star.days(tables, WEEK)])
        .groupBy(WEEK)
        .agg(*sum_columns_or_zero("line_count", "cases"))
        .join(F.broadcast(star.fiscal_weeks(tables)), WEEK, "left")
        .join(F.broadcast(day_counts), WEEK, "left")
        .select(
            WEEK,
            YEAR,
            "acc_week_number",
            problem.alias("problem"),
            "line_count",
            "cases",
        )
        .dropna(subset=["problem"])
    )


def site_code_audit(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count and classify each raw site code in sales, transfers and time clock exports.

    A code is ``misspelled`` if trimming or upper-casing changes it, and ``unknown`` if it matches
    no warehouse after normalization; the other findings are ``blank`` and ``ok``. The weekly report
    matches main sites exactly in sale lines and senders, so their variants are flagged ``dropped``.
    """
    tables = Tables.of(spark, source)
    warehouses = tables["dim_warehouses"]
    line_counts = tables["fact_sales"].groupBy("warehouse_key").count()
    counts_by_source = {
        "sale_lines": line_counts.join(warehouses, "warehouse_key")
        .groupBy(SITE)
        .sum("count"),
        "transfers_sent": tables["transfer_header"].groupBy(SENDER).count(),
        "transfers_received": tables["transfer_header"].groupBy(RECEIVER).count(),
        "clock_files": tables["time_exports"].groupBy(SITE).count(),
    }
    code_counts = reduce(
        DataFrame.union,
        [df.select(F.lit(name), "*") for name, df in counts_by_source.items()],
    ).toDF("found_in", "stored_code", "row_count")
    known_sites = warehouses.select(
        normalize_code(SITE).alias(SITE), F.lit(True).alias("is_known")
    )
    finding = (
        F.when(F.col(SITE).isNull(), "blank")
        .when(F.col("is_known").isNull(), "unknown")
        .when(F.col("stored_code") != F.col(SITE), "misspelled")
        .otherwise("ok")
    )
    is_dropped = (
        F.col("found_in").isin("sale_lines", "transfers_sent")
        & F.col(SITE).isin(*config.sites)
        & ~F.col("stored_code").isin(*config.sites)
    )
    return (
        code_counts.withColumn(SITE, normalize_code("stored_code"))
        .join(known_sites.distinct(), SITE, "left")
        .select("found_in", "stored_code", SITE, finding.alias("finding"), "row_count")
        .withColumn("dropped", _is_true(is_dropped))
    )


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def _first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Build ``outcome``: the name of the first rule that is false or null, else ``reported``."""
    failures = [F.when(~_is_true(rule), name) for name, rule in rules.items()]
    return F.coalesce(*failures, F.lit("reported")).alias("outcome")
