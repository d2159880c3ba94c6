"""Test the extracts, KPIs and annual report on a small dataset with hand-calculated results."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from percase import GoalPolicy, ReportConfig, Tables
from percase.config import DEFAULT_CONFIG
from percase.operators.goals import with_prior_year_goals
from percase.operators.layout import conform_to_schema
from percase.plans import extract, kpis, report
from percase.plans.payroll import PAYROLL_SCHEMA
from percase.storage.folders import Location
from tests.building import (
    WORKED_CASE,
    read_csv_lines,
    week_start_date,
    write_source_tables,
)
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("worked"), **WORKED_CASE)


@pytest.fixture(scope="module")
def published(spark, worked, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    report.annual_report(spark, worked, output_dir)
    return output_dir


@pytest.mark.parametrize(
    ("as_of", "last_week"),
    [
        (date(2025, 1, 11), week_start_date(0)),
        (date(2025, 1, 12), week_start_date(1)),
        (date(2025, 1, 13), week_start_date(1)),
    ],
)
def test_last_closed_week_advances_on_sunday(as_of, last_week):
    assert ReportConfig(as_of=as_of).last_closed_week == last_week


def test_sales_extract_applies_configured_filters(spark, worked, out):
    config = ReportConfig(
        as_of=date(2025, 1, 11), sites=("SP", "DPT"), excluded_accounts=()
    )
    extract.weekly_sales_extract(spark, worked, out, config)
    assert read_csv_lines((out / extract.SALES_FILE).path) == [
        "week_start,warehouse,sales,cases",
        "2024-12-29,DPT,1.0,1.0",
        "2024-12-29,SP,120001.0,4001.0",
    ]


def test_transfer_extract_has_row_per_closed_week_and_column_per_site(
    spark, worked, out
):
    config = ReportConfig(as_of=date(2025, 1, 12), sites=("JA", "SP"))
    extract.weekly_transfers_extract(spark, worked, out, config)
    assert read_csv_lines((out / extract.TRANSFERS_FILE).path) == [
        "acc_year,week_start,weekly_receive_quantity_ja,weekly_receive_quantity_ha",
        "2025,2024-12-29,0.0,1000.0",
        "2025,2025-01-05,0.0,0.0",
    ]


def test_planned_year_has_expected_kpis_and_goals(spark, published):
    report_df = report.read_report(spark, published, year=2025).select(
        "week_start",
        "warehouse",
        "cases_per_hr",
        "raw_labor_cost_per_case",
        "labor_cost_with_pto",
        "loaded_labor_cost_per_case",
        "raw_labor_cost_per_case_goal",
        "raw_status",
    )
    assert_rows(
        report_df,
        [
            (week_start_date(0), "HA", 40, 0.8, 3392, 1.2296, 0.75, "over"),
            (week_start_date(0), "JA", 50, 0.5, 545, 0.79025, 0.5, "met"),
            (week_start_date(0), "TOTAL", 41.666667, 0.74, 3937, 1.14173, 0.7, "over"),
            (week_start_date(1), "JA", None, None, None, None, 0.5, None),
            (week_start_date(1), "TOTAL", None, 0, 0, 0, 0.5, "met"),
            (None, "HA", 40, 0.8, 3392, 1.2296, 0.75, "over"),
            (None, "JA", 125, 0.2, 545, 0.3161, 0.5, "met"),
            (None, "TOTAL", 54.166667, 0.569231, 3937, 0.878254, 0.653846, "met"),
        ],
    )


def test_goals_use_prior_year_actuals_and_site_without_history_lowers_total(
    spark, published
):
    weekly_df = report.read_report(spark, published, year=2026).filter(
        "row_type = 'WEEK'"
    )
    assert_rows(
        weekly_df.select("warehouse", "raw_labor_cost_per_case_goal"),
        [("JA", 0.5), ("HA", 0.8), ("LX", None), ("TOTAL", 0.52)],
    )


def test_partition_is_sorted_by_week_with_summary_last(spark, published):
    partition_df = report.read_report(spark, published, year=2025, site="JA")
    assert [row.week_start for row in partition_df.collect()] == [
        week_start_date(0),
        week_start_date(1),
        None,
    ]


def test_each_year_uses_its_configured_goal_policy(spark, worked, out):
    config = replace(DEFAULT_CONFIG, goal_policies={2025: GoalPolicy.PRIOR_YEAR})
    rows = report.annual_report(spark, worked, out, config).collect()
    assert {(row.acc_year, row.raw_labor_cost_per_case_goal) for row in rows} == {
        (2025, None),
        (2026, None),
    }


def test_rebasing_adds_transfers_to_cases_and_scales_goals_down(spark, worked):
    first_week_df = report.rebased_goals(spark, worked).filter(
        f"week_start = '{week_start_date(0)}'"
    )
    assert_rows(
        first_week_df.select("warehouse", "all_cases", "raw_labor_cost_per_case_goal"),
        [("HA", 5_000, 0.6), ("JA", 1_000, 0.5), ("TOTAL", 6_000, 3_500 / 6_000)],
    )


def test_kpis_require_extracts_and_unique_payroll_keys(spark, frame, worked, out):
    payroll_df = frame(
        PAYROLL_SCHEMA,
        [
            (week_start_date(0), "JA", 1.0, 1.0, 1),
            (week_start_date(0), "JA", 2.0, 2.0, 2),
        ],
    )
    with pytest.raises(AnalysisException, match=extract.SALES_FILE):
        kpis.publish_kpis(out, payroll_df, DEFAULT_CONFIG)
    tables = Tables(spark, worked)
    extract.weekly_sales_extract(spark, tables, out)
    extract.fiscal_weeks_extract(spark, tables, out)
    with pytest.raises(Exception, match="payroll repeats the key"):
        kpis.publish_kpis(out, payroll_df, DEFAULT_CONFIG)


@pytest.mark.parametrize(
    ("year", "day", "problem"),
    [
        (2026, week_start_date(51), "before_start"),
        (2025, date(2025, 1, 6), "off_boundary"),
    ],
)
def test_prior_year_goals_reject_invalid_week_start(frame, year, day, problem):
    invalid_df = frame(
        "acc_year int, week_start date, warehouse string", [(year, day, "JA")]
    )
    with pytest.raises(Exception, match=problem):
        with_prior_year_goals(
            conform_to_schema(invalid_df, kpis.KPI_SCHEMA), DEFAULT_CONFIG
        ).collect()


def test_edited_kpi_file_is_validated_and_cleaned(spark, tmp_path):
    path = tmp_path / "kpis.csv"
    path.write_text("week_start,cases\n2025-01-05,1\n")
    with pytest.raises(ValueError, match="required columns: acc_year, warehouse"):
        report.read_kpi_file(Location(spark, str(path)))

    lines = [" JA , 2025 ,2025-01-05,1", " ,2025,,2", "JA,,,3"]
    path.write_text("\n".join(["warehouse,acc_year,week_start,cases", *lines]))
    cleaned_df = report.read_kpi_file(Location(spark, str(path)))
    assert_rows(
        cleaned_df.select("acc_year", "week_start", "warehouse", "cases", "sales"),
        [(2025, week_start_date(1), "JA", 1.0, None)],
    )


def test_display_partitions_have_all_headers_and_blanks_for_missing_columns(
    spark, published, out
):
    subset_df = report.read_report(spark, published).select(*report.REPORT_COLUMNS[:6])
    report.write_display_partitions(subset_df, out)
    header, *rows = read_csv_lines(
        Path(out.path, report.DISPLAY_FOLDER, "acc_year=2025", "site=JA")
    )
    assert header.split(",") == list(report.DISPLAY_HEADERS.values())
    assert rows == [
        f"{label},JA,{cases},{cases}" + "," * 13
        for label, cases in [
            (week_start_date(0), 1000.0),
            (week_start_date(1), 1500.0),
            ("YTD", 2500.0),
        ]
    ]
