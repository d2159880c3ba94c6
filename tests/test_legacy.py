"""Tests for the legacy report's input handling and its differences from the current report."""

from datetime import date
from pathlib import Path

import pytest

from percase import ReportConfig
from percase.config import DEFAULT_CONFIG
from percase.plans import legacy, sale_lines
from percase.storage.folders import Location
from tests.building import (
    SITE_KEYS,
    WORKED_CASE,
    sale_row,
    read_csv_lines,
    week_start_date,
)
from tests.comparing import assert_rows


def test_summary_averages_site_rates_and_writes_one_partition_per_site(
    spark, source, out
):
    lines = [
        sale_row(week_start_date(0), "JA", 100, 10, customer=None),
        sale_row(week_start_date(0), "SP", 900, 30),
        sale_row(week_start_date(1), "SP", 5, 0),
        sale_row(week_start_date(1), "ML", 1, 1, product=404),
    ]
    legacy.sales_summary_report(spark, source(fact_sales=lines), out)
    summary_dir = Path(out.path) / legacy.SUMMARY_FOLDER
    assert {path.name[len("warehouse=") :] for path in summary_dir.glob("w*")} == {
        "JA",
        "SP",
        "Totals",
    }
    assert read_csv_lines(summary_dir / "warehouse=Totals") == [
        "Week Start,Sales ($),Cases,Cost/Case ($)",
        "2024-12-29,1000.0,40.0,20.0",
        "2025-01-05,5.0,0.0,",
    ]


def test_total_includes_wages_but_not_pto_for_sites_without_sales(spark, source, out):
    ja_sales = [
        line for line in WORKED_CASE["fact_sales"] if line[3] == SITE_KEYS["JA"]
    ]
    source_dir = source(**{**WORKED_CASE, "fact_sales": ja_sales})
    kpis_df = legacy.kpis_totals_first(
        spark, source_dir, out, ReportConfig(legacy_skipped_weeks=())
    )
    totals_df = kpis_df.filter("warehouse = 'TOTAL'").select(
        "week_start",
        "raw_labor_cost",
        "labor_cost_with_pto",
        "raw_labor_cost_per_case_goal",
    )
    assert_rows(
        totals_df,
        [
            (week_start_date(0), 3700, 545, 9),
            (week_start_date(1), 1000, 0, 9),
            (week_start_date(52), None, 0, None),
        ],
    )


def test_report_accepts_edited_file_with_missing_and_extra_columns(
    spark, tmp_path, out
):
    path = tmp_path / "kpis.tsv"
    lines = [
        "note|cases|warehouse|week_start|sales|XFER Cases",
        "later|30|SP|1/4/2026|junk",
        "||||",
        "first|10| SP |2024-12-29|100|7",
    ]
    path.write_text("\n".join(lines).replace("|", "\t"))
    legacy.publish_legacy_report(Location(spark, str(path)), out, DEFAULT_CONFIG)
    (partition_dir,) = Path(out.path, legacy.LEGACY_REPORT_FOLDER).glob("part=*")
    assert partition_dir.name == "part=HA"
    assert read_csv_lines(partition_dir) == [
        "Week Start,Warehouse,Cases,Sales ($),note",
        "2024-12-29,HA,10.0,100.0,first",
        "2026-01-04,HA,30.0,,later",
        "YTD,HA,40.0,100.0,",
    ]


def test_report_requires_warehouse_column(spark, tmp_path, out):
    path = tmp_path / "kpis.csv"
    path.write_text("week_start,site\n2024-12-29,JA\n")
    with pytest.raises(ValueError, match="required columns: warehouse"):
        legacy.publish_legacy_report(Location(spark, str(path)), out, DEFAULT_CONFIG)


def test_drilldown_can_reuse_stored_extract(spark, source, out):
    days = [date(2025, 3, day) for day in (1, 2, 3, 4)]
    source_dir = source(fact_sales=[sale_row(day, "JA", 1, 1) for day in days])
    sale_lines.sales_lines_extract(spark, source_dir, out)
    drilldown_df = sale_lines.customer_drilldown(
        spark,
        "unused",
        out,
        account="CORNER SHOP",
        first_day=days[1],
        last_day=days[2],
        reuse_extract=True,
    )
    assert sorted(row.cal_date for row in drilldown_df.collect()) == days[1:3]
