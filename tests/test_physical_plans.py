"""Tests for the physical plan properties that job scalability depends on."""

import contextlib
import io
import re

import pytest

from percase import Tables
from percase.catalog import JOBS
from percase.config import DEFAULT_CONFIG
from percase.operators.sizing import estimate_size_bytes
from percase.plans import extract, kpis, payroll, star, time_clock
from percase.sources.payroll_files import parse_payroll_files


@pytest.fixture
def tables(spark, data_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "10000")
    return Tables(spark, str(data_dir / "sf0.001"))


def get_plan_text(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def get_table_scans(df, table_name):
    return [
        line
        for line in get_plan_text(df).splitlines()
        if f"{table_name}.parquet" in line
    ]


def test_sales_extract_prunes_scan_and_shuffles_only_aggregates(tables):
    sales_df = extract.build_weekly_sales(tables, DEFAULT_CONFIG)
    (scan,) = get_table_scans(sales_df, "fact_sales")
    assert re.search(
        r"GreaterThanOrEqual\(time_key,\d+\), LessThanOrEqual\(time_key", scan
    )
    assert not re.search("product_key|loaded_at|case_ship_weight", scan)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", get_plan_text(sales_df)) == [
        "week_start"
    ]


def test_transfer_extract_scans_detail_once_and_pushes_down_header_filters(tables):
    transfers_df = extract.build_weekly_transfers(tables, DEFAULT_CONFIG)
    assert len(get_table_scans(transfers_df, "transfer_detail")) == 1
    (header_scan,) = get_table_scans(transfers_df, "transfer_header")
    assert "GreaterThanOrEqual(ship_date,20241229)" in header_scan
    assert "In(from_warehouse" in header_scan


def test_kpis_with_totals_scan_sales_and_payroll_once(tables):
    df = kpis.build_main_site_kpis(tables, DEFAULT_CONFIG)
    assert (
        len(get_table_scans(df, "fact_sales"))
        == len(get_table_scans(df, "labor_documents"))
        == 1
    )


def test_only_calendar_is_broadcast_above_threshold(tables, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    plan = get_plan_text(extract.build_weekly_sales(tables, DEFAULT_CONFIG))
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["time_key"]
    # After pre-aggregation by week and main site, each customer has too few rows to need salting.
    # The warehouse key still needs it.
    assert re.findall(r"Join \[(\w+)#\d+L, _salt", plan) == ["warehouse_key"]
    assert re.search(
        r"HashAggregate\(keys=\[customer_key#\d+L, week_start#\d+, warehouse", plan
    )
    by_product_df = star.reported_amounts(tables, DEFAULT_CONFIG, "product_key")
    assert len(re.findall(r"Join \[\w+#\d+L, _salt", get_plan_text(by_product_df))) == 2


def test_large_dimension_is_broadcast_when_filtered_to_main_sites(tables, setting):
    assert estimate_size_bytes(tables["dim_warehouses"]) > 200
    setting("spark.sql.autoBroadcastJoinThreshold", "200")
    plan = get_plan_text(extract.build_weekly_sales(tables, DEFAULT_CONFIG))
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == [
        "warehouse_key",
        "time_key",
    ]


def test_filtering_entries_does_not_reparse_files(tables):
    plan = get_plan_text(payroll.load_latest_payroll(tables).filter("warehouse = 'JA'"))
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_sufficiently_partitioned_files_are_parsed_without_shuffle(spark, tables, out):
    tables["labor_documents"].repartition(8).write.parquet(out.path)
    assert "Exchange" not in get_plan_text(
        parse_payroll_files(spark.read.parquet(out.path))
    )


def test_skewed_groups_are_limited_before_shuffle(spark, tables):
    for df in (
        JOBS["top_customers_by_site"](spark, tables),
        JOBS["sales_audit_sample"](spark, tables),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_plan_text(df))
    large_sample_plan = get_plan_text(
        JOBS["sales_audit_sample"](spark, tables, size=5_000)
    )
    assert re.search(
        r"hashpartitioning\(week_start#\d+, warehouse#\d+, _share", large_sample_plan
    )


def test_time_clock_files_are_deduplicated_without_shuffle(spark, tables, out):
    tables["time_exports"].repartition(8).write.parquet(out.path)
    plan = get_plan_text(time_clock.load_labor_entries(spark.read.parquet(out.path)))
    assert "LeftAnti" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["approx_sales_per_case_quantiles", "approx_most_picked_products"]
)
def test_sketches_are_merged_by_salt_then_by_site(spark, tables, name):
    df = JOBS[name](spark, tables)
    final_shuffle, *earlier_shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_plan_text(df)
    )
    assert "salt" not in final_shuffle and "salt" in earlier_shuffles[0]
    assert (
        "Expand" not in get_plan_text(df)
        and len(get_table_scans(df, "fact_sales")) == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "all_site_kpis",
        "goal_metrics_long",
        "daily_productivity",
        "customer_cost_to_serve",
        "division_commodity_rollup",
        "sales_lines_head_tail",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_global_sort(spark, tables, name):
    plan = get_plan_text(JOBS[name](spark, tables))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|rangepartitioning", plan)
