"""Tests for the results and query plans of bucketed shipments and week-partitioned sales."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from percase.plans import drilldown
from percase.plans.drilldown import WeeklySalesStore, worst_week_drilldown
from percase.plans.extract import weekly_transfers_extract
from percase.plans.shipment_store import ShipmentStore, bucketed_transfers_extract
from percase.sources.tables import Tables
from percase.storage.commits import CommitLog
from tests.building import (
    add_file,
    corrupt_file,
    payroll_file,
    sale_row,
    week_start_date,
)
from tests.comparing import assert_rows
from tests.executed_plans import get_executed_plan, find_plan_nodes, get_scan_metric


def test_bucketed_join_has_no_exchange_with_broadcast_disabled(
    spark, data_dir, out, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(spark, str(data_dir / "sf0.001"))
    output_dir = out / "it's 100% here"
    expected = sorted(
        weekly_transfers_extract(spark, tables).drop("acc_year").collect()
    )
    result = bucketed_transfers_extract(spark, tables, output_dir, buckets=5)
    assert sorted(result.drop("acc_year").collect()) == expected

    plan = get_executed_plan(
        ShipmentStore(tables, output_dir / "shipments").matched_lines()
    )
    assert len(list(find_plan_nodes(plan, "SortMergeJoinExec"))) == 1
    assert "Exchange" not in plan.toString()
    with pytest.raises(ValueError, match="has 5 buckets"):
        bucketed_transfers_extract(spark, tables, output_dir, buckets=6)


def test_skewed_shipment_is_spread_across_buckets(spark, source, out):
    source_dir = source(transfer_header=[(n, 20250101, "SP", "JA") for n in range(400)])
    lines = [(n if n < 400 else 7, "001", 1.0) for n in range(4_000)]
    for _ in range(4):
        add_file(source_dir, "transfer_detail", lines)
    store = ShipmentStore(Tables(spark, source_dir), out)
    store.refresh(buckets=16)
    partition_sizes = dict(
        store.matched_lines().groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 8_000


def test_shipment_store_tracks_source_changes_and_reads_each_file_once(
    spark, source, out
):
    def extract_total_quantity():
        weekly_df = bucketed_transfers_extract(spark, source_dir, out, buckets=2)
        for table in spark.catalog.listTables(pattern="percase_*"):
            spark.sql(f"DROP TABLE {table.name}")
        return weekly_df.agg(F.sum("weekly_receive_quantity_ha")).head()[0]

    source_dir = source()
    assert extract_total_quantity() == 0
    detail_files = [
        add_file(source_dir, "transfer_detail", [(1, "001", cases)])
        for cases in (1.0, 2.0)
    ]
    assert extract_total_quantity() == 0
    corrupt_file(detail_files[1])
    add_file(source_dir, "transfer_header", [(1, 20250101, "SP", "JA")])
    assert extract_total_quantity() == 3
    detail_files[0].unlink()
    assert extract_total_quantity() == 2


def test_selecting_two_distant_weeks_prunes_other_partitions(spark, frame, source, out):
    source_dir = source()
    late_line = sale_row(week_start_date(3), "JA", 1, 100, loaded=datetime(2026, 5, 5))
    first_file = add_file(
        source_dir,
        "fact_sales",
        [sale_row(week_start_date(n), "JA", 1, n) for n in range(60)] * 2,
    )
    store = WeeklySalesStore(Tables(spark, source_dir), out)
    store.refresh()
    corrupt_file(first_file)
    add_file(
        source_dir,
        "fact_sales",
        [late_line, (None, 1, 1, 1, 1.0, 1.0, 1.0, datetime(2026, 5, 5))],
    )
    store.refresh()

    weeks_df = frame(
        "week_start date",
        [(week_start_date(3),), (week_start_date(55),), (week_start_date(3),), (None,)],
    )
    selected_df = store.lines_of(weeks_df)
    plan = get_executed_plan(selected_df)
    assert [
        get_scan_metric(plan, "net_sales", metric)
        for metric in ("numFiles", "numOutputRows")
    ] == [3, 5]
    assert sorted(row.shipped_cases for row in selected_df.collect()) == [
        3,
        3,
        55,
        55,
        100,
    ]
    assert (
        get_scan_metric(get_executed_plan(store.lines()), "net_sales", "numFiles") == 62
    )


def test_failed_refresh_is_not_visible_and_compaction_adds_no_duplicates(
    spark, source, out, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    source_dir = source()
    line = sale_row(week_start_date(0), "JA", 1, 1)
    first_file = add_file(source_dir, "fact_sales", [line])
    store = WeeklySalesStore(Tables(spark, source_dir), out)
    store.refresh()
    add_file(source_dir, "fact_sales", [line, line])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "append", raise_interrupted)
        store.refresh()
    assert store.lines().count() == 1
    first_file.unlink()
    store.refresh()
    assert store.lines().count() == 2


def test_drilldown_matches_hand_computed_result_and_prunes_customers_with_bloom_filter(
    spark, source, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    same_name_customer_line = (7 * 53, 5, 1, 1, 1.0, None, 1.0, datetime(2026, 3, 1))
    lines = [
        sale_row(week_start_date(n), site, 1, 10)
        for n in (0, 1, 2, 52, 53, 54)
        for site in ("SP", "JA")
    ]
    lines += [
        same_name_customer_line,
        sale_row(week_start_date(53), "SP", 1, 99, customer="STOCK CORRECTIONS"),
    ]
    wages = {0: 10, 1: 10, 2: 10, 52: 11, 53: 15, 54: 15}
    source_dir = source(
        fact_sales=lines,
        dim_customers=[(key, "CORNER SHOP", "") for key in (1, *range(5, 3_000))]
        + [(2, "STOCK CORRECTIONS", "")],
        labor_documents=[
            payroll_file(
                1, *[(week_start_date(n), "SP", cost, 1) for n, cost in wages.items()]
            )
        ],
    )
    saved_dfs, save_table = [], drilldown.save_table
    monkeypatch.setattr(
        drilldown,
        "save_table",
        lambda *args: saved_dfs.append(args[0]) or save_table(*args),
    )
    worst_week = "HA", week_start_date(53), week_start_date(1), 5.0
    assert_rows(
        worst_week_drilldown(spark, source_dir),
        [
            (*worst_week, 1, "CORNER SHOP", 1, 10, 1, 10),
            (*worst_week, 5, "CORNER SHOP", 1, 0, 0, 0),
        ],
    )
    with drilldown.session_settings(spark, drilldown.RUNTIME_FILTER_SETTINGS):
        plan = get_executed_plan(saved_dfs[-1])
    exchanges = find_plan_nodes(plan, "ShuffleExchangeExec")
    shuffle_record_counts = [
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    ]
    assert "might_contain" in plan.toString() and max(shuffle_record_counts) < 10


def test_drilldown_accepts_empty_sales_but_requires_goals_from_prior_year(
    spark, source
):
    assert worst_week_drilldown(spark, source()).isEmpty()
    with pytest.raises(ValueError, match="does not take its goals"):
        worst_week_drilldown(spark, source(), year=2025)
