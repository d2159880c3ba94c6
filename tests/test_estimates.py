"""Tests for sketch- and sample-based estimates against exact results."""

import random
from collections import Counter, defaultdict

import pytest

from percase.definitions import build_sql_statement
from percase.operators.layout import conform_to_schema
from percase.plans import estimates
from percase.sources.tables import SCHEMAS, Tables
from tests.building import sale_row, week_start_date
from tests.comparing import connect_duckdb
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    return write_with_edge_cases(data_dir / "sf0.01", tmp_path_factory.mktemp("tables"))


def exact_lines(source_dir, columns):
    """Fetch ``columns`` from DuckDB for in-scope sale lines, left-joined to their fiscal year."""
    with connect_duckdb(source_dir) as connection:
        sale_lines = connection.sql(build_sql_statement("network_lines")).set_alias(
            "lines"
        )
        fiscal_weeks = connection.sql(
            build_sql_statement("fiscal_weeks_extract")
        ).set_alias("weeks")
        return (
            sale_lines.join(fiscal_weeks, "week_start", how="left")
            .select(columns)
            .fetchall()
        )


def test_distinct_counts_are_within_tolerance_for_all_grouping_sets(spark, tables):
    groups = defaultdict(list)
    for week_start, site, *keys in exact_lines(
        tables, "week_start, warehouse, customer_key, product_key"
    ):
        for group_key in [
            (str(week_start), site),
            (str(week_start), "TOTAL"),
            ("ALL", site),
            ("ALL", "TOTAL"),
        ]:
            groups[group_key].append(keys)

    result = estimates.approx_active_customers(spark, tables).collect()
    assert {row[:2]: row.line_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        exact_counts = [
            len(set(keys) - {None}) for keys in zip(*groups[row[:2]], strict=True)
        ]
        assert [row.customer_count, row.product_count] == pytest.approx(
            exact_counts, rel=0.05, abs=1
        )


def test_large_distinct_counts_are_unaffected_by_duplicates_and_partitioning(
    spark, source
):
    def estimate_customer_counts(ids_df):
        sales_df = ids_df.selectExpr(
            "0L AS time_key", "1L AS warehouse_key", "id AS customer_key"
        )
        fact_df = conform_to_schema(sales_df, SCHEMAS["fact_sales"])
        result_df = estimates.approx_active_customers(
            spark, Tables(spark, source(), fact_sales=fact_df)
        )
        return {row.customer_count for row in result_df.collect()}

    unique_ids_df = spark.range(50_000, numPartitions=1)
    (estimate,) = estimate_customer_counts(unique_ids_df)
    assert estimate == pytest.approx(50_000, rel=0.05)
    assert estimate_customer_counts(
        spark.range(49_999, 0, -2, numPartitions=3).union(unique_ids_df)
    ) == {estimate}


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = defaultdict(list)
    for year, site, sales, cases in exact_lines(
        tables, "acc_year, warehouse, net_sales, shipped_cases"
    ):
        if year and (sales or 0) > 0 and (cases or 0) > 0:
            groups[year, site].append(sales / cases)
            groups[year, "TOTAL"].append(sales / cases)

    result = estimates.approx_sales_per_case_quantiles(spark, tables).collect()
    assert {row[:2]: row.line_count for row in result} == {
        k: len(v) for k, v in groups.items()
    }
    for row in result:
        rates = groups[row[:2]]
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            assert estimate in rates
            assert (
                sum(rate < estimate for rate in rates) / len(rates) <= quantile + 0.01
            )
            assert (
                sum(rate <= estimate for rate in rates) / len(rates) >= quantile - 0.01
            )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, source
):
    counts = {
        -1: 9_000,
        -2: 600,
        -3: 290,
        None: 5_000,
        **dict.fromkeys(range(50_110), 1),
    }
    product_keys = list(Counter(counts).elements())
    random.Random(6).shuffle(product_keys)
    sales_rows = [
        sale_row(week_start_date(0), "JA", 1, 1, product=key) for key in product_keys
    ] + [sale_row(week_start_date(0), "ML", 1, 1)]

    result = estimates.approx_most_picked_products(
        spark, source(fact_sales=sales_rows)
    ).collect()
    assert {row[:3] for row in result} == {
        ("JA", -1, 60_000),
        ("JA", -2, 60_000),
        ("ML", 1, 1),
    }
    for row in result:
        assert (
            abs(row.estimated_lines - counts[row.product_key]) <= 0.002 * row.site_lines
        )


def test_stratified_sample_draws_from_every_group_and_estimates_total(spark, tables):
    sales_rows = exact_lines(
        tables,
        "week_start, warehouse, customer_key, product_key, net_sales, shipped_cases",
    )
    group_sizes = Counter(row[:2] for row in sales_rows)

    sample = estimates.sales_audit_sample(spark, tables).collect()
    expected_keys = [
        (*group_key, n + 1)
        for group_key, size in group_sizes.items()
        for n in range(min(size, 10))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected_keys)
    assert Counter((*row[:2], *row[3:-1]) for row in sample) <= Counter(sales_rows)
    assert all(
        row.line_weight == group_sizes[row[:2]] / min(group_sizes[row[:2]], 10)
        for row in sample
    )
    estimate = sum(abs(row.shipped_cases or 0) * row.line_weight for row in sample)
    assert estimate == pytest.approx(
        sum(abs(row[-1] or 0) for row in sales_rows), rel=0.1
    )


def test_error_bounds_hold_under_site_skew(spark, source):
    sales_df = spark.range(200_000, numPartitions=24).selectExpr(
        "0L AS time_key",
        "if(id < 180000, 1L, 2L) AS warehouse_key",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS product_key",
        "id + 1D AS net_sales",
        "1D AS shipped_cases",
    )
    tables = Tables(
        spark, source(), fact_sales=conform_to_schema(sales_df, SCHEMAS["fact_sales"])
    )
    site_ranges = {"SP": (0, 180_000), "ML": (180_000, 20_000), "TOTAL": (0, 200_000)}
    for row in estimates.approx_sales_per_case_quantiles(spark, tables).collect():
        offset, count = site_ranges.pop(row.warehouse)
        ranks = [(rate - offset) / count for rate in (row.p10, row.p50, row.p90)]
        assert row.line_count == count and ranks == pytest.approx(
            [0.1, 0.5, 0.9], abs=0.005
        )
    frequent_products = estimates.approx_most_picked_products(spark, tables).collect()
    assert not site_ranges and {row[:3] for row in frequent_products} == {
        ("SP", -1, 180_000),
        ("ML", -1, 20_000),
    }
    assert all(
        abs(row.estimated_lines / row.site_lines - 0.01) <= 0.0025
        for row in frequent_products
    )
