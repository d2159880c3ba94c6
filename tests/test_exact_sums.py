"""Tests that fixed-point sums are exact and independent of row order."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from percase.functions.numbers import exact_add, exact_sum, sum_columns
from percase.operators.rollup import add_summary_rows


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_cancels_to_zero_and_preserves_small_terms(frame, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    cases = [
        ([0.1, 0.2, -0.3], 0.0),
        ([1e10, 0.1, -1e10, -0.1], 0.0),
        ([100_000.1, 0.2, -100_000.3], 0.0),
        ([1.00000005, -1.0], 5e-8),
        ([6e8, -3e8, -3e8, 0.1], 0.1),
        ([1e16, 1.0, -1e16], 1.0),
        ([1e300, 0.25, -1e300], 0.25),
        ([1e308, 5e307], 1.5e308),
        ([math.inf, 1.0], math.inf),
        ([None, None], None),
    ]
    rows = [
        (case_id, term) for case_id, (terms, _) in enumerate(cases) for term in terms
    ]
    totals_df = (
        frame("number int, term double", rows).groupBy("number").agg(exact_sum("term"))
    )
    assert [total for _, total in sorted(totals_df.collect())] == [
        total for _, total in cases
    ]


def test_exact_sum_returns_nearest_double_to_decimal_sum(frame):
    rng = random.Random(1)
    terms = [
        (n % 500, Decimal(rng.randint(-(10**13), 10**13)) / 10**6) for n in range(1_500)
    ]
    df = frame("key int, term double", [(key, float(term)) for key, term in terms])
    expected = {
        key: float(sum(term for _, term in terms[key::500])) for key in range(500)
    }
    assert dict(df.groupBy("key").agg(exact_sum("term")).collect()) == expected
    windowed_df = df.select("key", exact_sum("term", Window.partitionBy("key")))
    assert dict(windowed_df.collect()) == expected


def test_summary_rows_are_identical_across_partition_counts(frame):
    rng = random.Random(2)
    rows = [
        (n % 3, rng.uniform(-1, 3) * 10 ** rng.randint(-4, 11), rng.random())
        for n in range(5_000)
    ]
    weekly_df = frame("site int, cases double, goal double", rows)
    exact_results = set()
    builtin_results = set()
    for num_partitions in (1, 7, 211):
        repartitioned_df = weekly_df.repartition(num_partitions)
        report_df = add_summary_rows(
            repartitioned_df, ["site"], ["cases"], {}, ["goal"], "cases"
        )
        exact_results.add(tuple(sorted(report_df.filter("row_type = 'YTD'").collect())))
        builtin_results.add(
            tuple(sorted(repartitioned_df.groupBy("site").sum("cases").collect()))
        )
    assert len(exact_results) == 1 < len(builtin_results)
    for summary in exact_results.pop():
        site_rows = rows[summary.site :: 3]
        assert summary.cases == pytest.approx(
            math.fsum(row[1] for row in site_rows), rel=1e-15
        )
        budget = math.fsum(cases * goal for _, cases, goal in site_rows)
        assert summary.goal == pytest.approx(budget / summary.cases, rel=1e-15)


def test_sum_columns_keeps_integer_counts_and_exact_add_is_exact(frame):
    df = frame("line_count int, cases double", [(1, 0.1)])
    assert df.agg(*sum_columns(*df.columns)).dtypes == [
        ("line_count", "bigint"),
        ("cases", "double"),
    ]
    assert df.select(exact_add("cases", F.lit(0.2))).head()[0] == 0.3
