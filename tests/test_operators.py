"""Tests comparing DataFrame operators with hand-computed results and Python reference code."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from percase.operators import joins, layout, ordering, reshape, rollup
from percase.operators.runs import find_consecutive_runs
from percase.operators.sampling import sample_per_group
from tests.building import week_start_date
from tests.comparing import assert_rows


@pytest.fixture
def skewed(spark, setting):
    """Disable auto-broadcast and return rows where 1/3 share a hot key and 1/6 have a null key."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "16")
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1_000)
    return spark.range(60_000, numPartitions=16).select(
        key.alias("key"), row_id.alias("amount")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_star_join_matches_plain_join_and_distributes_hot_keys(
    spark, skewed, how
):
    dim_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") % 5).alias("name")
    )
    joined_df = joins.star_join(
        skewed, [joins.Dimension(dim_df, "key", how, keep_key=True)]
    )
    rows = joined_df.select("key", "amount", "name", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        skewed.join(dim_df, "key", how).collect()
    )
    for key in {7, None} & {row.key for row in rows}:
        rows_per_partition = Counter(row[3] for row in rows if row.key == key)
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_pre_aggregation_before_shuffle_preserves_totals(spark, skewed):
    dim_df = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") % 5).alias("name")
    )
    fact_df = skewed.withColumn("day", F.col("amount") % 7)
    joined_df = joins.star_join(
        fact_df, [joins.Dimension(dim_df, "key", "left")], additive=["amount"]
    )
    assert joined_df.count() < fact_df.count() / 5
    assert_rows(
        joined_df.groupBy("day", "name").sum("amount"),
        fact_df.join(dim_df, "key", "left")
        .groupBy("day", "name")
        .sum("amount")
        .collect(),
    )


def test_validated_join_raises_on_duplicate_join_key(frame):
    left_df = frame("site string", [("JA",), ("ML",)])
    rates = [("JA", 1.0), ("WA", 2.0)]

    def join_rates(rows):
        right_df = frame("site string, rate double", rows)
        return joins.validated_join(left_df, right_df, ["site"], "rates")

    assert_rows(join_rates(rates), [("JA", 1.0), ("ML", None)])
    with pytest.raises(SparkRuntimeException, match="rates repeats the key {JA}"):
        join_rates([*rates, ("JA", 1.0)]).collect()


def test_dense_grid_is_cross_product_of_observed_weeks_and_sites(frame):
    df = frame("week int, site string, cases double", [(1, "JA", 5.0), (3, "ML", None)])
    assert_rows(
        joins.build_dense_grid(df, "week", "site", ["JA", "ML", "WA"], ["cases"]),
        [(1, "JA", 5.0), (1, "ML", 0.0), (3, "JA", 0.0), (3, "ML", 0.0)],
    )


def test_add_total_rows_replaces_existing_totals_and_is_idempotent(frame):
    site_rows = [
        (1, "JA", 10, 10),
        (1, "ML", 30, 30),
        (2, "JA", None, None),
        (None, "JA", 1, 1),
    ]
    df = frame(
        "week int, warehouse string, cases double, rate double",
        [*site_rows, (1, " total", 99.0, 99.0)],
    )
    expected = [*site_rows, (1, "TOTAL", 40.0, 20.0), (2, "TOTAL", 0.0, None)]
    with_totals_df = rollup.add_total_rows(df, ["week"], ["cases"], ["rate"])
    assert_rows(with_totals_df, expected)
    assert_rows(
        rollup.add_total_rows(with_totals_df, ["week"], ["cases"], ["rate"]), expected
    )
    assert rollup.add_total_rows(df.limit(0), ["week"], ["cases"]).isEmpty()


def test_unpivot_reverses_pivot_and_ignores_unknown_sites(frame):
    rows = [
        (week_start_date(0), "SP", 1.0),
        (week_start_date(0), "JA", 2.0),
        (week_start_date(1), "SP", 3.0),
    ]
    df = frame(
        "week_start date, warehouse string, cases double",
        [*rows, (week_start_date(1), "ZZ", 9.0)],
    )
    wide_df = reshape.pivot_sites(
        df, "cases", {"SP": "SENT_HA", "JA": "sent_ja", "ZZ": "sent_zz"}
    )
    long_df = reshape.unpivot_sites(
        wide_df, "sent_", {"HA": "SP", "JA": "JA", "ML": "ML"}, "cases"
    )
    assert_rows(long_df, [*rows, (week_start_date(1), "JA", None)])
    assert reshape.unpivot_sites(wide_df, "other_", {"HA": "SP"}, "cases").isEmpty()


def test_head_tail_numbers_rows_ascending_with_nulls_last(frame):
    df = frame("name string", [("b",), (None,), ("B",), ("b",)])
    assert_rows(
        ordering.head_tail(df, ["name"], head=3, tail=2),
        [
            ("head", 1, "B"),
            ("head", 2, "b"),
            ("head", 3, "b"),
            ("tail", 1, "b"),
            ("tail", 2, None),
        ],
    )


def test_profile_columns_handles_nulls_and_empty_table(frame):
    df = frame("name string, cases double", [("", None), (None, None)])
    assert_rows(
        layout.profile_columns(df, df.columns),
        [("name", "string", 2, 1), ("cases", "double", 2, 0)],
    )
    assert_rows(
        layout.profile_columns(df.limit(0), ["name"]), [("name", "string", 0, 0)]
    )


def test_consecutive_runs_across_partitions_match_sequential_reference(frame, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "24")
    rng = random.Random(4)
    values_by_key = {
        "restless": rng.choices([1.0, 2.0, None], k=300),
        "steady": [5.0] * 150 + [None] * 150 + [5.0],
        "single": [None],
    }
    rows = [
        (key, *step)
        for key, values in values_by_key.items()
        for step in enumerate(values)
    ]
    rng.shuffle(rows)

    expected = []
    for key, values in values_by_key.items():
        start = 0
        for run_no, (value, run) in enumerate(itertools.groupby(values), start=1):
            end = start + len(list(run))
            closed_step = end if end < len(values) else None
            expected.append((key, run_no, value, end - start, start, closed_step))
            start = end
    runs_df = find_consecutive_runs(
        frame("key string, step int, cost double", rows), ["key"], ["step"], ["cost"]
    )
    actual_df = runs_df.select(
        "key", "run_no", "cost", "row_count", "opened.step", "closed.step"
    )
    assert_rows(actual_df, expected)


def test_sampling_is_uniform_including_duplicate_rows(frame):
    items = ["copied"] * 6 + ["twice"] * 2 + ["once", None]
    num_groups = 3_000
    df = frame("group int, item string", itertools.product(range(num_groups), items))
    sample = sample_per_group(df, ["group"], size=3, seed=1).collect()

    assert Counter(row.sample_no for row in sample) == dict.fromkeys(
        [1, 2, 3], num_groups
    )
    assert {row.line_weight for row in sample} == {10 / 3}
    assert all(
        n <= items.count(item)
        for (_, item), n in Counter(r[:2] for r in sample).items()
    )
    for item, sampled_count in Counter(row.item for row in sample).items():
        assert sampled_count == pytest.approx(
            num_groups * 0.3 * items.count(item), rel=0.1
        )


def test_sample_depends_on_seed_but_not_partitioning(frame):
    df = frame("group int, item int", [(n % 3, n // 7) for n in range(300)] + [(9, 1)])
    baseline = sorted(sample_per_group(df, ["group"], 4, seed=1).collect())
    assert baseline[-1] == (9, 1, 1, 1.0)
    assert (
        sorted(sample_per_group(df.repartition(7), ["group"], 4, seed=1).collect())
        == baseline
    )
    assert sorted(sample_per_group(df, ["group"], 4, seed=2).collect()) != baseline


def test_validity_intervals_are_contiguous_across_years_with_sparse_start_dates(frame):
    start_dates = sorted(
        week_start_date(n) for n in random.Random(0).sample(range(-2_000, 2_000), 60)
    )
    df = frame(
        "valid_from date", [(day,) for day in [*start_dates, *start_dates[:9], None]]
    )
    *closed_intervals, last_interval = sorted(
        reshape.build_validity_intervals(df.repartition(5)).collect()
    )
    assert (
        closed_intervals == list(itertools.pairwise(start_dates))
        and start_dates[-1] == last_interval[0] < last_interval[1]
    )
