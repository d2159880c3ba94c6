"""Test that duplicate counts are exact and rows per task stay bounded as the table grows."""

from pyspark.sql import functions as F

from percase.operators.repeats import find_duplicate_rows
from percase.plans import audits
from tests.building import sale_row, week_start_date
from tests.comparing import assert_rows
from tests.executed_plans import get_executed_plan, find_plan_nodes


def test_shuffle_partitions_scale_with_row_count_without_hot_key_skew(spark):
    skewed_key = F.when(F.col("id") < 10_000, F.col("id") % 9_990)
    skewed_df = spark.range(30_000).select(
        skewed_key.alias("number"), (skewed_key / 2).alias("cases")
    )
    duplicates_df = find_duplicate_rows(skewed_df, "copies", rows_per_task=1_000)
    assert_rows(
        duplicates_df, [(None, None, 20_000), *[(n, n / 2, 2) for n in range(10)]]
    )
    shuffles = list(
        find_plan_nodes(get_executed_plan(duplicates_df), "ShuffleExchangeExec")
    )
    assert max(shuffle.numPartitions() for shuffle in shuffles) == 30
    assert (
        sum(
            shuffle.metrics().apply("shuffleRecordsWritten").value()
            for shuffle in shuffles
        )
        < 10_100
    )


def test_duplicate_sales_audit_avoids_map_side_hash_aggregation(spark, source):
    sales_rows = [sale_row(week_start_date(0), "JA", amount, 2) for amount in range(50)]
    signed_zero_rows = [
        sale_row(week_start_date(0), "ML", zero, 3) for zero in (0.0, -0.0)
    ]
    duplicates_df = audits.repeated_sale_lines(
        spark, source(fact_sales=[*sales_rows, sales_rows[7], *signed_zero_rows])
    )
    assert_rows(duplicates_df, [(*sales_rows[7], 2, 2), (*signed_zero_rows[0], 2, 3)])
    (shuffle,) = find_plan_nodes(
        get_executed_plan(duplicates_df), "ShuffleExchangeExec"
    )
    assert not list(find_plan_nodes(shuffle, "HashAggregateExec"))
