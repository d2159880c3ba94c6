"""Approximate statistics on sales lines, computed in a single pass with sketches or samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.columns import SITE, SITE_WEEK, TOTAL, WEEK, YEAR
from percase.functions.numbers import all_positive
from percase.operators.joins import star_join
from percase.operators.sampling import sample_per_group
from percase.plans import star
from percase.sources.tables import Source, Tables

# HyperLogLog sketches with 2 ** 13 registers have a standard error of about 1.2%.
SKETCH_BITS = 13
# The KLL sketch parameter k. This value gives a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2_000
# Every scan task emits a sketch for a hot site. Salting spreads the first merge over up to this
# many tasks.
NUM_SALT_BUCKETS = 512


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct customer and product counts per site and week.

    Totals across sites (``TOTAL``) and weeks (``ALL``) merge the weekly sketches, so the lines are
    scanned once and only sketches are shuffled.
    """
    tables = Tables.of(spark, source)
    distinct_keys = {"customer_count": "customer_key", "product_count": "product_key"}
    sketches = (
        star_join(tables["fact_sales"], [star.days(tables, WEEK)])
        .groupBy(WEEK, "warehouse_key")
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
                for name, key in distinct_keys.items()
            ],
        )
        .join(star.network_site_dimension(tables).rows, "warehouse_key")
    )
    estimates = sketches.cube(*SITE_WEEK).agg(
        F.sum("line_count").alias("line_count"),
        *[
            _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ],
    )
    week_label = F.coalesce(F.col(WEEK).cast("string"), F.lit("ALL")).alias(
        "week_label"
    )
    return estimates.fillna(TOTAL, [SITE]).select(
        week_label, SITE, "line_count", *distinct_keys
    )


def approx_sales_per_case_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of line-level sales per case by fiscal year, per site and in total.

    Each line is added to one sketch. Sketches are merged by salt and then by site, and the total
    reuses the site sketches. KLL sketches are randomized, so results may vary slightly between runs.
    """
    tables = Tables.of(spark, source)
    valid_sales = star.with_finite_measures(tables["fact_sales"]).filter(
        all_positive("net_sales", "shipped_cases")
    )
    sales_per_case = F.col("net_sales") / F.col("shipped_cases")
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias(
        "sketch"
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return (
        star_join(
            valid_sales,
            [
                star.fiscal_day_dimension(tables, YEAR),
                star.network_site_dimension(tables),
            ],
        )
        .withColumn("salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
        .groupBy(YEAR, SITE, "salt")
        .agg(
            F.kll_sketch_agg_double(sales_per_case, QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            )
        )
        .withColumn(SITE, F.explode(F.array(SITE, F.lit(TOTAL))))
        .groupBy(YEAR, SITE, "salt")
        .agg(merged_sketch)
        .groupBy(YEAR, SITE)
        .agg(merged_sketch)
        .select(
            YEAR,
            SITE,
            F.kll_sketch_get_n_double("sketch").alias("line_count"),
            *[
                F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
                for name, quantile in quantiles.items()
            ],
        )
    )


def approx_most_picked_products(
    spark: SparkSession, source: Source, *, share: float = 0.01
) -> DataFrame:
    """Find products that account for at least ``share`` of a site's lines, with estimated counts.

    Each site uses a fixed-size frequent-items sketch with a frequency error of at most
    ``share / 5``. Filtering at ``0.75 * share`` therefore keeps every qualifying product and
    excludes any below ``share / 2``. Sketches are merged by salt and then by site.
    """
    top_k = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(15 / share))
    sketch = F.call_function(
        "approx_top_k_accumulate", "product_key", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_items = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        star.network_lines(Tables.of(spark, source))
        .filter(F.col("product_key").isNotNull())
        .withColumn("salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
        .groupBy(SITE, "salt")
        .agg(F.count("*").alias("site_lines"), sketch.alias("sketch"))
        .groupBy(SITE)
        .agg(F.sum("site_lines").alias("site_lines"), merged_sketch.alias("sketch"))
        .select(
            SITE,
            "site_lines",
            F.inline(top_items).alias("product_key", "estimated_lines"),
        )
        .filter(F.col("estimated_lines") >= 0.75 * share * F.col("site_lines"))
        .select(SITE, "product_key", "site_lines", "estimated_lines")
    )


def sales_audit_sample(
    spark: SparkSession, source: Source, *, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of sales lines for audits, stratified by site and week.

    Weight sums over the sample by ``line_weight`` to estimate the population totals.
    """
    detail_cols = ["customer_key", "product_key", "net_sales", "shipped_cases"]
    lines = star.network_lines(Tables.of(spark, source)).select(
        *SITE_WEEK, *detail_cols
    )
    sample = sample_per_group(lines, SITE_WEEK, size, seed)
    return sample.select(*SITE_WEEK, "sample_no", *detail_cols, "line_weight")


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch, independent of insertion order.

    An unmerged sketch uses an order-dependent estimator, so union it with itself first.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
