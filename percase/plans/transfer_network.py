"""Transfer volumes and labor cost allocation across all sites, including depots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from percase.columns import SITE, SITE_WEEK, WEEK
from percase.config import DEFAULT_CONFIG, ReportConfig
from percase.functions.arrays import record
from percase.functions.numbers import sum_or_zero, sum_columns_or_zero
from percase.operators.joins import Dimension, star_join
from percase.operators.network import (
    RECEIVER,
    SENDER,
    compute_hub_distances,
    propagate_along_lanes,
)
from percase.plans.kpis import all_site_kpis
from percase.plans.shipments import (
    aggregate_lanes,
    build_network_shipments,
    ship_date_calendar,
)
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables
from percase.storage.folders import resolve_output_folder, save_table


def transfer_lanes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate shipments, lines and cases for each lane (sender-receiver pair)."""
    return aggregate_lanes(Tables.of(spark, source))


def transfer_net_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each site's weekly cases sent and received, with a running net balance."""
    tables = Tables.of(spark, source)
    cases = F.col("transfer_cases")
    zero = F.lit(0.0)
    site_flows = F.array(
        record(warehouse=F.col(SENDER), sent_cases=cases, received_cases=zero),
        record(warehouse=F.col(RECEIVER), sent_cases=zero, received_cases=cases),
    )
    cumulative_window = Window.partitionBy(SITE).orderBy(WEEK)
    return (
        build_network_shipments(tables)
        .join(F.broadcast(ship_date_calendar(tables)), "ship_date")
        .select(WEEK, F.inline(site_flows))
        .groupBy(SITE_WEEK)
        .agg(*sum_columns_or_zero("sent_cases", "received_cases"))
        .withColumn("net_cases", F.col("sent_cases") - F.col("received_cases"))
        .withColumn("running_net_cases", F.sum("net_cases").over(cumulative_window))
    )


def transfer_supply_depth(
    spark: SparkSession, source: Source, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each site's hop count from a main site. Each hop adds a handling step."""
    return compute_hub_distances(_active_lanes(Tables.of(spark, source)), config.sites)


def transfer_cost_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate labor cost along transfer lanes to the sites that sell the cases.

    Each site pools its own cost with its inbound cost and allocates the pool evenly across the
    cases it sells and sends. Lanes may form cycles. Only sites with sales are included.
    """
    tables = Tables.of(spark, source)
    staging_folder = resolve_output_folder(spark)
    seller_totals = (
        all_site_kpis(spark, tables)
        .groupBy(SITE)
        .agg(
            F.sum("cases").alias("sold_cases"),
            sum_or_zero("raw_labor_cost").alias("own_cost"),
        )
        .filter(F.col("sold_cases") > 0)
    )
    sellers, lanes = run_concurrently(
        spark,
        lambda: save_table(seller_totals, staging_folder / "sellers"),
        lambda: save_table(_active_lanes(tables), staging_folder / "lanes"),
    )
    seller_dims = [
        Dimension(sellers.select(F.col(SITE).alias(join_key)), join_key, keep_key=True)
        for join_key in (SENDER, RECEIVER)
    ]
    lanes = star_join(lanes, seller_dims)
    sent_totals = lanes.groupBy(F.col(SENDER).alias(SITE)).agg(
        F.sum("transfer_cases").alias("sent_cases")
    )
    sites = save_table(
        sellers.join(sent_totals, SITE, "left").fillna(0.0, ["sent_cases"]),
        staging_folder / "sites",
    )

    handled_cases = F.col("sold_cases") + F.col("sent_cases")
    sender_dim = Dimension(sites.withColumnRenamed(SITE, SENDER), SENDER, keep_key=True)
    lane_shares = star_join(lanes, [sender_dim]).withColumn(
        "share", F.col("transfer_cases") / handled_cases
    )
    cost_pools = propagate_along_lanes(
        sellers.select(SITE, F.col("own_cost").alias("amount")), lane_shares
    )
    cost_per_case = F.col("pool") / handled_cases
    return sites.join(cost_pools, SITE).select(
        SITE,
        "sold_cases",
        "sent_cases",
        "own_cost",
        cost_per_case.alias("cost_per_case"),
        (cost_per_case * F.col("sold_cases")).alias("final_cost"),
    )


def _active_lanes(tables: Tables) -> DataFrame:
    active_lanes = aggregate_lanes(tables).filter(F.col("transfer_cases") > 0)
    return active_lanes.select(SENDER, RECEIVER, "transfer_cases")
