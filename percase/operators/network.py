"""Iterative graph algorithms over the transfer lanes between sites.

Lanes are edges with ``from_warehouse``, ``to_warehouse`` and ``transfer_cases``. Each hop is one
join and one aggregation, and a *pass* chains several hops in one query plan. Every site also gets a
self-loop that carries its state through a hop, which keeps the plan linear. After each pass, the
state is written to the shared folder to truncate lineage and give Spark accurate size statistics.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from percase.columns import SITE
from percase.operators.joins import find_hot_keys, salted_join
from percase.operators.sizing import fits_broadcast
from percase.storage.folders import resolve_output_folder, save_table

SENDER = "from_warehouse"
RECEIVER = "to_warehouse"


def compute_hub_distances(
    lanes: DataFrame, hubs: Sequence[str], hops_per_pass: int = 5
) -> DataFrame:
    """Find each site's ``nearest_hub`` and its ``hop_count`` using breadth-first search.

    Ties go to the alphabetically first hub. Both columns are null for sites unreachable from any
    hub. Each pass expands only from the frontier of the previous pass.
    """
    spark, hubs = lanes.sparkSession, sorted(hubs)
    work_dir = resolve_output_folder(spark)
    # The label orders paths by length, then by hub: hops * len(hubs) + hub index.
    hop_count = F.floor(F.col("label") / len(hubs))
    min_label = F.min("label").alias("label")
    edge_cost = F.when(F.col(SENDER) == F.col(SITE), 0).otherwise(len(hubs))

    pairs = [(SENDER, RECEIVER), (SENDER, SENDER), (RECEIVER, RECEIVER)]
    edge_structs = [
        F.struct(F.col(src).alias(SENDER), F.col(dst).alias(SITE)) for src, dst in pairs
    ]
    edges = save_table(
        lanes.select(F.inline(F.array(*edge_structs))).distinct(), work_dir / "edges"
    )
    join_edges = _build_sender_join(edges)

    visited = frontier = spark.range(len(hubs), numPartitions=1).select(
        F.get(F.lit(hubs), F.col("id").cast("int")).alias(SITE),
        F.col("id").alias("label"),
    )
    for depth in itertools.count(hops_per_pass, hops_per_pass):
        for _ in range(hops_per_pass):
            candidates = join_edges(frontier).withColumn(
                "label", F.col("label") + edge_cost
            )
            frontier = candidates.groupBy(SITE).agg(min_label)
        best_labels = visited.unionByName(frontier).groupBy(SITE).agg(min_label)
        visited = save_table(best_labels, work_dir / f"within-{depth}")
        frontier = visited.filter(hop_count == depth)
        if frontier.isEmpty():
            break

    return (
        visited.unionByName(edges.select(SITE), allowMissingColumns=True)
        .groupBy(SITE)
        .agg(min_label)
        .select(
            SITE,
            hop_count.cast("int").alias("hop_count"),
            F.get(F.lit(hubs), (F.col("label") % len(hubs)).cast("int")).alias(
                "nearest_hub"
            ),
        )
    )


def propagate_along_lanes(
    amounts: DataFrame,
    shares: DataFrame,
    tolerance: float = 1e-12,
    hops_per_pass: int = 8,
) -> DataFrame:
    """Compute each site's ``pool``: its own amount plus its shares of its senders' pools.

    Args:
        amounts: One row per site with its initial ``amount``.
        shares: Lanes between those sites, each with the ``share`` of the sender's pool that it
            transfers. A sender's shares sum to less than 1, so the iteration converges on cycles.
        tolerance: Stop when the residual is at most this fraction of the total absolute amount.
        hops_per_pass: The number of hops to chain between writes.
    """
    work_dir = resolve_output_folder(amounts.sparkSession)
    self_loops = amounts.select(
        F.col(SITE).alias(SENDER), F.col(SITE).alias(RECEIVER), F.lit(0.0)
    )
    edges = save_table(
        shares.select(SENDER, RECEIVER, "share").union(self_loops), work_dir / "edges"
    )
    join_edges = _build_sender_join(edges)
    is_self_loop = F.col(SENDER) == F.col(RECEIVER)
    flow_cols = [f"wave_{hop}" for hop in range(hops_per_pass + 1)]

    state = amounts.select(
        SITE, F.lit(0.0).alias("pool"), F.col("amount").alias(flow_cols[0])
    )
    initial_norm = residual_norm = _absolute_sum(state, F.col(flow_cols[0]))
    for pass_no in itertools.count(1):
        if not residual_norm > tolerance * initial_norm:
            return state.select(
                SITE, (F.col("pool") + F.col(flow_cols[0])).alias("pool")
            )
        for flow, next_flow in itertools.pairwise(flow_cols):
            state_aggs = [
                F.sum(F.when(is_self_loop, F.col(name))).alias(name)
                for name in state.columns[1:]
            ]
            state = (
                join_edges(state)
                .groupBy(F.col(RECEIVER).alias(SITE))
                .agg(*state_aggs, F.sum(F.col("share") * F.col(flow)).alias(next_flow))
            )
        state, residual_norm = _accumulate_flows(
            save_table(state, work_dir / f"pass-{pass_no}"), flow_cols, residual_norm
        )


def _build_sender_join(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins sender state to materialized edges, handling skew from hubs."""
    if fits_broadcast(edges):
        return lambda state: state.withColumnRenamed(SITE, SENDER).join(
            F.broadcast(edges), SENDER
        )
    hot_keys = find_hot_keys(edges, SENDER)
    return lambda state: salted_join(
        edges, state.withColumnRenamed(SITE, SENDER), SENDER, hot_keys
    )


def _accumulate_flows(
    state: DataFrame, flow_cols: Sequence[str], previous_norm: float
) -> tuple[DataFrame, float]:
    """Add a pass's flows to the pools and return the new state and the residual's L1 norm.

    Normally the last flow becomes the residual and the others are summed. Flows decay slowly in a
    tight cycle, so they are instead weighted to minimize the residual (reduced rank extrapolation).
    The extrapolation is accepted only if it reduces the residual, which guarantees termination.
    """
    inflows = [F.col(flow) for flow in flow_cols[:-1]]
    increment = sum(inflows)
    residual = F.col(flow_cols[-1])
    residual_norm = _absolute_sum(state, residual)
    if residual_norm > previous_norm / 10:
        deltas = [
            F.col(flow) - F.col(next_flow)
            for flow, next_flow in itertools.pairwise(flow_cols)
        ]
        dot_products = [
            F.sum(delta * other) for delta in deltas for other in [*deltas, inflows[0]]
        ]
        equations = np.reshape(state.agg(*dot_products).head(), (len(deltas), -1))
        weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[
            0
        ].tolist()
        extrapolated_residual = inflows[0] - sum(
            w * delta for w, delta in zip(weights, deltas, strict=True)
        )
        extrapolated_norm = _absolute_sum(state, extrapolated_residual)
        if extrapolated_norm < residual_norm:
            increment = sum(
                w * inflow for w, inflow in zip(weights, inflows, strict=True)
            )
            residual = extrapolated_residual
            residual_norm = extrapolated_norm
    return (
        state.select(
            SITE,
            (F.col("pool") + increment).alias("pool"),
            residual.alias(flow_cols[0]),
        ),
        residual_norm,
    )


def _absolute_sum(df: DataFrame, amount: Column) -> float:
    return df.agg(F.sum(F.abs(amount))).head()[0] or 0.0
