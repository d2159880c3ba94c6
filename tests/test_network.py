"""Tests comparing the iterative transfer network jobs with direct solutions."""

import math

import numpy as np
import pytest

from percase.definitions import build_sql_statement
from percase.operators.network import compute_hub_distances, propagate_along_lanes
from percase.plans.transfer_network import transfer_cost_allocation
from tests.building import payroll_file, sale_row, week_start_date
from tests.comparing import assert_rows, connect_duckdb

LANE_SCHEMA = "from_warehouse string, to_warehouse string"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_hub_distances_traverse_long_paths_and_break_ties_by_hub(
    frame, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chain = [(f"D{n}", f"D{n + 1}") for n in range(1, 8)]
    unreachable_lanes = [("X", "D1"), ("X", "Y")]
    lanes = [
        ("SP", "D1"),
        ("ML", "D1"),
        ("SP", "ML"),
        *chain,
        ("D8", "D2"),
        *unreachable_lanes,
    ]
    assert_rows(
        compute_hub_distances(
            frame(LANE_SCHEMA, lanes), ["SP", "ML", "WA"], hops_per_pass=3
        ),
        [
            *[(hub, 0, hub) for hub in ("SP", "ML", "WA")],
            *[(f"D{n}", n, "ML") for n in range(1, 9)],
            *[(site, None, None) for site in "XY"],
        ],
    )


def test_propagation_converges_on_cycle_with_shares_near_one(frame):
    shares = {
        ("A", "B"): 0.9999,
        ("B", "C"): 0.9998,
        ("C", "A"): 0.9997,
        ("C", "D"): 0.0001,
    }
    initial_amounts = {"A": 10.0, "B": 0.0, "C": -2.0, "D": 0.0, "E": 7.0}
    share_matrix = np.array(
        [
            [shares.get((src, dst), 0.0) for src in initial_amounts]
            for dst in initial_amounts
        ]
    )
    expected = np.linalg.solve(
        np.eye(len(initial_amounts)) - share_matrix, list(initial_amounts.values())
    )

    lanes_df = frame(
        f"{LANE_SCHEMA}, share double",
        [(*lane, share) for lane, share in shares.items()],
    )
    propagated_df = propagate_along_lanes(
        frame("warehouse string, amount double", initial_amounts.items()), lanes_df
    )
    assert_rows(propagated_df, zip(initial_amounts, expected.tolist(), strict=True))


def test_cost_is_allocated_only_along_positive_lanes_between_sites_with_sales(
    spark, source
):
    cases_sold = {"SP": 10, "JA": 10, "ML": 5, "DPT": -1, "WA": math.nan}
    transfers = [
        ("SP", " ja", 10),
        ("JA", "SP", 10),
        ("SP", "ML", -4),
        ("SP", "DPT", 9),
        ("", "JA", 9),
    ]
    source_dir = source(
        fact_sales=[
            sale_row(week_start_date(0), site, 1, cases)
            for site, cases in cases_sold.items()
        ],
        labor_documents=[
            payroll_file(
                1, (week_start_date(0), "SP", 30, 1), (week_start_date(0), "DPT", 99, 1)
            )
        ],
        transfer_header=[
            (transfer_id, None, *lane[:2]) for transfer_id, lane in enumerate(transfers)
        ],
        transfer_detail=[
            (transfer_id, None, lane[2]) for transfer_id, lane in enumerate(transfers)
        ],
    )
    assert_rows(
        transfer_cost_allocation(spark, source_dir),
        [("SP", 10, 10, 30, 2, 20), ("JA", 10, 10, 0, 1, 10), ("ML", 5, 0, 0, 0, 0)],
    )


def test_allocation_matches_linear_solution_and_preserves_total_cost(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    with connect_duckdb(source_dir) as connection:
        lanes = connection.sql(build_sql_statement("transfer_lanes")).fetchall()
        site_kpis = connection.sql(build_sql_statement("all_site_kpis"))
        totals = site_kpis.aggregate(
            "warehouse, sum(cases) AS sold, coalesce(sum(raw_labor_cost), 0)"
        )
        sites, cases_sold, direct_costs = zip(
            *totals.filter("sold > 0").fetchall(), strict=True
        )
    cases_by_lane = {lane[:2]: max(lane[-1], 0.0) for lane in lanes}
    transfer_matrix = np.array(
        [[cases_by_lane.get((src, dst), 0.0) for src in sites] for dst in sites]
    )
    cases_sent = transfer_matrix.sum(axis=0)
    unit_costs = np.linalg.solve(
        np.diag(cases_sold + cases_sent) - transfer_matrix, direct_costs
    )

    result = transfer_cost_allocation(spark, source_dir).collect()
    assert_rows(
        result,
        zip(
            sites,
            cases_sold,
            cases_sent,
            direct_costs,
            unit_costs,
            unit_costs * cases_sold,
            strict=True,
        ),
    )
    assert sum(row.final_cost for row in result) == pytest.approx(
        sum(direct_costs), rel=1e-10
    )
