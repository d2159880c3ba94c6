"""Tests for edge cases in the jobs' business rules, with hand-computed expected results."""

import itertools
import math
from datetime import date

import pytest

from percase.catalog import JOBS
from percase.plans import goals
from percase.sources.tables import Tables
from tests.building import (
    document_row,
    time_export_row,
    goal_file,
    payroll_file,
    sale_row,
    week_start_date,
)
from tests.comparing import assert_rows


@pytest.fixture
def run(spark, source):
    """Return a function that runs a job by name on the given tables."""
    return lambda job_name, **tables: JOBS[job_name](spark, source(**tables))


def build_panel_tables(*site_weeks, goals=None):
    """Build source tables from (week number, site, cases[, cost, hours]) tuples and raw goals."""
    entries = [
        (week_start_date(n), site, *pay) for n, site, _, *pay in site_weeks if pay
    ]
    return {
        "fact_sales": [
            sale_row(week_start_date(n), site, 1, cases)
            for n, site, cases, *_ in site_weeks
        ],
        "labor_documents": [payroll_file(1, *entries), goal_file(2, goals or {})],
    }


def with_customer_key(customer_key, line):
    return (line[0], customer_key, *line[2:])


def test_offsetting_cases_give_null_rate_in_any_order_and_extreme_values_still_sum(run):
    cases_by_week = [
        *itertools.permutations([0.1, 0.2, -0.3]),
        (1e300, 1e300),
        (1e15, 1, -1e15),
        (2e-9,),
    ]
    tables = {
        "fact_sales": [
            sale_row(week_start_date(n), "JA", 1, cases)
            for n in range(9)
            for cases in cases_by_week[n]
        ],
        "labor_documents": [
            payroll_file(1, *[(week_start_date(n), "JA", 100, 1) for n in range(9)])
        ],
    }
    for job_name in ("weekly_kpis", "all_site_kpis"):
        rows = (
            run(job_name, **tables)
            .filter("warehouse = 'JA'")
            .sort("week_start")
            .collect()
        )
        assert [row.cases for row in rows[:8]] == pytest.approx(
            [0] * 6 + [2e300, 1], abs=0
        )
        rates = [row.raw_labor_cost_per_case for row in rows]
        assert rates[:6] == [None] * 6 and rates[6:] == pytest.approx([0, 100, 5e10])


def test_goal_with_mistyped_year_expands_only_to_requested_weeks(spark, source):
    goals_by_date = {
        date(1025, 1, 2): {"ML": 3},
        week_start_date(2): {"JA": 1},
        date(9025, 1, 2): {"JA": 2},
    }
    periods_df = goals.period_goals(
        Tables(spark, source(labor_documents=[goal_file(1, goals_by_date)]))
    )
    schedule_df = goals.build_goal_schedule(
        periods_df, (week_start_date(1), week_start_date(3))
    )
    assert_rows(
        schedule_df.select("week_start", "warehouse", "valid_to"),
        [
            (week_start_date(1), "ML", week_start_date(2)),
            *[(week_start_date(n), "JA", date(9025, 1, 2)) for n in (2, 3)],
        ],
    )


def test_payroll_outliers_use_interpolated_median(run):
    costs = {"JA": [18, 19, 19, 20, 21, 22, 29.5, 29.6], "ML": [100] * 6 + [101, 101.5]}
    costs["LX"] = [1] * 7
    site_weeks = [
        (n, site, 1, cost, 1) for site in costs for n, cost in enumerate(costs[site])
    ]
    rows = run(
        "payroll_outliers", **build_panel_tables(*site_weeks, (7, "LX", 1, 1, 0))
    ).collect()
    assert len(rows) == 16
    outliers = [row[1:5] for row in rows if row.is_outlier]
    assert_rows(outliers, [("JA", 29.6, 20.5, 1.5), ("ML", 101.5, 100, 0)])


def test_burden_totals_replace_manual_totals_and_depot_adds_only_wages(run):
    entries = [
        (week_start_date(0), "SP", 100, 5),
        (week_start_date(0), "DPT", 50, None),
        (week_start_date(1), "ML", None, None),
    ]
    manual_totals = [
        (week_start_date(0), "TOTAL", 999, 9),
        (week_start_date(2), "TOTAL", 1, 1),
    ]
    assert_rows(
        run(
            "payroll_burden_totals",
            labor_documents=[payroll_file(1, *entries, *manual_totals)],
        ),
        [
            (week_start_date(0), "SP", 100, 5, 106, 153.7),
            (week_start_date(0), "DPT", 50, None, None, None),
            (week_start_date(0), "TOTAL", 150, 5, 106, 153.7),
            (week_start_date(1), "ML", None, None, None, None),
            (week_start_date(1), "TOTAL", 0, 0, 0, 0),
        ],
    )


def test_gap_fill_imputes_from_staffing_regression_and_keeps_reported_values(run):
    complete_weeks = [(n, "JA", 10 * n, 20 * (2 + n), 2 + n) for n in range(1, 9)]
    gap_weeks = [
        (9, "JA", 100),
        (10, "JA", -50),
        (11, "JA", 30, 77, None),
        (0, "ML", 5, None, 3),
    ]
    assert_rows(
        run("payroll_gap_fill", **build_panel_tables(*complete_weeks, *gap_weeks)),
        [
            (week_start_date(9), "JA", 100, 12, 20, 240),
            (week_start_date(10), "JA", -50, 0, 20, 0),
            (week_start_date(11), "JA", 30, 5, 20, 77),
            (week_start_date(0), "ML", 5, 3, None, None),
        ],
    )


def test_clocked_hours_reconcile_within_two_percent_plus_rounding_tolerance(run):
    csv_lines = [
        f"{week_start_date(n)},{hours},1"
        for n, hours in enumerate([102.05, 102.06, 97.95, 8])
    ]
    entries = [
        (week_start_date(n), "ML", 5, hours)
        for n, hours in enumerate([100, 100, 100, None, 100])
    ]
    result = run(
        "timecard_payroll_reconciliation",
        time_exports=[
            time_export_row(1, "daily_pay", "\n".join(["Date,Hours,Pay", *csv_lines]))
        ],
        labor_documents=[payroll_file(1, *entries)],
    )
    statuses = [row.status for row in result.sort("week_start").collect()]
    assert statuses == ["agrees", "differs", "agrees", "no_payroll", "no_clock"]


def test_entries_before_first_job_title_are_grouped_under_null_title(run):
    csv_lines = [
        ",1/1/2025,2,30",
        ",Picker,,",
        ",1/2/2025,7,130",
        ",1/3/2025,-1,-10",
        ",picker,,",
    ]
    timecard = time_export_row(
        1,
        "timecard",
        "\n".join(["Report", *csv_lines, ",1/4/2025,0,5", ",1/5/2025,4,80"]),
    )
    assert_rows(
        run(
            "job_title_labor_mix",
            time_exports=[timecard],
            fact_sales=[sale_row(week_start_date(0), "ML", 1, 50)],
        ),
        [
            (week_start_date(0), "ML", None, 1, 2, 30, 15, 0.25, 0.6),
            (week_start_date(0), "ML", "Picker", 2, 6, 120, 20, 0.75, 2.4),
            (week_start_date(0), "ML", "picker", 1, 0, 5, None, 0, 0.1),
            (week_start_date(1), "ML", "picker", 1, 4, 80, 20, 1, None),
        ],
    )


def test_daily_totals_are_zero_for_missing_values_and_null_for_missing_join_side(run):
    days = [date(2025, 1, n) for n in range(1, 5)]
    pay_export = time_export_row(
        1, "daily_pay", "Date,Hours,Pay\n1/1/2025,8,100\n1/2/2025,,\n1/4/2025,1,9"
    )
    lines = [
        sale_row(day, "ML", 1, cases)
        for day, cases in zip(days, [40, math.nan, 7], strict=False)
    ]
    assert_rows(
        run("daily_productivity", time_exports=[pay_export], fact_sales=lines),
        [
            (days[0], "ML", 40, 8, 100, 5, 2.5),
            (days[1], "ML", 0, 0, 0, None, None),
            (days[2], "ML", 7, None, None, None, None),
            (days[3], "ML", None, 1, 9, None, None),
        ],
    )


def test_report_generations_differ_on_unnamed_customers_depot_wages_and_skipped_week(
    run,
):
    lines = [
        sale_row(week_start_date(0), "SP", 10, 1),
        sale_row(week_start_date(0), "SP", 0.004, 2, customer=None),
    ]
    result = run(
        "generation_differences",
        fact_sales=[*lines, sale_row(week_start_date(52), "SP", None, 4)],
        labor_documents=[
            payroll_file(
                1,
                (week_start_date(0), "SP", 100, 5),
                (week_start_date(0), "DPT", 30, None),
            )
        ],
    )
    skipped_week_measures = [
        "sales",
        "raw_labor_cost",
        "raw_labor_hours",
        "loaded_labor_cost",
    ]
    assert_rows(
        result,
        [
            *[(week_start_date(0), site, "cases", 1, 3) for site in ("HA", "TOTAL")],
            (week_start_date(0), "TOTAL", "raw_labor_cost", 100, 130),
            *[
                (week_start_date(52), site, "cases", 4, None)
                for site in ("HA", "TOTAL")
            ],
            *[
                (week_start_date(52), "TOTAL", measure, 0, None)
                for measure in skipped_week_measures
            ],
        ],
    )


def test_legacy_total_goal_is_zero_without_site_goals_and_null_without_cases(run):
    site_weeks = [
        (0, "SP", 30, 9, 1),
        (0, "JA", 10, 9, 1),
        (1, "SP", 10, 9, 1),
        (2, "SP", 0, 9, 1),
    ]
    goals_by_date = {
        week_start_date(0): {"SP": 0.8, "TOTAL": 5},
        week_start_date(1): {"TOTAL": 5},
        week_start_date(2): {"SP": 1},
    }
    totals_df = run(
        "all_period_report", **build_panel_tables(*site_weeks, goals=goals_by_date)
    ).filter("warehouse = 'TOTAL'")
    assert_rows(
        totals_df.select("week_start", "raw_labor_cost_per_case_goal", "raw_status"),
        [
            (week_start_date(0), 0.6, "met"),
            (week_start_date(1), 0, "over"),
            (week_start_date(2), None, None),
            (None, 0.48, "over"),
        ],
    )


def test_trailing_window_does_not_widen_for_missing_weeks_or_reset_at_year_boundary(
    run,
):
    site_weeks = [
        (48, "JA", 10, 100, 1),
        (51, "JA", 10),
        (52, "JA", 30, 20, 1),
        (56, "JA", 0, 10, 1),
    ]
    assert_rows(
        run("running_ytd_labor", **build_panel_tables(*site_weeks)),
        [
            (2025, week_start_date(48), "JA", 10, 100, 10, 10),
            (2025, week_start_date(51), "JA", 20, 100, 5, 5),
            (2026, week_start_date(52), "JA", 30, 20, 2 / 3, 0.5),
            (2026, week_start_date(56), "JA", 30, 30, 1, None),
        ],
    )


def test_fiscal_periods_include_paid_weeks_without_cases_and_sum_to_annual_total(run):
    site_weeks = [
        (0, "JA", 30, 15, 1),
        (1, "JA", 0, 6, 1),
        (2, "JA", 20),
        (4, "JA", -10, 3, 1),
    ]
    tables = build_panel_tables(
        *site_weeks,
        goals={
            week_start_date(0): {"JA": 0.5},
            week_start_date(2): {"JA": 1},
            2025: {"JA": 0.6},
        },
    )
    assert_rows(
        run("fiscal_period_kpis", **tables),
        [
            (2025, "JA", 1, 1, 3, 50, 30, 21, 0.7, 0.5, "over"),
            (2025, "JA", 1, 2, 1, -10, -10, 3, -0.3, 1, "met"),
            (2025, "JA", 1, None, 4, 40, 20, 24, 1.2, 0.25, "over"),
        ],
    )
    annual_df = run("annual_goal_attainment", **tables)
    assert_rows(annual_df, [(2025, "JA", 40, 24, 0.6, 0.6, 0.625, "met")])


def test_goal_miss_streak_crosses_year_boundary_but_ends_at_met_or_missing_week(run):
    costs = {50: 12, 51: 11, 52: 13, 53: 10.000004, 54: 15, 56: 17}
    site_weeks = [(n, "JA", 10, cost, 1) for n, cost in costs.items()]
    assert_rows(
        run(
            "goal_miss_streaks",
            **build_panel_tables(*site_weeks, goals={week_start_date(50): {"JA": 1}}),
        ),
        [
            ("JA", week_start_date(50), week_start_date(52), 3, 6),
            ("JA", week_start_date(54), week_start_date(54), 1, 5),
            ("JA", week_start_date(56), week_start_date(56), 1, 7),
        ],
    )


def test_cost_variance_compares_only_week_numbers_present_in_both_years(run):
    matched = [(0, "JA", 100, 200, 10), (52, "JA", 150, 264, 12)]
    unmatched = [
        (1, "JA", 9, 9, 9),
        (53, "JA", 9, 9, 0),
        (2, "ML", 9, 9, 9),
        (55, "ML", 9, 9, 9),
    ]
    assert_rows(
        run("labor_cost_variance", **build_panel_tables(*matched, *unmatched)),
        [("JA", 1, 200, 300, 240, 264, 1.5, 0.8, 1.1)],
    )


def test_site_uses_latest_valid_pto_factor_as_of_year(run):
    factors = [
        (1, "DPT", 2024, 1.5),
        (2, " dpt\t", 2024, 1.2),
        (3, "DPT", 2025, 0.07),
        (4, "DPT", 2025, math.nan),
        (0, "DPT", 2026, 1.0),
        (5, "SP", 2026, 1.1),
        (6, "SP", None, 1.1),
    ]
    tables = build_panel_tables(
        (0, "DPT", 100, 50, 1), (0, "SP", 50, 70, 1), (52, "DPT", 0, 20, 1)
    )
    goals_by_date = {
        str(week_start_date(0)): dict.fromkeys(
            ["DPT", "TOTAL"], {"loaded_labor_cost/case_goal": 0.87}
        )
    }
    tables["labor_documents"].append(document_row(3, goals_by_date, kind="goals"))
    assert_rows(
        run("network_loaded_cost", **tables, pto_factors=factors),
        [
            (2025, week_start_date(0), "DPT", 100, 50, 1.2, 60, 87, 0.87, 0.87, "met"),
            (
                2025,
                week_start_date(0),
                "SP",
                50,
                70,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                2025,
                week_start_date(0),
                "TOTAL",
                150,
                120,
                None,
                60,
                87,
                0.58,
                None,
                None,
            ),
            (2026, week_start_date(52), "DPT", 0, 20, 1, 20, 29, None, None, None),
            (2026, week_start_date(52), "TOTAL", 0, 20, None, 20, 29, None, None, None),
        ],
    )


def test_loaded_cost_is_allocated_by_positive_cases(run):
    lines = [
        sale_row(week_start_date(0), "SP", 9, 30),
        sale_row(week_start_date(0), "SP", -5, -10),
        sale_row(week_start_date(1), "SP", None, 5),
    ]
    other_customer_lines = [
        sale_row(week_start_date(0), "SP", 4, 10),
        sale_row(week_start_date(52), "JA", 1, 2),
    ]
    result = run(
        "customer_cost_to_serve",
        fact_sales=[
            *lines,
            *[with_customer_key(7, line) for line in other_customer_lines],
        ],
        dim_customers=[(1, "CORNER SHOP", None), (7, "CANTEEN", None)],
        labor_documents=[payroll_file(1, (week_start_date(0), "SP", 1_000, 1))],
    )
    assert_rows(
        result,
        [
            (2025, 1, 35, 9, 30, 1_152.75, 38.425),
            (2025, 7, 10, 4, 10, 384.25, 38.425),
            (2026, 7, 2, 1, 0, 0, None),
        ],
    )


def test_each_rollup_level_sums_to_annual_total(run):
    lines = [
        sale_row(week_start_date(0), "JA", 6, 2),
        sale_row(week_start_date(1), "DPT", 4, -2, product=9),
    ]
    result = run(
        "division_commodity_rollup",
        fact_sales=[
            *lines,
            with_customer_key(None, sale_row(week_start_date(2), "JA", math.nan, 4)),
        ],
        dim_customers=[(1, "CORNER SHOP", " retail")],
    )
    assert_rows(
        result.drop("acc_year"),
        [
            ("detail", "RETAIL", "APPLES", 1, 6, 2, 1, 3),
            ("detail", "RETAIL", "UNKNOWN", 1, 4, -2, 1, -2),
            ("detail", "UNKNOWN", "APPLES", 1, 0, 4, 1, 0),
            ("division", "RETAIL", "TOTAL", 2, 10, 0, 2, None),
            ("division", "UNKNOWN", "TOTAL", 1, 0, 4, 1, 0),
            ("commodity", "TOTAL", "APPLES", 2, 6, 6, 2, 1),
            ("commodity", "TOTAL", "UNKNOWN", 1, 4, -2, 1, -2),
            ("year", "TOTAL", "TOTAL", 3, 10, 4, 3, 2.5),
        ],
    )


def test_top_ten_breaks_ties_by_lower_key_and_computes_share_over_all_customers(run):
    cases = {**dict.fromkeys(range(1, 12), 5), 12: 45, 13: 900, 99: 900}
    result = run(
        "top_customers_by_site",
        fact_sales=[
            with_customer_key(key, sale_row(week_start_date(0), "DPT", 1, cases[key]))
            for key in reversed(cases)
        ],
        dim_customers=[
            (key, {13: "STOCK CORRECTIONS"}.get(key), None) for key in range(14)
        ],
    )
    assert_rows(
        result.select("rank_no", "customer_key", "case_share"),
        [(1, 12, 0.45), *[(key + 1, key, 0.05) for key in range(1, 10)]],
    )


def test_product_year_over_year_aligns_by_week_number_despite_gaps(run):
    weekly_sales = [
        (0, 1.004, 4),
        (52, 3, 6),
        (1, 5, 5),
        (2, 1, 0),
        (54, None, 2),
        (-1, 9, 9),
        (104, 9, 9),
    ]
    lines = [
        sale_row(week_start_date(n), "DPT", sales, cases, product=77)
        for n, sales, cases in weekly_sales
    ]
    assert_rows(
        run(
            "product_year_over_year",
            fact_sales=[*lines, sale_row(week_start_date(0), "JA", 1, 1, product=None)],
        ),
        [
            (77, 1, 6, 3, 4, 1, 1.5),
            (77, 2, None, None, 5, 5, None),
            (77, 3, 2, None, 0, 1, None),
        ],
    )


def test_sent_and_received_transfers_balance_within_each_week(run):
    headers = [
        (1, 20250104, "SP", "ja "),
        (2, 20250105, "JA", "SP"),
        (3, 20250230, "SP", "JA"),
    ]
    lines = [(1, "001", 10.0), (1, None, math.nan), (2, "001", 4.0), (3, "001", 99.0)]
    assert_rows(
        run("transfer_net_balance", transfer_header=headers, transfer_detail=lines),
        [
            (week_start_date(0), "SP", 10, 0, 10, 10),
            (week_start_date(0), "JA", 0, 10, -10, -10),
            (week_start_date(1), "SP", 0, 4, -4, 6),
            (week_start_date(1), "JA", 4, 0, 4, -6),
        ],
    )
