"""Test the planning models against reference solutions and on holdout weeks."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from percase.columns import RAW_GOAL
from percase.definitions import build_sql_statement
from percase.models import miss_risk
from percase.models.demand import forecast_cases
from percase.models.goal_setting import project_labor
from percase.models.segments import SegmentModel
from percase.models.staffing import fit_staffing_regressions
from percase.models.week_effects import fit_site_and_week_effects
from percase.plans import planning
from percase.storage.model_files import load_model
from tests.building import goal_file, payroll_file, sale_row, week_start_date
from tests.comparing import assert_rows, connect_duckdb


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def test_staffing_regression_requires_min_weeks_and_varying_cases(frame):
    rows = [
        *[("LINE", cases, 5 + cases / 4) for cases in (4.0, 8.0, 20.0)],
        *[("FLAT", cases, 0.1) for cases in (1.0, 2.0, 3.0)],
        *[("SAME", 0.1, hours) for hours in (1.0, 2.0, 3.0)],
        *[("FEW", cases, 1.0) for cases in (1.0, 2.0, 0.0, None)],
    ]
    panel_df = frame("warehouse string, cases double, raw_labor_hours double", rows)
    assert_rows(
        fit_staffing_regressions(panel_df, 3),
        [("LINE", 3, 5, 0.25, 1), ("FLAT", 3, 0.1, 0, None)],
    )


def test_site_and_week_effects_match_least_squares_fit(frame):
    rng = random.Random(7)
    weakly_connected = [(site, site + n) for site in range(40) for n in range(3)]
    disconnected = [
        (site, n) for site in range(50, 58) for n in range(60, 70) if rng.random() < 0.6
    ]
    site_weeks = [*weakly_connected, *disconnected, (99, 99)]
    values = [rng.gauss(0, 1) for _ in site_weeks]
    design_matrix = np.hstack(
        [np.eye(100)[list(indices)] for indices in zip(*site_weeks, strict=True)]
    )
    expected = design_matrix @ np.linalg.lstsq(design_matrix, values, rcond=None)[0]

    rows = [
        (f"S{site}", week_start_date(n), value)
        for (site, n), value in zip(site_weeks, values, strict=True)
    ]
    panel_df = frame("warehouse string, week_start date, value double", rows)
    fitted_df = fit_site_and_week_effects(panel_df, "value")
    assert_rows(
        fitted_df, [(*row, fit) for row, fit in zip(rows, expected, strict=True)]
    )


def test_site_week_effects_adjust_for_both_site_and_network(spark, source):
    costs = {
        (0, "JA"): 1,
        (1, "JA"): 2,
        (0, "ML"): 3,
        (1, "ML"): 96,
        (2, "JA"): 0,
        (2, "ML"): None,
    }
    sales_rows = [sale_row(week_start_date(n), site, None, 1) for n, site in costs] + [
        sale_row(week_start_date(3), "JA", 1, 0)
    ]
    payroll_entries = [
        (week_start_date(n), site, cost, None) for (n, site), cost in costs.items()
    ]
    source_dir = source(
        fact_sales=sales_rows, labor_documents=[payroll_file(1, *payroll_entries)]
    )
    assert_rows(
        planning.site_week_effects(spark, source_dir),
        [
            (week_start_date(0), "JA", 1, 0.5, 2),
            (week_start_date(1), "JA", 2, 4, 0.5),
            (week_start_date(0), "ML", 3, 6, 0.5),
            (week_start_date(1), "ML", 96, 48, 2),
        ],
    )


def test_forecast_tracks_trend_and_seasonality_despite_outliers(frame):
    def demand_factor(n):
        return 1 + n / 500 + 0.3 * math.sin(2 * math.pi * n / 52)

    levels = {f"S{n}": 100.0 * (n + 1) for n in range(8)}
    rows = [
        (week_start_date(n), site, levels[site] * demand_factor(n))
        for site in levels
        for n in range(104)
    ]
    rows[100] = (*rows[100][:2], 1e7)
    rows += [(week_start_date(103), "RETURNS", -5.0)]
    history_df = frame("week_start date, warehouse string, cases double", rows)

    forecasts = forecast_cases(history_df, week_start_date(104), 13).collect()
    assert len(forecasts) == 9 * 13
    for week_start, site, cases, damped_weeks, seasonal in forecasts:
        assert damped_weeks == {
            "S0": [week_start_date(100)],
            "RETURNS": [week_start_date(103)],
        }.get(site, [])
        assert seasonal
        expected = levels.get(site, 0) * demand_factor(
            (week_start - week_start_date(0)).days // 7
        )
        assert cases == pytest.approx(expected, rel=0.08)


def test_forecast_beats_mean_baseline_on_holdout_weeks(spark, sample):
    forecast_pdf = planning.weekly_cases_forecast(spark, sample).toPandas()
    assert sorted(set(forecast_pdf.week_start)) == [
        week_start_date(n) for n in range(94, 107)
    ]
    errors = (
        forecast_pdf[["forecast_cases", "baseline_cases"]]
        .sub(forecast_pdf.actual_cases, axis=0)
        .abs()
    )
    assert errors.forecast_cases.sum() < 0.95 * errors.baseline_cases.sum()


def test_forecast_covers_only_established_open_sites_without_leakage(spark, source):
    weeks_by_site = {
        "JA": range(26),
        "ML": range(1, 26),
        "WA": [*range(-1, 22), 26, 27, 28],
    }
    sales_rows = [
        sale_row(week_start_date(n), site, 1, 10)
        for site, weeks in weeks_by_site.items()
        for n in weeks
    ]
    source_dir = source(
        fact_sales=[*sales_rows, sale_row(week_start_date(26), "JA", 1, 999)]
    )
    assert_rows(
        planning.weekly_cases_forecast(
            spark, source_dir, first_week=week_start_date(26), weeks=2
        ),
        [
            (week_start_date(26), "JA", 10, 999, 10),
            (week_start_date(27), "JA", 10, 0, 10),
        ],
    )


def test_risk_features_use_only_prior_weeks(frame):
    rates = {0: 3.0, 1: 0.5, 2: None, 4: 9.0}
    schema = f"week_start date, warehouse string, raw_labor_cost_per_case double, {RAW_GOAL} double"
    panel_df = frame(
        schema, [(week_start_date(n), "JA", rate, 1.0) for n, rate in rates.items()]
    )
    assert_rows(
        miss_risk.with_features(panel_df).select("week_start", *miss_risk.FEATURES),
        [
            (week_start_date(0), 0, 0, 0, 0, 0),
            (week_start_date(1), 1, 1, 1, 1, 1),
            (week_start_date(2), -1, 0, 0, 0, 0),
            (week_start_date(4), 0, 0, 0, 0, 0),
        ],
    )


def test_history_without_misses_yields_low_constant_risk(spark, source):
    costs = [1, 2, None, 2, 3, None]
    documents = [
        payroll_file(
            1, *[(week_start_date(n), "JA", cost, 1) for n, cost in enumerate(costs)]
        ),
        goal_file(2, {week_start_date(0): {"JA": 2}}),
    ]
    sales_rows = [
        sale_row(week_start_date(n), site, 1, 1)
        for n in range(6)
        for site in ("JA", "ML")
    ]
    source_dir = source(fact_sales=sales_rows, labor_documents=documents)
    assert_rows(
        planning.goal_miss_risk(spark, source_dir, score_from=week_start_date(3)),
        [
            (week_start_date(3), "JA", 0.25, False),
            (week_start_date(4), "JA", 0.25, True),
        ],
    )


def test_miss_risk_model_exceeds_min_auc_and_is_deterministic(spark, sample, out):
    risk_pdf = planning.goal_miss_risk(spark, sample, out).toPandas()
    assert risk_pdf.week_start.min() == date(2025, 12, 28)
    assert risk_pdf.miss_probability.between(0, 1).all()
    missed_count = risk_pdf.missed.sum()
    met_count = (~risk_pdf.missed).sum()
    rank_sum = risk_pdf.miss_probability.rank()[risk_pdf.missed].sum()
    assert (rank_sum - missed_count * (missed_count + 1) / 2) / (
        missed_count * met_count
    ) > 0.65

    model = load_model(miss_risk.MissRiskModel, out / planning.RISK_MODEL)
    planning.goal_miss_risk(spark, sample, out)
    assert load_model(miss_risk.MissRiskModel, out / planning.RISK_MODEL) == model


def test_segments_are_compact_deterministic_and_match_saved_model(
    spark, sample, out, setting
):
    segments_df = planning.customer_handling_segments(spark, sample, out)
    customers_pdf = segments_df.toPandas().set_index("customer_key").sort_index()

    sales_pdf = pd.read_parquet(f"{sample}/fact_sales.parquet").dropna(
        subset="net_sales"
    )
    sales_by_customer = sales_pdf.query("net_sales > 0 and shipped_cases > 0").groupby(
        "customer_key"
    )
    known_keys = set(pd.read_parquet(f"{sample}/dim_customers.parquet").customer_key)
    assert set(customers_pdf.index) == known_keys & set(
        sales_by_customer.size().loc[lambda n: n >= 10].index
    )
    return_counts = (sales_pdf.shipped_cases < 0).groupby(sales_pdf.customer_key).sum()
    features = {
        "cases_per_line": sales_by_customer.shipped_cases.mean(),
        "sales_per_case": sales_by_customer.net_sales.sum()
        / sales_by_customer.shipped_cases.sum(),
        "return_share": return_counts / (return_counts + sales_by_customer.size()),
    }
    assert np.allclose(
        customers_pdf[list(features)], pd.DataFrame(features).loc[customers_pdf.index]
    )

    points = np.c_[
        np.log(customers_pdf[["cases_per_line", "sales_per_case"]]),
        customers_pdf.return_share,
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    segments = customers_pdf.segment.to_numpy()
    quartiles = pd.qcut(customers_pdf.cases_per_line, 4, labels=False).to_numpy()
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.99
    model_inertia, baseline_inertia = (
        labels.choose(compute_squared_distances(labels).T).sum()
        for labels in (segments, quartiles)
    )
    assert model_inertia < baseline_inertia

    model = load_model(SegmentModel, out / planning.SEGMENT_MODEL)
    assert segments_df.where(model.segment() != segments_df.segment).isEmpty()
    setting("spark.sql.shuffle.partitions", "7")
    assert_rows(
        planning.customer_handling_segments(spark, sample), segments_df.collect()
    )


@pytest.mark.parametrize("lines", [0, 10])
def test_segmentation_handles_zero_or_one_customer(spark, source, lines):
    source_dir = source(fact_sales=[sale_row(week_start_date(0), "JA", 6, 2)] * lines)
    expected = [(1, 2.0, 3.0, 0.0, 0)] if lines else []
    assert_rows(planning.customer_handling_segments(spark, source_dir), expected)


def test_projection_extrapolates_wage_trend_and_ignores_outliers_and_future_weeks(
    frame,
):
    def hourly_wage(n):
        return 30 * 1.05 ** (n / 52)

    rows = [
        (week_start_date(n), "JA", n % 52 + 1, 400.0, 10 * hourly_wage(n), 10.0)
        for n in range(104)
    ]
    rows[90] = (*rows[90][:4], 100 * hourly_wage(90), 10.0)
    rows += [
        (week_start_date(104), "JA", 1, 400.0, 500.0, 10.0),
        (week_start_date(3), "CLOSED", 4, 1.0, 1.0, 1.0),
    ]
    schema = (
        "week_start date, warehouse string, acc_week_number int, cases double, "
        "raw_labor_cost double, raw_labor_hours double"
    )
    period_starts = [104 + 13 * quarter + n for quarter in range(4) for n in (0, 4, 8)]
    assert_rows(
        project_labor(frame(schema, rows), week_start_date(104)).drop("slipped_weeks"),
        [
            (i + 1, week_start_date(n), "JA", 103, 0.05, hourly_wage(n + 2), 40)
            for i, n in enumerate(period_starts)
        ],
    )


def test_proposed_goals_beat_prior_year_baseline(spark, sample):
    proposal_pdf = planning.next_year_goal_proposal(spark, sample, year=2026).toPandas()
    with connect_duckdb(sample) as connection:
        panel_pdf = connection.sql(build_sql_statement("all_site_kpis")).df()
        panel_pdf = panel_pdf.merge(
            connection.sql(build_sql_statement("fiscal_weeks_extract")).df()
        )
    period_by_week = np.repeat(np.arange(1, 13), [4, 4, 5] * 4)
    period_totals = (
        panel_pdf.query("cases > 0 and raw_labor_cost > 0")
        .assign(period_no=lambda pdf: period_by_week[pdf.acc_week_number - 1])
        .groupby(["acc_year", "warehouse", "period_no"])[["raw_labor_cost", "cases"]]
        .sum()
    )
    actual = period_totals.raw_labor_cost / period_totals.cases
    proposed = proposal_pdf.set_index(["warehouse", "period_no"])[RAW_GOAL]
    predictions = pd.DataFrame({"proposed": proposed, "copied": actual[2025]})
    errors = predictions.sub(actual[2026], axis=0).abs().dropna()
    assert len(errors) > 100
    assert errors.proposed.mean() < errors.copied.mean()
    assert errors.proposed.median() < errors.copied.median()


def test_site_and_week_effects_fit_sixty_year_panel(spark, frame):
    rng = random.Random(3)
    site_weeks = [
        (site, n) for site in range(12) for n in range(250 * site, 250 * site + 400)
    ]
    rows = [
        (f"S{site}", week_start_date(n), rng.gauss(site, 1))
        for site, n in site_weeks
        if (n + site) % 97
    ]
    panel_df = frame("warehouse string, week_start date, value double", rows)
    fitted_pdf = (
        fit_site_and_week_effects(panel_df, "value")
        .toPandas()
        .eval("residual = value - fitted")
    )
    assert fitted_pdf.week_start.nunique() > 3_000
    for group_column in ("warehouse", "week_start"):
        assert fitted_pdf.groupby(group_column).residual.mean().abs().max() < 1e-9


def test_projection_uses_three_year_old_history(frame):
    def project_with_old_cost(old_cost):
        recent_rows = [
            (week_start_date(n), "JA", 100, 200, 10, n % 52 + 1) for n in range(-20, 0)
        ]
        history_df = frame(
            "week_start date, warehouse string, cases double, raw_labor_cost double, "
            "raw_labor_hours double, acc_week_number int",
            [*recent_rows, (week_start_date(-156), "JA", 100, old_cost, 10, 1)],
        )
        return project_labor(history_df, week_start_date(0)).head()

    flat = project_with_old_cost(200)
    rising = project_with_old_cost(150)
    assert flat.history_weeks == 21 and flat.hourly_cost == pytest.approx(20)
    assert rising.wage_growth > 0.05 and rising.hourly_cost > 20.2


def test_stored_forecasts_list_damped_weeks(spark, source, out):
    sales_rows = [
        sale_row(week_start_date(n), "JA", 1, 500 if n == 7 else 10) for n in range(26)
    ]
    planning.weekly_cases_forecast(
        spark, source(fact_sales=sales_rows), out, first_week=week_start_date(26)
    )
    stored_row = spark.read.parquet((out / "case_forecasts").path).head()
    assert stored_row.damped_weeks == [week_start_date(7)] and not stored_row.seasonal


def test_projection_lists_excluded_outlier_weeks(frame):
    outlier_costs = {-9: 2_000, -2: 20}
    history_df = frame(
        "week_start date, warehouse string, cases double, raw_labor_cost double, "
        "raw_labor_hours double, acc_week_number int",
        [
            (week_start_date(n), "JA", 100, outlier_costs.get(n, 200), 10, n % 52 + 1)
            for n in range(-20, 0)
        ]
        + [(week_start_date(-1), "ML", 100, 200, 10, 52)],
    )
    columns = "warehouse", "history_weeks", "hourly_cost", "slipped_weeks"
    assert_rows(
        project_labor(history_df, week_start_date(0))
        .where("period_no = 1")
        .select(*columns),
        [
            ("JA", 18, 20.0, f"{week_start_date(-9)}, {week_start_date(-2)}"),
            ("ML", 1, 20.0, ""),
        ],
    )
