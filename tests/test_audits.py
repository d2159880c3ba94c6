"""Tests for the audit jobs, using inputs small enough to verify by hand."""

import math
from datetime import date, datetime, timedelta

from percase import ReportConfig
from percase.plans import audits, report
from tests.building import (
    DEFAULT_TABLES,
    time_export_row,
    goal_file,
    payroll_file,
    sale_row,
    week_start_date,
)
from tests.comparing import assert_rows


def test_restatements_show_changes_since_previous_report(spark, source):
    published_at = datetime(2025, 1, 8)
    sales_rows = [
        sale_row(week_start_date(0), "JA", 50, 10),
        sale_row(week_start_date(0), "ML", 70, 10),
        sale_row(week_start_date(0), "ML", 0, 5, loaded=published_at),
        sale_row(week_start_date(1), "JA", 1, 1),
    ]
    files = [
        payroll_file(1, (week_start_date(0), "JA", None, 8)),
        payroll_file(2, (week_start_date(0), "JA", None, 9), saved=published_at),
    ]
    source_dir = source(fact_sales=sales_rows, labor_documents=files)
    config = ReportConfig(date(2025, 1, 22))
    assert_rows(
        audits.kpi_restatements(spark, source_dir, config, weeks_back=2),
        [
            (week_start_date(0), "ML", "cases", 10, 15),
            (week_start_date(0), "TOTAL", "cases", 20, 25),
            (week_start_date(0), "JA", "raw_labor_hours", 8, 9),
            (week_start_date(0), "TOTAL", "raw_labor_hours", 8, 9),
        ],
    )


def test_goal_coverage_gaps_are_classified_by_cause(spark, source):
    wednesday = week_start_date(3) + timedelta(3)
    goal_schedule = {
        week_start_date(1): {"JA": 1},
        week_start_date(2): {"ML": 1},
        week_start_date(3): {"JA": "n/a"},
        wednesday: {"JA": 1},
    }
    sales_rows = [sale_row(week_start_date(n), "JA", 1, 1) for n in range(5)]
    source_dir = source(
        fact_sales=sales_rows, labor_documents=[goal_file(1, goal_schedule)]
    )
    assert_rows(
        audits.goal_coverage_gaps(spark, source_dir).select(
            "week_start", "cause", "period_start"
        ),
        [
            (week_start_date(0), "outside_schedule", None),
            (week_start_date(2), "site_not_in_period", week_start_date(2)),
            (week_start_date(3), "no_value", week_start_date(3)),
            (week_start_date(4), "period_starts_midweek", wednesday),
        ],
    )


def test_fiscal_calendar_audit_classifies_each_problem(spark, source):
    dropped_days = {(week_start_date(0), 1), (week_start_date(1), 4)}
    calendar_rows = [
        (year, week_start, 40 if week_start == week_start_date(2) else week_number, day)
        for year, week_start, week_number, day in DEFAULT_TABLES["fiscal_calendar"]
        if (week_start, day) not in dropped_days
    ]
    sales_rows = [sale_row(week_start_date(n), "JA", 1, 1) for n in range(-1, 5)]
    source_dir = source(
        fact_sales=sales_rows,
        fiscal_calendar=[*calendar_rows, (2025, week_start_date(3), 4, 2)],
    )
    problems = ["no_first_day", "missing_days", "misnumbered", "repeated_days"]
    assert_rows(
        audits.fiscal_calendar_audit(spark, source_dir).select("week_start", "problem"),
        [(week_start_date(n), problem) for n, problem in enumerate(problems)],
    )


def test_main_site_goal_gaps_match_report_weeks_without_goal(spark, source):
    site_weeks = [
        (0, "SP"),
        (1, "SP"),
        (2, "SP"),
        (52, "SP"),
        (53, "SP"),
        (104, "SP"),
        (52, "DPT"),
    ]
    source_dir = source(
        fact_sales=[
            *[sale_row(week_start_date(n), site, 1, 1) for n, site in site_weeks],
            sale_row(week_start_date(3), "SP", 1, 0),
        ],
        fiscal_calendar=[
            row
            for row in DEFAULT_TABLES["fiscal_calendar"]
            if row[1] != week_start_date(2)
        ],
        labor_documents=[
            payroll_file(1, (week_start_date(0), "SP", 5, 1)),
            goal_file(
                2,
                {
                    week_start_date(0): {"SP": 1},
                    week_start_date(52): {"JA": 1},
                    week_start_date(53): {"SP": 1},
                },
            ),
        ],
    )
    gaps = audits.goal_coverage_gaps(spark, source_dir).collect()
    assert_rows(
        [(*row[:3], row.in_report) for row in gaps],
        [
            (week_start_date(2), "HA", "no_fiscal_year", False),
            (week_start_date(3), "HA", "no_cases", True),
            (week_start_date(53), "HA", "no_prior_year_actual", True),
            (week_start_date(104), "HA", "no_policy", True),
            (week_start_date(52), "DPT", "site_not_in_period", False),
        ],
    )
    missing_goal_df = report.annual_report(spark, source_dir).filter(
        "row_type = 'WEEK' AND warehouse <> 'TOTAL' AND raw_labor_cost_per_case_goal IS NULL"
    )
    reported_gap_keys = [row[:2] for row in gaps if row.in_report]
    assert_rows(missing_goal_df.select("week_start", "warehouse"), reported_gap_keys)


def test_only_misspelled_main_sites_in_sales_and_sent_transfers_are_dropped(
    spark, source
):
    source_dir = source(
        dim_warehouses=[(1, "SP"), (2, "ml "), (3, "JA"), (6, "dpt")],
        fact_sales=[
            sale_row(week_start_date(0), site, 1, 1)
            for site in ("SP", "ML", "ML", "DPT")
        ],
        transfer_header=[(1, 0, "sp", "ja"), (2, 0, "XYZ", " ")],
        time_exports=[time_export_row(1, "timecard", "", site=" sp")],
    )
    assert_rows(
        audits.site_code_audit(spark, source_dir),
        [
            ("sale_lines", "SP", "SP", "ok", 1, False),
            ("sale_lines", "ml ", "ML", "misspelled", 2, True),
            ("sale_lines", "dpt", "DPT", "misspelled", 1, False),
            ("transfers_sent", "sp", "SP", "misspelled", 1, True),
            ("transfers_sent", "XYZ", "XYZ", "unknown", 1, False),
            ("transfers_received", "ja", "JA", "misspelled", 1, False),
            ("transfers_received", " ", None, "blank", 1, False),
            ("clock_files", " sp", "SP", "misspelled", 1, False),
        ],
    )


def test_sale_lines_are_classified_by_first_failed_rule(spark, source):
    loaded_at = datetime(2025, 1, 1)
    sales_rows = [
        (None, None, 1, None, 1.0, 1.0, 1.0, loaded_at),
        (0, 99, 1, 99, 2.0, math.nan, 1.0, loaded_at),
        (-7, 2, 1, None, math.inf, 3.0, 1.0, loaded_at),
        sale_row(week_start_date(0) - timedelta(1), "DPT", 4, 4),
        sale_row(date(2027, 1, 17), "DPT", 5, 5),
        sale_row(week_start_date(0), "DPT", 6, 6, customer=None),
        sale_row(week_start_date(0), "JA", 7, 7, customer=None),
        sale_row(week_start_date(0), "JA", 8, 8, customer="DOCK PASSTHROUGH"),
        *[sale_row(date(2027, 1, 16), "JA", 9, -9)] * 2,
    ]
    assert_rows(
        audits.sales_exclusion_audit(spark, source(fact_sales=sales_rows)),
        [
            ("no_time", 1, 1, 1),
            ("no_customer", 1, 2, 0),
            ("no_warehouse", 1, 0, 3),
            ("before_start", 1, 4, 4),
            ("open_week", 1, 5, 5),
            ("other_site", 1, 6, 6),
            ("unnamed_customer", 1, 7, 7),
            ("excluded_customer", 1, 8, 8),
            ("reported", 2, 18, -18),
        ],
    )


def test_transfer_lines_are_classified_by_first_failed_rule(spark, source):
    header_rows = [
        (1, 20250230, "JA", "ML"),
        (2, 20270117, "sp", "ML"),
        (3, 20241229, "sp", None),
        (4, 20241229, "ML", "ML"),
        (5, 20270116, "SP", "sp"),
    ]
    product_rows = [
        ("ok", " HERBS", "og"),
        ("herbs", "HERBS       ", "OG"),
        ("bare", "APPLES", None),
    ]
    detail_rows = [
        (9, None, 1.0),
        (1, "unknown", 2.0),
        (5, "herbs", 3.0),
        (5, "bare", math.nan),
    ]
    detail_rows += [
        (shipment_id, "ok", 10.0 * shipment_id) for shipment_id in (1, 2, 3, 4, 5, 5)
    ]
    source_dir = source(
        transfer_header=header_rows,
        transfer_detail=detail_rows,
        product_master=product_rows,
    )
    assert_rows(
        audits.transfer_exclusion_audit(spark, source_dir),
        [
            (None, "no_header", 1, 1),
            ("JA", "no_product", 1, 2),
            ("JA", "bad_date", 1, 10),
            ("sp", "outside_window", 1, 20),
            ("sp", "other_site", 1, 30),
            ("ML", "not_outbound", 1, 40),
            ("SP", "excluded_commodity", 1, 3),
            ("SP", "excluded_class", 1, 0),
            ("SP", "reported", 2, 100),
        ],
    )


def test_duplicate_detection_compares_all_columns_and_treats_non_finite_as_null(
    spark, source
):
    null_sales_row = sale_row(week_start_date(0), "JA", None, 2)
    null_cases_row = sale_row(week_start_date(0), "ML", 1, None)
    non_finite_rows = [
        sale_row(week_start_date(0), "JA", math.nan, 2),
        sale_row(week_start_date(0), "ML", 1, math.inf),
    ]
    reloaded_row = sale_row(
        week_start_date(0), "JA", None, 2, loaded=datetime(2025, 2, 1)
    )
    source_dir = source(
        fact_sales=[
            null_sales_row,
            null_sales_row,
            null_cases_row,
            *non_finite_rows,
            reloaded_row,
        ]
    )
    assert_rows(
        audits.repeated_sale_lines(spark, source_dir),
        [(*null_sales_row, 3, 4), (*null_cases_row, 2, None)],
    )


def test_payroll_coverage_flags_nulls_but_not_zeros(spark, source):
    monday = week_start_date(0) + timedelta(1)
    open_week = date(2027, 1, 17)
    sales_rows = [
        sale_row(day, "JA", 1, 5)
        for day in (
            week_start_date(-1),
            week_start_date(0),
            week_start_date(1),
            week_start_date(2),
            open_week,
        )
    ]
    entries = [
        (week_start_date(0), "JA", 0, 0),
        (week_start_date(1), "JA", 7, None),
        (monday, "JA", 3, 1),
    ]
    files = [payroll_file(1, *entries, (week_start_date(3), "TOTAL", 9, 9))]
    assert_rows(
        audits.payroll_coverage_gaps(
            spark, source(fact_sales=sales_rows, labor_documents=files)
        ),
        [
            (week_start_date(1), "JA", "partial_payroll", 5, 7, None),
            (week_start_date(2), "JA", "no_payroll", 5, None, None),
            (monday, "JA", "no_sales", None, 3, 1),
        ],
    )


def test_sale_loaded_exactly_at_weekly_close_is_deferred_to_next_run(spark, source):
    week_close = datetime(2025, 1, 8)
    cases_by_load_time = {
        None: 1,
        week_close - timedelta(microseconds=1): 2,
        week_close: 4,
        datetime(2025, 3, 1): None,
    }
    sales_rows = [
        sale_row(week_start_date(0), "SP", 1, cases, loaded=loaded_at)
        for loaded_at, cases in cases_by_load_time.items()
    ]
    assert_rows(
        audits.late_sales_restatement(spark, source(fact_sales=sales_rows)),
        [
            (week_start_date(0), "SP", date(2025, 1, 8), 0, 2, 3, 3),
            (week_start_date(0), "SP", date(2025, 1, 15), 1, 1, 4, 7),
            (week_start_date(0), "SP", date(2025, 3, 5), 2, 1, 0, 7),
        ],
    )
