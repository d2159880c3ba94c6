"""Test rerunning individual stages on stored or edited files, with and without transfer cases."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from percase.cli import main
from percase.columns import RAW_GOAL
from percase.config import DEFAULT_CONFIG
from percase.plans import close, goals, report, stages
from percase.sources.tables import SCHEMAS, Tables
from tests.building import WORKED_CASE, payroll_file, read_csv_lines, week_start_date
from tests.comparing import assert_rows


@pytest.fixture
def edited(tmp_path):
    """Write a CSV file to the output folder to simulate a manual edit, and return its path."""

    def write_file(name, *lines):
        path = tmp_path / "out" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines))
        return str(path)

    return write_file


def test_corrected_payroll_is_republished_without_other_source_tables(
    spark, frame, source, out
):
    close.weekly_close_run(spark, source(**WORKED_CASE), out)
    run_dir = out / f"as_of={DEFAULT_CONFIG.as_of}"
    extract_files = (run_dir / "weekly_sales.csv").names()
    documents = [
        *WORKED_CASE["labor_documents"],
        payroll_file(9, (week_start_date(0), "JA", 600, 20)),
    ]
    payroll_tables = Tables(
        spark, labor_documents=frame(SCHEMAS["labor_documents"], documents)
    )

    columns = [
        "raw_labor_cost",
        RAW_GOAL,
        "raw_status",
        *stages.PREVIOUS_COLUMN_NAMES.values(),
    ]
    republished_df = stages.republish(spark, payroll_tables, run_dir).filter(
        "warehouse = 'JA'"
    )
    assert_rows(
        republished_df.select("week_start", *columns),
        [
            (week_start_date(0), 600, 0.5, "over", 500, 0.5, "met"),
            (week_start_date(1), None, 0.5, None, None, 0.5, None),
            (None, 600, 0.5, "met", 500, 0.5, "met"),
            (week_start_date(52), None, 0.6, None, None, 0.5, None),
            (None, 0, 0.6, "met", 0, 0.5, "met"),
        ],
    )
    rerun_rows = (
        stages.republish(spark, payroll_tables, run_dir).select(columns).collect()
    )
    assert all(row[:3] == row[3:] for row in rerun_rows)
    assert (run_dir / "weekly_sales.csv").names() == extract_files


def test_weekly_close_recomputes_when_include_transfers_changes(spark, source, out):
    def run_close_and_read_ytd(**options):
        close.weekly_close_run(spark, source(**WORKED_CASE), out, **options)
        report_df = report.read_report(
            spark, out / f"as_of={DEFAULT_CONFIG.as_of}", site="HA"
        )
        return report_df.filter("row_type = 'YTD'").select(
            "acc_year", "all_cases", RAW_GOAL
        )

    assert_rows(
        run_close_and_read_ytd(include_transfers=True),
        [(2025, 5_000, 0.6), (2026, 2_000, 0.64)],
    )
    assert_rows(run_close_and_read_ytd(), [(2025, 4_000, 0.75), (2026, 2_000, 0.8)])


def test_kpi_stage_reads_edited_files_and_null_safe_join_is_opt_in(spark, edited, out):
    with pytest.raises(AnalysisException, match="payroll"):
        stages.kpi_stage(spark, out)
    edited("weekly_sales.csv", "cases\twarehouse\tweek_start\tsales", "10\tJA\t\tn/a")
    edited("fiscal_weeks.csv", "acc_year,week_start,acc_week_number")
    header = "warehouse,week_start,raw_labor_hours,raw_labor_cost"
    command = ["kpi_stage", "--output", out.path, "--payroll-file"]

    def read_stored_hours():
        return read_csv_lines(Path(out.path, "weekly_kpis.csv"))[1].split(",")[7]

    main([*command, edited("wages.csv", header, " ja,,2,50")])
    assert read_stored_hours() == ""
    main([*command, edited("wages.csv", header, " ja,,2,50"), "--match-null-keys"])
    assert read_stored_hours() == "2.0"
    with pytest.raises(Exception, match="payroll repeats the key"):
        main(
            [
                *command,
                edited("wages.csv", header, "JA,,2,50", "ja,,3,60"),
                "--match-null-keys",
            ]
        )
    assert read_stored_hours() == "2.0"


def test_first_duplicate_sets_next_year_goal_and_goals_are_not_rescaled(
    spark, source, edited, out
):
    goals.goals_load(spark, source(**WORKED_CASE), out)
    lines = [
        f"2025,{week_start_date(0)}, HA ,10,0.9",
        f"2025,{week_start_date(0)},HA,30,0.1",
        f"2026,{week_start_date(52)},HA,5,x",
    ]
    header = "acc_year,week_start,warehouse,cases,raw_labor_cost_per_case"
    kpi_file = edited(
        "mine.csv", header, *lines, f"2025,{week_start_date(0)},TOTAL,20,"
    )
    weekly_df = stages.report_stage(spark, out, kpi_file=kpi_file).filter(
        "row_type = 'WEEK'"
    )
    assert_rows(
        weekly_df.select(
            "week_start", "warehouse", "copy_no", "all_cases", RAW_GOAL, "raw_status"
        ),
        [
            (week_start_date(0), "HA", 1, None, 0.75, "over"),
            (week_start_date(0), "HA", 2, None, 0.75, "met"),
            (week_start_date(0), "TOTAL", 1, None, 1.5, None),
            (week_start_date(52), "HA", 1, None, 0.9, None),
        ],
    )


def test_cli_publishes_legacy_report_from_kpi_file(spark, edited, out):
    kpi_file = edited(
        "old.csv",
        "week_start,warehouse,cases",
        f"{week_start_date(0)},SP,4",
        f"{week_start_date(1)},SP,6",
    )
    main(["legacy_report_stage", "--output", out.path, "--kpi-file", kpi_file])
    assert (
        read_csv_lines(Path(out.path, "all_period_report", "part=HA"))[-1]
        == "YTD,HA,10.0"
    )


def test_rerunning_kpi_and_report_stages_reproduces_annual_report(spark, source, out):
    published_rows = report.annual_report(spark, source(**WORKED_CASE), out).collect()
    stages.kpi_stage(spark, out)
    assert_rows(stages.report_stage(spark, out).drop("copy_no"), published_rows)


def test_report_stage_accepts_semicolon_delimited_kpi_file(spark, source, out, edited):
    goals.goals_load(spark, source(**WORKED_CASE), out)
    edited(
        "weekly_kpis.csv",
        "acc_year;week_start;warehouse;cases",
        "2025;12/29/2024;JA;4.5",
    )
    weekly_df = stages.report_stage(spark, out).filter("row_type = 'WEEK'")
    assert_rows(weekly_df.select("warehouse", "cases", RAW_GOAL), [("JA", 4.5, 0.5)])
