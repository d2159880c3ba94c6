"""Tests for the CLI and the TOML config file."""

from datetime import date

import pytest

from percase import GoalPolicy, ReportConfig
from percase.catalog import JOBS
from percase.cli import main
from percase.config import DEFAULT_CONFIG
from tests.building import (
    WORKED_CASE,
    time_export_row,
    payroll_file,
    read_csv_lines,
    week_start_date,
)
from tests.comparing import assert_rows


def test_lists_all_jobs_and_shows_job_help(capsys):
    main(["list"])
    list_output = capsys.readouterr().out
    assert all(f"  {name} " in list_output for name in JOBS)
    with pytest.raises(SystemExit):
        main(["weekly_sales_incremental", "--help"])
    assert "--cutoffs" in capsys.readouterr().out


def test_job_runs_with_config_file_and_payroll_directory(spark, source, tmp_path):
    (tmp_path / "wages").mkdir()
    (tmp_path / "wages" / "week_1.json").write_text(
        payroll_file(0, (week_start_date(0), "JA", 100, 4))[-1]
    )
    (tmp_path / "rules.toml").write_text(
        'sites = ["JA"]\nload_factor = 2\n[pto_factors]\nJA = 1.5'
    )
    options = {
        "--source": source(**WORKED_CASE),
        "--payroll-files": tmp_path / "wages",
        "--config": tmp_path / "rules.toml",
        "--as-of": "2025-01-05",
        "--output": tmp_path / "out",
    }
    main(["weekly_kpis", *[str(arg) for option in options.items() for arg in option]])
    expected_metrics = (
        "1000.0,1000.0,20000.0,20.0,4.0,250.0,100.0,0.1,150.0,0.15,300.0,0.3"
    )
    assert read_csv_lines(tmp_path / "out" / "weekly_kpis.csv")[1:] == [
        f"2025,2024-12-29,{site},{expected_metrics}" for site in ("JA", "TOTAL")
    ]


def test_job_accepts_job_specific_options_and_saves_result(spark, source, tmp_path):
    pay_export = time_export_row(
        1, "daily_pay", "Date,Hours,Pay\n1/2/2025,1,10\n1/3/2025,2,20\n"
    )
    save_path = str(tmp_path / "saved")
    date_args = ["--first-day", "2025-01-03", "--last-day", "2025-01-09"]
    main(
        [
            "pay_range_totals",
            "--source",
            source(time_exports=[pay_export]),
            *date_args,
            "--save",
            save_path,
        ]
    )
    assert_rows(spark.read.parquet(save_path), [("ML", 1, 2.0, 20.0)])


def test_config_file_overrides_only_specified_keys():
    text = 'as_of = 2028-02-01\nyear_starts.2028 = 2027-12-26\ngoal_policies.2028 = "planned"'
    assert DEFAULT_CONFIG.updated_from_toml(text) == ReportConfig(
        as_of=date(2028, 2, 1),
        year_starts={2028: date(2027, 12, 26)},
        goal_policies={2028: GoalPolicy.PLANNED},
    )


@pytest.mark.parametrize(
    "text",
    [
        "sites = []",
        'sites = ["SP", "HA"]',
        'goal_policies.2031 = "planned"',
        "load = 2",
    ],
)
def test_invalid_config_is_rejected(text):
    with pytest.raises((ValueError, TypeError)):
        DEFAULT_CONFIG.updated_from_toml(text)
