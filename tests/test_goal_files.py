"""Tests for parsing goal files and expanding periods into weeks. Malformed files are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from percase import Tables
from percase.plans import goals
from percase.sources.file_folders import read_document_folder
from tests.building import document_row, goal_file, week_start_date
from tests.comparing import assert_rows

RAW_GOAL_METRIC = "raw_labor_cost/case_goal"


def goal_document(file_id, content, **kwargs):
    return document_row(file_id, content, kind="goals", **kwargs)


def test_loads_year_and_date_periods_and_skips_other_labels(spark, source, out):
    content = {
        " 1/5/2025": {
            " ja ": {RAW_GOAL_METRIC: ".25", "loaded_labor_cost/case_goal": 1},
            "": {RAW_GOAL_METRIC: 9},
        },
        "2025": {"TOTAL": {RAW_GOAL_METRIC: "n/a"}},
        "2025-02-02": None,
        "YTD": "whatever",
    }
    malformed = [None, "", "[]", '{"2025": {},}', {"2025": 5}, {"2025": {"JA": [1]}}]
    files = [
        goal_document(file_id, payload)
        for file_id, payload in enumerate([content, *malformed])
    ]
    assert_rows(
        goals.goals_load(spark, source(labor_documents=files), out),
        [
            ("2025-01-05", "date", "JA", 0.25, None, 1.0, 0),
            ("2025", "year", "TOTAL", None, None, None, 0),
        ],
    )
    rejected_df = spark.read.parquet((out / goals.REJECTED_GOALS).path).dropna(
        subset=["reason"]
    )
    assert_rows(rejected_df.select("file_id"), [(file_id,) for file_id in range(1, 7)])


def test_loads_goal_files_from_folder(spark, tmp_path, out):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "plan.json").write_text(goal_file(1, {2026: {"ml": 0.8}})[-1])
    documents_df = read_document_folder(spark, str(tmp_path / "files"), "goals")
    loaded_df = goals.goals_load(
        spark, Tables(spark, labor_documents=documents_df), out
    )
    assert_rows(loaded_df.drop("file_id"), [("2026", "year", "ML", 0.8, None, None)])


def test_goal_metrics_long_lists_all_metrics_of_latest_entry(spark, source):
    latest_content = (
        '{"2025": {"ja": {"a.b": 1, "A.B": "NaN", "é/x": [1], "a.b": " 2 "}, "ML": {}}}'
    )
    files = [
        goal_document(2, {"2025": {"JA": {"old": 1}, "ML": {"old": 1}}}),
        goal_document(1, latest_content, saved=datetime(2025, 6, 1)),
    ]
    assert_rows(
        goals.goal_metrics_long(spark, source(labor_documents=files)),
        [
            ("2025", "JA", "a.b", 2.0),
            ("2025", "JA", "A.B", None),
            ("2025", "JA", "é/x", None),
        ],
    )


def test_periods_are_shared_across_sites_and_expand_weekly_from_start_date(
    spark, source
):
    wednesday = week_start_date(2) + timedelta(3)
    plan = {
        week_start_date(0): {"JA": 1, "ML": 2},
        wednesday: {"JA": 3},
        week_start_date(4): {"ML": 4},
        2025: {"JA": 5},
    }
    schedule_df = goals.weekly_goals(
        spark, source(labor_documents=[goal_file(1, plan)])
    )
    assert_rows(
        schedule_df.select(
            "week_start", "warehouse", "valid_to", "raw_labor_cost_per_case_goal"
        ),
        [
            *[(week_start_date(n), "JA", wednesday, 1.0) for n in range(3)],
            *[(week_start_date(n), "ML", wednesday, 2.0) for n in range(3)],
            *[
                (wednesday + timedelta(weeks=n), "JA", week_start_date(4), 3.0)
                for n in range(2)
            ],
            *[(week_start_date(n), "ML", date(2025, 3, 2), 4.0) for n in range(4, 9)],
        ],
    )


def test_strict_periods_treat_four_character_labels_as_years_and_raise_on_invalid_labels(
    spark, source
):
    def load_strict(plan):
        tables = Tables(spark, source(labor_documents=[goal_file(1, plan)]))
        return goals.period_goals(tables, strict_periods=True).select(
            "period_label", "period_kind"
        )

    loaded_df = load_strict({"FY26": {"JA": 1}, week_start_date(0): {"JA": 1}})
    assert_rows(loaded_df, [("FY26", "year"), ("2024-12-29", "date")])
    with pytest.raises(SparkRuntimeException, match="goal period 'YTD'"):
        load_strict({"YTD": {"JA": 1}})
