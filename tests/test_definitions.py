"""Compare jobs with their SQL definitions on sample tables with added edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from percase.catalog import JOBS
from percase.definitions import list_sql_definitions, build_sql_statement
from percase.storage import versioned
from tests.comparing import assert_matches_sql
from tests.odd_rows import write_with_edge_cases

FULLY_DEFINED_JOBS = [
    name for name in JOBS if name in list_sql_definitions() - {"document_quarantine"}
]


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    return write_with_edge_cases(
        data_dir / "sf0.001", tmp_path_factory.mktemp("tables")
    )


def compare(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), tables, build_sql_statement(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Run the selected jobs' comparisons and return the completed futures by job name.

    Query planning dominates the runtime, so the comparisons run concurrently.
    """
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_matches_its_definition
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(compare, spark, tables, name) for name in selected_jobs
        }


@pytest.mark.parametrize("name", FULLY_DEFINED_JOBS)
def test_job_matches_its_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "weekly_sales_extract",
        "weekly_transfers_extract",
        "sales_lines_extract",
        "sales_exclusion_audit",
        "transfer_exclusion_audit",
        "division_commodity_rollup",
    ],
)
def test_job_matches_definition_with_auto_broadcast_disabled(
    spark, tables, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    compare(spark, tables, name)


@pytest.mark.parametrize("name", ["weekly_kpis", "weekly_goals", "labor_entries_union"])
def test_job_matches_definition_with_ansi_mode_disabled(spark, tables, setting, name):
    setting("spark.sql.ansi.enabled", "false")
    compare(spark, tables, name)


@pytest.mark.parametrize(
    "name", ["payroll_history_upsert", "stream_goal_status", "stream_transfer_match"]
)
def test_job_matches_definition_with_segment_level_merges(
    spark, tables, monkeypatch, name
):
    monkeypatch.setattr(versioned, "REWRITE_WHOLE_BYTES", 0)
    compare(spark, tables, name)


def test_quarantine_matches_definition_and_stores_rejected_files(spark, tables, out):
    files_df = JOBS["document_quarantine"](spark, tables, out)
    assert_matches_sql(
        files_df.drop("reason"), tables, build_sql_statement("document_quarantine")
    )
    reasons = {
        row.file_id: row.reason
        for row in files_df.collect()
        if row.status == "rejected"
    }
    assert all(reasons.values())
    assert files_df.dropna(subset=["reason"]).count() == len(reasons)
    quarantine_df = spark.read.parquet((out / "quarantine").path)
    assert dict(quarantine_df.select("file_id", "reason").collect()) == reasons
    assert "file_text" in quarantine_df.columns
