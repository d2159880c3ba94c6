"""Test incremental publishing of report partitions."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from percase.config import DEFAULT_CONFIG
from percase.plans.publishing import (
    publication_record,
    publish_changed_parts,
    published_report,
)
from percase.plans.report import annual_report
from percase.storage import published
from percase.storage.published import PartitionedReport
from tests.building import (
    WORKED_CASE,
    data_files,
    corrupt_file,
    sale_row,
    week_start_date,
)
from tests.comparing import assert_rows

SCHEMA = "year int, site string, week int, cases double"
ROWS = [
    (2025, "A/B", 1, 0.0),
    (2025, "A/B", 2, None),
    (2026, "A/B", 1, 3.0),
    (2026, "007", 1, 4.0),
]


@pytest.fixture
def publish(frame, out):
    """Publish rows through a newly opened store and return the action for each partition."""

    def publish_rows(rows, only=None):
        store = PartitionedReport(out, ["year", "site"])
        run_number = store.publish(frame(SCHEMA, rows), [F.col("week")], only)
        return {
            (row.year, row.site): row.action
            for row in store.actions(run_number).collect()
        }

    return publish_rows


def test_correction_rewrites_only_changed_partitions(spark, source, out):
    publish_changed_parts(spark, source(**WORKED_CASE), out)
    initial_mtimes = data_files(out.path)
    initial_rows = published_report(spark, out).collect()
    sales_rows = [row for row in WORKED_CASE["fact_sales"][::-1]] + [
        sale_row(week_start_date(53), "JA", 1, 5)
    ]
    source_dir = source(**WORKED_CASE | {"fact_sales": sales_rows})
    config = replace(DEFAULT_CONFIG, sites=("SP", "JA"))
    publication_df = publish_changed_parts(spark, source_dir, out, config)

    assert_rows(
        publication_df.drop("raw_labor_cost", "raw_labor_cost_per_case_goal"),
        [
            (2, 2025, "HA", "kept", 2, 4_000),
            (2, 2025, "JA", "kept", 3, 2_500),
            (2, 2025, "TOTAL", "kept", 3, 6_500),
            (2, 2026, "HA", "kept", 2, 2_000),
            (2, 2026, "JA", "replaced", 3, 2_005),
            (2, 2026, "LX", "removed", 0, None),
            (2, 2026, "TOTAL", "replaced", 3, 4_005),
        ],
    )
    current_mtimes = data_files(out.path)
    assert (
        initial_mtimes.items() <= current_mtimes.items()
        and len(current_mtimes) == len(initial_mtimes) + 2
    )
    for path in current_mtimes.keys() - initial_mtimes:
        assert pq.ParquetFile(path).read()["week_start"].to_pylist() == [
            week_start_date(52),
            week_start_date(53),
            None,
        ]
    assert_rows(
        published_report(spark, out),
        annual_report(spark, source_dir, None, config).collect(),
    )
    assert_rows(published_report(spark, out, run=1), initial_rows)
    assert {row.action for row in publication_record(spark, out, run=1).collect()} == {
        "added"
    }


def test_change_detection_ignores_row_order_and_signed_zero_but_not_duplicates(publish):
    publish(ROWS)
    assert set(publish([*ROWS[:0:-1], (2025, "A/B", 1, -0.0)]).values()) == {"kept"}
    assert publish([*ROWS, ROWS[-1]])[2026, "007"] == "replaced"


def test_partition_filter_limits_publish_and_read_to_one_year(publish, out):
    publish(ROWS)
    actions = publish(
        [(2025, "new", 1, 9.0), (2026, "007", 1, 5.0)], only={"year": 2026}
    )
    assert actions == {
        (2025, "A/B"): "kept",
        (2026, "A/B"): "removed",
        (2026, "007"): "replaced",
    }
    store = PartitionedReport(out, ["year", "site"])
    assert_rows(store.read(), [*ROWS[:2], (2026, "007", 1, 5.0)])
    for path in data_files(out.path):
        if "year=2026" in path.parts:
            corrupt_file(path)
    assert_rows(store.read({"year": 2025}), ROWS[:2])


def test_failed_write_preserves_previous_report_and_retry_succeeds(
    publish, out, monkeypatch
):
    original_write_parts = published.write_parts
    updated_rows = [(*row[:3], 7.0) for row in ROWS[1:]]

    def write_one_year_then_fail(df, *args):
        original_write_parts(df.filter("year = 2025"), *args)
        raise InterruptedError

    publish(ROWS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(published, "write_parts", write_one_year_then_fail)
        publish(updated_rows)
    assert_rows(PartitionedReport(out, ["year", "site"]).read(), ROWS)
    assert set(publish(updated_rows).values()) == {"replaced"}
    assert_rows(PartitionedReport(out, ["year", "site"]).read(), updated_rows)


def test_all_partitions_can_be_removed_and_added_again(publish, out):
    with pytest.raises(FileNotFoundError):
        PartitionedReport(out, ["year", "site"]).read()
    actions = [set(publish(rows).values()) for rows in ([], ROWS, [], ROWS)]
    assert actions == [set(), {"added"}, {"removed"}, {"added"}]
    assert PartitionedReport(out, ["year", "site"]).read(run=3).isEmpty()


def test_second_concurrent_publisher_fails(frame, out):
    stores = [PartitionedReport(out, ["year"]) for _ in range(2)]
    stores[0].publish(frame(SCHEMA, ROWS), [])
    with pytest.raises(FileExistsError):
        stores[1].publish(frame(SCHEMA, []), [])
