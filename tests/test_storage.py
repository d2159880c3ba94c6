"""Test intermediate CSV files, report partitions and batch merges into versioned tables."""

import random
import tempfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from percase.functions.numbers import sum_columns
from percase.storage import folders, ledger, versioned
from percase.storage.csv_files import read_csv, read_edited_csv, write_csv
from percase.storage.report_parts import read_partitions, write_parts
from percase.storage.versioned import VersionedTable, by_quarter
from tests.building import read_csv_lines, week_start_date
from tests.comparing import assert_rows

SUMS_SCHEMA = "week_start date, cases bigint"


def test_csv_round_trip_preserves_arbitrary_strings_and_numbers(frame, out):
    rng = random.Random(5)
    tokens = [*"a食 \t,\"'\\\n\r#\0", "\r\n", "null", "\\N"]
    strings = [None] + [
        "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(400)
    ]
    schema = "name string, amount double, day date, note string"
    rows = [
        (
            rng.choice(strings),
            rng.choice([None, 0.1 + 0.2, -1e300, 5e-324]),
            rng.choice([None, date(2025, 1, 5)]),
            rng.choice(strings),
        )
        for _ in range(3_000)
    ] + [(None, None, None, None), ("", None, None, "")]
    write_csv(frame(schema, rows), out)
    assert sorted(map(tuple, read_csv(out, schema).collect()), key=repr) == sorted(
        rows, key=repr
    )


def test_csv_is_sorted_and_overwritten_on_write_and_validated_on_read(frame, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(out, SUMS_SCHEMA)
    Path(out.path).mkdir()
    with pytest.raises(FileNotFoundError):
        read_csv(out, SUMS_SCHEMA)
    write_csv(frame(SUMS_SCHEMA, []), out, order_by=["week_start"])
    assert read_csv(out, SUMS_SCHEMA).isEmpty()
    write_csv(frame(SUMS_SCHEMA, [(week_start_date(9), 9)]), out)
    write_csv(
        frame(SUMS_SCHEMA, [(week_start_date(n), n) for n in (2, 0, 1)]),
        out,
        order_by=["week_start"],
    )
    assert read_csv_lines(out.path) == [
        "week_start,cases",
        *[f"{week_start_date(n)},{n}" for n in range(3)],
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(out, "week_start date, sales bigint").collect()


@pytest.mark.parametrize(
    ("separator", "encoding"), [(",", "utf-8-sig"), ("\t", "ISO-8859-1")]
)
def test_edited_csv_columns_are_cast_by_header_name(
    spark, tmp_path, separator, encoding
):
    lines = [
        "qualité.x|year|cases|day",
        "é|2025.0| 1.5 |1/5/2025 0:00",
        "|soon|inf|never",
        "||",
    ]
    path = tmp_path / "edited.csv"
    path.write_bytes("\r\n".join(lines).replace("|", separator).encode(encoding))
    schema = "day date, year int, cases double, absent double"
    location = folders.Location(spark, str(path))
    parsed_df = read_edited_csv(location, schema, encoding.removesuffix("-sig"))
    assert parsed_df.columns == ["qualité.x", "year", "cases", "day"]
    assert_rows(parsed_df, [("é", 2025, 1.5, date(2025, 1, 5)), *[(None,) * 4] * 2])


def test_rerun_overwrites_all_partitions_and_filtered_read_prunes_partitions(
    frame, out, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    schema = "week int, site string"
    write_parts(frame(schema, [(1, "GONE")]), out, ["site"], ["week"])
    write_parts(
        frame(schema, [(2, "007"), (1, "007"), (1, "A/B")]), out, ["site"], ["week"]
    )
    assert_rows(read_partitions(out, schema), [(1, "007"), (2, "007"), (1, "A/B")])

    for other_partition_file in Path(out.path).glob("site=A*/*.parquet"):
        other_partition_file.write_text("damaged on purpose")
    assert read_partitions(out, schema, {"site": "007"}).collect() == [
        (1, "007"),
        (2, "007"),
    ]


def add_up(rows):
    return rows.groupBy("week_start").agg(*sum_columns("cases"))


@pytest.fixture(params=["whole", "by segment"])
def reopen(request, out, monkeypatch):
    """Reopen the table to simulate a job restart, with full-rewrite or per-segment merges."""
    if request.param == "by segment":
        monkeypatch.setattr(versioned, "REWRITE_WHOLE_BYTES", 0)
    return lambda: VersionedTable(out, SUMS_SCHEMA, by_quarter("week_start"))


def test_merge_is_idempotent_and_accepts_out_of_order_batches(frame, reopen):
    assert reopen().read().isEmpty()
    batches = {
        5: [(week_start_date(0), 1), (week_start_date(30), 2)],
        2: [(week_start_date(30), 10), (week_start_date(60), 20)],
        3: [],
    }
    for batch_id in (5, 2, 5, 3, 2):
        reopen().merge(
            batch_id,
            frame(SUMS_SCHEMA, batches[batch_id]),
            add_up,
            bookmark=str(batch_id),
        )
    table = reopen()
    assert (table.applied_batches, table.bookmark) == ({2, 3, 5}, "3")
    assert_rows(
        table.read(),
        [(week_start_date(0), 1), (week_start_date(30), 12), (week_start_date(60), 20)],
    )


def test_interrupted_merge_preserves_previous_version(frame, reopen, monkeypatch):
    batch_df = frame(SUMS_SCHEMA, [(week_start_date(0), 1)])
    reopen().merge(1, batch_df, add_up)

    def fail_while_writing(df):
        return add_up(df).filter(F.assert_true(F.col("cases") < 2, "stopped").isNull())

    def fail_before_commit(*_):
        raise KeyboardInterrupt

    with pytest.raises((SparkRuntimeException, Py4JJavaError), match="stopped"):
        reopen().merge(2, batch_df, fail_while_writing)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders.Location, "publish", fail_before_commit)
        reopen().merge(2, batch_df, add_up)
    assert_rows(reopen().read(), [(week_start_date(0), 1)])
    reopen().merge(2, batch_df, add_up)
    assert_rows(reopen().read(), [(week_start_date(0), 2)])


def test_large_table_merge_reuses_files_of_unchanged_segments(frame, out, monkeypatch):
    monkeypatch.setattr(versioned, "REWRITE_WHOLE_BYTES", 0)
    table = VersionedTable(out, SUMS_SCHEMA, by_quarter("week_start"))
    table.merge(
        1,
        frame(SUMS_SCHEMA, [(week_start_date(1), 1), (week_start_date(30), 1)]),
        add_up,
    )
    initial_files = set(table.read().inputFiles())
    table.merge(2, frame(SUMS_SCHEMA, [(week_start_date(31), 1)]), add_up)
    (reused_file,) = initial_files & set(table.read().inputFiles())
    assert "segment=20251" in reused_file


def test_writer_removes_only_its_own_superseded_versions(frame, out, monkeypatch):
    monkeypatch.setattr(versioned, "RETAINED_COMMITS", 1)
    batch_df = frame(SUMS_SCHEMA, [(week_start_date(0), 1)])
    VersionedTable(out, SUMS_SCHEMA).merge(0, batch_df, add_up)
    table = VersionedTable(out, SUMS_SCHEMA)
    for batch_id in range(1, 5):
        table.merge(batch_id, batch_df, add_up)
    assert [int(name.split("-")[1]) for name in out.names() if "version" in name] == [
        0,
        3,
        4,
    ]
    assert_rows(versioned.read_current(out.spark, out.path), [(week_start_date(0), 5)])


def test_write_refuses_to_overwrite_unmanaged_folder(frame, out):
    out.publish("minutes.txt", "keep me")
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        write_csv(frame(SUMS_SCHEMA, []), out)
    assert out.names() == ["minutes.txt"]


def test_published_file_is_never_overwritten(out):
    out.publish("note", "é first")
    with pytest.raises(FileExistsError):
        out.publish("note", "second")
    assert (out / "note").read_text() == "é first"


def test_output_defaults_to_checkpoint_dir_which_is_required_on_cluster(spark):
    assert folders.resolve_output_folder(spark).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_falls_back_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = folders.get_shared_folder(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert checkpoint_dirs == [shared_dir.path]
    assert Path(shared_dir.path).parent == tmp_path


def test_merge_writes_one_file_per_small_segment_regardless_of_input_partitions(
    spark, out, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = VersionedTable(out, "id long", F.col("id") % 5)
    table.merge(1, spark.range(1_000, numPartitions=8), lambda df: df.distinct())
    assert len(table.read().inputFiles()) == 5


def test_opening_table_does_not_list_commit_files(frame, out, monkeypatch):
    table = VersionedTable(out, SUMS_SCHEMA)
    monkeypatch.setattr(table, "_write", lambda df: {})
    for batch_id in range(37):
        table.replace(batch_id, None, bookmark=batch_id)
    monkeypatch.delattr(folders.Location, "names")
    reopened = VersionedTable(out, SUMS_SCHEMA)
    assert (reopened.applied_batches, reopened.bookmark) == (set(range(37)), 36)


def test_deduplication_store_drops_seen_rows_and_compacts_batches(
    frame, out, monkeypatch
):
    monkeypatch.setattr(ledger, "FAN_IN", 2)
    store = ledger.DeduplicationStore(out, F.col("day"))

    def deduplicate_days(batch_id, days):
        unseen_df = store.first_sightings(
            batch_id, frame("day int", [(day,) for day in days])
        )
        return [row.day for row in unseen_df.collect()]

    assert deduplicate_days(0, [None, None]) == [None]
    for batch_id in range(1, 6):
        assert deduplicate_days(batch_id, [None, *range(1, batch_id + 1)]) == [batch_id]
    assert deduplicate_days(5, [1, 5]) == [5] and deduplicate_days(6, []) == []
    assert out.names() == ["batches-0-3", "batches-4-5", "batches-6-6"]
