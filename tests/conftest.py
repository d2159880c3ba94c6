"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from percase.session import session_setting, start_session
from percase.storage.folders import Location
from tests.building import arrow_table, write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = start_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a helper that evaluates an expression over a column of the given type, in order."""

    def evaluate_expression(expression, dtype, values):
        df = frame(f"value {dtype}", [(value,) for value in values])
        return [row[0] for row in df.select(expression(df["value"])).collect()]

    return evaluate_expression


@pytest.fixture
def source(spark, tmp_path):
    """Return a helper that writes the given source tables, with small defaults for the rest."""
    return lambda **tables: write_source_tables(tmp_path / "source", **tables)


@pytest.fixture
def out(spark, tmp_path) -> Location:
    """Return a temporary output location."""
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture
def setting(spark):
    """Yield a helper that overrides a session setting until the end of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            session_setting(spark, name, value)
        )
