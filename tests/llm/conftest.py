"""Fixtures for the corpus operators. All text generated by these tests is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import CONFLICTING_COLUMN_NAMES


@pytest.fixture(scope="session")
def documents(frame):
    """Build documents from ids and texts, with extra columns that collide with internal names."""
    schema = ", ".join(
        [
            "doc_id long, text string",
            *[f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES],
        ]
    )

    def build_documents(texts):
        pairs = texts.items() if isinstance(texts, dict) else texts
        return frame(
            schema,
            [(*pair, *["extra"] * len(CONFLICTING_COLUMN_NAMES)) for pair in pairs],
        )

    return build_documents


@pytest.fixture(scope="session")
def chat_turns(frame):
    """Build a DataFrame of chat turns, with extra columns that collide with internal names."""
    extra_cols = [
        "segment",
        "turns",
        "symbol",
        "before",
        "start",
        "path",
        "cost",
        "a.b",
    ]
    schema = "conv_id long, turn long, role string, text string"
    schema = ", ".join([schema, *[f"`{name}` string" for name in extra_cols]])
    return lambda rows: frame(schema, [(*row, *extra_cols) for row in rows])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(sample_folder) -> dict[int, str]:
    table = pq.read_table(f"{sample_folder}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
