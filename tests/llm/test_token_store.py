"""Tests for token store contents, sort order, Parquet layout and range reads."""

from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from percase.llm.queries import WORD_VOCABULARY
from percase.llm.token_store import TokenStoreLayout, write_token_store
from percase.llm.tokenizing import vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
)


def write(docs, out, **layout):
    return write_token_store(
        docs, vocabulary_path(WORD_VOCABULARY), 1, out, TokenStoreLayout(**layout)
    )


def token_files(out):
    return [
        pq.ParquetFile(path)
        for path in sorted(Path(out.path, "tokens").glob("*.parquet"))
    ]


def test_stores_all_tokens_in_order_and_supports_range_reads(documents, out):
    texts = {n: prose(n, n) for n in range(60, 0, -1)} | {99: prose(150_000, 0)}
    store = write(documents([*texts.items(), *EDGE_CASE_ROWS]), out)
    expected = dict(
        sorted(reference_token_ids(WORD_VOCABULARY, EDGE_CASE_TEXTS | texts, 1).items())
    )
    stored_rows = [row for file in token_files(out) for row in file.read().to_pylist()]
    assert [(row["doc_id"], row["ids"]) for row in stored_rows] == list(
        expected.items()
    )

    lengths = [len(ids) for ids in expected.values()]
    offsets = accumulate(lengths, initial=0)
    assert sorted(store.index().collect()) == list(zip(expected, lengths, offsets))
    token_stream = sum(expected.values(), [])
    for start, end in [
        (2, 700),
        (len(token_stream) - 3, len(token_stream) + 9),
        (5, 5),
    ]:
        chunks = sorted(store.token_range(start, end).collect())
        assert sum((chunk.ids for chunk in chunks), []) == token_stream[start:end]


@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_encoding_row_groups_and_page_indexes_match_layout(
    documents, out, encoding, name
):
    docs = documents({n: prose(200, n) for n in range(800)})
    write(docs, out, encoding=encoding, row_group_bytes=60_000, page_bytes=20_000)
    for file in token_files(out):
        assert file.num_row_groups > 1
        doc_ids, _, ids = map(file.metadata.row_group(0).column, range(3))
        assert name in ids.encodings and "DELTA_BINARY_PACKED" in doc_ids.encodings
        assert (
            doc_ids.has_column_index
            and doc_ids.has_offset_index
            and ids.has_offset_index
        )


def test_empty_input_creates_empty_store_and_overwrite_fails(documents, out):
    store = write(documents([]), out)
    assert store.index().collect() == store.tokens().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write(documents({1: "late"}), out)
