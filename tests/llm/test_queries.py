"""Test report queries on the sample tables against reference SQL or the tokenizer libraries."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from sentencepiece import SentencePieceProcessor

from percase.llm import queries
from percase.llm.tokenizing import vocabulary_path
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.samples import reference_token_ids


@pytest.fixture
def run_sql(sample_folder):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_folder}/{name}.parquet").create_view(name)
        yield connection.sql


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_components,
        queries.top_inner_products,
    ],
)
def test_report_matches_reference_sql(spark, sample_folder, run_sql, query):
    result = query(spark, sample_folder)
    expected = run_sql(queries.get_report_sql(query))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


def test_nearest_neighbours_recall_is_at_least_90_percent(
    spark, sample_folder, run_sql
):
    vectors = dict(run_sql("SELECT vec_id, embedding FROM embeddings").fetchall())
    expected = brute_force.top_scores(
        vectors, [key for key in vectors if key % 20 == 0], 20
    )
    actual = (
        queries.nearest_neighbours(spark, sample_folder)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(set(actual) & {(row[0], row[2]) for row in expected}) >= 0.9 * len(
        expected
    )


def test_shard_skew_is_bounded_by_largest_document(spark, sample_folder, sample_texts):
    rows = queries.document_shards(spark, sample_folder).collect()
    sizes = Counter()
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 8) <= max_doc_size for shard in range(8)
    )


def test_repeated_bytes_match_brute_force(spark, sample_folder, sample_texts):
    expected = []
    for doc_id, (spans, retained) in brute_force.repeated_bytes(
        sample_texts, 100
    ).items():
        size = len(sample_texts[doc_id].encode())
        digest = hashlib.sha256(retained).hexdigest()
        expected.append((doc_id, size, size - len(retained), len(spans), digest))
    assert_rows(queries.repeated_bytes(spark, sample_folder), expected)


def test_packed_chunk_checksums_match_token_ids(spark, sample_folder, sample_texts):
    ids = reference_token_ids(queries.BYTE_VOCABULARY, sample_texts, 0)
    rows = queries.packed_pieces(spark, sample_folder).collect()
    for row in rows:
        assert row.ids_crc32 == crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    total_tokens = sum(row.length for row in rows)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens > 0.95 * 1024 * len({row.sequence_id for row in rows})


def test_stored_tokens_round_trip(spark, sample_folder, sample_texts):
    expected, start = [], 0
    for doc_id, ids in sorted(
        reference_token_ids(queries.WORD_VOCABULARY, sample_texts, 1).items()
    ):
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(queries.stored_tokens(spark, sample_folder).collect()) == expected


def test_sentence_piece_ids_match_reference(spark, sample_folder, sample_texts):
    reference = SentencePieceProcessor(vocabulary_path(queries.PIECE_VOCABULARY))
    ids_by_doc = {
        doc_id: reference.encode(text) for doc_id, text in sorted(sample_texts.items())
    }
    assert sorted(queries.sentence_piece_ids(spark, sample_folder).collect()) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in ids_by_doc.items()
    ]
