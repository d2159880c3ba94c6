"""Test that token counts match the tokenizer libraries regardless of chunking and batching."""

from dataclasses import replace
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from percase.llm import queries, token_counts
from percase.llm.tokenizing import vocabulary_path
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, reference_token_ids, prose

VOCABULARIES = [
    queries.BYTE_VOCABULARY,
    queries.WORD_VOCABULARY,
    queries.PIECE_VOCABULARY,
]
EDGE_CASE_STRINGS = [
    *"aZ7 .,'\n\t",
    "'s",
    "  ",
    " a ",
    "word",
    "é",
    "é",
    "食",
    " ",
    "▁",
    "<s>",
]
EDGE_CASE_STRINGS += ["<|endoftext|>", "\r\n", "🙂"]


@cache
def counter(vocabulary):
    path = Path(vocabulary_path(vocabulary))
    return token_counts.counter_for((path.suffix, path.read_bytes()))


@cache
def piece_model():
    return SentencePieceProcessor(vocabulary_path(queries.PIECE_VOCABULARY))


def reference_token_counts(vocabulary, texts):
    if vocabulary == queries.PIECE_VOCABULARY:
        return [len(piece_model().encode(text or "")) for text in texts]
    return [
        len(ids) - 1
        for ids in reference_token_ids(vocabulary, dict(enumerate(texts)), 0).values()
    ]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join), min_size=1),
    st.integers(1, 9),
)
def test_counts_are_independent_of_chunking_and_batching(
    vocabulary, texts, batch_bytes
):
    counts = token_counts.count_tokens_batched(
        counter(vocabulary), pa.array(texts), batch_bytes
    )
    assert counts.tolist() == reference_token_counts(vocabulary, texts)


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_long_text_is_tokenized_in_small_balanced_batches(vocabulary):
    batches, text = [], prose(20_000, 1)

    def lengths_spy(texts):
        batches.append([len(chunk.encode()) for chunk in texts])
        return counter(vocabulary).lengths(texts)

    spy_counter = replace(counter(vocabulary), lengths=lengths_spy, remembered={})
    counts = token_counts.count_tokens_batched(spy_counter, pa.array([text]), 10_000)
    assert counts.tolist() == reference_token_counts(vocabulary, [text])
    assert max(map(max, batches)) < 600
    assert 8_500 < min(map(sum, batches)) <= max(map(sum, batches)) < 10_600


def test_batches_cover_every_item_once():
    batches = token_counts.balanced_batch_slices(np.array([1, 50, 1, 1, 9, 9, 1]), 10)
    assert [index for batch in batches for index in range(7)[batch]] == list(range(7))


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_edge_case_rows_are_preserved_and_counted(documents, vocabulary):
    rows = [*EDGE_CASE_ROWS, (1, prose(60_000, 2)), (2, "食" * 9_000), (3, "a b c")]
    docs = documents(rows).withColumnRenamed("tag", "n_tokens")
    result = token_counts.count_tokens(docs, vocabulary_path(vocabulary), limit=3)
    counts = reference_token_counts(vocabulary, [text for _, text in rows])
    assert_rows(
        result.select("doc_id", "n_bytes", "n_tokens", "over_limit", "`a.b`"),
        [
            (doc_id, len((text or "").encode()), count, count > 3, "extra")
            for (doc_id, text), count in zip(rows, counts, strict=True)
        ],
    )


def test_accepts_empty_input_and_rejects_unknown_vocabulary_format(documents):
    path = vocabulary_path(queries.BYTE_VOCABULARY)
    assert token_counts.count_tokens(documents([]), path).collect() == []
    with pytest.raises(ValueError, match="known kinds"):
        token_counts.count_tokens(documents([]), "ranks.txt")


def test_report_matches_reference_counts(spark, sample_folder, sample_texts):
    counts = reference_token_counts(queries.BYTE_VOCABULARY, sample_texts.values())
    assert_rows(
        queries.document_token_counts(spark, sample_folder),
        [
            (doc_id, len(text.encode()), count, count > 512)
            for (doc_id, text), count in zip(sample_texts.items(), counts, strict=True)
        ],
    )
