"""Test suffix sorting and byte-level deduplication against sorted slices and a substring set."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from percase.llm import suffix_dedup, suffix_sort
from percase.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\0", b"ab" * 9, b"a" * 30, b"\xff"])),
    st.integers(8, 70),
)
def test_suffixes_are_sorted_to_depth_for_any_refinement_batch_size(parts, depth):
    text = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_REFINED_AT_ONCE", 1 + depth % 3 * 50)
        suffix_array = suffix_sort.build_suffix_array(
            np.frombuffer(text, np.uint8), depth
        ).tolist()
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )


def assert_matches_brute_force(result, texts, min_length):
    expected = brute_force.repeated_bytes(texts, min_length)
    assert sorted((*row[:3], bytes(row.kept)) for row in result.collect()) == [
        (doc_id, len((texts[doc_id] or "").encode()), *expected[doc_id])
        for doc_id in sorted(texts)
    ]


def test_matches_can_overlap_but_not_cross_document_boundaries(documents):
    texts = {
        1: "x" * 12,
        2: "01234",
        3: "56789",
        4: "0123456789",
        5: "<23456789>",
        6: "3456789",
    }
    result = remove_repeated_bytes(documents(texts), 8)
    assert {
        row.doc_id: (row.spans, row.kept) for row in result.collect() if row.spans
    } == {
        1: ([(1, 12)], b"x"),
        5: ([(1, 9)], b"<>"),
    }


def test_handles_edge_cases_long_texts_and_min_length_boundary(documents):
    passage = prose(60, 0).encode("ascii", "ignore").decode()
    long_text = prose(40_000, 1)
    texts = {
        0: passage,
        1: f"1{passage[:99]}1",
        2: f"2{passage[100:200]}2",
        3: long_text,
    }
    texts |= {4: long_text[60_000:150_000], 5: "é" * 80_000, 6: "è" + "é" * 50}
    texts |= {7: passage, 8: passage}
    result = remove_repeated_bytes(documents([*EDGE_CASE_ROWS, *texts.items()]))
    assert_matches_brute_force(result, EDGE_CASE_TEXTS | texts, 100)


def test_line_shared_by_all_documents_does_not_cause_key_skew(documents, monkeypatch):
    rng = random.Random(0)
    line = prose(5, 0)
    max_variants = []
    contexts = [["".join(rng.choices("ab", k=12)) for _ in "ab"] for _ in range(400)]
    texts = {n: prefix + line + suffix for n, (prefix, suffix) in enumerate(contexts)}
    original_keyed = suffix_dedup._keyed

    def keyed_spy(*args):
        segments = original_keyed(*args)
        variants = segments.groupBy("key").agg(
            F.count_distinct("bytes").alias("variants")
        )
        max_variants.append(variants.agg(F.max("variants")).head()[0])
        return segments

    monkeypatch.setattr(suffix_dedup, "_keyed", keyed_spy)
    min_length = len(line.encode()) + 8
    result = remove_repeated_bytes(documents(texts), min_length, segments_per_task=100)
    assert_matches_brute_force(result, texts, min_length)
    assert max_variants[0] <= 25


def test_empty_input(documents):
    assert remove_repeated_bytes(documents([])).collect() == []
