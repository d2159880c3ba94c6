"""Tests for least-squares packing plans and the document chunks packed from them."""

from collections import Counter, defaultdict
from functools import cache, partial

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from percase.llm import packing_plan
from percase.llm.packing import assemble_sequences, pack_documents
from percase.llm.queries import BYTE_VOCABULARY
from percase.llm.tokenizing import vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
)


def test_exact_fit_combinations_use_only_observed_lengths():
    length_mask = np.isin(np.arange(9), [1, 2, 3, 4, 6, 8])
    combinations = packing_plan.find_exact_fit_combinations(length_mask).tolist()
    expected = [
        [3, 3, 2],
        [4, 2, 2],
        [4, 3, 1],
        [4, 4, 0],
        [6, 1, 1],
        [6, 2, 0],
        [8, 0, 0],
    ]
    assert combinations == expected


def test_least_squares_finds_optimal_packing_missed_by_best_fit():
    histogram = np.bincount([4, 3, 3] * 1000, minlength=11)
    assert packing_plan.plan_sequences(histogram) == [((4, 3, 3), 1000)]
    assert sum(count for _, count in packing_plan._pack_best_fit(histogram, 10)) == 1167


def test_non_negative_least_squares_meets_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 5_000, 48))
    combinations = packing_plan.find_exact_fit_combinations(histogram > 0)
    repeats = packing_plan.non_negative_least_squares(combinations, histogram)
    matrix = np.array([np.bincount(row, minlength=49)[1:] for row in combinations]).T
    neg_grad = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_grad.max() <= 0.25
        and neg_grad[repeats > 0].min() >= -0.25
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=20))
def test_plan_assigns_each_chunk_once_without_exceeding_window(counts):
    assigned_counts = Counter()
    for lengths, repeats in packing_plan.plan_sequences(np.array([0, *counts])):
        assert 0 < sum(lengths) <= len(counts) and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert [assigned_counts[length + 1] for length in range(len(counts))] == counts


@cache
def fewest_sequences(pieces, window, room=0):
    """Return the minimum sequence count by brute force over all chunk orderings."""
    return min(
        (
            (length > room)
            + fewest_sequences(pieces[:i] + pieces[i + 1 :], window, capacity - length)
            for i, length in enumerate(pieces)
            for capacity in [window if length > room else room]
        ),
        default=0,
    )


def test_plan_sequence_count_is_near_optimal():
    rng = np.random.default_rng(1)
    optimality_gaps = []
    for _ in range(100):
        lengths = tuple(sorted(rng.integers(1, 13, 10).tolist()))
        plan = packing_plan.plan_sequences(np.bincount(lengths, minlength=13))
        optimality_gaps.append(
            sum(count for _, count in plan) - fewest_sequences(lengths, 12)
        )
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 5


def validate_sequence_fills(pieces, texts):
    """Assert that chunks cover each token once with no gaps, and return the sequence lengths."""
    rows = pieces.collect()
    token_ids = reference_token_ids(BYTE_VOCABULARY, texts, 0)
    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for row in sorted(rows):
        assert (row.start, row.length) == (len(reconstructed[row.doc_id]), len(row.ids))
        assert row.length > 0 and row.doc_tokens == len(token_ids[row.doc_id])
        reconstructed[row.doc_id] += row.ids
    assert reconstructed == token_ids
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(expected[row.sequence_id])
        expected[row.sequence_id] += row.ids
    assert (
        dict(assemble_sequences(pieces).select("sequence_id", "ids").collect())
        == expected
    )
    return [len(expected[sequence_id]) for sequence_id in range(len(expected))]


def test_packs_each_token_once_with_minimal_padding(documents, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = {n: prose(n % 37, n) for n in range(600)} | {
        n: "a copy" for n in range(600, 900)
    }
    texts[999] = prose(30_000, 0)
    docs_df = documents([*EDGE_CASE_ROWS, *texts.items()])
    chunks_df = pack_documents(docs_df, vocabulary_path(BYTE_VOCABULARY), 0, 64)
    *full_lengths, last_length = validate_sequence_fills(
        chunks_df, EDGE_CASE_TEXTS | texts
    )
    assert set(full_lengths) == {64} and 0 < last_length <= 64


def test_splits_unmatched_chunks_to_fill_sequences_unless_padding_is_allowed(documents):
    texts = {n: " a" * (635 if n % 3 == 0 else 550 + n % 150) for n in range(300)}
    texts |= {n: " b" * 387 for n in range(300, 340)}
    packing = partial(
        pack_documents, documents(texts), vocabulary_path(BYTE_VOCABULARY), 0
    )
    chunks_df = packing()
    assert min(validate_sequence_fills(chunks_df, texts)[:-1]) > 0.99 * 1024
    assert chunks_df.filter("doc_id >= 300").count() == 40
    assert packing(max_padding=1).count() == len(texts)


def test_empty_input_returns_no_chunks(documents):
    assert (
        pack_documents(documents([]), vocabulary_path(BYTE_VOCABULARY), 0).collect()
        == []
    )
