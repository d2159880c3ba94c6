"""Test passage deduplication against a brute-force index of all sliding windows."""

import random

import pytest

from percase.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose


def assert_matches_brute_force(result, texts, window):
    rows = result.collect()
    expected = brute_force.repeated_passages(texts, window)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        intervals, retained = expected[row.doc_id]
        assert list(map(tuple, row.intervals)) == intervals
        assert (row.text or "").encode().split() == retained
        assert (
            row.n_removed
            == row.n_words - len(retained)
            == sum(b - a for a, b in intervals)
        )
        assert intervals or row.text == texts[row.doc_id]


def test_removes_passages_only_from_later_documents_and_preserves_whitespace(documents):
    texts = {
        1: "a b c  a b c",
        2: "Start\n\na\tb c\nend\n",
        3: "a b c x a b c a b c",
        4: "A b c a b",
    }
    result = remove_repeated_passages(documents(texts), 3)
    assert {
        row.doc_id: (row.text, row.intervals, row["a.b"]) for row in result.collect()
    } == {
        1: ("a b c  a b c", [], "extra"),
        2: ("Start\n\nend\n", [(1, 4)], "extra"),
        3: ("x ", [(0, 3), (4, 10)], "extra"),
        4: ("A ", [(1, 5)], "extra"),
    }


@pytest.mark.parametrize("window", [1, 7])
def test_small_vocabulary_matches_brute_force(documents, window):
    rng = random.Random(window)
    texts = {n: " ".join(rng.choices("abé", k=rng.randrange(40))) for n in range(80)}
    result = remove_repeated_passages(documents(texts), window, windows_per_task=100)
    assert_matches_brute_force(result, texts, window)


def test_handles_edge_cases_long_texts_and_high_frequency_passage(documents):
    passage = prose(50, 0)
    long_text = prose(400_000, 1)
    texts = {n: f"{prose(30, n)} {passage} {prose(5, -n)}" for n in range(2, 60)}
    texts |= {
        70: long_text,
        71: f"start {long_text[-5_000:]}",
        72: passage.rpartition(" ")[0],
    }
    result = remove_repeated_passages(documents([*EDGE_CASE_ROWS, *texts.items()]))
    assert_matches_brute_force(result, EDGE_CASE_TEXTS | texts, 50)


def test_downstream_filter_does_not_evaluate_udf_twice(documents, capsys):
    remove_repeated_passages(documents({1: "a"})).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input(documents):
    assert remove_repeated_passages(documents([])).collect() == []
