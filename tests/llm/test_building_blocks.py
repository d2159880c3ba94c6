"""Tests for the utilities shared by multiple operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from percase.llm import arrays, occurrences, tasks
from percase.llm.components import find_component_roots, spanning_edges
from percase.llm.corpus import deduplicate_documents
from percase.llm.parcels import ShuffleRouter
from percase.llm.running_totals import with_exclusive_running_total
from percase.llm.scratch import ScratchDir
from percase.llm.words import rabin_karp, split_words
from tests.comparing import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("ab\0 \t\x0b\r\x1c\xa0é", max_size=40), max_size=6))
def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes(texts):
    data, offsets = arrays.flatten_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    words = split_words(data, offsets)
    actual = [data[start:end].tobytes() for start, end in zip(words.starts, words.ends)]
    expected = [(text or "").encode().split() for text in texts]
    assert actual == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


def test_rolling_hash_depends_on_tokens_and_order_but_not_position():
    tokens = arrays.mix64(np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint64))
    hashes = rabin_karp(tokens, np.arange(6), 3).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes)) == 5


def run_rule_with_shuffle(rule, records, monkeypatch):
    """Run a rule on small batches; return its matches and the shuffled unresolved record count."""
    monkeypatch.setattr("percase.llm.parcels._DEALT_AT_ONCE", 50)
    monkeypatch.setattr(occurrences, "OCCURRENCES_PER_TASK", 20)
    text_batches = [pa.record_batch({"text": ["any"]})]
    router = ShuffleRouter.among(3, "hash")
    map_output = list(
        occurrences._map_occurrences(
            lambda _: np.array_split(records, 20), rule, router, text_batches
        )
    )
    matches = pa.Table.from_batches(occurrences._emit_matches(rule, map_output))
    shuffle_rows = pa.Table.from_batches(map_output).to_pylist()
    num_shuffled = (
        sum(len(row["parcel"]) for row in shuffle_rows if not row["settled"])
        // records.itemsize
    )
    return sorted(zip(*matches.to_pydict().values())), num_shuffled


@pytest.fixture
def skewed():
    rng = random.Random(0)
    hashes = [0 if rng.random() < 0.5 else rng.randrange(1, 300) for _ in range(1000)]
    doc_ids = rng.sample(range(1000), 1000)
    return list(zip(hashes, doc_ids)), occurrences.make_occurrences(
        np.array(hashes), doc_ids, 7
    )


def test_counts_are_exact_up_to_cap_and_hot_hash_is_resolved_map_side(
    skewed, monkeypatch
):
    pairs, records = skewed
    counts = Counter(value for value, _ in pairs)
    matches, num_shuffled = run_rule_with_shuffle(
        occurrences.RepeatedHashRule(4), records, monkeypatch
    )
    assert matches == sorted(
        (h, doc, min(counts[h], 4)) for h, doc in pairs if counts[h] > 1
    )
    assert num_shuffled <= 1000 - counts[0] + 20


def test_reports_all_but_first_document_regardless_of_input_order(skewed, monkeypatch):
    pairs, records = skewed
    first_doc_ids = dict(sorted(pairs, reverse=True))
    matches, num_shuffled = run_rule_with_shuffle(
        occurrences.after_first_document, records, monkeypatch
    )
    assert matches == sorted(
        (value, doc, 7) for value, doc in pairs if doc > first_doc_ids[value]
    )
    assert num_shuffled < 550


def test_matches_are_grouped_by_document_with_document_size(frame):
    def extract(batch):
        for doc_id, text in zip(*batch.to_pydict().values()):
            yield occurrences.make_occurrences(
                np.array([*map(ord, text)]) << 8, doc_id, 0
            )

    texts = {-(2**63): "ab", -1: "bc", 0: "xyz", 7: "b", 2**63 - 1: "cd"}
    sizes_df = frame(
        "doc_id long, size long", [(doc, len(text)) for doc, text in texts.items()]
    )
    docs_df = frame("doc_id long, text string", list(texts.items()))
    shuffled_df = occurrences.shuffle_matches_by_document(
        docs_df, sizes_df, extract, occurrences.RepeatedHashRule(9), 3
    )
    actual = occurrences.matches_by_document(shuffled_df.toArrow().to_batches())
    b, c = (ord("b") << 8) + 3, (ord("c") << 8) + 2
    assert {doc: (size, sorted(matches)) for doc, size, matches in actual} == {
        -(2**63): (2, [b]),
        -1: (2, [b, c]),
        7: (1, [b]),
        2**63 - 1: (2, [c]),
    }


def test_long_chain_and_large_star_each_form_one_connected_component(spark, frame):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, n) for n in range(100, 400)],
        (7, 7),
        (900, 900),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 400), 5000]
    ]
    assert_rows(
        find_component_roots(frame("a long, b long", edges), ScratchDir(spark)),
        expected,
    )
    assert list(zip(*spanning_edges(*np.array(edges).T))) == expected


def test_running_totals_span_range_partitions_and_reset_per_group(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(100).withColumn("group", F.col("id") >= 90)
    totals_df = with_exclusive_running_total(
        df, "before", F.col("id"), ["id"], ScratchDir(spark), ["group"]
    )
    expected = [(n, sum(range(90 * (n >= 90), n))) for n in range(100)]
    assert_rows(totals_df.select("id", "before"), expected)


def test_deduplicate_documents_keeps_max_text_per_id(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    corpus = deduplicate_documents(docs_df)
    assert (corpus.count, corpus.size, corpus.rows.columns) == (5, 27, docs_df.columns)
    assert_rows(corpus.rows.select("doc_id", "text"), EDGE_CASE_TEXTS.items())


def test_worker_caches_object_only_while_tasks_use_it():
    load_calls = []
    cached_load = tasks.kept_by_worker(load_calls.append)
    for sources in (["a", "a"], ["a"], [], ["a"]):
        list(tasks._run_task(lambda batches: map(cached_load, batches), sources))
    assert load_calls == ["a", "a"]


def test_map_batches_limits_input_batch_size(spark):
    def measure_batches(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(400, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    sizes = [
        row.bytes
        for row in tasks.map_batches(texts_df, measure_batches, "bytes long").collect()
    ]
    assert sum(sizes) > 40_000_000 and max(sizes) < 9_000_000
