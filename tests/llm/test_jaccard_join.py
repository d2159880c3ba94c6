"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from percase.llm import jaccard_join, set_blocks
from percase.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from percase.llm.scratch import ScratchDir
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose, generate_words


def number_range_text(start, end):
    return " ".join(map(str, range(start, end)))


def generate_near_duplicates(count, length, seed, max_edits):
    """Generate texts by lightly editing earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    variants = [generate_words(length, seed)]
    for _ in range(count):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            index = rng.randrange(len(words))
            inserted = rng.choices("xyz", k=rng.randint(0, 1))
            words[index : index + rng.randint(0, 1)] = inserted
        variants.append(words)
    return [" ".join(words) for words in variants]


def test_threshold_is_inclusive_components_are_transitive_and_edge_cases_are_singletons(
    documents,
):
    long_text = prose(150_000, 0)
    texts = {
        1: number_range_text(0, 11),
        2: number_range_text(0, 12),
        3: number_range_text(0, 13),
        4: number_range_text(0, 10),
    }
    texts |= {
        5: "Two  Words",
        6: "two\nwords",
        7: "two",
        8: "É a b",
        9: "é a b",
        10: "two two",
    }
    texts |= {
        11: "a a a a a",
        12: "A A A",
        13: long_text,
        14: f"{long_text} {prose(9_000, 1)}",
    }
    result = find_similarity_components(
        documents([*EDGE_CASE_ROWS, *texts.items()]), 3, 0.9
    ).collect()
    duplicates = {
        row.doc_id: row.component_id for row in result if row.doc_id != row.component_id
    }
    assert duplicates == {2: 1, 3: 1, 6: 5, 12: 11, 14: 13}
    assert_rows(
        result, brute_force.similarity_components(EDGE_CASE_TEXTS | texts, 3, "0.9")
    )


@pytest.mark.parametrize("width, threshold, orders", [(3, "0.9", 3), (5, "0.8", 2)])
def test_clusters_near_threshold_match_brute_force_with_small_blocks(
    documents, width, threshold, orders
):
    variants = [
        text for seed in range(3) for text in generate_near_duplicates(70, 90, seed, 4)
    ]
    texts = dict(zip(random.Random(0).sample(range(10_000), len(variants)), variants))
    result_df = find_similarity_components(
        documents(texts), width, float(threshold), orders=orders, block_shingles=4_000
    )
    expected = brute_force.similarity_components(texts, width, threshold)
    assert 10 < len({component for *_, component in expected}) < 150
    assert_rows(result_df, expected)


def test_blocking_finds_all_components_without_landmark_edges(documents, monkeypatch):
    texts = dict(enumerate(generate_near_duplicates(120, 60, 5, 3)))
    original_fn = jaccard_join._landmark_links
    monkeypatch.setattr(
        jaccard_join, "_landmark_links", lambda *args: original_fn(*args).limit(0)
    )
    result_df = find_similarity_components(
        documents(texts), 3, 0.9, block_shingles=5_000
    )
    assert_rows(result_df, brute_force.similarity_components(texts, 3, "0.9"))


def test_near_duplicates_and_templated_texts_skip_block_comparisons(
    documents, monkeypatch
):
    original_fn = set_blocks._block_visits
    comparison_counts = []

    def spy(*args):
        comparison_counts.append(original_fn(*args).count())
        return original_fn(*args)

    monkeypatch.setattr(set_blocks, "_block_visits", spy)
    near_duplicates = {n: f"{prose(100, 0)} copy {n % 1500}" for n in range(3, 2000)}
    templated = {
        n: f"{prose(100, 1)} {number_range_text(20 * n, 20 * n + 18)}"
        for n in range(2000, 3000)
    }
    deduplicated_df = drop_near_duplicates(
        documents(near_duplicates | templated)
    ).select("doc_id", F.col("`a.b`"))
    assert_rows(deduplicated_df, [(doc_id, "extra") for doc_id in [3, *templated]])
    assert comparison_counts == [0]


def test_cluster_is_split_across_tiles_and_sets_without_candidates_are_pruned(
    documents, monkeypatch
):
    original_fn = jaccard_join.enough_links
    tile_rows = []

    def spy(tiles_df, threshold):
        tile_rows.extend(tiles_df.select("tile", "component").collect())
        return original_fn(tiles_df, threshold)

    monkeypatch.setattr(jaccard_join, "enough_links", spy)
    cluster = dict(enumerate(generate_near_duplicates(400, 60, 5, 3)))
    texts = cluster | {n: f"{prose(100, 0)} copy {n}" for n in range(1000, 1300)}
    result_df = find_similarity_components(documents(texts), 3, 0.9)
    assert_rows(result_df, brute_force.similarity_components(texts, 3, "0.9"))
    assert {row.component for row in tile_rows} <= set(cluster)
    assert max(Counter(row.tile for row in tile_rows).values()) < len(cluster) / 3


def test_hot_pivot_candidates_are_salted_evenly(spark, frame):
    rows = [(n, 100, n, [1, 2]) for n in range(1000)]
    rows += [(1000, 100, 0, [3, 4]), (1001, 100, 1, [3, 5]), (1002, 100, 0, [6, 7])]
    distinct_sets_df = frame(
        "doc_id long, size long, unshared long, landmarks array<long>", rows
    )
    pairs_df, pivots_df = jaccard_join.find_pivot_candidates(
        distinct_sets_df, 10_000, ScratchDir(spark)
    )
    assert_rows(pivots_df, [(0, 10), (1000, 1)])
    assert_rows(
        pairs_df.drop("share"), [*[(n, 0) for n in range(1, 1000)], (1001, 1000)]
    )
    counts_by_salt = dict(
        pairs_df.filter(F.col("pivot") == 0).groupBy("share").count().collect()
    )
    assert (
        sorted(counts_by_salt) == list(range(10)) and max(counts_by_salt.values()) < 150
    )


def test_similar_pairs_represent_identical_sets_by_lowest_doc_id(documents):
    texts = {n: number_range_text(n, n + 19) for n in range(30)} | {
        40: number_range_text(7, 26),
        41: None,
    }
    pairs_df, members_df = find_similar_pairs(
        documents(texts), 1, 0.8, block_shingles=2_000
    )
    jaccard_by_offset = {1: 18 / 20, 2: 17 / 21}
    assert_rows(
        pairs_df,
        [
            (n, n + offset, jaccard_by_offset[offset])
            for offset in jaccard_by_offset
            for n in range(30 - offset)
        ],
    )
    assert_rows(
        members_df, [*[(n, 19, n) for n in range(30)], (40, 19, 7), (41, 0, 41)]
    )


def test_empty_input_returns_no_components(documents):
    assert find_similarity_components(documents([])).collect() == []
