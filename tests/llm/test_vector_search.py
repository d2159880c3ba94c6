"""Tests for exact and approximate vector search against a brute-force baseline."""

from math import inf, nan

import numpy as np
import pytest

from percase.llm import block_search, prefix_forest
from percase.llm.block_search import BlockIndex, exact_top_k
from percase.llm.prefix_forest import PrefixForest, approximate_neighbours
from tests.comparing import assert_rows
from tests.llm import brute_force

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [nan, 1.0]),
    (-4, [-inf, 1.0]),
    (None, [9.0, 9.0]),
]
TILE_SIZES = {"shard_rows": 700, "query_rows": 30}


@pytest.fixture
def table(frame):
    schema = "vec_id long, embedding array<double>, score string, shard string"
    return lambda rows: frame(schema, [(*row, "extra", None) for row in rows])


def generate_vectors(count, dim):
    """Generate random vectors with widely varying norms; every third vector is identical."""
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((count, dim)) * rng.uniform(0.2, 2, (count, 1))
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist()))


def test_exact_search_handles_ties_across_tiles(table):
    vectors = generate_vectors(1500, 6)
    vectors_df = table(vectors.items())
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), 20, scale=2, **TILE_SIZES
    )
    assert_rows(
        result_df, brute_force.top_scores(vectors, range(0, 1500, 25), 20, scale=2)
    )


def test_exact_search_handles_edge_case_vectors(table):
    valid_vectors = {
        1: [0.0, 0.0],
        2: [-0.01, 0.5],
        3: [0.3],
        4: [],
        5: [3e7 + 1 / 64, 1.0],
    }
    valid_vectors[6] = [3e7 + 1 / 64, 1.0 + 1 / 64]
    vectors_df = table(
        [*INVALID_VECTORS, *valid_vectors.items(), (2, valid_vectors[2]), (3, [0.1])]
    )
    results = sorted(exact_top_k(vectors_df, vectors_df, 20).collect())
    assert results == brute_force.top_scores(
        valid_vectors, list(valid_vectors), 20, scale=64
    )


def test_overflowing_score_is_clamped_to_max_long(table):
    vectors_df = table([(1, [1e30]), (2, [1e30]), (3, [0.0])])
    results = sorted(exact_top_k(vectors_df, vectors_df.filter("vec_id = 1")).collect())
    assert results == [(1, 1, 2, 2**63 - 1), (1, 2, 3, 0)]


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(0)
    centroids = np.repeat(rng.integers(-50, 50, (200, 8)), 16, axis=0)
    weights = centroids + rng.integers(-2, 3, centroids.shape)
    index = BlockIndex(weights, 16)
    scores = weights @ weights[40]
    top_indices, top_scores = index.top(weights[40], 5)
    assert top_indices.tolist() == np.argsort(-scores, kind="stable")[:5].tolist()
    assert (
        top_scores.tolist() == scores[top_indices].tolist() and index.blocks_scored < 20
    )


def test_prunes_most_blocks_of_clustered_vectors_across_shards(
    spark, table, monkeypatch
):
    blocks_scored = spark.sparkContext.accumulator(0)
    original_search = block_search._search
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.uniform(-1, 1, (250, 8)), 64, axis=0)
    vectors = dict(
        enumerate((matrix + rng.uniform(-0.03, 0.03, matrix.shape)).tolist())
    )

    def search_spy(k, scale, block_rows, corpus, queries):
        index = BlockIndex(np.floor(scale * corpus.matrix), block_rows)
        for query in np.floor(scale * queries.matrix):
            index.top(query, k)
        blocks_scored.add(index.blocks_scored)
        return original_search(k, scale, block_rows, corpus, queries)

    monkeypatch.setattr(block_search, "_search", search_spy)
    vectors_df = table(vectors.items()).repartition(5)
    query_ids = range(0, 16_000, 2_000)
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter(vectors_df.vec_id.isin(*query_ids)),
        10,
        shard_rows=4_096,
    )
    assert_rows(result_df, brute_force.top_scores(vectors, query_ids, 10, scale=64))
    assert 0 < blocks_scored.value < 0.1 * len(query_ids) * len(vectors) / 16


def test_prunes_shards_with_upper_bound_below_kth_score(spark, table, monkeypatch):
    shard_probes = spark.sparkContext.accumulator(0)
    original_search = block_search._search
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 16))
    matrix = np.repeat(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), 64, axis=0
    )
    vectors = dict(
        enumerate((matrix + rng.uniform(-0.02, 0.02, matrix.shape)).tolist())
    )

    def search_spy(k, scale, block_rows, corpus, queries):
        shard_probes.add(len(queries.ids))
        return original_search(k, scale, block_rows, corpus, queries)

    monkeypatch.setattr(block_search, "_search", search_spy)
    vectors_df = table(vectors.items())
    query_ids = range(0, 3_840, 100)
    result_df = exact_top_k(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), 10, shard_rows=256
    )
    assert_rows(result_df, brute_force.top_scores(vectors, query_ids, 10, scale=64))
    assert len(query_ids) <= shard_probes.value < 0.1 * 15 * len(query_ids)


def test_exact_search_handles_edge_case_vectors_in_small_shards(table):
    valid_vectors = {
        -7: [0.0, 0.0],
        2: [-0.01, 0.5, -2.0],
        3: [0.3],
        4: [],
        5: [3e7, 1.0],
        6: [-1.0],
    }
    valid_vectors |= {7: [-1.0], 8: [3e7, 1.0], 9: [0.0, 0.0, 0.0, 4.0]}
    vectors_df = table(
        [*INVALID_VECTORS, *valid_vectors.items(), (2, valid_vectors[2])]
    )
    results = sorted(
        exact_top_k(vectors_df, vectors_df, 3, shard_rows=3, query_rows=4).collect()
    )
    assert results == brute_force.top_scores(
        valid_vectors, list(valid_vectors), 3, scale=64
    )


def test_forest_is_reused_across_query_batches(spark, table, monkeypatch):
    build_count = spark.sparkContext.accumulator(0)
    shard_search_cls = prefix_forest._ShardSearch

    def shard_search_spy(*args):
        build_count.add(1)
        return shard_search_cls(*args)

    monkeypatch.setattr(prefix_forest, "_ShardSearch", shard_search_spy)
    monkeypatch.setattr("percase.llm.vectors._QUERIES_AT_ONCE", 100)
    vectors_df = table(generate_vectors(900, 8).items())
    assert (
        len(approximate_neighbours(vectors_df, vectors_df, 5, shard_rows=300).collect())
        == 5 * 900
    )
    assert build_count.value == 3


def test_forest_maintains_recall_on_held_out_queries(table):
    matrix = np.random.default_rng(1).standard_normal((6_000, 24))
    vectors_df = table(enumerate(matrix.tolist()))
    results = approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id < 1000"), shard_rows=3_000
    ).collect()
    scores = matrix[:1_000] @ matrix.T
    np.fill_diagonal(scores, -inf)
    kth_scores = np.sort(scores)[:, -20]
    hits = sum(
        scores[row.query_id, row.vec_id] >= kth_scores[row.query_id] for row in results
    )
    # Exclude each shard's 128 calibration queries, conservatively assuming they had perfect recall.
    assert hits - 256 * 20 >= 0.9 * 744 * 20


def test_forest_meets_recall_target_and_returns_exact_scores(table):
    vectors = generate_vectors(2000, 24)
    vectors_df = table(vectors.items())
    results = approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id % 40 = 0"), 20, **TILE_SIZES
    ).collect()
    ground_truth = brute_force.top_scores(vectors, range(0, 2000, 40), 20)
    hits = {(row.query_id, row.vec_id) for row in results} & {
        (row[0], row[2]) for row in ground_truth
    }
    assert len(results) == len(ground_truth) and len(hits) >= 0.93 * len(ground_truth)
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )


def test_candidates_grow_with_budget_and_small_budget_covers_cluster():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.standard_normal((200, 40)), 25, axis=0)
    matrix += 0.1 * rng.standard_normal(matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = PrefixForest(matrix, trees=16, seed=0)
    small_set, medium_set, full_set = (
        set(*forest.candidates(matrix[:1], n)) for n in (200, 4_000, 80_000)
    )
    assert (
        set(range(25)) <= small_set < medium_set < full_set
        and len(small_set) < 100
        and len(full_set) == 5_000
    )


def test_approximate_search_handles_edge_case_vectors(table):
    valid_vectors = {1: [1.0, 0.0], 2: [-1.0, 0.5], 3: [0.25], 4: [1.0, 0.0]}
    vectors_df = table(
        [
            *INVALID_VECTORS,
            (5, [0.0, -0.0]),
            (6, []),
            *valid_vectors.items(),
            (1, valid_vectors[1]),
        ]
    )
    assert_rows(
        approximate_neighbours(vectors_df, vectors_df),
        brute_force.top_scores(valid_vectors, valid_vectors, 20),
    )


@pytest.mark.parametrize("search", [exact_top_k, approximate_neighbours])
def test_search_returns_empty_result_when_there_are_no_neighbours(table, search):
    empty_df = table([])
    single_row_df = table([(1, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(vectors_df, queries_df).collect() == []
    assert (
        search(table([(1, [1.0]), (2, [1.0])]), empty_df, shard_rows=1).collect() == []
    )
