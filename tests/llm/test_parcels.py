"""Tests for multi-hop routing of shuffle blocks and bounded fan-out at high task counts."""

from dataclasses import replace

import numpy as np
import pytest

from percase.llm import parcels
from percase.llm.arrays import mix64
from percase.llm.jaccard_join import find_similar_pairs
from percase.llm.occurrences import make_occurrences
from percase.llm.parcels import FAN_OUT, ShuffleRouter, opened
from percase.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import EDGE_CASE_ROWS, prose


def make_records(count):
    indices = np.arange(count)
    return make_occurrences(
        mix64(indices.astype(np.uint64)), indices % 997 - 5, indices
    )


def records_with_destinations(batches):
    """Return sorted records, each prefixed with its destination task and settled flag."""
    return sorted(
        (task, settled, *record)
        for batch in batches
        for task, (settled, records) in zip(
            batch["task"].to_pylist(), opened([batch]), strict=True
        )
        for record in records.tolist()
    )


@pytest.mark.parametrize("tasks", [1, 100, FAN_OUT, FAN_OUT + 1, 10_000_000, 2**31 - 1])
def test_block_count_is_bounded_by_fan_out(tasks):
    packed = ShuffleRouter.among(tasks, "hash").pack(
        make_records(100_000), settled=False
    )
    assert len(packed) <= FAN_OUT and all(
        0 <= task < tasks for task in packed["task"].to_pylist()
    )
    assert sum(len(records) for _, records in opened([packed])) == 100_000


def test_multi_hop_routing_matches_single_hop_regardless_of_arrival_order():
    router = ShuffleRouter.among(10_000_019, "hash")
    records = make_records(3_000)
    last_hop = replace(router, widths=(1,))
    batches = [router.pack(records, settled=settled) for settled in (True, False)]
    expected = records_with_destinations(
        [last_hop.pack(records, settled=settled) for settled in (True, False)]
    )
    assert len(router.widths) == 2
    assert (
        records_with_destinations(last_hop.repack(batches))
        == records_with_destinations(last_hop.repack(batches[::-1]))
        == expected
    )


def similarity_links(docs):
    first, second = find_similar_pairs(docs)
    return first.unionByName(second, allowMissingColumns=True)


@pytest.mark.parametrize("operator", [remove_repeated_passages, similarity_links])
def test_results_are_independent_of_hop_count(documents, monkeypatch, operator):
    texts = [
        (n, f"{prose(200, n % 7)} {prose(1 + n % 5, 100 + n)}") for n in range(1, 60)
    ]
    docs = documents([*texts, *EDGE_CASE_ROWS]).repartition(5, "doc_id")
    expected = sorted(map(repr, operator(docs).collect()))
    monkeypatch.setattr(parcels, "FAN_OUT", 2)
    assert expected and sorted(map(repr, operator(docs).collect())) == expected
