"""Test balanced parentheses and the prefix trie against brute force. Chat turns are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from percase.llm.digests import id_list_sha256
from percase.llm.parentheses import BalancedParentheses
from percase.llm.prefix_trie import build_conversation_trie
from percase.llm.queries import trie_report
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TURNS


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-70, 70), max_size=40))
def test_find_close_and_leaf_ranks_match_stack_reference(runs):
    bits, stack, closes = [True], [0], {}
    for run in [*runs, -(10**4)]:
        for _ in range(run if run > 0 else min(-run, len(stack))):
            if run > 0:
                stack.append(len(bits))
            else:
                closes[stack.pop()] = len(bits)
            bits.append(run > 0)
    tree = BalancedParentheses(np.array(bits))
    opens = np.array(sorted(closes))
    assert tree.find_close(opens).tolist() == [closes[pos] for pos in opens]
    leaves = [pos for pos, close in closes.items() if close == pos + 1]
    assert (
        tree.leaves.rank(opens).tolist()
        == np.searchsorted(sorted(leaves), opens).tolist()
    )


def test_trie_matches_hand_computed_example(chat_turns):
    hello = "user", "Hello"
    rows = [
        (4, 0, *hello),
        (4, 1, "assistant", "Hi"),
        (2, 5, *hello),
        (3, 0, "system", "Hello"),
    ]
    trie = build_conversation_trie(
        chat_turns(rows), chat_turns([(9, None, None, None)])
    )
    internal_nodes = [(2, 0, None, 4, 2, 2, 5), (2, 1, 2, 2, 1, 1, 5)]
    leaves = [(4, 2, 2, 1, 0, 1, 0), (3, 1, 2, 1, 0, 1, 0)]
    assert_rows(trie.nodes.drop("node", "parent"), internal_nodes + leaves)
    terminal_nodes = trie.ends.join(trie.nodes.select("node", "depth"), "node")
    assert_rows(terminal_nodes.drop("node"), [(2, 1), (3, 1), (4, 2), (9, 0)])


@pytest.mark.parametrize(
    ("band_levels", "shard_paths"), [(256, 10_000), (256, 1), (3, 4)]
)
def test_trie_is_independent_of_shard_and_band_size(
    chat_turns, setting, band_levels, shard_paths
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(shard_paths))
    rng = random.Random(band_levels + shard_paths)
    rows = [
        (
            conv_id,
            turn,
            "user",
            "same" if conv_id % 3 == 0 else rng.choice(["same"] * 4 + ["é"]),
        )
        for conv_id in range(150)
        for turn in range(6 if conv_id % 3 == 0 else rng.randrange(14))
    ]
    turns = chat_turns(rows)
    conversations = chat_turns([(n, 0, "", "") for n in range(150)])
    expected = dict.fromkeys(range(150), []) | brute_force.group_ordered_turns(rows)
    trie = build_conversation_trie(turns, conversations, band_levels=band_levels)
    assert_rows(trie_report(trie), brute_force.trie_nodes(expected))
    depths = {bytes(row.node): row.depth for row in trie.nodes.collect()}
    children = trie.nodes.dropna(subset="parent").collect()
    assert [depths[bytes(row.parent)] + 1 for row in children] == [
        row.depth for row in children
    ]


def test_handles_edge_cases_and_skewed_conversation(chat_turns):
    rows = [
        *EDGE_CASE_TURNS,
        *[(5, turn // 2, "user", f"Line {turn % 7}.") for turn in range(700)],
    ]
    expected = brute_force.trie_nodes(brute_force.group_ordered_turns(rows))
    assert_rows(trie_report(build_conversation_trie(chat_turns(rows))), expected)


def test_empty_input(chat_turns):
    assert trie_report(build_conversation_trie(chat_turns([]))).collect() == []


def test_ids_are_hashed_in_numeric_order_across_batches(frame, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    ids = [-(2**40), -7, 9, 10, 70_000, 2**33, 2**62]
    members = frame(
        "key int, id long", [(key, n) for n in reversed(ids) for key in (1, 2)]
    )
    digest = brute_force.sha256(",".join(map(str, ids)))
    assert_rows(id_list_sha256(members, "key", "id"), [(1, digest), (2, digest)])
