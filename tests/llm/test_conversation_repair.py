"""Test shared audit trails and check repairs against brute force. All chat turns are synthetic."""

import random

import pytest

from percase.llm import audit_trails
from percase.llm.conversation_repair import repair_conversations
from percase.llm.queries import repair_report
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TURNS

ROLES = ["user"] * 3 + ["assistant"] * 3 + ["system", "tool", "unknown", "User", ""]


def generate_turns(conv_id, count, rng):
    endings = [".", "!", "? \n", ".", "", " "]
    for turn in range(count):
        text = f"Line {rng.randrange(count + 2)}{rng.choice(endings)}"
        turn_number = rng.choice([2 * turn] * 8 + [turn, None])
        yield conv_id, turn_number, rng.choice(ROLES), rng.choice([text] * 9 + [" \t"])


def expected_report(rows, conv_ids=()):
    conversations = dict.fromkeys(conv_ids, []) | brute_force.group_ordered_turns(rows)
    return [
        (conv_id, *brute_force.repair(turns))
        for conv_id, turns in conversations.items()
    ]


@pytest.mark.parametrize("modulus", [1, 3, 2**61 - 1])
def test_audit_trails_compare_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(audit_trails, "_MODULUS", modulus)
    rng = random.Random(modulus)
    trails = [("", audit_trails.AuditTrail())]
    for _ in range(150):
        text, trail = rng.choice(trails)
        opcodes = "".join(rng.choices("KKKKKD", k=rng.randrange(12)))
        trails.append((text + opcodes, trail + opcodes))
    for text, trail in trails:
        assert str(trail) == text
        assert [trail < other for _, other in trails] == [
            text < other for other, _ in trails
        ]


def test_repair_matches_hand_computed_example(chat_turns):
    rows = [
        (1, 0, "assistant", "Welcome."),
        (1, 1, "user", " "),
        (1, 4, "user", "Cut off"),
    ]
    repairs = repair_conversations(chat_turns([*rows, (1, 5, "user", "Sorry.")]))
    assert_rows(repairs.report(), [(1, 2, 1, 0, 1, 2, 13, "IKDKR")])
    assert [row[3:] for row in sorted(repairs.turns().collect())] == [
        ("I", None, "user", ""),
        ("K", 0, "assistant", "Welcome."),
        ("K", 4, "user", "Cut off"),
        ("R", 5, "assistant", "Sorry."),
    ]


@pytest.mark.parametrize("segment_bytes", [1 << 17, 1_000, 1])
def test_repairs_have_minimum_cost_regardless_of_segment_size(
    chat_turns, setting, segment_bytes
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(segment_bytes)
    rows = [
        row for n in range(400) for row in generate_turns(n, n % 9 if n else 90, rng)
    ]
    conv_ids_df = chat_turns([(n, 0, "", "") for n in range(400)])
    repairs = repair_conversations(
        chat_turns(rows), conv_ids_df, segment_bytes=segment_bytes
    )
    assert_rows(repair_report(repairs), expected_report(rows, range(400)))


def test_handles_edge_case_rows(chat_turns):
    repairs = repair_conversations(chat_turns(EDGE_CASE_TURNS))
    assert_rows(repair_report(repairs), expected_report(EDGE_CASE_TURNS))


def test_long_conversation_is_repaired_in_bounded_segments(chat_turns):
    rows = [
        (1, n, ["user", "assistant"][n % 2], f"Line {n}.")
        for n in range(20_000)
        if n != 777
    ]
    boundary_rows = [(2, turn, "user", "Far.") for turn in (-(2**63), 2**63 - 1)]
    repairs = repair_conversations(chat_turns(rows + boundary_rows))
    expected_audit = "K" * 777 + "I" + "K" * 19_222
    assert sorted(repairs.report().collect()) == [
        (1, 1, 0, 0, 0, 1, 3, expected_audit),
        (2, 2**63 - 1, 0, 1, 0, 1, 7, "KDI"),
    ]
    assert (
        repairs.turns().groupBy("segment").count().agg({"count": "max"}).head()[0] < 512
    )


def test_empty_input_returns_empty_report(chat_turns):
    assert repair_report(repair_conversations(chat_turns([]))).collect() == []
