"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise

Texts = dict[int, str | None]


def find_true_runs(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open interval of each maximal run of True values."""
    runs, offset = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        if flag:
            runs.append((offset, offset + run_length))
        offset += run_length
    return runs


def repeated_bytes(texts: Texts, length: int) -> dict[int, tuple[list, bytes]]:
    """Deduplicate byte substrings and return each document's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        result[doc_id] = find_true_runs(removed), remaining
    return result


def repeated_passages(texts: Texts, window: int) -> dict[int, tuple[list, list[bytes]]]:
    """Deduplicate passages and return each document's removed intervals and remaining words."""
    first_doc_ids, result = {}, {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed[start : start + window] = [True] * window
        remaining = [
            word
            for word, is_removed in zip(words, removed, strict=True)
            if not is_removed
        ]
        result[doc_id] = find_true_runs(removed), remaining
    return result


def similarity_components(
    texts: Texts, width: int, threshold: str
) -> list[tuple[int, int, int]]:
    """Return each document's id, shingle count and component using all-pairs Jaccard similarity."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - width + 1) if words else 0)
        shingles[doc_id] = {b" ".join(words[start : start + width]) for start in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if (
            min_size
            and labels[a] != labels[b]
            and denominator * min_size >= numerator * max_size
        ):
            overlap = len(shingles_a & shingles_b)
            if denominator * overlap >= numerator * (min_size + max_size - overlap):
                low, high = sorted([labels[a], labels[b]])
                labels = {
                    doc: low if label == high else label
                    for doc, label in labels.items()
                }
    return [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles]


def top_scores(
    vectors: dict[int, list], query_ids: list[int], k: int, scale=None
) -> list[tuple]:
    """Return ``(query id, rank, vector id, inner product)`` for each query's top-k matches.

    If ``scale`` is set, the vectors are first quantized by scaling and flooring each component.
    """
    if scale:
        vectors = {
            vec_id: [math.floor(scale * x) for x in vec]
            for vec_id, vec in vectors.items()
        }
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vec, strict=False)), vec_id)
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return results


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_ordered_turns(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Group rows by their leading conversation id into sorted ``(turn, role, text)`` lists."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(conversations)


def trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build the trie report rows by enumerating every prefix of every conversation."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        messages = tuple(turn[1:] for turn in turns)
        for depth in range(len(messages) + 1):
            ids_by_prefix[messages[:depth]].append(conv_id)
            children[messages[:depth]].update(
                [messages[: depth + 1]] * (depth < len(messages))
            )
    leaf_counts, saved_bytes, rows = {}, {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        node_saved_bytes = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        saved_bytes[node] = node_saved_bytes + sum(
            saved_bytes[child] for child in child_nodes
        )
        terminal_ids = ",".join(
            str(key) for key in ids if len(conversations[key]) == len(node)
        )
        position = ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                *position,
                len(ids),
                len(child_nodes),
                leaf_counts[node],
                saved_bytes[node],
                sha256(terminal_ids),
            )
        )
    return rows


def repair(turns: list[tuple]) -> tuple:
    """Build a conversation's repair report row by searching all edit sequences in cost order."""
    messages = [turn[1:] for turn in turns]
    defect_codes = []
    for index, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_truncated = bool(non_whitespace) and non_whitespace[-1] not in ".!?"
        defect_codes.append(
            [
                not non_whitespace,
                (role, text) in messages[:index],
                is_truncated,
                True,
            ].index(True)
        )
    turn_numbers = {turn[0] for turn in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = pairwise(role[:1] for role, _ in messages)
    invalid_transitions = sum(
        prev + curr not in ("su", "ua", "au") for prev, curr in transitions
    )
    cost, audit, repaired = _find_min_cost_repair(messages, defect_codes)
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired))
    return (
        gaps,
        *map(defect_codes.count, range(3)),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def _find_min_cost_repair(messages: list[tuple], defect_codes: list[int]) -> tuple:
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, index, repaired = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired)
        if (index, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((index, role_initials))
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, repaired
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(messages):
            edits.append((4, "D", 1, []))
        if index < len(messages) and defect_codes[index] >= 2:
            penalty, text = 3 * (defect_codes[index] == 2), messages[index][1]
            edits.append((penalty, "K", 1, [messages[index]]))
            edits += [
                (penalty + 3, "R", 1, [(role, text)]) for role in ("user", "assistant")
            ]
        for edit_cost, opcode, consumed, emitted in edits:
            next_state = (
                cost + edit_cost,
                audit + opcode,
                index + consumed,
                (*repaired, *emitted),
            )
            heapq.heappush(heap, next_state)
