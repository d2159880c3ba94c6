"""Synthetic text, edge-case rows and their expected results."""

from __future__ import annotations

import random
from functools import cache

from tokenizers import Tokenizer

from percase.llm.tokenizing import vocabulary_path

CONFLICTING_COLUMN_NAMES = [
    "size",
    "key",
    "row",
    "start",
    "intervals",
    "n_words",
    "tag",
    "ids",
    "shard",
    "a.b",
]

# Null, empty and blank texts, a duplicate row, an id with conflicting texts, and a null id.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n"),
    (-2, "said twice"),
    (-2, "said twice"),
    (-1, "first version"),
    (-1, "second version"),
    (-1, None),
    (None, "nameless"),
]
EDGE_CASE_TEXTS = {
    -5: None,
    -4: "",
    -3: " \t\n",
    -2: "said twice",
    -1: "second version",
}

# Synthetic chat turns: nulls in every column, a duplicate row, tied turn numbers and a long text.
EDGE_CASE_TURNS = [
    (-3, None, None, None),
    (-3, None, "user", ""),
    (-2, 0, "user", "Said twice."),
    (-2, 0, "user", "Said twice."),
    (-1, 7, "user", "Zwei, 二."),
    (-1, 7, "assistant", "Tied."),
    (-1, 7, "assistant", "Also tied"),
    (-1, -4, "tool", "long " * 600_000),
    (None, 0, "user", "Nameless."),
]

_SYLLABLES = "ka lo mi ne ru ta vo shi en or ül é the an st".split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate random nonsense words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Return the output of :func:`generate_words` joined by spaces."""
    return " ".join(generate_words(count, seed))


def reference_token_ids(
    vocabulary: str, texts: dict, eos_id: int
) -> dict[int, list[int]]:
    """Encode each full text with the ``tokenizers`` library and append the EOS token id."""
    inputs = [text or "" for text in texts.values()]
    encodings = _load_tokenizer(vocabulary).encode_batch_fast(
        inputs, add_special_tokens=False
    )
    return {
        key: [*encoding.ids, eos_id]
        for key, encoding in zip(texts, encodings, strict=True)
    }


@cache
def _load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(vocabulary))
