"""Tokenize full texts into token ids, caching by word so repeated words are encoded only once."""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Callable
from functools import partial
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from percase.llm import arrays
from percase.llm.tasks import kept_by_worker, apply_text_udf

TOKEN_IDS_TYPE = pa.list_(pa.int32())

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_ENCODE_BATCH_SIZE = 64
_WORDS_PER_TEXT = 128
_BYTE_LEVEL_SPACE = "Ġ"

# Pre-tokenizer regex of word-level BPE vocabularies, and the normalizers compatible with it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class TextEncoder:
    """Encodes Arrow texts with a ``tokenizers`` file and appends ``end_id`` to each.

    No other special tokens are added, and a null text is treated as empty. The file is read on the
    driver and broadcast, so executors do not need access to it.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = encoder_for(self._definition.value).encode(texts)
        ids = np.insert(ids, offsets[1:], self._end_id)
        return arrays.list_array(ids, offsets + np.arange(len(offsets)))


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Tokenize a text column with :class:`TextEncoder`."""
    encoder = TextEncoder(SparkSession.active(), tokenizer_file, end_id)
    return apply_text_udf(encoder, TOKEN_IDS_TYPE, F.make_valid_utf8(text))


def ids_crc32(ids: Column) -> Column:
    """Return the CRC-32 of token ids serialized as little-endian unsigned 32-bit integers."""
    return apply_text_udf(checksums, pa.int64(), ids)


def checksums(ids: pa.Array) -> pa.Array:
    """Compute :func:`ids_crc32` for each list in an Arrow array."""
    values, offsets = arrays.flatten_lists(ids)
    values = values.astype("<u4")
    crcs = [zlib.crc32(values[start:end]) for start, end in pairwise(offsets.tolist())]
    return pa.array(crcs, pa.int64())


class CachingWordEncoder:
    """Splits texts into words that no token spans, and keeps their ids in a bounded cache.

    ``cuts`` returns a mask of the bytes before which a text can safely be split. ``encode_words``
    returns the concatenated token ids of the given words and the token count of each word.
    """

    def __init__(
        self,
        cuts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        self._cuts = cuts
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.append(self._cuts(data), True)
        # A boundary before a text's last byte may depend on the next text's first byte, so drop it.
        is_boundary[np.maximum(offsets - 1, 0)] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(arrays.binary_array(data, boundaries))
        packed = self._packed_ids(arrays.to_python_list(words.dictionary))
        ids, starts = arrays.flatten_bytes(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return ids.view(np.int32), starts[np.searchsorted(boundaries, offsets)] // 4

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        if cache_misses:
            ids, counts = self._encode_words([words[i].decode() for i in cache_misses])
            encoded = arrays.binary_array(
                ids.astype(np.int32), 4 * arrays.counts_to_offsets(counts)
            )
            for i, word_ids in zip(
                cache_misses, arrays.to_python_list(encoded), strict=True
            ):
                packed[i] = word_ids
            for i in cache_misses[: _MAX_CACHED_WORDS - len(self._known)]:
                if len(words[i]) <= _MAX_CACHED_WORD_BYTES:
                    self._known[words[i]] = packed[i]
        return packed


@kept_by_worker
def encoder_for(definition: str) -> CachingWordEncoder:
    """Return the encoder for the JSON content of a ``tokenizers`` file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_word_splitting(config):
        return CachingWordEncoder(
            lambda data: np.zeros(len(data), bool),
            partial(_encode_individually, tokenizer),
        )
    # Tokens at a word boundary start with the byte-level space or end with the end-of-word suffix.
    suffix = config["model"].get("end_of_word_suffix")
    is_boundary_token = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    for token, token_id in tokenizer.get_vocab().items():
        is_boundary_token[token_id] = (
            token.endswith(suffix) if suffix else token.startswith(_BYTE_LEVEL_SPACE)
        )
    return CachingWordEncoder(
        _build_boundary_detector(config),
        partial(_encode_concatenated, tokenizer, is_boundary_token, bool(suffix)),
    )


def _encode_individually(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = texts[start : start + _ENCODE_BATCH_SIZE]
        ids += [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
    return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_concatenated(
    tokenizer: Tokenizer, marked: np.ndarray, marks_ends: bool, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same result as :func:`_encode_individually` at half the cost.

    Words made of a space followed by letters are concatenated before encoding. Their ids are then
    split at the word-boundary tokens flagged in ``marked``.
    """
    is_alpha = np.array([word[0] == " " and word[1:].isalpha() for word in words])
    alpha_words = list(compress(words, is_alpha))
    chunks = [
        "".join(alpha_words[i : i + _WORDS_PER_TEXT])
        for i in range(0, len(alpha_words), _WORDS_PER_TEXT)
    ]
    alpha_ids = _encode_individually(tokenizer, chunks)[0]
    boundaries = np.flatnonzero(marked[alpha_ids])
    if len(boundaries) != len(alpha_words):
        return _encode_individually(tokenizer, words)
    offsets = (
        np.append(0, boundaries + 1)
        if marks_ends
        else np.append(boundaries, len(alpha_ids))
    )
    other_ids, other_counts = _encode_individually(
        tokenizer, list(compress(words, ~is_alpha))
    )
    counts = np.empty(len(words), np.int64)
    counts[is_alpha], counts[~is_alpha] = np.diff(offsets), other_counts
    ids = np.empty(counts.sum(), np.int32)
    is_alpha_token = np.repeat(is_alpha, counts)
    ids[is_alpha_token], ids[~is_alpha_token] = alpha_ids, other_ids
    return ids, counts


def _build_boundary_detector(config: dict) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that flags the bytes at which the tokenizer always starts a new pre-token.

    Boundaries fall before the last whitespace character of a run, and between a letter and
    punctuation. Only valid for tokenizers that pass :func:`_supports_word_splitting`.
    """
    added_lead_bytes = b"".join(
        token["content"].encode()[:1] for token in config["added_tokens"]
    )
    is_space, is_letter, is_punct, is_word_start = (
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            b" \n",
            string.ascii_letters.encode(),
            b".,;:!?",
            set(range(0x21, 0x100)) - set(_UNICODE_SPACE_LEAD_BYTES + added_lead_bytes),
        )
    )

    def detect_boundaries(data: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
        before = data[candidates - 1]
        current = data[candidates]
        after = data[candidates + 1]
        is_boundary = np.zeros(len(data), bool)
        is_boundary[candidates] = (
            is_space[current] & is_word_start[after]
            | is_letter[before] & is_punct[current]
        )
        return is_boundary

    return detect_boundaries


def _supports_word_splitting(config: dict) -> bool:
    """Return whether the tokenizer is known to split at words. Others receive unsplit texts."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    for token in config["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or set(token["content"]) & set(" \n.,;:!?"):
            return False
    if pre_tokenizer.get("type") == "ByteLevel":
        return (
            not normalizer
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
    word_split = {
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0] == {
        "type": "Split",
        **word_split,
    } and all(step in _SPLIT_SAFE_NORMALIZERS for step in steps)


def get_word_boundary_detector(
    definition: str,
) -> Callable[[np.ndarray], np.ndarray] | None:
    """Return the word boundary detector for a ``tokenizers`` definition, or None if unsupported."""
    config = json.loads(definition)
    return (
        _build_boundary_detector(config) if _supports_word_splitting(config) else None
    )
