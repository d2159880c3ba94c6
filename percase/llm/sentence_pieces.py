"""SentencePiece encoding and decoding. Encoding uses a Viterbi search vectorized across words.

For a unigram model, the best path is the one with the highest total score.

A BPE model's scores are merge ranks, so maximizing their sum alone would not reproduce the ids a
model was trained on. However, the BPE result is the unique segmentation in which every adjacent
pair of pieces is unchanged when encoded in isolation. The lattice therefore only has transitions
between such pairs, and its best path exactly matches the output of the ``sentencepiece`` library.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from percase.llm import arrays
from percase.llm.piece_models import parse_model_traits
from percase.llm.tasks import kept_by_worker, apply_text_udf
from percase.llm.tokenizing import TOKEN_IDS_TYPE, CachingWordEncoder

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_CELLS_PER_BATCH = 1 << 18
_FEW_PAIRS = 48
# A multiple of most piece lengths, so speculative splits in a run of one repeated piece are valid.
_TRIAL_LENGTH = 240
# In a unigram model, an out-of-vocabulary character scores this far below the rarest piece.
_UNKNOWN_PENALTY = 10.0


def encode_pieces(text: Column, model_file: str) -> Column:
    """Encode text as token ids using a BPE or unigram model with word-start markers.

    Other model types are rejected immediately. Text is normalized with the model's own rules, and
    user-defined symbols are never split. Unigram scores are summed per word in double precision,
    so the ``sentencepiece`` library may pick another path when scores tie within its rounding.

    Null text returns null, and empty text an empty list. Rows are encoded independently, so
    duplicates are preserved and an empty table yields no rows. Invalid UTF-8 is treated as U+FFFD.
    """
    return apply_text_udf(
        partial(_encode, _shared(model_file)), TOKEN_IDS_TYPE, F.make_valid_utf8(text)
    )


def decode_pieces(ids: Column, model_file: str) -> Column:
    """Decode a list of token ids to text. This is the inverse of :func:`encode_pieces`.

    As in the library, U+2581 in the original text decodes to a space. A null list returns null.
    Control ids are skipped, and null or unknown ids decode to the model's unknown-token marker.
    """
    decoded = apply_text_udf(partial(_decode, _shared(model_file)), pa.binary(), ids)
    return F.make_valid_utf8(decoded.cast("string"))


class MergeRules:
    """Adjacency constraints between the pieces of a BPE vocabulary.

    Pieces are identified by their index in ``texts``. The sentinel index ``outside`` represents
    the start of a word or an out-of-vocabulary character, and may be adjacent to any piece.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)[1]
        self._ranks = dict(zip(scores, ranks.tolist(), strict=True))
        self._stay_apart = lru_cache(1 << 16)(self._merge_and_see)
        merged = {text: self._merged(text) for text in scores}
        self.texts = [text for text, (parts, _) in merged.items() if len(parts) == 1]
        self.outside = len(self.texts)
        indices = {text: index for index, text in enumerate(self.texts)}

        # Per piece: its merge rank, its two halves, and whether all its sub-merges rank before it.
        self._formed = np.full(self.outside + 1, -1)
        self._halves = np.full((2, self.outside + 1), self.outside)
        self._in_order = np.ones(self.outside + 1, bool)
        merges = {}
        for text in sorted((text for text in self.texts if len(text) > 1), key=len):
            index, rank = indices[text], self._ranks[text]
            halves = [indices.get(half, self.outside) for half in merged[text][1]]
            self._formed[index], self._halves[:, index] = rank, halves
            self._in_order[index] = all(
                self._in_order[halves] & (self._formed[halves] < rank)
            )
            for split in range(1, len(text)):
                if text[:split] in indices and text[split:] in indices:
                    merges[(indices[text[:split]] << 32) + indices[text[split:]]] = rank
        self._pairs, self._pair_ranks = np.array(sorted(merges.items())).T.copy()

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose concatenated text encodes back to the same pair."""
        if len(left) <= _FEW_PAIRS:
            return np.array(
                list(map(self._stay_apart, left.tolist(), right.tolist())), bool
            )
        pairs, inverse = np.unique((left << 32) + right, return_inverse=True)
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        allowed = self._no_merge_across(left, right)
        out_of_order = np.flatnonzero(~(self._in_order[left] & self._in_order[right]))
        allowed[out_of_order] = list(
            map(
                self._stay_apart,
                left[out_of_order].tolist(),
                right[out_of_order].tolist(),
            )
        )
        return allowed[inverse]

    def _no_merge_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo merges in reverse order to check that no cross-boundary merge would apply first."""
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), len(self._ranks))
        while len(pending):
            merge_index = arrays.find(self._pairs, (left << 32) + right)
            merges_across = (merge_index >= 0) & (
                self._pair_ranks[merge_index] < rank_limit
            )
            allowed[pending[merges_across]] = False
            active = ~merges_across & (
                np.maximum(self._formed[left], self._formed[right]) >= 0
            )
            pending = pending[active]
            left = left[active]
            right = right[active]
            # Merges of equal rank apply left to right.
            undo_left = self._formed[left] > self._formed[right]
            rank_limit = np.where(
                undo_left, self._formed[left], self._formed[right] + 1
            )
            left = np.where(undo_left, self._halves[1, left], left)
            right = np.where(undo_left, right, self._halves[0, right])
        return allowed

    def _merge_and_see(self, left: int, right: int) -> bool:
        if self.outside in (left, right):
            return True
        pair = [self.texts[left], self.texts[right]]
        return self._merged("".join(pair))[0] == pair

    def _merged(self, text: str) -> tuple[list[str], list[str]]:
        """Run BPE on a short text and return the resulting pieces and the last pair merged."""
        parts, last_pair = list(text), []
        while merges := [
            (self._ranks[left + right], position)
            for position, (left, right) in enumerate(pairwise(parts))
            if left + right in self._ranks
        ]:
            position = min(merges)[1]
            last_pair = parts[position : position + 2]
            parts[position : position + 2] = ["".join(last_pair)]
        return parts, last_pair


class UnigramRules:
    """Unigram counterpart of :class:`MergeRules`, in which any two pieces may be adjacent."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.texts = list(scores)
        self.outside = len(scores)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return True for every pair."""
        return np.ones(len(left), bool)


class PieceCodec:
    """Encodes and decodes Arrow arrays using a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self._unknown_id = processor.unk_id()
        self._byte_ids = np.full(256, processor.unk_id())
        surfaces, ids = [b""] * len(processor), {}
        surfaces[self._unknown_id] = _UNKNOWN_TEXT.encode()
        for piece_id in range(len(processor)):
            text = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(text[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif not processor.is_control(piece_id) and piece_id != self._unknown_id:
                surfaces[piece_id], ids[text] = text.encode(), piece_id
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._starts_word = np.zeros(len(processor) + 1, bool)
        self._starts_word[[ids[text] for text in ids if text.startswith(" ")]] = True

        self._traits = parse_model_traits(model)
        self._normalize = processor.normalize
        self._symbols = {
            surfaces[symbol_id].decode(): symbol_id
            for symbol_id in self._traits.user_symbol_ids
        }
        scores = {
            text: processor.get_score(ids[text])
            for text in ids
            if text not in self._symbols
        }
        self._rules = (
            MergeRules(scores) if self._traits.merges else UnigramRules(scores)
        )
        unknown_score = (
            0.0 if self._traits.merges else min(scores.values()) - _UNKNOWN_PENALTY
        )
        texts = self._rules.texts
        self._ids = np.array([ids[text] for text in texts] + [-1])
        self._scores = np.array([scores[text] for text in texts] + [unknown_score])
        self._lengths = np.array([len(text) for text in texts] + [1])
        keys = np.array([_hash_piece(text) for text in texts], np.uint64)
        self._keys = np.sort(keys)
        self._key_pieces = np.append(np.argsort(keys), -1)
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        piece_bytes = map(str.encode, [*texts, *self._symbols])
        for left_byte, right_byte in set(
            chain.from_iterable(map(pairwise, piece_bytes))
        ):
            self._joins[left_byte, right_byte] = True

        encode_words = (
            self._encode_with_symbols if self._symbols else self._encode_words
        )
        self._words = CachingWordEncoder(self._cuts, encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        ids, offsets = self._words.encode(self._marked(texts))
        if self._byte_ids[0] == self._unknown_id:
            # Without byte fallback, consecutive unknown characters in a text collapse to one id.
            repeats = np.zeros(len(ids) + 1, bool)
            repeats[1:-1] = (ids[1:] == self._unknown_id) & (
                ids[:-1] == self._unknown_id
            )
            repeats[offsets] = False
            ids = ids[~repeats[:-1]]
            offsets = arrays.counts_to_offsets(~repeats[:-1])[offsets]
        return pc.if_else(texts.is_null(), None, arrays.list_array(ids, offsets))

    def _marked(self, texts: pa.Array) -> pa.Array:
        """Apply the model's preprocessing, representing each word-start marker as a space."""
        if self._traits.normalizes:
            normalized = [
                self._normalize(text or "") for text in arrays.to_python_list(texts)
            ]
            return pc.replace_substring(
                pa.array(normalized, pa.string()), _SPACE_MARK, " "
            )
        spaced = pc.replace_substring(texts, _SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(spaced, ""), "", pc.binary_join_element_wise("", spaced, " ")
        )

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = arrays.flatten_lists(lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        ).astype(int)
        data, starts = arrays.flatten_bytes(self._surfaces.take(ids))
        texts = arrays.binary_array(data, starts[offsets])
        # Strip the leading space that encoding added to the first non-empty piece.
        first_visible = np.append(ids, -1)[
            np.searchsorted(starts, starts[offsets[:-1]], "right") - 1
        ]
        unprefixed = pc.binary_replace_slice(texts, 0, 1, b"")
        texts = pc.if_else(self._starts_word[first_visible], unprefixed, texts)
        return pc.if_else(lists.is_null(), None, texts)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries between characters that are not adjacent in any piece."""
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = ~self._joins.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_boundary

    def _encode_with_symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Split words on user-defined symbols (leftmost-longest match), then encode the parts."""
        longest_first = map(re.escape, sorted(self._symbols, key=len, reverse=True))
        symbol_pattern = re.compile(f"({'|'.join(longest_first)})")
        word_parts = [list(filter(None, symbol_pattern.split(word))) for word in words]
        parts = list(chain.from_iterable(word_parts))
        symbol_ids = np.array([self._symbols.get(part, -1) for part in parts])
        ids, counts = self._encode_words(parts)
        starts = arrays.counts_to_offsets(counts)[:-1]
        counts = np.where(symbol_ids < 0, counts, 1)
        ids = ids[arrays.concat_ranges(starts, counts)]
        symbol_ids = np.repeat(symbol_ids, counts)
        ends = arrays.counts_to_offsets(counts)[
            arrays.counts_to_offsets(list(map(len, word_parts)))
        ]
        return np.where(symbol_ids < 0, ids, symbol_ids), np.diff(ends)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "".join(words)
        lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        offsets = arrays.counts_to_offsets(lengths)
        end_pieces = self._segment(code_points, offsets)

        # Byte fallback: an out-of-vocabulary character becomes one id per UTF-8 byte.
        unknown = end_pieces == self._rules.outside
        byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        counts = np.where(unknown, byte_lengths, end_pieces >= 0)
        ids = np.repeat(self._ids[end_pieces], counts)
        fallback = np.frombuffer(text.encode(), np.uint8)[
            np.repeat(unknown, byte_lengths)
        ]
        ids[ids < 0] = self._byte_ids[fallback]
        return ids, np.diff(arrays.counts_to_offsets(counts)[offsets])

    def _segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece ending at each character of the concatenated words, or -1 if none.

        Very long words vectorize poorly, so they are split speculatively. If the pieces on either
        side of a split cannot be adjacent, the split is reverted and that span is segmented again.
        Only merge rules can validate a split, so words are never split for a unigram model.
        """
        num_splits = (np.diff(offsets) - 1) // _TRIAL_LENGTH * self._traits.merges
        splits = np.repeat(
            offsets[:-1], num_splits
        ) + _TRIAL_LENGTH * arrays.concat_ranges(1, num_splits)
        end_pieces = np.full(len(code_points), -1)
        pending = np.append(offsets[:-1], splits)
        attempt = 0
        while len(pending):
            bounds = np.sort(np.append(offsets, splits))
            spans = np.flatnonzero(
                np.bincount(np.searchsorted(bounds, pending, "right") - 1)
            )
            lengths = bounds[spans + 1] - bounds[spans]
            for length in np.unique(lengths):
                starts = bounds[spans[lengths == length]]
                for batch in arrays.slice_by_size(
                    np.full(len(starts), length), _CELLS_PER_BATCH
                ):
                    positions = starts[batch, None] + np.arange(length)
                    end_pieces[positions] = self._viterbi(code_points[positions])
            ends = np.flatnonzero(end_pieces >= 0)
            valid = self._rules.allow(
                end_pieces[splits - 1], end_pieces[ends[np.searchsorted(ends, splits)]]
            )
            # Failures cascade in periodic words, so revert exponentially more splits on each retry.
            failed = splits[~valid]
            revert_range = 4**attempt // 16 * _TRIAL_LENGTH
            attempt = attempt + 1
            valid = np.searchsorted(failed, splits - revert_range) == np.searchsorted(
                failed, splits, "right"
            )
            splits, pending = splits[valid], splits[~valid]
        return end_pieces

    def _viterbi(self, words: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each code point of each row, or -1 if none."""
        (num_words, length), max_piece_length = words.shape, self._lengths.max()
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        backpointers = np.full((num_words, length + 1), self._rules.outside)
        # Column n holds the rolling hash of the last n + 1 characters.
        hashes = np.zeros((num_words, max_piece_length + 1), np.uint64)
        for end in range(1, length + 1):
            lookback = min(end, max_piece_length)
            hashes[:, 1:lookback], hashes[:, 0] = (
                hashes[:, : lookback - 1] * _HASH_BASE,
                0,
            )
            hashes[:, :lookback] += words[:, end - 1, None] + 1
            pieces = self._key_pieces[arrays.find(self._keys, hashes[:, :lookback])]
            pieces[pieces[:, 0] < 0, 0] = self._rules.outside
            row, column = np.nonzero(pieces >= 0)
            piece = pieces[row, column]
            start = end - 1 - column
            allowed = self._rules.allow(backpointers[row, start], piece)
            totals = np.full(pieces.shape, -np.inf)
            totals[row, column] = np.where(
                allowed, best_scores[row, start] + self._scores[piece], -np.inf
            )
            # Break score ties in favor of the path ending in the longest piece.
            choice = lookback - 1 - totals[:, ::-1].argmax(axis=1)
            best_scores[:, end], backpointers[:, end] = (
                totals[rows, choice],
                pieces[rows, choice],
            )

        end_pieces = np.full(words.shape, -1)
        ends = np.full(num_words, length)
        while len(rows):
            end_pieces[rows, ends - 1] = backpointers[rows, ends]
            ends = ends - self._lengths[backpointers[rows, ends]]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return end_pieces


def _hash_piece(text: str) -> int:
    key = 0
    for character in text:
        key = (key * int(_HASH_BASE) + ord(character) + 1) % (1 << 64)
    return key


def _shared(model_file: str) -> Broadcast:
    model = Path(model_file).read_bytes()
    parse_model_traits(model)
    return SparkSession.active().sparkContext.broadcast(model)


@kept_by_worker
def codec_for(model: bytes) -> PieceCodec:
    """Return the codec for a serialized model."""
    return PieceCodec(model)


def _encode(model: Broadcast, texts: pa.Array) -> pa.Array:
    return codec_for(model.value).encode(texts)


def _decode(model: Broadcast, lists: pa.Array) -> pa.Array:
    return codec_for(model.value).decode(lists)
