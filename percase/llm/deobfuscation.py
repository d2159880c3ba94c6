"""Restore words obfuscated with leetspeak, inserted separators or repeated letters.

Obfuscation is modeled as a noisy channel. Each character in a suspicious span has candidate
decodings, each with a cost, and the Viterbi algorithm finds the most likely sequence under the
channel and a character n-gram model of the corpus. Text outside these spans is left unchanged.
Spans are deduplicated within each batch and decoded together with vectorized operations.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.llm import arrays
from percase.llm.tasks import Batches, map_batches, split_text_batches
from percase.llm.words import find_true_runs

# Maps each leetspeak character to the letters it commonly replaces.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = " .-_*~/"

# Channel costs in nats, for each type of obfuscation and for keeping a suspicious character as is.
_SUBSTITUTED, _SPACED, _DOUBLED = 1.0, 1.0, 7.0
_SIGN_IN_WORD, _SPACER_IN_WORD = 7.0, 4.0
# Collapsing a run of three or more identical characters costs this times log(run length).
_REPEAT_COST = 2.0
# Most spaces are real word boundaries, so only flag two tokens if joining saves over this many nats.
_JOIN_GAIN_THRESHOLD = 7.0

_SPAN_BATCH_BYTES = 1 << 16
_NOTHING = -1
_LINE_END = ord("\n")
_NOT_ASCII = 0x80

# Model alphabet: the word boundary, a to z, and one symbol for all other letters.
_GAP, _OTHER_LETTER, _SYMBOLS = 0, 27, 28
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)
_PRIOR_COUNT = 2.0
_BYTE_TO_SYMBOL = np.zeros(256, np.int32)
_BYTE_TO_SYMBOL[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
_BYTE_TO_SYMBOL[0x80:] = _OTHER_LETTER

_LETTER, _SIGN, _SPACER = 1, 2, 4
_CHAR_CLASS = (_BYTE_TO_SYMBOL > 0).astype(np.uint8)
_CHAR_CLASS[list("".join(LEET).encode())] |= _SIGN
_CHAR_CLASS[list(SEPARATORS.encode())] |= _SPACER

# Lookup tables by byte value: candidate letters, and the cost of keeping the character as is.
_LETTER_CANDIDATES = np.full((256, max(map(len, LEET.values()))), _NOTHING, np.int32)
_LITERAL_COSTS = np.zeros(256)
for _sign, _letters in LEET.items():
    _LETTER_CANDIDATES[ord(_sign), : len(_letters)] = list(_letters.encode())
    _LITERAL_COSTS[ord(_sign)] = _SIGN_IN_WORD
_LITERAL_COSTS[list(SEPARATORS.encode())] = _SPACER_IN_WORD
_LITERAL_COSTS[list(b" !*")] = 0


class Lattice(NamedTuple):
    """Candidate decodings for each character of a text. The literal candidate always comes first.

    Attributes:
        offsets: Start index of each character's candidates.
        point: Code point of each candidate, or -1 for a deletion.
        symbol: Model symbol of each candidate, or -1 for a deletion.
        cost: Channel cost, in two columns: after a word boundary, and within a word.
    """

    offsets: np.ndarray
    point: np.ndarray
    symbol: np.ndarray
    cost: np.ndarray


def fold_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase and return their flattened bytes and offsets.

    Invisible characters are removed, non-ASCII characters other than letters and marks become
    spaces, and a newline is appended to each text. Null texts are treated as empty.
    """
    visible = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), r"\p{Cf}", ""
    )
    normalized = pc.replace_substring_regex(visible, r"[^\x00-\x7f\p{L}\p{M}]", " ")
    return arrays.flatten_bytes(pc.binary_join_element_wise(normalized, "", "\n"))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in folded text that belong to letters."""
    return (data >= ord("a")) & ((data <= ord("z")) | (data >= 0x80))


def count_corpus_ngrams(docs: DataFrame) -> np.ndarray:
    """Count character 4-grams across the corpus and return them as a fixed-size array."""
    texts = docs.select(F.make_valid_utf8("text").alias("text"))
    partition_counts = map_batches(
        texts, _count_partition_ngrams, "gram long, count long"
    )
    totals = (
        partition_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return counts


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count n-grams locally, as in :func:`count_corpus_ngrams`. Word boundaries reset the context."""
    counts = np.bincount(
        _encode_ngrams(fold_texts(texts)[0]), minlength=_SYMBOLS**_NGRAM_ORDER
    )
    counts[0] = 0
    return counts


def _encode_ngrams(data: np.ndarray) -> np.ndarray:
    """Return the id of the n-gram ending at each character of folded text, or 0 between words."""
    symbols = _BYTE_TO_SYMBOL.take(
        np.append(np.zeros(_NGRAM_ORDER, np.uint8), data[data >> 6 != 2])
    )
    ngrams = symbols[_NGRAM_ORDER:].copy()
    in_word = True
    for lag in range(1, _NGRAM_ORDER):
        prev_symbols = symbols[_NGRAM_ORDER - lag : len(symbols) - lag]
        in_word &= prev_symbols != _GAP
        ngrams += prev_symbols * in_word * _SYMBOLS**lag
    return ngrams


def _count_partition_ngrams(batches: Batches) -> Batches:
    counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
    for batch in split_text_batches(batches):
        counts += count_ngrams(batch["text"])
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def compute_symbol_costs(counts: np.ndarray) -> np.ndarray:
    """Return -log P(last symbol | context) for each n-gram, smoothed with lower-order models."""
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        totals = order_counts.sum(axis=-1, keepdims=True)
        probabilities = (order_counts + _PRIOR_COUNT * probabilities) / (
            totals + _PRIOR_COUNT
        )
    # Add a probability floor so unseen words remain possible regardless of corpus size.
    return -np.log(probabilities + 1e-5).ravel().astype(np.float32)


class Deobfuscator:
    """Decodes suspicious spans of text using corpus counts from :func:`count_ngrams`."""

    def __init__(self, counts: np.ndarray) -> None:
        self._counts = counts
        self._costs = compute_symbol_costs(counts)

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self._counts,)

    def restore(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalize texts with :func:`fold_texts` and restore obfuscated words."""
        data, offsets = fold_texts(texts)
        data, offsets = self._decode(
            data, offsets, *_find_suspicious_spans(data, offsets)
        )
        # Rejoin split words in a second pass, since the model can only score plain letters.
        return self._decode(
            data, offsets, *_find_split_words(self._costs, data, offsets)
        )

    def _decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        if not len(starts):
            return data, offsets
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        segments = arrays.binary_array(data, boundaries)
        order = np.arange(len(boundaries) - 1)
        spans = segments.take(order[1::2]).dictionary_encode()
        unique_spans = spans.dictionary
        span_ids = spans.indices.to_numpy()
        chunks = arrays.slice_by_size(
            pc.binary_length(unique_spans).to_numpy(), _SPAN_BATCH_BYTES
        )
        decoded = pa.concat_arrays(
            [self._read(unique_spans[chunk]) for chunk in chunks]
        )
        order[1::2] = len(segments) + span_ids
        restored = arrays.flatten_bytes(
            pa.concat_arrays([segments, decoded]).take(order)
        )[0]
        shifts = arrays.counts_to_offsets(
            pc.binary_length(decoded).to_numpy()[span_ids] - (ends - starts)
        )
        return restored, offsets + shifts[np.searchsorted(starts, offsets)]

    def _read(self, spans: pa.Array) -> pa.Array:
        """Decode spans, falling back to cautious mode when a change yields unseen n-grams.

        Double letters and spaces are usually correct, so removing them needs corpus evidence.
        """
        decoded = decode_spans(spans, self._costs)
        changed = pc.not_equal(decoded, spans).to_numpy(zero_copy_only=False)
        needs_fallback = pa.array(changed & ~self._are_attested(decoded))
        fallback = decode_spans(
            spans.filter(needs_fallback), self._costs, cautious=True
        )
        return pc.replace_with_mask(decoded, needs_fallback, fallback)

    def _are_attested(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of texts whose n-grams all occur in the corpus, word boundaries included."""
        data = _join_lines(texts)
        ngrams = _encode_ngrams(data)
        unseen = np.flatnonzero((ngrams != 0) & (self._counts[ngrams] == 0))
        line_ends = np.flatnonzero(data[data >> 6 != 2] == _LINE_END)
        return (
            np.bincount(np.searchsorted(line_ends, unseen), minlength=len(texts)) == 0
        )


def decode_spans(
    spans: pa.Array, costs: np.ndarray, *, cautious: bool = False
) -> pa.Array:
    """Decode each span, minimizing channel costs plus the costs from :func:`compute_symbol_costs`.

    Spans must be binary slices of folded text and must not contain newlines.
    """
    lattice = build_lattice(_join_lines(spans).tobytes().decode(), cautious=cautious)
    code_points = lattice.point[_viterbi_path(lattice, costs)]
    text = (
        code_points[code_points != _NOTHING].astype("<u4").tobytes().decode("utf-32-le")
    )
    return pa.array(text.encode().split(b"\n")[:-1], pa.binary())


def _join_lines(texts: pa.Array) -> np.ndarray:
    return arrays.flatten_bytes(pc.binary_join_element_wise(texts, b"", b"\n"))[0]


def build_lattice(text: str, *, cautious: bool = False) -> Lattice:
    """Build the lattice of candidate decodings per character, handling runs of any length.

    If ``cautious``, preserve double letters and spaces adjacent to a multi-letter word.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<i4")
    chars = np.minimum(code_points, _NOT_ASCII)
    run_offsets = arrays.run_offsets(code_points)
    lengths = np.diff(run_offsets)
    index_in_run = arrays.concat_ranges(0, lengths)
    run_length = np.repeat(lengths, lengths)
    is_fixed = code_points == _LINE_END
    if cautious:
        is_fixed |= np.repeat(_is_ordinary_run(chars, run_offsets), lengths)

    # Once a number or run is decoded literally, its remaining characters cost nothing to keep.
    is_continuation = is_fixed | (index_in_run > 0)
    is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
    is_continuation[1:] |= is_digit[1:] & is_digit[:-1]
    literal_costs = _LITERAL_COSTS[chars]
    substituted, letter_idx = np.nonzero(
        (_LETTER_CANDIDATES[chars] != _NOTHING) & ~is_fixed[:, None]
    )
    separators = np.flatnonzero((_CHAR_CLASS[chars] & _SPACER > 0) & ~is_fixed)
    repeated = np.flatnonzero((index_in_run > 0) & ~is_fixed)
    repeat_costs = _REPEAT_COST * np.log1p(1 / index_in_run[repeated])
    candidates = [
        (np.arange(len(code_points)), code_points, literal_costs),
        (substituted, _LETTER_CANDIDATES[chars[substituted], letter_idx], _SUBSTITUTED),
        (separators, _NOTHING, _SPACED),
        (
            repeated,
            _NOTHING,
            np.where(run_length[repeated] == 2, _DOUBLED, repeat_costs),
        ),
    ]
    columns = zip(
        *(np.broadcast_arrays(*candidate) for candidate in candidates), strict=True
    )
    char_idx, point, in_word_costs = map(np.concatenate, columns)
    after_gap_costs = np.append(
        literal_costs * ~is_continuation, in_word_costs[len(code_points) :]
    )

    order = np.argsort(char_idx, kind="stable")
    point = point[order]
    cost = np.column_stack([after_gap_costs, in_word_costs])[order]
    symbol = np.where(
        point == _NOTHING, _NOTHING, _BYTE_TO_SYMBOL[np.minimum(point, _NOT_ASCII)]
    )
    return Lattice(arrays.counts_to_offsets(np.bincount(char_idx)), point, symbol, cost)


def _is_ordinary_run(chars: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of runs that are double letters or spaces adjacent to a multi-letter word."""
    starts, ends = run_offsets[:-1], run_offsets[1:]
    letter_mask = np.pad(is_letter(chars), 2)
    two_letters_before = letter_mask[:-1] & letter_mask[1:]
    adjacent_to_word = two_letters_before[starts] | two_letters_before[ends + 2]
    is_double = (ends - starts == 2) & two_letters_before[ends]
    return np.where(chars[starts] == ord(" "), adjacent_to_word, is_double)


def _viterbi_path(lattice: Lattice, costs: np.ndarray) -> np.ndarray:
    """Return the Viterbi path through lines of text, as one candidate index per character.

    A state is a (region, context) pair. Each step advances all ambiguous regions by one character
    and stores a backpointer to each new state's lowest-cost predecessor and candidate.
    """
    path = lattice.offsets[:-1].copy()
    num_candidates = np.diff(lattice.offsets)
    starts, lengths = _find_ambiguous_regions(lattice)
    region = np.arange(len(starts))
    cost = np.zeros(len(starts))
    backpointers = []
    context = _context_before(
        np.pad(lattice.symbol[path], _NGRAM_ORDER), starts + _NGRAM_ORDER
    )
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    max_candidates = num_candidates.max(initial=1)
    for step, num_active in enumerate(active_counts):
        position = starts[region[: np.searchsorted(region, num_active)]] + step
        prev_state, choice = np.nonzero(
            num_candidates[position, None] > np.arange(max_candidates)
        )
        candidate = path[position][prev_state] + choice
        region = region[prev_state]
        context = context[prev_state]
        symbol = lattice.symbol[candidate]
        ngram = context * _SYMBOLS + symbol
        is_deletion = symbol == _NOTHING
        cost = cost[prev_state] + lattice.cost[candidate, np.sign(context)]
        cost += np.where(is_deletion | (ngram == 0), 0, costs[ngram])
        context = np.where(
            is_deletion, context, ngram % _NUM_CONTEXTS * (symbol != _GAP)
        )
        state = region * _NUM_CONTEXTS + context
        order = np.lexsort((cost, state))
        best = order[arrays.run_offsets(state[order])[:-1]]
        region = region[best]
        context = context[best]
        cost = cost[best]
        backpointers.append(
            (prev_state[best] * max_candidates + choice[best]).astype(np.int32)
        )

    # Backtrack. Each region has one final state, and final states are sorted last within a step.
    state = np.empty(0, np.int64)
    for step in reversed(range(len(backpointers))):
        final_states = np.arange(len(state) - active_counts[step], 0)
        state, choice = np.divmod(
            backpointers.pop()[np.append(state, final_states)], max_candidates
        )
        path[starts[: len(state)] + step] += choice
    return path


def _find_ambiguous_regions(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of regions where paths can diverge, longest first.

    All paths converge after three unambiguous characters or one unambiguous word boundary.
    """
    is_ambiguous = np.diff(lattice.offsets) > 1
    positions = np.flatnonzero(is_ambiguous)
    gaps = np.flatnonzero(
        ~is_ambiguous & (lattice.symbol[lattice.offsets[:-1]] == _GAP)
    )
    context_ends = np.minimum(
        positions + _NGRAM_ORDER - 1, gaps[np.searchsorted(gaps, positions)]
    )
    starts, inclusive_ends = arrays.merge_intervals(positions, context_ends)
    order = np.argsort(starts - inclusive_ends, kind="stable")
    return starts[order], (inclusive_ends + 1 - starts)[order]


def _context_before(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    context = 0
    for lag in range(_NGRAM_ORDER - 1, 0, -1):
        symbol = symbols[positions - lag]
        context = (context * _SYMBOLS + symbol) * (symbol != _GAP)
    return context


def _find_suspicious_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find tokens that mix letters with leetspeak, repeat a letter, or look like word fragments."""
    char_classes = _CHAR_CLASS.take(data)
    starts, ends = find_true_runs(char_classes & (_LETTER | _SIGN) > 0, offsets)
    flagged_bytes = (char_classes[:-1] | char_classes[1:]) & (
        _LETTER | _SIGN
    ) == _LETTER | _SIGN
    flagged_bytes |= _repeated_letter_mask(data)
    suspicious = np.zeros(len(starts), bool)
    suspicious[np.searchsorted(starts, np.flatnonzero(flagged_bytes), "right") - 1] = (
        True
    )

    # Merge tokens split by one non-space separator, and sequences of three or more single letters.
    gap_lengths = starts[1:] - ends[:-1]
    is_separator_gap = _separator_gap_mask(data, char_classes, starts, ends)
    is_single_char = ends - starts <= 1 + (data[starts] >= 0x80)
    single_char_pairs = is_separator_gap & is_single_char[:-1] & is_single_char[1:]
    should_merge = is_separator_gap & (gap_lengths == 1) & (data[ends[:-1]] != ord(" "))
    should_merge &= (
        char_classes[ends[:-1] - 1] | char_classes[starts[1:]]
    ) & _LETTER > 0
    should_merge[1:] |= single_char_pairs[1:] & single_char_pairs[:-1]
    should_merge[:-1] |= single_char_pairs[1:] & single_char_pairs[:-1]
    span_starts = np.append(starts[suspicious], starts[:-1][should_merge])
    return arrays.merge_intervals(
        span_starts, np.append(ends[suspicious], ends[1:][should_merge])
    )


def _repeated_letter_mask(data: np.ndarray) -> np.ndarray:
    """Flag bytes that start an immediately repeated letter. The mask omits the last byte."""
    repeated = (data[:-1] == data[1:]) & (data[1:] >= ord("a")) & (data[1:] <= ord("z"))
    multibyte_starts = np.flatnonzero(data >= 0xC0)
    char_bits = (
        16 + 8 * (data[multibyte_starts] >= 0xE0) + 8 * (data[multibyte_starts] >= 0xF0)
    ).astype(np.uint64)
    windows = arrays.uint64_windows(data)[multibyte_starts]
    repeated[multibyte_starts] = (windows ^ windows >> char_bits) << (
        64 - char_bits
    ) == 0
    return repeated


def _separator_gap_mask(
    data: np.ndarray, char_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of adjacent token pairs split by a short run of separators on the same line."""
    gap_lengths = starts[1:] - ends[:-1]
    has_separators = (
        char_classes[ends[:-1]] & char_classes[starts[1:] - 1] & _SPACER > 0
    )
    return (
        has_separators
        & (gap_lengths <= 3)
        & (data[(ends[:-1] + starts[1:]) // 2] != ord("\n"))
    )


def _find_split_words(
    costs: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of separated tokens, of any length, that the model scores much higher when joined."""
    char_classes = _CHAR_CLASS.take(data)
    starts, ends = find_true_runs(char_classes & (_LETTER | _SIGN) > 0, offsets)
    is_char_start = data >> 6 != 2
    symbols = _BYTE_TO_SYMBOL.take(np.pad(data[is_char_start], _NGRAM_ORDER))
    gap_bounds = np.stack([ends[:-1], starts[1:]])
    positions = (
        gap_bounds
        - np.searchsorted(np.flatnonzero(~is_char_start), gap_bounds)
        + _NGRAM_ORDER
    )
    gain = _joining_gain(costs, symbols, *positions)
    should_merge = _separator_gap_mask(data, char_classes, starts, ends) & (
        gain > _JOIN_GAIN_THRESHOLD
    )
    should_merge &= char_classes[ends[:-1] - 1] & char_classes[starts[1:]] & _LETTER > 0
    return arrays.merge_intervals(starts[:-1][should_merge], ends[1:][should_merge])


def _joining_gain(
    costs: np.ndarray, symbols: np.ndarray, ends: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain, in nats, from joining each pair of adjacent words."""
    joined_ngram = _context_before(symbols, ends)
    split_ngram = 0
    in_word = True
    gain = costs[joined_ngram * _SYMBOLS + _GAP]
    for lookahead in range(_NGRAM_ORDER - 1):
        symbol = symbols[starts + lookahead]
        joined_ngram = joined_ngram % _NUM_CONTEXTS * _SYMBOLS + symbol
        split_ngram = split_ngram * _SYMBOLS + symbol
        gain += (costs[split_ngram] - costs[joined_ngram]) * in_word
        in_word &= symbol != _GAP
    return gain
