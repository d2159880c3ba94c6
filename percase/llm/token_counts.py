"""Count the tokens in full texts. The tokenizer wrappers return only counts, never token ids.

A tokenizer needs about 100 bytes of memory per byte of input in a single call. Texts are therefore
split at boundaries that no token can cross, and the segments are encoded in batches of equal byte
size. Segments often repeat, so they are deduplicated before encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from percase.llm import arrays
from percase.llm.tasks import kept_by_worker, apply_text_udf
from percase.llm.tokenizing import get_word_boundary_detector
from percase.operators.sizing import file_count

BATCH_BYTES = 4 << 10

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32
_CROSS_WORD_PIECE_PATTERN = re.compile("[^▁]▁")


@dataclass(frozen=True)
class TokenCounter:
    """A minimal tokenizer interface for counting tokens.

    Attributes:
        lengths: Returns the token count of each text in a batch.
        cuts: Returns a mask of the bytes before which a text may be split. None disables splitting.
        implied: Number of bytes to skip after a split, because the tokenizer adds them back.
        remembered: Cache of token counts for previously seen segments.
    """

    lengths: Callable[[list[str]], list[int]]
    cuts: Callable[[np.ndarray], np.ndarray] | None
    implied: int = 0
    remembered: dict[str, int] = field(default_factory=dict)


def count_tokens(
    docs: DataFrame, vocabulary_file: str, *, limit: int | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for ``text``, plus ``over_limit`` if ``limit`` is set.

    Every row is kept and counted independently, including duplicates and rows with a null id.
    Empty input produces no rows. Null texts are treated as empty, and long texts are never
    truncated. Other columns pass through, unless replaced by an added column of the same name.
    The input is shuffled only if it is stored in fewer files than there are cores.
    """
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    if not docs.isStreaming and 0 < file_count(docs) < num_cores:
        docs = docs.repartition(num_cores)
    counts_df = docs.withColumns(
        {
            "n_bytes": F.zeroifnull(F.octet_length("text")).cast("long"),
            "n_tokens": token_count(F.col("text"), vocabulary_file),
        }
    )
    return (
        counts_df
        if limit is None
        else counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
    )


def token_count(text: Column, vocabulary_file: str) -> Column:
    """Return a token count column using a ``tokenizers`` (.json) or SentencePiece (.model) file.

    No BOS or EOS token is added, truncation and padding are disabled, and special tokens in the
    text get the library's default handling. Invalid UTF-8 counts as U+FFFD. The file is read on the
    driver and broadcast, so executors do not need access to it.
    """
    path = Path(vocabulary_file)
    if path.suffix not in _COUNTER_FACTORIES:
        raise ValueError(
            f"{path.name} is none of the known kinds of file: {', '.join(_COUNTER_FACTORIES)}"
        )
    vocabulary = SparkSession.active().sparkContext.broadcast(
        (path.suffix, path.read_bytes())
    )
    return apply_text_udf(
        partial(_counts, vocabulary), pa.int64(), F.make_valid_utf8(text)
    )


def count_tokens_batched(
    counter: TokenCounter, texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> np.ndarray:
    """Return the token count of each text. The result is independent of ``batch_bytes``."""
    data, offsets = arrays.flatten_bytes(texts)
    split_offsets = _find_split_offsets(counter, data, offsets)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[split_offsets] = is_boundary[
        split_offsets + counter.implied
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pc.dictionary_encode(arrays.binary_array(data, boundaries))
    counts = _lengths(counter, segments.dictionary, batch_bytes)[
        segments.indices.to_numpy()
    ]
    if counter.implied:
        counts[np.searchsorted(boundaries, split_offsets)] = 0
    return np.diff(
        arrays.counts_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
    )


def balanced_batch_slices(sizes: np.ndarray, batch_bytes: int) -> Iterator[slice]:
    """Return the fewest slices ``batch_bytes`` allows, balanced by byte size to within one item."""
    offsets = arrays.counts_to_offsets(sizes)
    targets = np.linspace(
        0, offsets[-1], max(1, -(-offsets[-1] // batch_bytes)), endpoint=False
    )
    boundaries = np.union1d(np.searchsorted(offsets, targets), [len(sizes)])
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))


@kept_by_worker
def counter_for(vocabulary: tuple[str, bytes]) -> TokenCounter:
    """Build a token counter from a vocabulary file's suffix and content."""
    suffix, content = vocabulary
    return _COUNTER_FACTORIES[suffix](content)


def _counts(vocabulary: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(count_tokens_batched(counter_for(vocabulary.value), texts))


def _find_split_offsets(
    counter: TokenCounter, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    is_split = np.append(
        counter.cuts(data) if counter.cuts else np.zeros(len(data), bool), False
    )
    # A split point depends on both adjacent bytes, which at text boundaries belong to other texts.
    is_split[offsets] = is_split[offsets - 1] = False
    return np.flatnonzero(is_split)


def _lengths(counter: TokenCounter, segments: pa.Array, batch_bytes: int) -> np.ndarray:
    """Return token counts for distinct segments, caching a bounded number of short ones."""
    texts = segments.cast(pa.string()).to_numpy(zero_copy_only=False)
    cache = counter.remembered
    counts = np.fromiter(map(cache.get, texts, repeat(-1)), np.int64, len(texts))
    misses = np.flatnonzero(counts < 0)
    sizes = pc.binary_length(segments).to_numpy()[misses]
    for batch in balanced_batch_slices(sizes, batch_bytes):
        counts[misses[batch]] = counter.lengths(texts[misses[batch]].tolist())
    cacheable = misses[sizes <= _MAX_CACHED_WORD_BYTES][
        : _MAX_CACHED_WORDS - len(cache)
    ]
    cache.update(zip(texts[cacheable], counts[cacheable].tolist(), strict=True))
    return counts


def _tokenizers_counter(content: bytes) -> TokenCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    return TokenCounter(count_batch, get_word_boundary_detector(content.decode()))


def _sentencepiece_counter(content: bytes) -> TokenCounter:
    model = SentencePieceProcessor(model_proto=content)

    def count_batch(texts: list[str]) -> list[int]:
        return list(map(len, model.encode(texts, num_threads=1)))

    pieces = model.id_to_piece(list(range(len(model))))
    adds_prefix_space = (
        model.normalize("a") + model.normalize("b") == model.normalize("a b") == "▁a▁b"
    )
    if (
        adds_prefix_space
        and "▁" in pieces
        and not any(map(_CROSS_WORD_PIECE_PATTERN.search, pieces))
    ):
        return TokenCounter(count_batch, _inter_word_space_mask, implied=1)
    return TokenCounter(count_batch, None)


def _inter_word_space_mask(data: np.ndarray) -> np.ndarray:
    is_letter = np.pad(((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")), 1)
    return (data == ord(" ")) & is_letter[:-2] & is_letter[2:]


_COUNTER_FACTORIES = {".json": _tokenizers_counter, ".model": _sentencepiece_counter}
