"""Test that word-by-word encoding matches full-text encoding by the reference libraries."""

import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from percase.llm import arrays
from percase.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY, WORD_VOCABULARY
from percase.llm.sentence_pieces import codec_for, encode_pieces, decode_pieces
from percase.llm.tokenizing import encoder_for, vocabulary_path
from tests.llm.samples import EDGE_CASE_ROWS, prose

SPACES = [*" \n\t\xa0 　\x85\x1c", "  ", "\n\n"]
EDGE_CASE_STRINGS = [*SPACES, *".,!?'<1aSΣİéß́▁梦🙂\0", "'ll", "the"]
TEXTS = st.lists(
    st.lists(st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>"]), max_size=25).map(
        "".join
    ),
    max_size=8,
)


@pytest.fixture(
    scope="module", params=[BYTE_VOCABULARY, WORD_VOCABULARY, "prefix space"]
)
def encoders(request):
    name = BYTE_VOCABULARY if request.param == "prefix space" else request.param
    config = json.loads(Path(vocabulary_path(name)).read_text(encoding="utf-8"))
    if request.param == "prefix space":
        config["pre_tokenizer"]["add_prefix_space"] = True
    return encoder_for(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_word_splitting_preserves_token_ids(encoders, texts):
    encoder, reference = encoders
    ids = arrays.list_array(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()
    assert ids == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def codecs():
    model = Path(vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    return codec_for(model), SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS)
def test_viterbi_codec_matches_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(seq).encode() for seq in ids.to_pylist()
    ]


def test_viterbi_handles_large_batches_of_concatenated_pieces_and_character_runs(
    codecs,
):
    (codec, reference), rng = codecs, random.Random(0)
    pieces = [
        reference.id_to_piece(piece_id) for piece_id in range(259, len(reference))
    ]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(5_000)]
    texts += [
        char * count + end
        for char in " -a"
        for count in range(50)
        for end in pieces[:60]
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_chunking_long_words_preserves_token_ids(codecs):
    (codec, reference), rng = codecs, random.Random(0)
    texts = ["x" * 500_000, "".join(rng.choices("etaoin", k=100_000))]
    texts += ["a" * 10_000, "a" + "-" * 1_000, " " * 999]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_encode_decode_round_trip(documents):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(400_000, 0)),
        (2, "ab" * 2_000),
        (3, " 𓀀\r\n ﬁ "),
    ]
    model = vocabulary_path(PIECE_VOCABULARY)
    encoded = documents(rows).withColumn("ids", encode_pieces(F.col("text"), model))
    decoded = decode_pieces(F.col("ids"), model)
    result = encoded.select("doc_id", decoded, F.array_size("ids")).collect()
    assert [row[:2] for row in result] == rows
    assert [row[2] for row in result[:2]] == [None, 0]
    assert documents([]).select(encode_pieces(F.col("text"), model)).collect() == []


def test_decodes_special_invalid_and_null_ids(frame):
    ids_df = frame(
        "ids array<int>", [([1, 264, 2],), ([None, 99_999],), ([258],), ([],), (None,)]
    )
    texts = ids_df.select(
        decode_pieces(F.col("ids"), vocabulary_path(PIECE_VOCABULARY))
    ).collect()
    assert [text for text, in texts] == [
        "a",
        " ⁇  ⁇ ",
        "\N{REPLACEMENT CHARACTER}",
        "",
        None,
    ]


def test_user_defined_symbols_are_not_split():
    symbols = ["<sep>", "<sep>x", "ther_", "a▁b", "梦梦"]
    rng = random.Random(1)
    model = Path(vocabulary_path(PIECE_VOCABULARY)).read_bytes()
    for symbol in symbols:
        piece = b"\x0a" + bytes([len(symbol.encode())]) + symbol.encode() + b"\x18\x04"
        model += b"\x0a" + bytes([len(piece)]) + piece
    parts = [*symbols, *"_x <>梦", "one", "a b", "mother", " two"]
    texts = ["one<sep>two", *["".join(rng.choices(parts, k=9)) for _ in range(500)]]
    reference = SentencePieceProcessor(model_proto=model)
    codec = codec_for(model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).cast(pa.string()).to_pylist() == reference.decode(
        ids.to_pylist()
    )


@pytest.mark.parametrize(
    ("changed", "named"),
    [(b"\x12\x02\x18\x03", "bpe"), (b"\x1a\x02\x28\x00", "whitespaces")],
)
def test_unsupported_model_is_rejected_before_any_task_runs(
    spark, tmp_path, changed, named
):
    model = tmp_path / "changed.model"
    model.write_bytes(Path(vocabulary_path(PIECE_VOCABULARY)).read_bytes() + changed)
    with pytest.raises(ValueError, match=named):
        encode_pieces(F.lit("text"), str(model))


def unigram_model(pieces, *, byte_fallback, normalizing):
    """Serialize a unigram model whose synthetic scores often tie and sum without rounding error."""
    rng, model = random.Random(0), b""
    entries = [
        ("<unk>", 2),
        ("<s>", 3),
        ("</s>", 3),
        ("<sep>", 4),
        *((p, 1) for p in pieces),
    ]
    for text, piece_type in (
        entries + [(f"<0x{byte:02X}>", 6) for byte in range(256)] * byte_fallback
    ):
        score = struct.pack("<f", -rng.randrange(8, 24) / 2 * (piece_type == 1))
        piece = bytes(
            [0x0A, len(text.encode()), *text.encode(), 0x15, *score, 0x18, piece_type]
        )
        model += bytes([0x0A, len(piece), *piece])
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc" if normalizing else "identity",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=normalizing,
    )
    trainer_spec = bytes([0x12, 5, 0x18, 1, 0x98, 0x02, byte_fallback])
    return model + trainer_spec + normalizer.serialized_model_proto()


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("normalizing", [False, True])
def test_unigram_codec_matches_sentencepiece(codecs, byte_fallback, normalizing):
    pieces = codecs[1].id_to_piece(
        [*range(259, 4_000), *range(len(codecs[1]))[-3_400:-1_500]]
    )
    model = unigram_model(pieces, byte_fallback=byte_fallback, normalizing=normalizing)
    rng = random.Random(2)
    edge_cases = [*EDGE_CASE_STRINGS, "ﬁ", "Ａ", "𓀀𓀀", "<sep>"]
    texts = [
        "".join(rng.choices(parts, k=8))
        for parts in (pieces, edge_cases)
        for _ in range(700)
    ]
    texts += [
        "",
        " ",
        "𓀀",
        "𓀀",
        prose(2_000, 0),
        "".join(rng.choices("etaoin", k=2_000)),
    ]
    reference = SentencePieceProcessor(model_proto=model)
    codec = codec_for(model)
    ids = codec.encode(pa.array([*texts, None]))
    assert ids.to_pylist() == [*reference.encode(texts), None]
    decoded = codec.decode(ids[:-1]).cast(pa.string()).to_pylist()
    assert decoded == [reference.decode(seq) for seq in ids[:-1].to_pylist()]
