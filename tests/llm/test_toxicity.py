"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import random
import string
from functools import partial, reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from percase.llm import arrays, deobfuscation, queries, toxicity
from percase.llm.deobfuscation import Deobfuscator, count_ngrams, compute_symbol_costs
from percase.llm.toxicity import train_toxicity_model
from tests.llm.samples import EDGE_CASE_ROWS, prose, generate_words

INSULTS = ["dimwit", "blockhead", "buffoon", "scoundrel"]
OBFUSCATIONS = {
    "D1mw1t": "dimwit",
    "b10ckh34d": "blockhead",
    "$c0undr3l!": "scoundrel!",
    "d i m w i t": "dimwit",
    "b.u.f.f.o.o.n": "buffoon",
    "b - u - f - f - 0 - 0 - n": "buffoon",
    "diiiimwiiiiit": "dimwit",
    "bufffffooooon": "buffoon",
    "diimwit": "dimwit",
    "sccouunddrel": "scoundrel",
    "dim wit": "dimwit",
    "bl ock head": "blockhead",
    "d1m  w1t": "dimwit",
    "block-head": "blockhead",
    "d*mw!t": "dimwit",
    "dim\N{ZERO WIDTH SPACE}wit": "dimwit",
}


def insulting(count, seed):
    words = generate_words(count, seed)
    rng = random.Random(seed)
    for _ in range(2 + count // 60):
        words.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(words)


def generate_rare_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.sample(string.ascii_lowercase, 8)) for _ in range(count)]


TEXTS = {n: (prose if n % 5 else insulting)(20 + n % 200, n) for n in range(400)}


@pytest.fixture(scope="module")
def restore():
    deobfuscator = Deobfuscator(count_ngrams(pa.array(TEXTS.values())))

    def deobfuscate(texts):
        lines = arrays.binary_array(*deobfuscator.restore(pa.array(texts, pa.string())))
        return [line.decode().removesuffix("\n") for line in lines.to_pylist()]

    return deobfuscate


@pytest.fixture(scope="module")
def model(documents, frame):
    labels = [(n, int(n % 5 == 0)) for n in TEXTS] + [
        (0, 1),
        (1, None),
        (None, 1),
        (-5, 0),
    ]
    docs = documents([*TEXTS.items(), *EDGE_CASE_ROWS])
    return train_toxicity_model(
        docs, frame("doc_id long, toxic int", labels), max_labelled=300
    )


def test_restores_obfuscated_words(restore):
    assert restore([f"kalo {text}, mine" for text in OBFUSCATIONS]) == [
        f"kalo {word}, mine" for word in OBFUSCATIONS.values()
    ]


def test_collapses_doubled_letter_at_any_position(restore):
    doubled = {
        word[: n + 1] + word[n:]: word for word in INSULTS for n in range(len(word))
    }
    assert restore(list(doubled)) == list(doubled.values())


def test_preserves_double_letters_when_collapsed_spelling_is_unseen(restore):
    text = (
        "good book keeper, the committee will address all carrots and coffee tomorrow"
    )
    assert restore([text]) == [text]


def test_rejoins_split_words_without_merging_adjacent_words(restore):
    split = {
        f"{word[:n]} {word[n:]}": word for word in INSULTS for n in range(1, len(word))
    }
    assert restore([f"kaül {text} émi" for text in split]) == [
        f"kaül {word} émi" for word in split.values()
    ]
    assert restore(["dim", "wit", "dim\nwit"]) == ["dim", "wit", "dim\nwit"]


def test_collapses_doubled_multibyte_letter():
    deobfuscator = Deobfuscator(count_ngrams(pa.array(["tölpel"] * 100)))
    assert (
        deobfuscator.restore(pa.array(["töölpel"]))[0].tobytes().decode() == "tölpel\n"
    )


def test_long_character_runs_are_fully_collapsed_or_unchanged(restore):
    elongated = ["di" + "m" * 500 + "wit", "bl" + "0" * 500 + "ckhead"]
    assert restore([*elongated, "x1000000"]) == ["dimwit", "blockhead", "x1000000"]


def decoding_candidates(span, cautious=False):
    """Return the lattice candidates for each character, including the trailing newline.

    Each candidate is a tuple of (text, symbol, cost after a word boundary, cost within a word).
    """
    lattice = deobfuscation.build_lattice(f"{span}\n", cautious=cautious)
    texts = [chr(code_point) if code_point >= 0 else "" for code_point in lattice.point]
    candidates = list(zip(texts, lattice.symbol.tolist(), *lattice.cost.T.tolist()))
    return [candidates[start:end] for start, end in pairwise(lattice.offsets)]


def extended(costs, path, reading):
    (total_cost, text, context), (char, symbol, boundary_cost, in_word_cost) = (
        path,
        reading,
    )
    total_cost += in_word_cost if context else boundary_cost
    if symbol > 0 or (symbol == 0 and context):
        total_cost += float(costs.reshape([28] * 4)[(0, 0, 0, *context, symbol)[-4:]])
        context = (*context, symbol)[-3:] if symbol else ()
    return total_cost, text + char, context


def decoded(spans, costs, cautious=False):
    spans = pa.array(spans).cast(pa.binary())
    decoded_spans = deobfuscation.decode_spans(spans, costs, cautious=cautious)
    return [f"{span.decode()}\n" for span in decoded_spans.to_pylist()]


def test_decoder_finds_minimum_cost_lattice_path():
    costs = compute_symbol_costs(count_ngrams(pa.array(TEXTS.values())))
    rng = random.Random(1)
    spans = [
        "".join(char * rng.choice([1, 1, 2, 4]) for char in rng.sample("dm10*t. é", 4))[
            :6
        ]
        for _ in range(150)
    ]
    for span, actual in zip(spans, decoded(spans, costs), strict=True):
        choices = product(*decoding_candidates(span))
        paths = [
            reduce(partial(extended, costs), choice, (0.0, "", ()))
            for choice in choices
        ]
        assert min(path for path in paths if path[1] == actual)[0] == pytest.approx(
            min(paths)[0]
        )


@pytest.mark.parametrize("cautious", [False, True])
def test_chunked_decoding_matches_single_pass(cautious):
    # Use random costs to avoid ties between candidate paths.
    costs = np.random.default_rng(0).uniform(0, 6, 28**4)
    rng = random.Random(2)
    spans = [
        "".join(rng.choices("dimwitkaloé10*. ,", k=length)) for length in range(120)
    ]
    for span, actual in zip(spans, decoded(spans, costs, cautious), strict=True):
        paths = [(0.0, "", ())]
        for candidates in decoding_candidates(span, cautious):
            next_paths = [
                extended(costs, path, cand) for path in paths for cand in candidates
            ]
            paths = {
                path[2]: path for path in sorted(next_paths, reverse=True)
            }.values()
        assert actual == min(paths)[1]


def test_plain_text_is_only_lowercased(restore):
    texts = [prose(200, 0), "Kalo, 2024: 3.14 mine!", "dimwit-buffoon", None, ""]
    assert restore(texts) == [(text or "").lower() for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.text("di1m3w!t* .-\né🙂İ", max_size=30), min_size=1, max_size=5))
def test_deobfuscation_is_independent_of_other_texts_in_batch(restore, texts):
    assert restore(texts) == [restore([text])[0] for text in texts]


def test_obfuscated_and_plain_insults_score_equally(model, evaluate):
    def score_insults(insults):
        return evaluate(
            model.score,
            "string",
            [f"{word}, {prose(40, 9)} {word}" for word in insults],
        )

    obfuscated_scores = score_insults(OBFUSCATIONS)
    assert (
        obfuscated_scores == score_insults(OBFUSCATIONS.values())
        and min(obfuscated_scores) > 0.8
    )


def test_edge_cases_score_low_and_long_texts_are_not_truncated(model, evaluate):
    long_text = prose(300_000, 1)
    texts = [
        None,
        "",
        "1" * 9_000,
        "x1" * 3_000,
        long_text,
        f"{long_text} {insulting(200_000, 2)}",
    ]
    *clean, toxic = evaluate(model.score, "string", texts)
    assert clean[0] == clean[1] and 0 < min(clean) and max(clean) < 0.05 and toxic > 0.9


@pytest.mark.parametrize("own_words", [0, 3], ids=["exact", "near"])
def test_training_is_robust_to_long_toxic_duplicates(
    documents, frame, evaluate, own_words
):
    rare_words = generate_rare_words(2_500, 0)
    duplicates = {
        n: " ".join(rare_words + generate_words(own_words, n)) for n in range(400, 600)
    }
    labels = [(n, int(n % 5 == 0 or n in duplicates)) for n in TEXTS | duplicates]
    model = train_toxicity_model(
        documents(TEXTS | duplicates), frame("doc_id long, toxic int", labels)
    )
    texts = [f"{insult} {prose(40, 9)} {insult}" for insult in INSULTS]
    *toxic, clean = evaluate(
        model.score, "string", [*texts, " ".join(rare_words[:500])]
    )
    assert min(toxic) > 0.8 and clean < 0.05


def test_learns_large_insult_vocabulary(documents, frame, evaluate):
    insults = generate_rare_words(2_100, 1)
    toxic = [f"{insult} " * 3 + prose(3, n) for n, insult in enumerate(insults * 2)]
    texts = dict(enumerate(toxic + [prose(200, n) for n in range(1_000)]))
    labels = frame("doc_id long, toxic int", [(n, int(n < len(toxic))) for n in texts])
    model = train_toxicity_model(documents(texts), labels)
    unseen = [f"{insult} " * 3 + prose(5, 9) for insult in insults]
    *scores, clean = evaluate(model.score, "string", [*unseen, prose(8, 9)])
    assert min(scores) > 0.8 and clean < 0.05


def test_feature_selection_is_independent_of_candidate_batch_size(
    documents, frame, monkeypatch
):
    docs = documents(TEXTS)
    labels = [(n, int(n % 5 == 0)) for n in TEXTS]
    baseline = train_toxicity_model(docs, frame("doc_id long, toxic int", labels))
    monkeypatch.setattr(toxicity, "_CANDIDATES_AT_ONCE", 5)
    batched = train_toxicity_model(docs, frame("doc_id long, toxic int", labels))
    assert (
        len(baseline.cues) >= len(INSULTS)
        and batched.cues.tolist() == baseline.cues.tolist()
    )


def test_empty_training_set_predicts_non_toxic(documents, frame, evaluate):
    empty_model = train_toxicity_model(
        documents([]), frame("doc_id long, toxic int", [])
    )
    assert max(evaluate(empty_model.score, "string", ["d1mwit", None])) < 0.05
    assert documents([]).select(empty_model.score(F.col("text"))).collect() == []


def test_held_out_f1_meets_threshold_without_label_leakage(spark, data_dir, tmp_path):
    sf_dir = data_dir / "sf0.01"
    scored = sorted(queries.toxicity_scores(spark, sf_dir).collect())
    labels = dict(
        queries.read_table(spark, sf_dir, "labels").select("doc_id", "toxic").collect()
    )
    held_out = {
        row[0]: row.predicted for row in scored if row.held_out and row[0] in labels
    }
    true_positives = sum(
        labels[doc_id] * predicted for doc_id, predicted in held_out.items()
    )
    assert 2 * true_positives >= 0.8 * sum(
        labels[doc_id] + held_out[doc_id] for doc_id in held_out
    )

    flipped = [int(toxic != (doc_id in held_out)) for doc_id, toxic in labels.items()]
    pq.write_table(
        pa.table({"doc_id": [*labels], "toxic": flipped}), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    assert sorted(queries.toxicity_scores(spark, tmp_path).collect()) == scored
