"""Toxicity scoring on deobfuscated text.

The model learns a lexicon of *cues* (words and word prefixes that indicate toxic text) from
labelled documents, then fits a logistic regression on each text's cue count and density.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.llm import arrays
from percase.llm.deobfuscation import Deobfuscator, count_corpus_ngrams, is_letter
from percase.llm.jaccard_join import find_similarity_components
from percase.llm.scratch import ScratchDir
from percase.llm.tasks import Batches, map_batches, apply_text_udf, split_text_batches
from percase.llm.words import hash_spans, find_true_runs

Counts = np.ndarray | Column

_PREFIX_BYTES = (4, 5, 6)
# Per-document term frequency saturates at this value, so a single document cannot create a cue.
_TERM_FREQUENCY_SATURATION = 5
# Cues per thousand words saturate at this value, so short texts do not get extreme densities.
_DENSITY_SATURATION = 20
# Minimum log-likelihood ratio for a cue, measured against the overall fraction of toxic text.
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
# A document's weight is discounted by this factor for each selected cue that explains its label.
_EXPLAINED_DISCOUNT = 0.7
_L2_PENALTY = 0.1
# Limits on the candidates and postings held on the driver at once. They do not affect the result.
_CANDIDATES_AT_ONCE = 50_000
_USES_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: a deobfuscator, sorted cue keys and logistic regression weights."""

    restorer: Deobfuscator
    cues: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as empty text."""
        return apply_text_udf(
            partial(_scores, self._shared), pa.float64(), F.make_valid_utf8(text)
        )

    def restore(self, text: Column) -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Null becomes empty."""
        return apply_text_udf(
            partial(_deobfuscate_texts, self._shared),
            pa.string(),
            F.make_valid_utf8(text),
        )

    @cached_property
    def _shared(self) -> Broadcast:
        model_state = self.restorer, self.cues, self.weights
        return SparkSession.active().sparkContext.broadcast(model_state)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000
) -> ToxicityModel:
    """Build the character n-gram model on all ``docs`` and fit the classifier on labelled ones.

    ``labels`` has ``doc_id`` and ``toxic``. At most ``max_labelled`` labels are used, sampled by a
    hash of the id. Null labels and ids are ignored. An id with conflicting labels is treated as
    toxic, and ``docs`` is deduplicated by id. Exact or near duplicates with the same label count as
    one example. Scores depend only on the text, which is never truncated; other columns are
    ignored. Without toxic examples (e.g. with empty tables), every text gets the same low score.
    """
    deobfuscator = Deobfuscator(count_corpus_ngrams(docs))
    untrained = ToxicityModel(deobfuscator, np.empty(0, np.int64), np.empty(0))
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    with ScratchDir(docs.sparkSession) as scratch:
        deobfuscated = untrained.restore(F.col("text")).alias("text")
        examples = _with_dedup_weights(
            scratch.store(labelled_docs.select("doc_id", "toxic", deobfuscated)),
            scratch,
        )
        cues = _learn_cues(examples, _estimate_toxic_prior(examples), scratch)
        training_data = map_batches(
            examples,
            partial(_featurize_batches, cues),
            "toxic boolean, weight double, signals array<double>",
        ).toArrow()
    features = arrays.flatten_lists(training_data["signals"].combine_chunks())[
        0
    ].reshape(-1, 4)
    weights = fit_logistic(
        features, training_data["toxic"].to_numpy(), training_data["weight"].to_numpy()
    )
    return ToxicityModel(deobfuscator, cues, weights)


def _with_dedup_weights(examples: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add a ``weight`` column that sums to 1 over exact and near duplicates with the same label."""
    members = examples.select("doc_id", "toxic").join(
        find_similarity_components(examples), "doc_id"
    )
    groups = members.groupBy("component_id", "toxic").agg(
        (1 / F.count("*")).alias("weight")
    )
    weights = members.join(F.broadcast(groups), ["component_id", "toxic"])
    return examples.join(
        F.broadcast(scratch.store(weights.select("doc_id", "weight"))), "doc_id"
    )


def _estimate_toxic_prior(examples: DataFrame) -> float:
    size = F.octet_length("text") * F.col("weight")
    toxic_bytes, total_bytes = examples.agg(
        F.sum(F.when(F.col("toxic"), size)), F.sum(size)
    ).head()
    return ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2)


def _log_likelihood_ratio(toxic: Counts, clean: Counts, toxic_prior: float) -> Counts:
    """Return the log-likelihood ratio of a feature's counts as a cue versus an ordinary word.

    Assumes a cue occurs in clean text a quarter as often as an ordinary word does.
    """
    cue_toxic_rate = 1 - (1 - toxic_prior) / 4
    return toxic * math.log(cue_toxic_rate / toxic_prior) - clean * math.log(4)


def _find_candidate_cues(examples: DataFrame, toxic_prior: float) -> DataFrame:
    """Return the ``key`` and ``clean`` count of every feature that meets the cue thresholds."""
    counts = map_batches(
        examples, _count_features_by_label, "key long, toxic double, clean double"
    )
    # Round so that floating-point summation order cannot push a count over a threshold.
    sums = [F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean")]
    toxic, clean = F.col("toxic"), F.col("clean")
    return (
        counts.groupBy("key")
        .agg(*sums)
        .filter(toxic > _TERM_FREQUENCY_SATURATION)
        .filter(
            _log_likelihood_ratio(toxic, clean, toxic_prior)
            >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        .select("key", "clean")
    )


def _learn_cues(
    examples: DataFrame, toxic_prior: float, scratch: ScratchDir
) -> np.ndarray:
    """Select cues greedily by log-likelihood ratio (LLR) and return their sorted keys.

    Each selected cue down-weights the examples it explains, so the ordinary words of a passage
    shared by many toxic texts do not all become cues. LLRs only decrease, so the driver can keep
    selecting from the top candidates as long as one beats the best candidate outside that batch.
    Spark then re-ranks all candidates.
    """
    spark = examples.sparkSession
    toxic_examples = examples.filter("toxic")
    postings = map_batches(
        toxic_examples, _count_features_by_doc, "key long, doc_id long, uses double"
    )
    postings = scratch.store(
        postings.join(_find_candidate_cues(examples, toxic_prior), "key")
    )
    weights = (
        toxic_examples.select(F.col("doc_id").cast("long"), "weight")
        .toArrow()
        .sort_by("doc_id")
    )
    llr = _log_likelihood_ratio(
        F.sum(F.col("weight") * F.col("uses")), F.col("clean"), toxic_prior
    )
    cues, has_more = np.empty(0, np.int64), True

    def to_broadcast_df(table: pa.Table) -> DataFrame:
        return F.broadcast(spark.createDataFrame(table))

    while has_more:
        ranking = (
            postings.join(to_broadcast_df(weights), "doc_id")
            .join(to_broadcast_df(pa.table({"key": cues})), "key", "left_anti")
            .groupBy("key", "clean")
            .agg(F.round(llr, 6).alias("evidence"), F.count("*").alias("examples"))
            .filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
            .orderBy(F.desc("evidence"), "key")
            .limit(_CANDIDATES_AT_ONCE + 1)
            .toArrow()
        )
        if not len(ranking):
            break
        doc_counts = ranking["examples"].to_numpy()[:_CANDIDATES_AT_ONCE]
        candidates = ranking[
            next(arrays.slice_by_size(doc_counts, _USES_AT_ONCE))
        ].sort_by("key")
        threshold = (_MIN_LOG_LIKELIHOOD_RATIO, -math.inf)
        has_more = len(candidates) < len(ranking)
        if has_more:
            threshold = (
                ranking["evidence"][len(candidates)].as_py(),
                -ranking["key"][len(candidates)].as_py(),
            )
        candidate_postings = (
            postings.join(to_broadcast_df(candidates.select(["key"])), "key")
            .drop("clean")
            .toArrow()
        )
        selected_keys, weights = _select_cues_greedily(
            candidates, candidate_postings, weights, toxic_prior, threshold
        )
        cues = np.union1d(cues, selected_keys)
    return cues


def _select_cues_greedily(
    candidates: pa.Table,
    postings: pa.Table,
    examples: pa.Table,
    toxic_prior: float,
    threshold: tuple,
) -> tuple[np.ndarray, pa.Table]:
    """Return the selected cue keys and the updated example weights.

    The best candidate is always selected. Each later one needs ``(llr, -key) >= threshold``.
    """
    keys = candidates["key"].to_numpy()
    clean_counts = candidates["clean"].to_numpy()
    cue_idx = arrays.find(keys, postings["key"].to_numpy())
    term_freqs = postings["uses"].to_numpy()
    doc_idx = arrays.find(examples["doc_id"].to_numpy(), postings["doc_id"].to_numpy())
    is_selected = np.zeros(len(keys), bool)
    weights = examples["weight"].to_numpy().copy()
    while len(cue_idx):
        toxic_counts = np.bincount(
            cue_idx, weights[doc_idx] * term_freqs, len(is_selected)
        )
        llr = _log_likelihood_ratio(toxic_counts, clean_counts, toxic_prior).round(6)
        best = llr.argmax()
        if is_selected.any() and (llr[best], -int(keys[best])) < threshold:
            break
        is_selected[best] = True
        weights[doc_idx[cue_idx == best]] *= (
            _EXPLAINED_DISCOUNT ** term_freqs[cue_idx == best]
        )
        eligible = (~is_selected & (llr >= _MIN_LOG_LIKELIHOOD_RATIO))[cue_idx]
        cue_idx = cue_idx[eligible]
        doc_idx = doc_idx[eligible]
        term_freqs = term_freqs[eligible]
    return keys[is_selected], pa.table(
        {"doc_id": examples["doc_id"], "weight": weights}
    )


def fit_logistic(
    signals: np.ndarray, toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method.

    The first column of ``signals`` is the intercept. ``sample_weights`` has one weight per example.
    """
    prior = np.array([-3.0, *[0.0] * (signals.shape[1] - 1)])

    def loss(weights: np.ndarray) -> float:
        logits = signals @ weights
        penalty = _L2_PENALTY / 2 * np.sum((weights - prior) ** 2)
        return sample_weights @ (np.logaddexp(0, logits) - toxic * logits) + penalty

    weights = prior
    for _ in range(50):
        scores = _sigmoid(signals @ weights)
        gradient = signals.T @ (sample_weights * (scores - toxic)) + _L2_PENALTY * (
            weights - prior
        )
        variances = sample_weights * scores * (1 - scores)
        hessian = (signals.T * variances) @ signals + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 4**exponent for exponent in range(4)), key=loss)
    return weights.round(6)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_word_features(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of feature keys and the word count of each text.

    Each column holds one word's prefix keys (0 if the word is too short), then its full-word hash.
    """
    starts, ends = find_true_runs(is_letter(data), offsets)
    prefixes = arrays.uint64_windows(data)[starts].view(np.int64)
    lengths = ends - starts
    keys = [
        (prefixes & (1 << 8 * size) - 1) * (lengths > size) for size in _PREFIX_BYTES
    ]
    keys.append(hash_spans(data, starts, ends).view(np.int64))
    return np.stack(keys), np.diff(np.searchsorted(starts, offsets))


def _saturate(values: np.ndarray, level: float) -> np.ndarray:
    """Apply a monotonic soft cap: small values barely change and large ones approach ``level``."""
    return values / np.hypot(1, values / level)


def _saturated_term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, text index and saturated frequency per (feature, text), sorted by key."""
    keys, word_counts = _extract_word_features(*arrays.flatten_bytes(texts))
    present = keys != 0
    keys = keys[present]
    doc_idx = np.broadcast_to(arrays.parent_indices(word_counts), present.shape)[
        present
    ]
    order = np.argsort(keys, kind="stable")
    keys, doc_idx = keys[order], doc_idx[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    term_freqs = np.diff(np.flatnonzero(is_first), append=len(keys))
    return (
        keys[is_first],
        doc_idx[is_first],
        _saturate(term_freqs, _TERM_FREQUENCY_SATURATION),
    )


def _count_features_by_label(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        keys, doc_idx, term_freqs = _saturated_term_frequencies(batch["text"])
        key_offsets = arrays.run_offsets(keys)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        weighted_freqs = batch["weight"].to_numpy()[doc_idx] * term_freqs
        toxic = np.add.reduceat(weighted_freqs * is_toxic, key_offsets[:-1])
        clean = np.add.reduceat(weighted_freqs * ~is_toxic, key_offsets[:-1])
        yield pa.record_batch(
            {"key": keys[key_offsets[:-1]], "toxic": toxic, "clean": clean}
        )


def _count_features_by_doc(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        keys, doc_idx, term_freqs = _saturated_term_frequencies(batch["text"])
        doc_ids = batch["doc_id"].cast(pa.int64()).take(doc_idx)
        yield pa.record_batch({"key": keys, "doc_id": doc_ids, "uses": term_freqs})


def _build_feature_matrix(
    cues: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a row per text: 1, then log1p of its cue word count, distinct count and density."""
    keys, word_counts = _extract_word_features(data, offsets)
    has_cue = (arrays.find(cues, keys) >= 0).any(axis=0)
    doc_idx = arrays.parent_indices(word_counts)[has_cue]
    hits = np.bincount(doc_idx, minlength=len(word_counts))
    distinct_hits = np.bincount(
        np.unique([doc_idx, keys[-1, has_cue]], axis=1)[0], minlength=len(word_counts)
    )
    density = _saturate(1000 * hits / np.maximum(word_counts, 1), _DENSITY_SATURATION)
    return np.column_stack(
        [np.ones(len(word_counts)), *np.log1p([hits, distinct_hits, density])]
    )


def _featurize_batches(cues: np.ndarray, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        features = _build_feature_matrix(cues, *arrays.flatten_bytes(batch["text"]))
        yield pa.record_batch(
            {
                "toxic": batch["toxic"],
                "weight": batch["weight"],
                "signals": list(features),
            }
        )


def _deobfuscate_texts(model: Broadcast, texts: pa.Array) -> pa.Array:
    lines = arrays.binary_array(*model.value[0].restore(texts))
    return pc.binary_slice(lines, 0, -1).cast(pa.string())


def _scores(model: Broadcast, texts: pa.Array) -> pa.Array:
    deobfuscator, cues, weights = model.value
    features = _build_feature_matrix(cues, *deobfuscator.restore(texts))
    return pa.array(_sigmoid((features * weights).sum(axis=1)))
