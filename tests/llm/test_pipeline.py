"""End-to-end pipeline tests with a case per stage. All data, including insults, is synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from percase.llm.queries import BYTE_VOCABULARY
from tests.building import arrow_table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    prose,
)

SCHEMA = "doc_id long, text string, lang string, n_chars long, n_words string, original string"


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(pairs, toxic_ids):
        rows = [
            (doc_id, text, None, len(text or ""), "many", "yes")
            for doc_id, text in pairs
        ]
        labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in pairs[:100]]
        pq.write_table(arrow_table(SCHEMA, rows), tmp_path / "documents.parquet")
        pq.write_table(
            arrow_table("doc_id long, toxic int", labels), tmp_path / "labels.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_applies_each_stage_and_preserves_clean_documents(spark, corpus, out):
    clean = {n: prose(120, n) for n in range(20, 100)} | {100: prose(100_000, 100)}
    toxic = {n: f"dimwit {prose(80, n)} dimwit" for n in range(20)}
    toxic[200] = f"d1mw1t {prose(80, 200)}, d i m w i t"
    duplicates = {300: clean[20], 301: f"{clean[21]} and more"}
    prefix = prose(100, 400)
    overlaps = {
        400: f"{prefix} {prose(60, 22)}",
        401: f"{prose(55, 23)} {prose(55, 24)}",
    }
    sf_dir = corpus(
        [*sorted((clean | toxic | duplicates | overlaps).items()), *EDGE_CASE_ROWS],
        toxic,
    )
    chunks = corpus_pipeline.run(spark, sf_dir, out).collect()

    def read_stage(stage):
        df = spark.read.parquet((out / stage).path)
        assert df.schema == spark.read.parquet(f"{sf_dir}/documents.parquet").schema
        return {row.doc_id: row for row in df.collect()}

    assert set(read_stage("toxicity")) == {
        None,
        *EDGE_CASE_TEXTS,
        *clean,
        *duplicates,
        *overlaps,
    }
    assert set(read_stage("jaccard_join")) == {*EDGE_CASE_TEXTS, *clean, *overlaps}
    final = read_stage("substring_dedup")
    texts = EDGE_CASE_TEXTS | clean | {400: f"{prefix} "}
    assert {doc_id: row[1:] for doc_id, row in final.items()} == {
        doc_id: (text, None, len(text or ""), "many", "yes")
        for doc_id, text in texts.items()
    }
    packed_ids = defaultdict(list)
    for chunk in sorted(chunks):
        packed_ids[chunk.doc_id] += chunk.ids
    assert packed_ids == reference_token_ids(
        BYTE_VOCABULARY, texts, corpus_pipeline.END_OF_TEXT
    )


def test_empty_input(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).collect() == []


def test_interrupted_run_resumes_and_completed_run_restarts(
    spark, corpus, out, monkeypatch
):
    def make_stage(name):
        def drop_matching_text(spark, docs, sf_dir, stop=0):
            started_stages.append(name)
            if stop:
                raise InterruptedError
            return docs.filter(docs.text != name)

        return name, drop_matching_text

    started_stages = []
    sf_dir = corpus(list(enumerate("abcd")), [])
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, sf_dir, out, task_sizes={"b": {"stop": 1}})
    for _ in range(2):
        assert [
            row.text for row in corpus_pipeline.run(spark, sf_dir, out).collect()
        ] == ["d"]
    assert "".join(started_stages) == "ab" + "bc" + "abc"
