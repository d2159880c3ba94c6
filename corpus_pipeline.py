"""Four-stage pipeline from raw documents to packed training sequences, checkpointed per stage.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the columns of ``documents``, regardless of their names. Every
stage processes text of any length without truncation and returns empty output for empty input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.llm.jaccard_join import drop_near_duplicates
from percase.llm.packing import pack_documents
from percase.llm.queries import BYTE_VOCABULARY, TOXICITY_THRESHOLD, read_table
from percase.llm.substring_dedup import remove_repeated_passages
from percase.llm.tokenizing import vocabulary_path
from percase.llm.toxicity import train_toxicity_model
from percase.storage.commits import CommitLog
from percase.storage.folders import Output, resolve_output_folder, save_table

# Token ID of <|endoftext|> in the byte-level vocabulary.
END_OF_TEXT = 50256


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str, **task_sizes: int
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Clusters use a Jaccard similarity threshold of 0.8 on 5-word shingles. Texts with no words never
    match and are kept. The output has one row per ID and no null IDs.
    """
    return drop_near_duplicates(docs, 5, 0.8, **task_sizes).to(docs.schema)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, **task_sizes: int
) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document and update ``n_chars``.

    Documents with every word removed are dropped. Documents with nothing removed, including those
    that had no words, are unchanged.
    """
    input_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("original")
    )
    deduped = remove_repeated_passages(input_df, 50, **task_sizes)
    is_changed = F.col("n_removed") > 0
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(
            F.col("original.n_chars")
        ),
    }
    columns = [
        updates.get(name, F.col("original")[name]).alias(name) for name in docs.columns
    ]
    return deduped.filter(~is_changed | (F.col("n_removed") < F.col("n_words"))).select(
        columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token IDs and its position in a 1,024-token sequence.

    Null or empty text produces only the end-of-text token.
    """
    return pack_documents(docs, vocabulary_path(BYTE_VOCABULARY), END_OF_TEXT, 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: Output = None,
    *,
    task_sizes: Mapping[str, Mapping[str, int]] | None = None,
    recompute: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, saving each result under its stage name in ``output``.

    An interrupted run in the same directory resumes from the first incomplete stage unless
    ``recompute`` is set. ``task_sizes`` maps stage names to keyword arguments for task sizing.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = resolve_output_folder(spark, output)
    log = CommitLog(output_dir)
    completed = log.last().get("finished", [])
    if (
        recompute
        or log.last().get("source") != str(sf_dir)
        or len(completed) == len(STAGES)
    ):
        completed = []
        log.append({"source": str(sf_dir), "finished": completed})
    for name, stage in STAGES:
        if name in completed:
            docs = spark.read.parquet((output_dir / name).path)
            continue
        result = stage(spark, docs, sf_dir, **(task_sizes or {}).get(name, {}))
        docs = save_table(result, output_dir / name)
        completed = [*completed, name]
        log.append({"source": str(sf_dir), "finished": completed})
    return docs
