"""Run each operator on a folder of Parquet tables with production settings.

Each query returns a report in which output texts or ids are replaced by checksums, so that two runs
can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.llm.block_search import exact_top_k
from percase.llm.conversation_repair import Repairs
from percase.llm.digests import EMPTY_SHA256, id_list_sha256, concat_sha256
from percase.llm.jaccard_join import find_similarity_components
from percase.llm.packing import pack_documents
from percase.llm.prefix_forest import approximate_neighbours
from percase.llm.prefix_trie import PrefixTrie
from percase.llm.sentence_pieces import encode_pieces, decode_pieces
from percase.llm.sharding import assign_kd_shards
from percase.llm.substring_dedup import remove_repeated_passages
from percase.llm.suffix_dedup import remove_repeated_bytes
from percase.llm.token_counts import count_tokens
from percase.llm.token_store import write_token_store
from percase.llm.tokenizing import checksums, ids_crc32, vocabulary_path
from percase.llm.toxicity import train_toxicity_model

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.3

# Vector searches use every row whose id is a multiple of this as a query.
QUERY_STRIDE = 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def get_report_sql(report: Callable[..., DataFrame]) -> str:
    """Return a report's equivalent DuckDB query over the same tables. Not every report has one."""
    return (files(__package__) / "sql" / f"{report.__name__}.sql").read_text(
        encoding="utf-8"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards of near-equal byte size by language, source and length."""
    docs = read_table(spark, folder, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    shards = assign_kd_shards(
        docs.withColumn("text_crc32", checksum),
        ["lang", "source", "n_chars"],
        shards=8,
        carry=["text_crc32"],
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "split_group",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query vector's approximate top 20 inner products using the LSH forest."""
    vectors = read_table(spark, folder, "embeddings")
    return approximate_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), 20
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity_model(docs, labels.filter(~held_out))
    score = model.score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics after removing 100-byte substrings that occur earlier."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"), 100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, vocab_dir: str | None = None
) -> DataFrame:
    """Report each document chunk's position in packed sequences of 1,024 byte-level tokens."""
    docs = read_table(spark, folder, "documents")
    vocab_path = vocabulary_path(BYTE_VOCABULARY, vocab_dir)
    return pack_documents(docs, vocab_path, 0, 1024, convert_ids=checksums).select(
        "doc_id",
        "start",
        "length",
        F.col("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics after removing 50-word windows seen in earlier documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(docs, 50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents at a Jaccard threshold of 0.9 on 3-word shingles."""
    return find_similarity_components(read_table(spark, folder, "documents"), 3, 0.9)


def stored_tokens(
    spark: SparkSession, folder: str, vocab_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and report each one as it is read back."""
    docs = read_table(spark, folder, "documents")
    store = write_token_store(
        docs, vocabulary_path(WORD_VOCABULARY, vocab_dir), end_id=1
    )
    digests = store.tokens().select(
        "doc_id", ids_crc32(F.col("ids")).alias("ids_crc32")
    )
    return (
        store.index()
        .join(digests, "doc_id")
        .select("doc_id", "start", "n_tokens", "ids_crc32")
    )


def sentence_piece_ids(
    spark: SparkSession, folder: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = vocabulary_path(PIECE_VOCABULARY, vocab_dir)
    text = F.col("text")
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id", "text", encode_pieces(text, model_path).alias("ids")
    ).select(
        "doc_id",
        F.zeroifnull(F.array_size("ids")).cast("long").alias("n_tokens"),
        "ids",
        decode_pieces(F.col("ids"), model_path).eqNullSafe(text).alias("round_trip"),
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find each query vector's exact top 20 inner products, with components quantized to 1/64."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_top_k(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), 20, scale=64
    )


def document_token_counts(
    spark: SparkSession, folder: str, vocab_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag documents over 512 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocab_path = vocabulary_path(BYTE_VOCABULARY, vocab_dir)
    return count_tokens(docs, vocab_path, limit=512).drop("text")


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each trie node with a checksum of the ids ending there. A byte counts as one token."""
    return trie.nodes.join(
        id_list_sha256(trie.ends, "node", "conv_id"), "node", "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )


def repair_report(repairs: Repairs) -> DataFrame:
    """Report each conversation's violations and edits, with a checksum of its repaired lines."""
    lines = F.transform(
        "turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    parts = repairs.segments.filter(F.size("turns") > 0).withColumns(
        {"part": F.col("segment"), "text": F.array_join(lines, "\n")}
    )
    digests = concat_sha256(parts.filter(~F.col("is_whole")), "conv_id", "\n").union(
        parts.filter("is_whole").select("conv_id", F.sha2("text", 256))
    )
    report = (
        repairs.report().join(digests, "conv_id", "left").fillna(EMPTY_SHA256, "sha256")
    )
    return report.withColumnRenamed("sha256", "repaired_sha256")
