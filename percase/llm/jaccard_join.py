"""Exact Jaccard similarity self-join on word shingles, using multiple prefix filters.

Two sets that meet the threshold share a token in their *prefixes* under any global token ordering.
This module uses several orderings. Each sorts rare shingles first and breaks ties with a different
hash, and a candidate pair is verified only if its prefixes overlap under all of them.

1. Count all shingles. A document whose prefixes contain only shingles unique to it cannot match,
   which prunes most of a corpus. Identical sets are deduplicated to one canonical document.
2. Compare each set with a few pivots. This connects most near-duplicate clusters, regardless of
   size, with work linear in the cluster size.
3. Compare the remaining candidates that could connect two components, block by block. Each task
   returns only a spanning forest of the links it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.functions.text import named
from percase.llm.components import find_component_roots
from percase.llm.corpus import deduplicate_documents
from percase.llm.occurrences import OCCURRENCES_PER_TASK
from percase.llm.scratch import ScratchDir, stored
from percase.llm.set_blocks import partition_into_tiles, enough_links, find_all_links
from percase.llm.shingle_sets import (
    JaccardThreshold,
    build_candidate_sets,
    count_distinct_shingles,
)

BLOCK_SHINGLES = 1 << 19


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    orders: int = 3,
    block_shingles: int = BLOCK_SHINGLES,
    shingles_per_task: int = OCCURRENCES_PER_TASK,
) -> DataFrame:
    """Find the connected components of the document similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Two documents are linked if their shingle sets have Jaccard similarity of at least ``threshold``.
    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by hash.
    A text with fewer than ``shingle_words`` words is a single shingle. Null or blank texts have
    empty sets and never match; long texts are not truncated. Other columns are ignored. Rows with
    a null id are dropped, and duplicate ids keep the maximum text. Empty input returns no rows.

    The keyword-only arguments tune performance and do not affect the result.
    """
    spark = docs.sparkSession
    bar = JaccardThreshold.of(threshold)
    corpus = deduplicate_documents(docs)
    with ScratchDir(spark) as wide_scratch, ScratchDir(
        spark, narrow_rows=corpus.count
    ) as scratch:
        sizes = scratch.store(count_distinct_shingles(corpus.rows, shingle_words))
        sets = build_candidate_sets(
            corpus.rows, sizes, shingle_words, bar, orders, shingles_per_task
        )
        sets = wide_scratch.store(sets)
        members = _with_canonical_doc_id(sets, scratch)
        distinct = members.filter(F.col("doc_id") == F.col("first"))

        pivot_links = _landmark_links(distinct, sets, bar, shingles_per_task, scratch)
        pivot_roots = find_component_roots(pivot_links, scratch)
        tiles = partition_into_tiles(
            _resolve_roots(distinct, pivot_roots),
            sets,
            bar,
            orders,
            block_shingles,
            scratch,
        )
        tile_roots = find_component_roots(enough_links(tiles, bar), scratch)

        components = _resolve_roots(_resolve_roots(members, pivot_roots), tile_roots)
        return stored(_label_documents(sizes, components, "component_id"))


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    orders: int = 3,
    block_shingles: int = BLOCK_SHINGLES,
    shingles_per_task: int = OCCURRENCES_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct sets, as defined in :func:`find_similarity_components`.

    Returns the pairs (``one``, ``other``, ``similarity``) and the class members (``doc_id``,
    ``n_shingles``, ``class_id``), where ``class_id`` is the smallest id with an identical set. The
    pair count is quadratic in near-duplicate cluster size, so prefer components where possible.
    """
    spark = docs.sparkSession
    bar = JaccardThreshold.of(threshold)
    corpus = deduplicate_documents(docs)
    with ScratchDir(spark) as wide_scratch, ScratchDir(
        spark, narrow_rows=corpus.count
    ) as scratch:
        sizes = scratch.store(count_distinct_shingles(corpus.rows, shingle_words))
        sets = build_candidate_sets(
            corpus.rows, sizes, shingle_words, bar, orders, shingles_per_task
        )
        sets = wide_scratch.store(sets)
        members = _with_canonical_doc_id(sets, scratch)
        distinct = members.filter(F.col("doc_id") == F.col("first"))
        tiles = partition_into_tiles(
            distinct, sets, bar, orders, block_shingles, scratch
        )
        return stored(find_all_links(tiles, bar)), stored(
            _label_documents(sizes, members, "class_id")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, **task_sizes: int
) -> DataFrame:
    """Keep the lowest-id document in each component from :func:`find_similarity_components`.

    All input columns are preserved.
    """
    unique_docs = deduplicate_documents(docs).rows
    components = find_similarity_components(
        unique_docs, shingle_words, threshold, **task_sizes
    )
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    return unique_docs.join(duplicates, "doc_id", "left_anti").select(
        *map(named, unique_docs.columns)
    )


def _with_canonical_doc_id(sets: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Drop the tokens and add ``first``, the smallest document id with an identical set."""
    canonical_ids = sets.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    members = sets.join(scratch.store(canonical_ids), "fingerprint")
    return scratch.store(
        members.select("doc_id", "first", "size", "unshared", "landmarks")
    )


def find_pivot_candidates(
    distinct: DataFrame, share_shingles: int, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Pair each set with the *pivot* (most representative set) of each of its landmarks.

    A large near-duplicate cluster has a single pivot, so pairs are salted into buckets of about
    ``share_shingles`` shingles to avoid skew. Returns the pairs (``doc_id``, ``pivot`` and the
    salt, ``share``) and the bucket count per pivot (``pivot``, ``shares``).
    """
    doc_landmarks = distinct.withColumn("landmark", F.explode("landmarks"))
    landmarks = doc_landmarks.groupBy("landmark").agg(
        F.min(F.struct("unshared", "doc_id"))["doc_id"].alias("pivot"),
        F.when(F.count("*") > 1, F.ceil(F.sum("size") / share_shingles)).alias(
            "shares"
        ),
    )
    landmarks = scratch.store(landmarks.dropna())
    pairs = (
        doc_landmarks.join(landmarks, "landmark")
        .filter(F.col("doc_id") != F.col("pivot"))
        .groupBy("doc_id", "pivot")
        .agg(F.pmod(F.xxhash64("doc_id"), F.max("shares")).alias("share"))
    )
    return pairs, landmarks.groupBy("pivot").agg(F.max("shares").alias("shares"))


def _landmark_links(
    distinct: DataFrame,
    sets: DataFrame,
    bar: JaccardThreshold,
    share_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the pairs from :func:`find_pivot_candidates` that meet the similarity threshold.

    Each pivot's tokens are shuffled once per salt bucket.
    """
    pairs, pivots = find_pivot_candidates(distinct, share_shingles, scratch)
    set_structs = sets.select("doc_id", F.struct("size", "tokens", "prefixes"))
    pivot_sets = pivots.join(set_structs.toDF("pivot", "a"), "pivot")
    pivot_sets = pivot_sets.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    pairs = pairs.join(set_structs.toDF("doc_id", "b"), "doc_id").join(
        pivot_sets, ["pivot", "share"]
    )
    prefixes_overlap = F.forall(
        F.zip_with("a.prefixes", "b.prefixes", F.arrays_overlap), lambda x: x
    )
    overlap = F.size(F.array_intersect("a.tokens", "b.tokens")).cast("long")
    is_similar = F.when(
        prefixes_overlap, bar.is_met(overlap, F.col("a.size"), F.col("b.size"))
    )
    return pairs.filter(is_similar).select("doc_id", "pivot")


def _resolve_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace ``first`` with its component root, if it has one."""
    joined = df.join(roots.withColumnRenamed("node", "first"), "first", "left")
    return joined.withColumn("first", F.coalesce("root", "first")).drop("root")


def _label_documents(sizes: DataFrame, members: DataFrame, label_col: str) -> DataFrame:
    return sizes.join(members.select("doc_id", "first"), "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", "doc_id").alias(label_col),
    )
