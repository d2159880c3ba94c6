"""Input preparation for operators that compare documents with each other."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Corpus(NamedTuple):
    """A DataFrame with unique IDs, along with its row count and total size."""

    rows: DataFrame
    count: int
    size: int


def deduplicate_documents(docs: DataFrame) -> Corpus:
    """Deduplicate by ``doc_id``, measuring size in bytes of ``text``. See :func:`deduplicate_rows`."""
    return deduplicate_rows(docs, "doc_id", "text", F.octet_length("text"))


def deduplicate_rows(
    df: DataFrame, key_col: str, content_col: str, row_size: Column
) -> Corpus:
    """Drop rows with a null key and keep the row with the greatest ``content_col`` value per key.

    The content is only shuffled if there are duplicate keys.
    """
    df = df.filter(F.col(key_col).isNotNull())
    sizes = df.select(F.col(key_col).alias("key"), row_size.alias("size"))
    key_stats = sizes.groupBy("key").agg(
        F.count("*").alias("rows"), F.max("size").alias("size")
    )
    key_count, max_rows_per_key, total_size = key_stats.agg(
        F.count("*"), F.max("rows"), F.sum("size")
    ).head()
    if key_count and max_rows_per_key > 1:
        row_struct = F.struct("*")
        max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct)))
        df = (
            df.groupBy(F.col(key_col).alias("key"))
            .agg(max_row.alias("row"))
            .select("row.*")
        )
    return Corpus(df, key_count, total_size or 0)


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
