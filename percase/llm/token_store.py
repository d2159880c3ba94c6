"""Store token ids as Parquet list columns, laid out for selective reads.

A store is a folder containing two tables, both sorted by ascending ``doc_id`` across files:

``tokens``
    ``doc_id``, ``n_tokens`` and ``ids``, in row groups and pages of bounded size with page indexes.
``index``
    ``doc_id``, ``n_tokens`` and ``start``, the total token count of all preceding documents. It is
    written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.llm.corpus import deduplicate_documents
from percase.llm.running_totals import with_exclusive_running_total
from percase.llm.scratch import ScratchDir
from percase.llm.tasks import compute_num_partitions
from percase.llm.tokenizing import token_ids
from percase.storage.folders import Location, Output, load_table, resolve_output_folder


@dataclass(frozen=True)
class TokenStoreLayout:
    """Parquet file sizing and encoding options.

    ``encoding`` applies to token ids and is ``dictionary`` or ``delta``; other columns always use
    delta encoding. ``file_text_bytes`` is the target amount of input text per output file.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    file_text_bytes: int = 256 << 20

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store written by :func:`write_token_store`."""

    folder: Location

    def index(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_tokens`` and ``start`` without reading ``ids``."""
        return load_table(
            self.folder / "index", "doc_id long, n_tokens long, start long"
        )

    def tokens(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens`` and ``ids``. ``doc_id`` filters prune files and pages."""
        return load_table(
            self.folder / "tokens", "doc_id long, n_tokens long, ids array<int>"
        )

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids``, clipped to token offsets ``[start, end)``."""
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
        overlapping_df = self.index().filter(
            (F.col("start") < end) & (slice_start < slice_end)
        )
        min_id, max_id = overlapping_df.agg(F.min("doc_id"), F.max("doc_id")).head()
        tokens_df = (
            self.tokens()
            .filter(F.col("doc_id").between(min_id, max_id))
            .drop("n_tokens")
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        joined_df = tokens_df.join(overlapping_df, "doc_id")
        return joined_df.select("doc_id", slice_start.alias("start"), ids.alias("ids"))


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    output: Output = None,
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> TokenStore:
    """Tokenize every text, append ``end_id``, and write the token ids to a new store.

    Null and empty texts produce only ``end_id``, and long texts stay in a single row. Other columns
    are ignored. Rows with a null id are dropped, and duplicate ids are reduced to the row with the
    maximum text. Empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    corpus = deduplicate_documents(docs)
    store = TokenStore(resolve_output_folder(spark, output))
    # Sort before tokenizing: texts are smaller than their token ids, and the sampling pass of range
    # partitioning would otherwise tokenize them twice.
    sorted_df = (
        corpus.rows.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(
            compute_num_partitions(spark, corpus.size, layout.file_text_bytes), "doc_id"
        )
        .sortWithinPartitions("doc_id")
    )
    encoded_df = sorted_df.withColumn(
        "ids", token_ids(F.col("text"), tokenizer_file, end_id)
    )
    tokens_df = encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )
    tokens_df.write.options(**options).parquet((store.folder / "tokens").path)

    with ScratchDir(spark) as scratch:
        counts_df = store.tokens().drop("ids")
        index_df = with_exclusive_running_total(
            counts_df, "start", F.col("n_tokens"), ["doc_id"], scratch
        )
        index_df.orderBy("doc_id").write.options(**options).parquet(
            (store.folder / "index").path
        )
    return store
