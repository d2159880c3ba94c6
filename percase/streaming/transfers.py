"""Match transfer headers and detail lines that arrive in separate streams."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from percase.functions.numbers import sum_columns_or_zero
from percase.operators.network import RECEIVER, SENDER
from percase.plans.shipments import SHIPMENT_KEY, TRANSFER_AMOUNTS, transfer_amounts
from percase.session import run_concurrently
from percase.sources.tables import Source, Tables
from percase.storage.folders import Output
from percase.storage.versioned import VersionedTable
from percase.streaming.run import REPLAY_FEED, Feed, StreamRun

# Shipment numbers are sequential, so a batch spans only a few blocks of 2 ** 20 numbers.
BLOCK_BITS = 20
SEGMENTS = 1_024


def stream_transfer_match(
    spark: SparkSession, source: Source, output: Output = None, feed: Feed = REPLAY_FEED
) -> DataFrame:
    """Update each shipment's received cases as its header and detail lines arrive.

    Either side can arrive arbitrarily late, so a stream-stream join would have to keep every line
    in state indefinitely. Instead, both streams are merged into one row per shipment. Maintains
    ``stream_transfer_match/table``.
    """
    run = StreamRun(spark, source, output, "stream_transfer_match", feed)
    table = VersionedTable(
        run.folder / "table",
        "reference_number bigint, match_state string, ship_date int, from_warehouse string, "
        "to_warehouse string, line_count bigint, transfer_cases double",
        F.pmod(F.shiftright(SHIPMENT_KEY, BLOCK_BITS), SEGMENTS),
    )

    def combine(df: DataFrame) -> DataFrame:
        match_state = (
            F.when(F.every(F.col("match_state") == "no_header"), "no_header")
            .when(F.sum("line_count") > 0, "matched")
            .otherwise("no_lines")
        )
        # Each shipment has one header, so max() returns a header column's only non-null value.
        header_aggs = [
            F.max(name).alias(name) for name in ("ship_date", SENDER, RECEIVER)
        ]
        sum_aggs = sum_columns_or_zero(*TRANSFER_AMOUNTS)
        return df.groupBy(SHIPMENT_KEY).agg(
            match_state.alias("match_state"), *header_aggs, *sum_aggs
        )

    def apply_batch(tables: Tables, batch_id: int) -> None:
        headers_df = tables["transfer_header"].withColumn(
            "match_state", F.lit("no_lines")
        )
        lines_df = transfer_amounts(tables["transfer_detail"]).withColumn(
            "match_state", F.lit("no_header")
        )
        table.merge(
            batch_id,
            headers_df.unionByName(lines_df, allowMissingColumns=True),
            combine,
        )

    table_names = ["transfer_header", "transfer_detail"]
    streams = run_concurrently(
        spark, *[partial(run.open, name) for name in table_names]
    )
    run.consume(apply_batch, **dict(zip(table_names, streams, strict=True)))
    return table.read()
