"""Forward fill and lookback operations over row sequences too large for one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from percase.operators.ordering import top_per_group


@dataclass(frozen=True)
class SegmentedScan:
    """Window scans over each ``sequence``, ordered by the ``split`` and then ``place`` columns.

    Each scan has two levels. The first window runs within each split, which bounds its size. The
    second runs over one summary row per split to carry values into later splits. The input is
    read twice, so it should be materialized, and it is shuffled once, by split.
    """

    sequence: str
    split: str
    place: str

    @property
    def split_key(self) -> list[str]:
        """The columns that uniquely identify a split."""
        return [self.sequence, self.split]

    @property
    def within_split(self) -> WindowSpec:
        """An ordered window over the rows of each split."""
        return Window.partitionBy(*self.split_key).orderBy(self.place)

    @property
    def across_splits(self) -> WindowSpec:
        """An ordered window over the splits of each sequence. Expects one row per split."""
        return Window.partitionBy(self.sequence).orderBy(self.split)

    def by_split(self, df: DataFrame) -> DataFrame:
        """Repartition by split key ahead of a per-split window.

        The partition count is explicit because Spark would otherwise coalesce partitions by byte
        size, which understates the work for text that has yet to be parsed.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(num_partitions, *self.split_key)

    def forward_fill(self, df: DataFrame, value_col: str) -> DataFrame:
        """Fill each null with the last non-null value at any distance. Leading nulls remain."""
        with_previous = self.with_last_before(df, value_col, "_before")
        return with_previous.withColumn(
            value_col, F.coalesce(value_col, "_before")
        ).drop("_before")

    def with_last_before(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the last non-null ``value_col`` among all preceding rows."""
        scanned = self.by_split(df).withColumn(
            output_col, _previous_non_null(value_col, self.within_split)
        )
        last_in_split = F.max_by(
            value_col, F.when(F.col(value_col).isNotNull(), F.col(self.place))
        )
        carryover = _previous_non_null(last_in_split, self.across_splits).alias(
            "_carried"
        )
        joined = scanned.join(df.groupBy(self.split_key).agg(carryover), self.split_key)
        return joined.withColumn(output_col, F.coalesce(output_col, "_carried")).select(
            scanned.columns
        )

    def with_preceding(
        self, df: DataFrame, value_col: str, count: int, output_col: str
    ) -> DataFrame:
        """Add an array of the values in the preceding ``count`` rows. Values must be non-null."""
        lookback_window = self.within_split.rowsBetween(-count, -1)
        scanned = self.by_split(df).withColumn(
            output_col, F.collect_list(value_col).over(lookback_window)
        )
        tail_rows = top_per_group(
            df, self.split_key, [F.desc(self.place)], count, "_rank"
        )
        indexed_value = F.struct(self.place, F.col(value_col).alias("_value"))
        tail_values = F.sort_array(F.collect_list(indexed_value))["_value"]
        tails = tail_rows.groupBy(self.split_key).agg(tail_values.alias("_carried"))
        prior_tails = F.collect_list("_carried").over(
            self.across_splits.rowsBetween(-count, -1)
        )
        joined = scanned.join(
            tails.withColumn("_carried", F.flatten(prior_tails)), self.split_key
        )
        preceding_values = F.reverse(
            F.slice(F.reverse(F.concat("_carried", output_col)), 1, count)
        )
        return joined.withColumn(output_col, preceding_values).select(scanned.columns)


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Restrict the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _previous_non_null(value: Column | str, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(preceding_rows_frame(window))
