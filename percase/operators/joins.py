"""Join helpers for handling data skew and validating join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from percase.functions.numbers import sum_columns
from percase.operators.sizing import fits_broadcast

# Keys ranked beyond this hold under 0.1% of the rows each and are left to Spark's skew join handling.
MAX_HOT_KEYS = 1_000
# Fraction of rows sampled to detect hot keys. The join itself still processes every row.
HOT_KEY_SAMPLE_FRACTION = 0.01
SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its star join options.

    Attributes:
        rows: The dimension data: a unique join key and the columns that the join adds.
        key: The name of the join key on both sides.
        how: The join type, which determines whether unmatched fact rows are dropped or kept.
        keep_key: Whether to keep the key column after the join.
        bounded: Whether the size is independent of data volume, as for a calendar. If so, the size
            check is skipped.
        narrows_scan: Whether the dimension covers only a range of keys, such as a date range. An
            inner join then pushes that range down to the fact scan to enable file skipping.
        few_values: Whether the added columns have bounded cardinality, such as main site codes.
        hot: The fact table's hot keys, if known. They cannot be detected on a stream.
        is_small: Whether the dimension can be broadcast. Set by :func:`resolve_dimension_stats`.
        key_range: The min and max key to push down, if any. Set by :func:`resolve_dimension_stats`.
    """

    rows: DataFrame
    key: str
    how: Literal["inner", "left"] = "inner"
    keep_key: bool = False
    bounded: bool = False
    narrows_scan: bool = False
    few_values: bool = False
    hot: tuple | None = None
    is_small: bool | None = None
    key_range: tuple | None = None

    @property
    def added(self) -> list[str]:
        """The non-key columns that the join adds."""
        return [name for name in self.rows.columns if name != self.key]


def star_join(
    fact: DataFrame,
    dimensions: Sequence[Dimension],
    additive: Sequence[str] = (),
    few_values: Sequence[str] = (),
) -> DataFrame:
    """Join a fact table to its dimensions, in order.

    Dimensions within the session's broadcast threshold are broadcast to avoid shuffling the fact
    table. Larger ones use a shuffle join with hot keys salted. ``additive`` lists the columns that
    the caller will only sum. They are pre-aggregated by all other columns before the last shuffle
    join, when the fewest grouping keys remain. ``few_values`` lists the fact columns with bounded
    cardinality.
    """
    dimensions = resolve_dimension_stats(dimensions)
    for dimension in dimensions:
        if dimension.key_range:
            fact = fact.filter(F.col(dimension.key).between(*dimension.key_range))
    shuffle_keys = [dim.key for dim in dimensions if not dim.is_small]
    low_cardinality_cols = {
        name
        for dim in dimensions
        if dim.bounded or dim.few_values
        for name in dim.added
    }
    low_cardinality_cols.update(few_values)

    joined = fact
    for dimension in dimensions:
        if dimension.key in shuffle_keys:
            additive_cols = additive if dimension.key == shuffle_keys[-1] else ()
            joined = _shuffle_join(
                joined, dimension, additive_cols, fact, low_cardinality_cols
            )
        else:
            joined = joined.join(
                F.broadcast(dimension.rows), dimension.key, dimension.how
            )
        if not dimension.keep_key:
            joined = joined.drop(dimension.key)
    return joined


def resolve_dimension_stats(dimensions: Sequence[Dimension]) -> list[Dimension]:
    """Populate ``is_small`` and ``key_range`` where unresolved, so a stream computes them once."""

    def resolve(dim: Dimension) -> Dimension:
        can_prune = dim.narrows_scan and dim.how == "inner"
        key_range = (
            tuple(dim.rows.agg(F.min(dim.key), F.max(dim.key)).head())
            if can_prune
            else None
        )
        return replace(
            dim, is_small=dim.bounded or fits_broadcast(dim.rows), key_range=key_range
        )

    return [resolve(dim) if dim.is_small is None else dim for dim in dimensions]


def _shuffle_join(
    rows: DataFrame,
    dimension: Dimension,
    additive_cols: Sequence[str],
    fact: DataFrame,
    low_cardinality_cols: set[str],
) -> DataFrame:
    key = dimension.key
    if additive_cols:
        grain = [name for name in rows.columns if name not in additive_cols]
        rows = rows.groupBy(grain).agg(*sum_columns(*additive_cols))
        # Skip hot key detection and salting if pre-aggregation leaves few rows for every key.
        if set(grain) <= {key, *low_cardinality_cols}:
            return rows.join(dimension.rows, key, dimension.how)
    if (hot_keys := dimension.hot) is None:
        # Detect hot keys on the original fact table to avoid recomputing the earlier joins.
        hot_keys = find_hot_keys(fact if key in fact.columns else rows, key)
    return salted_join(rows, dimension.rows, key, hot_keys, dimension.how)


def find_hot_keys(rows: DataFrame, key: str, parts: int | None = None) -> list:
    """Return the keys that would each fill at least half of an average partition.

    ``parts`` is the partition count and defaults to the number of shuffle partitions. Uses a
    frequent-items sketch in a single pass over the sampled key column, without shuffling rows.
    """
    top_keys = F.call_function("approx_top_k", key, F.lit(MAX_HOT_KEYS))
    sample = (
        rows.select(key)
        .filter(F.col(key).isNotNull())
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    )
    sample_size, key_counts = sample.agg(F.count("*"), top_keys).head()
    threshold = sample_size / (2 * (parts or _shuffle_partitions(rows)))
    return [value for value, count in key_counts if count >= threshold]


def salted_join(
    left: DataFrame, right: DataFrame, key: str, hot: Sequence, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting ``hot`` and null keys to spread left rows across tasks.

    Only right rows with hot keys are replicated. The salt comes from the input partition ID rather
    than a random number, so a task retried after executor loss sends each row to the same partition.
    """
    salts = _shuffle_partitions(left)
    replicated = with_all_salts(right, key, hot, salts)
    return (
        with_salt(left, key, hot, salts)
        .join(replicated, [key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def with_salt(rows: DataFrame, key: str, hot: Sequence, salts: int) -> DataFrame:
    """Salt the skewed side of a join: a partition-based salt for hot and null keys, otherwise 0."""
    needs_salt = F.col(key).isin(list(hot)) | F.col(key).isNull()
    return rows.withColumn(
        SALT_COLUMN, F.when(needs_salt, F.spark_partition_id() % salts).otherwise(0)
    )


def with_all_salts(rows: DataFrame, key: str, hot: Sequence, salts: int) -> DataFrame:
    """Replicate hot key rows once per salt for a salted join. All other rows get salt 0."""
    max_salt = F.when(F.col(key).isin(list(hot)), salts - 1).otherwise(0)
    return rows.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def require_unique(rows: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Return the same rows with a lazy check that fails the job on duplicate keys.

    The check is a filter in the query plan, so it needs no extra pass and cannot be optimized away.
    """
    values = [F.first(name).alias(name) for name in rows.columns if name not in keys]
    message = F.concat(
        F.lit(f"{table_name} repeats the key "), F.struct(*keys).cast("string")
    )
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_copies"), *values)
        .filter(F.assert_true(F.col("_copies") == 1, message).isNull())
        .select(rows.columns)
    )


def validated_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    table_name: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run a left join that fails on duplicate keys in ``right`` instead of fanning out.

    With ``null_safe``, null key values match each other.
    """
    unique_right = require_unique(right, keys, table_name)
    if not null_safe:
        return left.join(unique_right, list(keys), "left")
    # Join on a struct, because struct equality treats null fields as equal.
    left, unique_right = (
        df.withColumn("_key", F.struct(*keys)) for df in (left, unique_right)
    )
    return left.join(unique_right.drop(*keys), "_key", "left").drop("_key")


def zero_fill_spine(
    spine: DataFrame, df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Left join ``df`` onto the spine and fill missing measures with 0."""
    return spine.join(df, spine.columns, "left").fillna(0, list(measures))


def build_dense_grid(
    df: DataFrame,
    period: str,
    member: str,
    members: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Build a zero-filled grid of every observed period and each listed member found in ``df``.

    ``members`` bounds the rows per period, so no cross join is needed. ``df`` is read three times
    and should be materialized or cheap to recompute.
    """
    spine = (
        df.select(period)
        .distinct()
        .withColumn(member, F.explode(F.lit(list(members))))
        .join(df.select(member).distinct(), member, "left_semi")
    )
    return zero_fill_spine(spine.select(period, member), df, measures)


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
