"""Find differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_measures(
    keys: Sequence[str],
    measures: Sequence[str],
    tolerance: float,
    **versions: DataFrame,
) -> DataFrame:
    """Return a row per key and ``measure`` where two versions differ by more than ``tolerance``.

    Each version's value column is named after its keyword argument. A missing row is treated as
    null. A null differs from any number, and two nulls are equal.
    """
    left_df, right_df = (
        df.unpivot(list(keys), list(measures), "measure", name)
        for name, df in versions.items()
    )
    left_col, right_col = map(F.col, versions)
    differs = (left_col.isNull() != right_col.isNull()) | (
        F.abs(left_col - right_col) > tolerance
    )
    return left_df.join(right_df, [*keys, "measure"], "full").filter(differs)
