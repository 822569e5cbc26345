"""Row selection: deduplicate to the first or last row per key, or flag the first row overall.

Map-side partial aggregation means a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key. Null is treated as a regular key value."""
    return _select_row_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the row with the largest ``order`` for each key. Null is treated as a regular key value."""
    return _select_row_per_key(df, keys, order, F.max_by)


def mark_first(df: DataFrame, flag_col: str, *order: Column | str) -> DataFrame:
    """Add the boolean ``flag_col``, true for the row with the smallest ``order``, which must be unique."""
    sort_key = F.struct(*order)
    return df.withColumn(flag_col, sort_key == df.agg(F.min(sort_key)).scalar())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = order[0] if len(order) == 1 else F.struct(*order)
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), sort_key).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
