"""Matching a batch of rows against a stored table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.picks import first_per_key

MAX_BROADCAST_KEYS = 2_000_000


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``rows`` by the keys in ``lookup`` using a null-safe semi join, or anti join with ``how="anti"``."""
    lookup_keys = lookup.select(*[F.col(key).alias(f"_wanted_{key}") for key in keys])
    return rows.join(
        lookup_keys,
        [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys],
        how,
    )


def get_new_rows(
    incoming: DataFrame, stored: DataFrame, key: str, order: str = "seq"
) -> DataFrame:
    """Return the first incoming row for each non-null ``key`` not yet in ``stored``, for an insert-only merge.

    The stored keys are first filtered to the incoming ones. For a small batch this only scans
    one column, whereas a direct anti join would shuffle the whole table.
    """
    keyed_rows = incoming.filter(F.col(key).isNotNull())
    existing_keys = stored.select(key).join(
        keyed_rows.select(key).distinct(), key, "semi"
    )
    return (
        first_per_key(keyed_rows, [key], order)
        .join(existing_keys, key, "anti")
        .select(*incoming.columns)
    )


def prefilter_by_keys(
    df: DataFrame, key: str, wanted: DataFrame, key_count: int | None = None
) -> DataFrame:
    """Return a superset of the rows in ``df`` whose ``key`` is in the single-column ``wanted``, without a shuffle.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast as 8-byte hashes. Above that, ``df`` is returned unfiltered.
    Triggers a count of ``wanted`` unless ``key_count`` is given.
    """
    if (wanted.count() if key_count is None else key_count) > MAX_BROADCAST_KEYS:
        return df
    key_hashes = wanted.select(F.xxhash64(*wanted.columns).alias("_wanted"))
    return df.join(F.broadcast(key_hashes), F.xxhash64(key) == F.col("_wanted"), "semi")
