"""As-of join: point-in-time lookup of each row against a changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.skew import Sample
from ridelens.operators.timeline import Timeline, running_max

_VERSION, _PROBE = 0, 1


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    output_col: str,
    *,
    unique_keys: bool = False,
    like: Sample | None = None,
    versions_like: Sample | None = None,
) -> DataFrame:
    """Add the struct ``output_col`` to ``df``, holding the version of each row's ``key`` in effect at its ``ts``.

    The match is the latest version at or before the row's ``ts``, with ties broken by the highest
    ``seq``, or null if there is none. Both inputs must have ``key``, ``ts`` and a unique ``seq``.

    The inputs are unioned into one timeline and the latest version is forward-filled. The cost therefore
    scales with the sum of their sizes, rather than the product that a range join incurs on a hot key.

    Set ``unique_keys`` if ``df`` has one row per key, so that only ``versions`` is sampled for skew.
    ``like`` is a precomputed sample of the key, ``ts`` and ``seq`` of ``df``. With either option, ``df``
    is read only once. ``versions_like`` is the equivalent sample of ``versions``, used only with ``like``.
    """
    value_cols = [name for name in versions.columns if name not in (key, "ts", "seq")]
    changes = versions.filter(F.col(key).isNotNull()).select(
        key,
        "ts",
        "seq",
        F.lit(_VERSION).alias("_side"),
        F.struct("ts", "seq", *value_cols).alias("_version"),
    )
    combined = df.withColumn("_side", F.lit(_PROBE)).unionByName(
        changes, allowMissingColumns=True
    )
    order = ["ts", "_side", "seq"]
    if like is not None:
        changes_or_sample = (
            versions_like.with_constant("_side", _VERSION) if versions_like else changes
        )
        like = like.with_constant("_side", _PROBE).including(
            changes_or_sample, [key], order
        )
    timeline = Timeline.of(
        combined, [key], order, like=changes if unique_keys else like
    )
    forward_filled = timeline.running(
        F.col("_side") == _VERSION, **{output_col: running_max("_version")}
    ).rows
    return forward_filled.filter(F.col("_side") == _PROBE).select(
        *df.columns, output_col
    )
