"""Skew handling: split hot keys into ordered slices for windows and salted shards for joins.

Both splits are computed from a bounded sample and embedded in the query plan as literals, so a retried
task sends its rows to the same partitions. A poor sample affects load balance but never correctness.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampType

SLICE_COLUMN = "_slice"

ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 16
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 20
MIN_SALTED_ROWS = 50_000

# Bucketizer compares doubles, which represent integers and half-integers exactly up to this limit.
_MAX_EXACT_DOUBLE_INT = 2**52
_LOW_BITS = 12

# Floating-point sums can differ in the last bit on task retry, so salts must not depend on them.
_REPRODUCIBLE_TYPES = (IntegralType, StringType, TimestampType)

Digit = TypeVar("Digit", int, Column)


@dataclass(frozen=True)
class Sample:
    """Sampled key hashes and ordering values, with about ``SAMPLES_PER_SLICE`` rows per slice.

    A sample can be reused for any timeline over the same or similarly distributed data.
    """

    values: pa.Table
    #: Fraction of rows sampled.
    fraction: float = 1.0

    @classmethod
    def draw(
        cls,
        rows: DataFrame,
        key_sets: Iterable[Sequence[str]],
        order: Sequence[str] = (),
        row_count: int | None = None,
        rows_per_slice: int | None = None,
    ) -> Sample:
        """Sample ``rows``. Triggers a count unless ``row_count`` is given.

        The slice count is chosen to bound slice size and to keep all cores busy, with the latter capped at
        the square root of the row count. For wide rows, set ``rows_per_slice`` below the default.
        """
        columns = {
            _hash_sql(keys): F.expr(_hash_sql(keys)) for keys in key_sets if keys
        }
        columns |= dict(zip(order, _sort_key(rows, (), order)))
        row_count = rows.count() if row_count is None else row_count
        if row_count == 0:
            return cls(pa.table({name: [] for name in columns}))
        min_slices = min(
            SLICES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism,
            math.isqrt(row_count),
        )
        slice_count = min(
            MAX_SLICES,
            max(min_slices, math.ceil(row_count / (rows_per_slice or ROWS_PER_SLICE))),
        )
        projected = rows.select(
            *[column.alias(str(index)) for index, column in enumerate(columns.values())]
        )
        fraction = min(1.0, slice_count * SAMPLES_PER_SLICE / row_count)
        return cls(
            projected.sample(fraction=fraction, seed=0)
            .toArrow()
            .rename_columns(list(columns)),
            fraction,
        )

    def with_constant(self, name: str, value: int) -> Sample:
        """Return a copy of this sample with a constant column added."""
        return Sample(
            self.values.append_column(name, pa.repeat(value, len(self.values))),
            self.fraction,
        )

    def including(
        self, rows: DataFrame | Sample, keys: Sequence[str], order: Sequence[str]
    ) -> Sample:
        """Combine this sample with a sample of ``rows``, downsampling to the smaller sampling fraction."""
        samples = [
            self,
            rows if isinstance(rows, Sample) else Sample.draw(rows, [keys], order),
        ]
        fraction = min(sample.fraction for sample in samples)
        names = [_hash_sql(keys), *order] if keys else order
        rng = np.random.default_rng(0)
        downsampled = [
            sample.values.filter(
                rng.random(len(sample.values)) < fraction / sample.fraction
            )
            for sample in samples
        ]
        combined = pa.concat_tables(
            [table.select(names) for table in downsampled], promote_options="permissive"
        )
        return Sample(combined, fraction)

    def positions(self, keys: Sequence[str], order: Sequence[str] = ()) -> list[tuple]:
        """Return each sampled row's sort key: its key hash, if there are keys, followed by its ``order`` values."""
        names = [_hash_sql(keys), *order] if keys else order
        return list(zip(*[self.values[name].to_pylist() for name in names]))


@dataclass(frozen=True)
class RangeSlicer:
    """Range-partitions each hot key's rows by ``order`` into contiguous slices of roughly equal size.

    Each cut point is a sort key: the key's hash, if there are keys, followed by values of the ``order``
    columns. These must be non-null integers or timestamps; the last may also be a double.
    There are fewer than ``MAX_SLICES`` cut points across all keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple]
    #: Estimated fraction of rows that belong to split keys.
    split_share: float = 0.0

    @classmethod
    def plan(
        cls, like: DataFrame | Sample, keys: Sequence[str], order: Sequence[str]
    ) -> RangeSlicer:
        """Choose cut points from a sample, or by sampling a DataFrame. A key is hot if it fills at least two slices."""
        sample = sorted(
            (
                like if isinstance(like, Sample) else Sample.draw(like, [keys], order)
            ).positions(keys, order)
        )
        key_groups = [
            list(group)
            for _, group in groupby(
                sample, lambda sort_key: sort_key[0] if keys else None
            )
        ]
        step = SAMPLES_PER_SLICE
        cuts = [
            cut
            for group in key_groups
            for cut in group[step : len(group) - step + 1 : step]
        ]
        split_share = sum(
            len(group) / len(sample) for group in key_groups if len(group) >= 2 * step
        )
        return cls(
            keys,
            order,
            _trim_boundaries(cuts[: MAX_SLICES - 1], 2 if keys else 1),
            split_share,
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the number of distinct cut points at or before each row."""
        if not self.cuts:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        parts, cut_parts = [], []
        for part, values in zip(
            _sort_key(rows, self.keys, self.order), zip(*self.cuts)
        ):
            if any(
                isinstance(value, int) and abs(value) >= _MAX_EXACT_DOUBLE_INT
                for value in values
            ):
                parts += [
                    F.shiftright(part, _LOW_BITS),
                    F.pmod(part, F.lit(1 << _LOW_BITS)),
                ]
                cut_parts += zip(*[divmod(value, 1 << _LOW_BITS) for value in values])
            else:
                parts.append(part)
                cut_parts.append(values)
        ranked, slice_id = _bucketize(rows, parts, list(zip(*cut_parts)))
        return ranked.select(*rows.columns, slice_id.cast("int").alias(SLICE_COLUMN))

    def is_split(self) -> Column:
        """Return a boolean column indicating whether a row's key spans multiple slices."""
        if not self.keys or not self.cuts:
            return F.lit(bool(self.cuts))
        return F.expr(_hash_in_sql(self.keys, {cut[0] for cut in self.cuts}))

    def of_key(self) -> Column:
        """Return an array column of all slice ids for a row's key, which must be split."""
        slice_ids: dict[int, list[int]] = {}
        for index, cut in enumerate(sorted(set(self.cuts))):
            slice_ids.setdefault(cut[0] if self.keys else 0, [index]).append(index + 1)
        key_hash = F.expr(_hash_sql(self.keys)) if self.keys else F.lit(0)
        return F.from_json(F.lit(json.dumps(slice_ids)), "map<string, array<int>>")[
            key_hash.cast("string")
        ]


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, stored as a mapping from key hash to shard count."""

    keys: Sequence[str]
    shards: Mapping[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> HotKeys:
        """Find all keys that fill at least two slices. Triggers a count unless ``row_count`` is given."""
        row_count = rows.count() if row_count is None else row_count
        if row_count < MIN_SALTED_ROWS:
            return cls(keys, {})
        counts = Counter(Sample.draw(rows, [keys], row_count=row_count).positions(keys))
        slices = {
            key_hash: count // SAMPLES_PER_SLICE
            for (key_hash,), count in counts.items()
        }
        return cls(
            keys,
            {
                key_hash: 1 << (count - 1).bit_length()
                for key_hash, count in slices.items()
                if count > 1
            },
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to a ``lookup`` table with few rows per key. Supports inner, left, semi and anti joins.

        A hot key's entries in ``lookup`` are replicated to all its shards. Its ``rows`` are salted by hashing
        their values and source partition id, which spreads even identical rows across shards.
        """
        if not self.shards:
            return rows.join(lookup, list(self.keys), how)
        shard_count = self._shard_count()
        hash_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, _REPRODUCIBLE_TYPES)
        ]
        salted = rows.withColumn(
            "_shard", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), shard_count)
        )
        replicated = lookup.withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
        )
        return salted.join(replicated, [*self.keys, "_shard"], how).drop("_shard")

    def _shard_count(self) -> Column:
        """Return each key's shard count. Counts are powers of two, so a few set lookups cover all hot keys."""
        by_count = defaultdict(list)
        for key_hash, count in self.shards.items():
            by_count[count].append(key_hash)
        cases = " ".join(
            f"WHEN {_hash_in_sql(self.keys, hashes)} THEN {count}"
            for count, hashes in by_count.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size with few rows per key, salting any hot keys in ``rows``."""
    return HotKeys.find(rows, keys, row_count).join(rows, lookup, how)


def _sort_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[Column]:
    timestamp_cols = {
        field.name for field in rows.schema if isinstance(field.dataType, TimestampType)
    }
    order_exprs = [
        F.unix_micros(name) if name in timestamp_cols else F.col(name) for name in order
    ]
    return [F.expr(_hash_sql(keys)), *order_exprs] if keys else order_exprs


def _trim_boundaries(cuts: list[tuple], width: int) -> list[tuple]:
    """Drop trailing tie-breakers unless needed to distinguish cut points, e.g. when many rows share a timestamp."""
    while len({cut[:width] for cut in cuts}) < len(set(cuts)):
        width += 1
    return [cut[:width] for cut in cuts]


def _bucketize(
    rows: DataFrame, parts: Sequence[Column], cuts: Sequence[Sequence]
) -> tuple[DataFrame, Column]:
    """Count the cut points at or before each row's sort key.

    Each part of the sort key is ranked against the cut points' values for that part. Encoding the ranks as
    a mixed-radix number preserves the order of rows relative to cut points. Each recursive call packs as
    many digits as fit in a double into one part, until a single part remains.
    """
    *leading, last = [
        sorted({float(value) for value in values}) for values in zip(*cuts)
    ]
    # An extra split just above each leading value gives exact matches their own odd rank.
    splits = [
        [split for value in values for split in (value, value + 0.5)]
        for values in leading
    ] + [last]
    ranked, ranks = _rank(rows, parts, splits)
    if not leading:
        return ranked, ranks[0]
    bases = [len(col_splits) + 1 for col_splits in splits]
    while math.prod(bases) > _MAX_EXACT_DOUBLE_INT:
        bases.pop()

    def pack_digits(digits: Sequence[Digit]) -> list[Digit]:
        return [_encode_ranks(digits[: len(bases)], bases), *digits[len(bases) :]]

    cut_ranks = [
        [bisect_right(col_splits, float(part)) for col_splits, part in zip(splits, cut)]
        for cut in cuts
    ]
    return _bucketize(
        ranked, pack_digits(ranks), [pack_digits(digits) for digits in cut_ranks]
    )


def _rank(
    rows: DataFrame, values: Sequence[Column], splits: Sequence[list[float]]
) -> tuple[DataFrame, list[Column]]:
    """Add a rank column for each of ``values``: the number of its ``splits`` at or below it, by binary search."""
    input_cols = [f"_value{len(rows.columns) + i}" for i in range(len(values))]
    output_cols = [f"{name}_rank" for name in input_cols]
    bucketizer = Bucketizer(inputCols=input_cols, outputCols=output_cols)
    # Send the splits to the JVM as JSON in one Py4J call; a list would take one call per element.
    param = bucketizer._java_obj.splitsArray()
    bucketizer._java_obj.set(
        param,
        param.jsonDecode(
            json.dumps([["-Inf", *col_splits, "Inf"] for col_splits in splits])
        ),
    )
    ranked = bucketizer.transform(rows.withColumns(dict(zip(input_cols, values))))
    return ranked, [F.col(name).cast("long") for name in output_cols]


def _encode_ranks(ranks: Sequence[Digit], bases: Sequence[int]) -> Digit:
    """Encode ranks as a mixed-radix number. Later digits count only after an odd rank (a tie with a cut point)."""
    if len(ranks) == 1:
        return ranks[0]
    return ranks[0] * math.prod(bases[1:]) + (ranks[0] % 2) * _encode_ranks(
        ranks[1:], bases[1:]
    )


def _hash_sql(keys: Sequence[str]) -> str:
    """Build a SQL expression for a 52-bit hash of the key columns."""
    return f"shiftright(xxhash64(`{'`, `'.join(keys)}`), {_LOW_BITS})"


def _hash_in_sql(keys: Sequence[str], hashes: Iterable[int]) -> str:
    """Build an ``IN`` predicate on the key hash. Uses SQL because ``isin`` makes one JVM call per element."""
    literals = ", ".join(f"{key_hash}L" for key_hash in sorted(hashes))
    return f"{_hash_sql(keys)} IN ({literals})"
