"""Skew-safe running aggregates and lag/lead lookups per key.

A regular window sends all rows of a key to one task, or the whole table if there is no partition key.
Here each window is partitioned by key and range slice. The values needed across slices are
aggregated separately and broadcast; that summary has at most two rows per slice boundary,
regardless of input size. The input rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridelens.operators.skew import SLICE_COLUMN, Sample, RangeSlicer

_NEAR_TOTAL_FRACTION = 0.9


class Measure(NamedTuple):
    """An aggregate whose partial results can be merged. Ignores nulls, like Spark's built-in aggregates."""

    value: Column | str
    fold: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    """Return a running sum measure."""
    return Measure(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_count() -> Measure:
    """Return a running row count measure."""
    return total(F.lit(1))


def running_max(value: Column | str) -> Measure:
    """Return a running maximum measure. Pass a struct to keep other fields of the maximum row (argmax)."""
    return Measure(value, F.max, F.greatest)


def running_min(value: Column | str) -> Measure:
    """Return a running minimum measure. Pass a struct to keep other fields of the minimum row (argmin)."""
    return Measure(value, F.min, F.least)


@dataclass(frozen=True)
class Timeline:
    """Window operations over rows that are totally ordered within each key. Chained steps share one shuffle."""

    sliced: DataFrame
    slices: RangeSlicer

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = (),
        order: Sequence[str] = ("seq",),
        like: DataFrame | Sample | None = None,
    ) -> Timeline:
        """Build a timeline of ``df`` sorted by ``order``, which must be unique within a key. Null is a valid key.

        Planning the slices scans the key and order columns twice: to count and to sample. If ``df`` is
        expensive to compute, set ``like`` to a cheaper DataFrame with a similar distribution of those
        columns, or to an existing sample.
        """
        slicer = RangeSlicer.plan(df if like is None else like, keys, order)
        return cls(slicer.assign(df), slicer)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    def gathered(self, *measure_cols: str) -> Timeline:
        """Repartition so that the next step, which aggregates ``measure_cols``, reuses the shuffle for its summary.

        The input is then computed only once. Spark reuses an exchange only for identical rows and columns,
        so this is a no-op if the input has additional columns or the summary needs only a subset of the keys.
        """
        if self.slices.split_share < _NEAR_TOTAL_FRACTION or set(self.rows.columns) != {
            *self.slices.keys,
            *measure_cols,
        }:
            return self
        return Timeline(
            self.sliced.repartition(*self.slices.keys, SLICE_COLUMN), self.slices
        )

    def running(
        self, has_value: Column | None = None, /, **measures: Measure
    ) -> Timeline:
        """Add a column for each measure, aggregated over the key's rows up to and including the current row.

        ``has_value`` optionally filters the summary's input. The measured values must be null on all excluded rows.
        """
        agg_exprs = {
            name: measure.fold(measure.value) for name, measure in measures.items()
        }
        df = self._within_slices(agg_exprs).sliced
        if self.slices.cuts:
            summary = (
                self._summarize(agg_exprs)
                if has_value is None
                else self._summarize_only(has_value, agg_exprs)
            )
            df = self._continued(df, summary, measures)
        return Timeline(df, self.slices)

    def running_with_peak(
        self, peak_col: str, sum_col: str, /, **measures: Measure
    ) -> Timeline:
        """Like :meth:`running`, but also add ``peak_col``, the running maximum of the :func:`total` named ``sum_col``.

        Each slice's local peak is offset by the total of the preceding slices, so one summary covers all columns.
        """
        agg_exprs = {name: m.fold(m.value) for name, m in measures.items()}
        peak_expr = {peak_col: F.max(sum_col)}
        partials = self._within_slices(agg_exprs)
        df = partials._within_slices(peak_expr).sliced
        if self.slices.cuts:
            slice_offset = F.coalesce(
                F.sum(sum_col).over(self._earlier_slices), F.lit(0)
            )
            summary = partials._summarize(agg_exprs | peak_expr).withColumn(
                peak_col, slice_offset + F.col(peak_col)
            )
            row_offset = F.coalesce(F.col("_context")[sum_col], F.lit(0))
            peak_measure = Measure(
                peak_col,
                F.max,
                lambda preceding, local: F.greatest(preceding, row_offset + local),
            )
            df = self._continued(df, summary, measures | {peak_col: peak_measure})
        return Timeline(df, self.slices)

    def with_previous(self, *columns: str) -> Timeline:
        """Add a ``previous`` struct with the order columns and ``columns`` of the key's previous row, or null."""
        return self._with_neighbour("previous", columns, F.max, F.lag)

    def with_next(self, *columns: str) -> Timeline:
        """Add a ``next`` struct with the order columns and ``columns`` of the key's next row, or null."""
        return self._with_neighbour("next", columns, F.min, F.lead)

    def peak_total(self, value: str) -> DataFrame:
        """Return one row per key, with the ``total`` of ``value`` and the ``peak`` of its running sum.

        A slice cannot contain the peak if its offset plus all its positive values is below another slice's
        ending sum. Such slices are pruned before the shuffle; for an increasing sum, only the key's last remains.
        """
        key_window = Window.partitionBy(*self.slices.keys)
        summary = self._summarize(
            {"net": F.sum(value), "gain": F.sum(F.greatest(value, F.lit(0)))}
        )
        summary = summary.withColumn(
            "start", F.coalesce(F.sum("net").over(self._earlier_slices), F.lit(0))
        )
        slice_offset = F.col("start")
        context = {
            "start": slice_offset,
            "total": F.sum("net").over(key_window),
            "may_peak": slice_offset + F.col("gain")
            >= F.max(slice_offset + F.col("net")).over(key_window),
        }
        return (
            self._with_context(self.sliced, summary, context)
            .filter(F.coalesce("_context.may_peak", F.lit(True)))
            .withColumn(
                "_sum",
                F.coalesce("_context.start", F.lit(0))
                + F.sum(value).over(self._so_far),
            )
            .groupBy(*self.slices.keys)
            .agg(
                F.coalesce(F.max("_context.total"), F.sum(value)).alias("total"),
                F.max("_sum").alias("peak"),
            )
        )

    def _with_neighbour(
        self,
        name: str,
        columns: Sequence[str],
        boundary_fn: Callable,
        shift_fn: Callable,
    ) -> Timeline:
        row_struct = F.struct(*self.slices.order, *columns)
        df = self.sliced.withColumn(name, shift_fn(row_struct).over(self._row_order))
        if self.slices.cuts:
            adjacent = {name: shift_fn(name).over(self._slice_order)}
            df = self._with_context(
                df, self._summarize({name: boundary_fn(row_struct)}), adjacent
            )
            df = df.withColumn(name, F.coalesce(name, F.col("_context")[name])).drop(
                "_context"
            )
        return Timeline(df, self.slices)

    def _within_slices(self, agg_exprs: dict[str, Column]) -> Timeline:
        running_exprs = {
            name: expr.over(self._so_far) for name, expr in agg_exprs.items()
        }
        return Timeline(self.sliced.withColumns(running_exprs), self.slices)

    def _continued(
        self, df: DataFrame, summary: DataFrame, measures: dict[str, Measure]
    ) -> DataFrame:
        """Merge each row's slice-local aggregates with those of the key's preceding slices."""
        preceding = {
            name: measure.fold(name).over(self._earlier_slices)
            for name, measure in measures.items()
        }
        merged = {
            name: measure.merge(F.col("_context")[name], F.col(name))
            for name, measure in measures.items()
        }
        return (
            self._with_context(df, summary, preceding)
            .withColumns(merged)
            .drop("_context")
        )

    def _summarize_only(
        self, has_value: Column, agg_exprs: dict[str, Column]
    ) -> DataFrame:
        """Aggregate the rows matching ``has_value`` per slice, adding null rows for their keys' other slices."""
        summary = Timeline(self.sliced.filter(has_value), self.slices)._summarize(
            agg_exprs
        )
        is_first = F.row_number().over(self._slice_order) == 1
        with_targets = summary.withColumn(
            "_targets", F.when(is_first, self.slices.of_key()).otherwise(F.array())
        )
        exploded = with_targets.withColumnRenamed(SLICE_COLUMN, "_own").withColumn(
            SLICE_COLUMN, F.explode(F.array_append("_targets", F.col("_own")))
        )
        is_source_slice = F.col(SLICE_COLUMN).eqNullSafe(F.col("_own"))
        value_exprs = [
            F.max(F.when(is_source_slice, F.col(name))).alias(name)
            for name in agg_exprs
        ]
        return exploded.groupBy(*self.slices.keys, SLICE_COLUMN).agg(*value_exprs)

    def _summarize(self, agg_exprs: dict[str, Column]) -> DataFrame:
        """Aggregate to one row per slice of each split key.

        Filtering out unsplit keys first usually leaves little to aggregate. When the filter would keep
        nearly all rows, applying it after the aggregation lets a chained step reuse the previous shuffle.
        """
        group_cols = [*self.slices.keys, SLICE_COLUMN]
        aggs = [expr.alias(name) for name, expr in agg_exprs.items()]
        if self.slices.split_share < _NEAR_TOTAL_FRACTION:
            return (
                self.sliced.filter(self.slices.is_split())
                .groupBy(*group_cols)
                .agg(*aggs)
            )
        return (
            self.sliced.groupBy(*group_cols)
            .agg(*aggs, F.bool_or(self.slices.is_split()).alias("_kept"))
            .filter("_kept")
        )

    def _with_context(
        self, df: DataFrame, summary: DataFrame, fields: dict[str, Column]
    ) -> DataFrame:
        """Broadcast-join the slice summary to add a ``_context`` struct, which is null for unsplit keys."""
        key_aliases = {
            name: f"_of_{name}" for name in (*self.slices.keys, SLICE_COLUMN)
        }
        context = summary.select(
            *[F.col(name).alias(alias) for name, alias in key_aliases.items()],
            F.struct(*[expr.alias(name) for name, expr in fields.items()]).alias(
                "_context"
            ),
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        return df.join(F.broadcast(context), join_condition, "left").drop(
            *key_aliases.values()
        )

    @property
    def _row_order(self) -> WindowSpec:
        return Window.partitionBy(*self.slices.keys, SLICE_COLUMN).orderBy(
            *self.slices.order
        )

    @property
    def _so_far(self) -> WindowSpec:
        return self._row_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def _slice_order(self) -> WindowSpec:
        return Window.partitionBy(*self.slices.keys).orderBy(SLICE_COLUMN)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._slice_order.rowsBetween(Window.unboundedPreceding, -1)
