"""Route lookups that avoid scanning the changelog in every micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelens.operators.matching import prefilter_by_keys
from ridelens.operators.skew import Sample
from ridelens.operators.timeline import Timeline
from ridelens.routes.changelog import keyed_records
from ridelens.schemas import ROUTE_LOG
from ridelens.sources.files import empty_dataframe
from ridelens.sources.inputs import read_table
from ridelens.sources.tables import AppendTable
from ridelens.workspace import cached


class RouteVersions:
    """A stored copy of the changelog at ``route_log`` with only the records that change one of the ``columns``.

    Lookups return the same results as on the full changelog. No-op updates are skipped without a changelog scan.
    """

    def __init__(
        self, spark: SparkSession, path: str, route_log: str, columns: Sequence[str]
    ) -> None:
        self.spark = spark
        self.route_log = route_log
        self.columns = columns
        fields = [
            ROUTE_LOG[name] for name in ("seq", "ts", "msg_key", "is_delete", *columns)
        ]
        self.table = AppendTable(spark, path, StructType(fields))

    def wrapped(self, route_log: DataFrame) -> DataFrame:
        """Wrap each keyed record in a ``record`` struct so it can be unioned with another stream."""
        return keyed_records(route_log).select(
            F.struct(*self.table.schema.names).alias("record")
        )

    def add(self, batch: DataFrame, commit: str, record_count: int) -> DataFrame:
        """Store and return the new versions in a batch containing ``record_count`` :meth:`wrapped` records."""
        # Filter on a nested field rather than the whole struct so the scan can skip files without route records.
        records = batch.filter(F.col("record.msg_key").isNotNull()).select("record.*")
        if record_count and not self.table.has(commit):
            if self.table.last_commit() is None:
                self.table.append(
                    self._changes(records, records.limit(0), record_count), commit
                )
            else:
                self._extend(records, commit, record_count)
        return (
            self.table.read(commit)
            if self.table.has(commit)
            else empty_dataframe(self.spark, self.table.schema)
        )

    def of(
        self, keys: DataFrame, key_count: int | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager yielding the versions for at least ``keys``, a single-column DataFrame.

        A lookup reads the versions several times, so for a small batch they are cached to scan the table only once.
        """
        versions = self.table.read()
        filtered = prefilter_by_keys(versions, "msg_key", keys, key_count)
        return nullcontext(versions) if filtered is versions else cached(filtered)

    def _extend(self, records: DataFrame, commit: str, record_count: int) -> None:
        """Append new versions, re-evaluating later changelog records for the changed keys.

        A late-arriving change may predate a skipped no-op update, turning that update into a revert.
        """
        versions = self.of(records.select("msg_key"), record_count)
        with versions as stored, cached(self._changes(records, stored)) as changes:
            start_micros = earliest_time(changes)
            if start_micros is not None:
                later_records = keyed_records(
                    read_table(self.spark, self.route_log, ROUTE_LOG)
                ).filter(is_at_or_after(start_micros))
                keys = changes.select("msg_key").distinct()
                affected = (
                    prefilter_by_keys(later_records, "msg_key", keys)
                    .join(keys, "msg_key", "semi")
                    .select(*records.columns)
                )
                self.table.append(
                    self._changes(changes.unionByName(affected), stored), commit
                )

    def _changes(
        self, records: DataFrame, stored: DataFrame, row_count: int | None = None
    ) -> DataFrame:
        merged = stored.withColumn("is_new", F.lit(0)).unionByName(
            records.withColumn("is_new", F.lit(1))
        )
        with_image = merged.withColumn(
            "image", F.struct(F.when(~F.col("is_delete"), F.struct(*self.columns)))
        )
        key_cols = ["msg_key"]
        order_cols = ["ts", "seq", "is_new"]
        sample = Sample.draw(with_image, [key_cols], order_cols, row_count)
        with_previous = (
            Timeline.of(with_image, key_cols, order_cols, like=sample)
            .with_previous("image")
            .rows
        )
        is_change = (F.col("is_new") == 1) & ~F.col("image").eqNullSafe(
            F.col("previous.image")
        )
        return with_previous.filter(is_change).select(*records.columns)


def earliest_time(df: DataFrame) -> int | None:
    """Return the minimum ``ts`` in epoch microseconds, or None if ``df`` is empty."""
    return df.agg(F.min(F.unix_micros("ts"))).first()[0]


def is_at_or_after(epoch_micros: int) -> Column:
    """Build a ``ts >= epoch_micros`` predicate that can be pushed down to skip older files."""
    return F.col("ts") >= F.timestamp_micros(F.lit(epoch_micros))
