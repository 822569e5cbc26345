"""Output tables with idempotent writes, so a job can retry after a failure without creating duplicates.

Each write has a commit name, such as a run id or a micro-batch id, and produces one directory
of Parquet files. A write is skipped if its commit already exists.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ridelens.operators.matching import filter_by_keys
from ridelens.operators.picks import last_per_key
from ridelens.schemas import build_schema
from ridelens.sources.files import AtomicFolder, empty_dataframe

#: Number of delta versions a keyed table accumulates before merging them into one.
CHANGES_PER_MERGE = 16
#: Write a new snapshot instead of merging if the deltas reach this fraction of the last snapshot's size in bytes.
SNAPSHOT_THRESHOLD_RATIO = 0.25

_COMMIT_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]+")
_VERSION_GLOB = "[0-9]" * 10
_SNAPSHOT = "snapshot"
_MERGED = "merged"
_CHANGES = "changes"


class AppendTable:
    """An append-only table, readable as a standard Parquet dataset partitioned by ``commit``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = _to_nullable_schema(schema)
        self.partition_by = partition_by
        self.folder = AtomicFolder(spark, path)

    def commits_backwards(self, pattern: str = "*") -> Iterator[str]:
        """Return the names of completed commits that match a glob, in descending order."""
        return (
            name.removeprefix("commit=")
            for name in self.folder.names_backwards(f"commit={pattern}")
        )

    def last_commit(self, pattern: str = "*") -> str | None:
        """Return the lexicographically last completed commit that matches a glob, or ``None``."""
        return next(self.commits_backwards(pattern), None)

    def has(self, commit: str) -> bool:
        """Return whether the commit has completed."""
        return self.folder.has(f"commit={_validate_commit_name(commit)}")

    def append(self, rows: DataFrame, commit: str) -> None:
        """Append ``rows`` unless the commit already exists."""
        if not self.has(commit):
            self.folder.add(f"commit={commit}", rows.to(self.schema), self.partition_by)

    def append_in_order(self, rows: DataFrame, commit: str) -> None:
        """Like :meth:`append`, but ensure that streams read the partitions of ``rows`` in order."""
        if not self.has(commit):
            self.folder.add_in_order(f"commit={commit}", rows.to(self.schema))

    def read(self, commit: str | None = None) -> DataFrame:
        """Read the whole table, or only ``commit`` if given."""
        if commit is None:
            return self.read_with_commit().drop("commit")
        return self._load(
            self.folder.child(f"commit={_validate_commit_name(commit)}"), self.schema
        )

    def read_with_commit(self) -> DataFrame:
        """Read the whole table, including the ``commit`` partition column."""
        schema = build_schema(self.schema, commit=StringType())
        return (
            empty_dataframe(self.spark, schema)
            if self.last_commit() is None
            else self._load(self.folder.path, schema)
        )

    def _load(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).to(schema)


class DailyTable:
    """A single-writer, date-partitioned table with dynamic partition overwrite semantics."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, date: str
    ) -> None:
        self.date = date
        self.writes = AppendTable(spark, path, schema, [date])

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``, leaving other dates unchanged."""
        next_version = int(self.writes.last_commit() or 0) + 1
        self.writes.append(rows.hint("rebalance", self.date), f"{next_version:010d}")

    def read(self) -> DataFrame:
        """Read each date from the latest commit that contains it."""
        df = self.writes.read_with_commit()
        latest_commits_df = df.groupBy(self.date).agg(F.max("commit").alias("commit"))
        return df.join(F.broadcast(latest_commits_df), [self.date, "commit"]).select(
            *self.writes.schema.names
        )


class _Version(NamedTuple):
    number: str
    kind: str
    commit: str


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Upserts write only the changed rows as deltas, which reads merge with the latest full snapshot. The
    snapshot is rewritten only when the deltas reach a significant fraction of its size. For each key, the
    row with the greatest ``newest_by`` values takes precedence, with ties resolved by the latest write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = _to_nullable_schema(schema)
        self.keys = keys
        self.newest_by = newest_by
        self.folder = AtomicFolder(spark, path)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows, excluding the in-progress commit ``before`` so a retry cannot see its own output."""
        versions = self._live_versions(before)
        snapshot_df = self._load(
            [version for version in versions if version.kind == _SNAPSHOT]
        )
        deltas = [version for version in versions if version.kind != _SNAPSHOT]
        return (
            self._overlay(snapshot_df, self._load(deltas)) if deltas else snapshot_df
        ).drop("_version")

    def has(self, commit: str) -> bool:
        """Return whether the commit has completed."""
        return (
            self.folder.count(
                f"{_VERSION_GLOB}-{{{_SNAPSHOT},{_MERGED},{_CHANGES}}}-{_validate_commit_name(commit)}"
            )
            > 0
        )

    def is_new(self, before: str | None = None) -> bool:
        """Return whether the table has no commits other than ``before``."""
        return not self._live_versions(before)

    def replace(self, rows: DataFrame, commit: str) -> None:
        """Overwrite the table with ``rows`` unless the commit already exists."""
        self._write(rows, _SNAPSHOT, commit)

    def upsert(self, changes_df: DataFrame, commit: str) -> None:
        """Upsert ``changes_df``, which must have at most one row per key, unless the commit already exists."""
        versions = self._live_versions()
        if not versions:
            self.replace(changes_df, commit)
            return
        *deltas, snapshot = versions
        changes_df = (
            self._without_stale(changes_df.to(self.schema))
            if self.newest_by
            else changes_df.to(self.schema)
        )
        if len(deltas) < CHANGES_PER_MERGE:
            self._write(changes_df, _CHANGES, commit)
            return
        pending_df = self._load(deltas).unionByName(
            changes_df.withColumn("_version", F.lit(int(versions[0].number) + 1))
        )
        *delta_bytes, snapshot_bytes = (
            self.folder.bytes_of("-".join(version)) for version in versions
        )
        if sum(delta_bytes) < SNAPSHOT_THRESHOLD_RATIO * snapshot_bytes:
            self._write(
                last_per_key(pending_df, self.keys, "_version"), _MERGED, commit
            )
        else:
            self.replace(self._overlay(self._load([snapshot]), pending_df), commit)

    def _without_stale(self, changes_df: DataFrame) -> DataFrame:
        """Drop changes that are older than the stored row, so reads can resolve each key by write order alone."""
        existing_df = filter_by_keys(
            self.read().select(*self.keys, *self.newest_by), changes_df, self.keys
        )
        combined_df = changes_df.withColumn("_is_change", F.lit(True)).unionByName(
            existing_df, allowMissingColumns=True
        )
        return (
            last_per_key(combined_df, self.keys, *self.newest_by, "_is_change")
            .filter("_is_change")
            .drop("_is_change")
        )

    def _overlay(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge changes into the snapshot, which is scanned once and not shuffled when the change set is small."""
        unchanged_df = filter_by_keys(snapshot_df, changes_df, self.keys, "anti")
        return unchanged_df.unionByName(last_per_key(changes_df, self.keys, "_version"))

    def _write(self, rows: DataFrame, kind: str, commit: str) -> None:
        if self.has(commit):
            return
        next_version = (
            max((int(version.number) for version in self._live_versions()), default=0)
            + 1
        )
        name = "-".join(_Version(f"{next_version:010d}", kind, commit))
        self.folder.add(
            name,
            rows.to(self.schema).withColumn(
                "_version", F.lit(next_version).cast("long")
            ),
        )

    def _load(self, versions: Sequence[_Version]) -> DataFrame:
        file_schema = build_schema(self.schema, _version=LongType())
        paths = [self.folder.child("-".join(version)) for version in versions]
        return (
            self.spark.read.schema(file_schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, file_schema)
        )

    def _live_versions(self, before: str | None = None) -> list[_Version]:
        """List active versions, newest first: unmerged deltas, the merged delta if any, and the latest snapshot."""
        versions: list[_Version] = []
        for name in self.folder.names_backwards(f"{_VERSION_GLOB}-*"):
            version = _Version(*name.split("-", 2))
            is_superseded = (
                version.kind != _SNAPSHOT and versions and versions[-1].kind == _MERGED
            )
            if version.commit != before and not is_superseded:
                versions.append(version)
                if version.kind == _SNAPSHOT:
                    break
        return versions


def save_snapshot(rows: DataFrame, path: str, commit: str) -> DataFrame:
    """Write ``rows`` as the latest snapshot of the table at ``path`` and read the table back."""
    table = KeyedTable(rows.sparkSession, path, rows.schema)
    table.replace(rows, commit)
    return table.read()


def _to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _validate_commit_name(commit: str) -> str:
    if not _COMMIT_NAME_PATTERN.fullmatch(commit):
        raise ValueError(
            f"A commit name may hold only letters, digits, '.', '_' and '-': {commit!r}"
        )
    return commit
