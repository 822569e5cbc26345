"""Parquet sources and atomic directory writes on any file system supported by Spark."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# By default, a file stream skips files over a week older than the latest one, which can drop restored or copied files.
_MAX_FILE_AGE = "36500000d"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VISIBLE_FILE_GLOB = "[^_.]*"


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory with a fixed schema.

    Batch and streaming reads return the same rows. Both list files recursively and fill columns missing
    from a file with values from its ``column=value`` partition directories.

    Each micro-batch reads all pending files, or at most ``files_per_batch`` if set, oldest first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the source as a batch. Flat and Hive-partitioned layouts use Spark's partition discovery and pruning."""
        reader = self.spark.read.schema(self.schema)
        folder = AtomicFolder(self.spark, self.path)
        is_partitioned = folder.count(f"{_VISIBLE_FILE_GLOB}=*") == folder.count(
            _VISIBLE_FILE_GLOB
        )
        if is_partitioned or not folder.count(
            f"{_VISIBLE_FILE_GLOB}/{_VISIBLE_FILE_GLOB}"
        ):
            return reader.parquet(self.path).select(*self.schema.names)
        return self._with_folder_values(
            reader.parquet(self.path, recursiveFileLookup=True)
        )

    def stream(self) -> DataFrame:
        """Read existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._with_folder_values(
            reader.parquet(self.path, recursiveFileLookup=True)
        )

    def _with_folder_values(self, df: DataFrame) -> DataFrame:
        root_pattern = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{AtomicFolder(self.spark, self.path).depth}}}"
        path = F.col("_metadata.file_path")

        def parse_partition_value(name: str) -> Column:
            escaped = F.get(
                F.regexp_extract_all(
                    path, F.lit(f"{root_pattern}(?:/.*)?/{name}=([^/]*)/")
                ),
                0,
            )
            value = F.nullif(
                _percent_decode(_percent_decode(escaped)), F.lit(_NULL_PARTITION)
            )
            return F.when(
                path.contains(f"/{name}="), value.try_cast(self.schema[name].dataType)
            )

        return df.select(
            *[
                F.coalesce(name, parse_partition_value(name)).alias(name)
                for name in self.schema.names
            ]
        )


class AtomicFolder:
    """A directory whose children are committed atomically and never modified or deleted.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def depth(self) -> int:
        """The number of components in the directory's absolute path."""
        return self._files.makeQualified(self._hadoop_path(self.path)).depth()

    def child(self, name: str) -> str:
        """Return the path of a child, whether or not it exists."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the child exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def count(self, pattern: str) -> int:
        """Count the paths under the directory that match a glob."""
        return len(self._matches(pattern))

    def names_backwards(self, pattern: str) -> Iterator[str]:
        """Return the names of the children that match a glob, in descending order."""
        matches = self._matches(pattern)
        return (matches[i].getPath().getName() for i in reversed(range(len(matches))))

    def bytes_of(self, name: str) -> int:
        """Return the total size of a child's files in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def add(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to a staging directory hidden from Parquet readers, then atomically rename it to ``name``."""
        self._reveal(self._stage(df, partition_by), name)

    def add_in_order(self, name: str, df: DataFrame) -> None:
        """Like :meth:`add`, but set modification times in partition order, since streams read the oldest file first."""
        staging_path = self._stage(df, ())
        paths = [
            status.getPath()
            for status in self._files.globStatus(
                self._hadoop_path(f"{staging_path}/part-*")
            )
        ]
        base_mtime_ms = int(time.time() * 1000) - len(paths)
        for path in paths:
            self._files.setTimes(
                path, base_mtime_ms + int(path.getName().split("-")[1]), -1
            )
        self._reveal(staging_path, name)

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._hadoop_path(self.child(pattern))) or []

    def _stage(self, df: DataFrame, partition_by: Sequence[str]) -> str:
        staging_path = self.child(f"_staging-{uuid.uuid4().hex}")
        df.write.parquet(staging_path, partitionBy=list(partition_by) or None)
        return staging_path

    def _reveal(self, staging_path: str, name: str) -> None:
        if not self._files.rename(
            self._hadoop_path(staging_path), self._hadoop_path(self.child(name))
        ):
            raise OSError(f"Could not rename {staging_path} to {self.child(name)}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _percent_decode(encoded: Column) -> Column:
    """Decode one layer of percent-encoding. Spark escapes partition directory names, and URIs escape them again."""
    return F.url_decode(
        F.regexp_replace(
            F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25"), "[+]", "%2B"
        )
    )
