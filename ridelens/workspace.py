"""Durable room for intermediate results, under the folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridelens-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark).rstrip('/')}/ridelens/{app_id}/{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class ScratchSpace:
    """A dedicated directory for the intermediate tables of one computation.

    Reading back a written table truncates the lineage in a way that survives executor loss.
    Unlike an RDD checkpoint, Parquet also gives downstream steps column pruning and accurate size
    statistics for join planning.
    """

    spark: SparkSession
    folder: str

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(path)

    def measured(
        self, rows: DataFrame, *aggregates: Column, partition_by: str | None = None
    ) -> tuple[DataFrame, list[Any]]:
        """Like :meth:`keep`, but also return the values of ``aggregates`` over all rows, observed during the write."""
        observation = Observation()
        aliased_aggs = [agg.alias(str(i)) for i, agg in enumerate(aggregates)]
        table = self.keep(rows.observe(observation, *aliased_aggs), partition_by)
        metrics = observation.get
        return table, [metrics[str(i)] for i in range(len(aggregates))]

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`keep`, but also return the row count."""
        table, (count,) = self.measured(rows, F.count("*"))
        return table, count


def persistent_scratch_space(spark: SparkSession) -> ScratchSpace:
    """Create a scratch space that is not cleaned up, for tables that a returned DataFrame still reads."""
    return ScratchSpace(spark, new_folder(spark, "step"))


@contextmanager
def scratch_room(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a temporary scratch space and delete only its own directory on exit."""
    scratch_dir = new_folder(spark, "scratch")
    try:
        yield ScratchSpace(spark, scratch_dir)
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a persistent scratch table and return a DataFrame that reads it back."""
    return persistent_scratch_space(rows.sparkSession).keep(rows)


@contextmanager
def written_out(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the table back in ``spark`` and delete it on exit."""
    with scratch_room(spark) as scratch:
        yield scratch.keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
