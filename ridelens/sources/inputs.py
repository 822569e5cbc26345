"""Helpers for opening inputs by location, or by name from a directory of ``<name>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelens import schemas
from ridelens.sources.database import DatabaseTable
from ridelens.sources.files import ParquetSource
from ridelens.sources.topics import KafkaTopic, is_kafka, open_topic

INPUT_SCHEMAS = {
    "trips": schemas.TRIPS,
    "route_log": schemas.ROUTE_LOG,
    "trip_messages": schemas.MESSAGES,
    "route_messages": schemas.MESSAGES,
    "result_messages": schemas.MESSAGES,
    "route_catalog": schemas.ROUTE,
    "route_requests": schemas.ROUTE_REQUESTS,
    "metric_store": schemas.METRICS,
    "metric_requests": schemas.METRIC_REQUESTS,
}


def open_source(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
    messages_per_batch: int | None = None,
) -> ParquetSource | KafkaTopic:
    """Open ``location`` as a Parquet source, or as a Kafka topic if it has the form ``kafka://host:port/name``."""
    if is_kafka(location):
        return open_topic(spark, location, messages_per_batch)
    return ParquetSource(spark, location, schema, files_per_batch)


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet path, Kafka topic or database table (``jdbc:url#table``) as a batch."""
    if location.startswith("jdbc:"):
        return DatabaseTable(spark, location).read(schema)
    return open_source(spark, location, schema).read()


def input_paths(input_dir: str, *names: str) -> dict[str, str]:
    """Map each input name to its path, for passing to a job as keyword arguments."""
    return {name: f"{input_dir}/{name}.parquet" for name in names}


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read the named inputs and return their DataFrames in the same order."""
    return [
        read_table(spark, path, INPUT_SCHEMAS[name])
        for name, path in input_paths(input_dir, *names).items()
    ]
