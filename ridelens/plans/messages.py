"""Queries that serialize and deserialize trips and routes as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs import messages as jobs
from ridelens.messages import records
from ridelens.plans.launch import run_job
from ridelens.sources.inputs import read_inputs


def publish_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish trips as keyed JSON messages."""
    return run_job(jobs.publish_trips, spark, folder)


def publish_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the route catalog as keyed JSON messages."""
    return run_job(jobs.publish_routes, spark, folder)


def decode_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Decode trip messages into typed trips and quarantine invalid messages."""
    return run_job(jobs.decode_trips, spark, folder)


def decode_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Decode route messages into a typed changelog and quarantine invalid messages."""
    return run_job(jobs.decode_routes, spark, folder)


def merge_new_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert trip messages into the trip archive and return the archive."""
    return run_job(jobs.merge_new_trips, spark, folder)


def trip_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract route id, transport type and occupancy from every trip message, including malformed ones."""
    return records.trip_json_fields(*read_inputs(spark, folder, "trip_messages"))
