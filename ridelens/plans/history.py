"""Metric history queries: each metric's running value after every input record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs import metrics as jobs
from ridelens.metrics import history
from ridelens.plans.launch import run_job
from ridelens.sources.inputs import read_inputs


def metrics_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a metrics table with each metric's value after every record."""
    return run_job(jobs.metrics_backfill, spark, folder)


def passengers_per_route_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return running passenger totals per route id and per message key."""
    return history.passengers_per_route_history(*read_inputs(spark, folder, "trips"))


def type_passengers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running trip count, passenger sum, average and peak per transport type."""
    return history.type_passengers_history(*read_inputs(spark, folder, "trips"))


def total_occupancy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return running network-wide passengers, announced capacity and occupancy."""
    return history.total_occupancy_history(
        *read_inputs(spark, folder, "trips", "route_log")
    )


def least_occupied_route_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the least occupied route so far for each trip's transport type."""
    return history.least_occupied_route_history(
        *read_inputs(spark, folder, "trips", "route_log")
    )


def operator_occupancy_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running maximum occupancy, per operator and overall."""
    return history.operator_occupancy_history(*read_inputs(spark, folder, "trips"))


def running_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger with the most trips so far."""
    return history.running_leader(*read_inputs(spark, folder, "trips"))


def hourly_leader_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return running aggregates per hour, and the running extremes of the two hourly metrics."""
    return history.hourly_leader_history(*read_inputs(spark, folder, "trips"))
