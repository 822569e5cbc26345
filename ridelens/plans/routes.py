"""Queries on the route catalog and the route changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs import routes as jobs
from ridelens.plans.launch import run_job
from ridelens.routes import audit, changelog
from ridelens.sources.inputs import read_inputs


def route_catalog_service(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all requests, then store and publish the resulting catalog."""
    return run_job(jobs.route_catalog_service, spark, folder)


def add_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each add request with its assigned id, and write the resulting catalog."""
    return run_job(jobs.add_routes, spark, folder)


def update_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net result of the updates per id, and write the resulting catalog and rejected requests."""
    return run_job(jobs.update_routes, spark, folder)


def route_edit_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that the requests produce for the routes topic and the change topic."""
    return run_job(jobs.route_edit_messages, spark, folder)


def route_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the changelog's updates as messages, skipping no-op updates."""
    return run_job(jobs.route_change_feed, spark, folder)


def route_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write a history table with the validity interval of each route version."""
    return run_job(jobs.route_versions, spark, folder)


def latest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current route for each key."""
    return changelog.latest_routes(*read_inputs(spark, folder, "route_log"))


def trips_with_route(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join trips to their routes, giving a reason for each unmatched trip."""
    return changelog.trips_with_route(*read_inputs(spark, folder, "trips", "route_log"))


def stale_trip_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Count mismatches between the denormalized route fields in trips and the route as of each trip."""
    return audit.stale_trip_copies(*read_inputs(spark, folder, "trips", "route_log"))


def catalog_log_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids for which the catalog and the changelog differ."""
    return audit.catalog_log_drift(
        *read_inputs(spark, folder, "route_catalog", "route_log")
    )
