"""Queries that run the streaming jobs until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans.launch import run_stream
from ridelens.streaming import (
    alerts,
    catalog,
    hourly,
    ingest,
    leaders,
    routes,
    service,
    totals,
)


def metrics_service(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute all thirteen metrics from the raw topics, then publish and store them."""
    return run_stream(service.MetricsService, spark, folder)


def stream_raw_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each metric's raw keyed results alongside the envelopes."""
    return run_stream(service.KeyedResultsService, spark, folder)


def stream_route_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog service's response to each route request, with the messages it emitted."""
    return run_stream(catalog.CatalogService, spark, folder)


def stream_occupancy_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an occupancy metric row for each trip message."""
    return run_stream(ingest.OccupancyPerTrip, spark, folder)


def stream_unique_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the trip stream."""
    return run_stream(ingest.UniqueTrips, spark, folder)


def stream_route_table(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the current route per message key from the changelog and the routes topic."""
    return run_stream(routes.RouteTable, spark, folder)


def routes_by_payload_id(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest route per payload id, ignoring deletes."""
    return run_stream(routes.RouteCache, spark, folder)


def stream_passengers_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Track passengers per route, with route attributes as of its latest trip."""
    return run_stream(totals.PassengersPerRoute, spark, folder)


def stream_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Track the trip count and total and mean passengers per transport type, flagging the top type."""
    return run_stream(totals.TypeTotals, spark, folder)


def stream_total_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Track network occupancy relative to both announced and current capacity."""
    return run_stream(totals.NetworkOccupancy, spark, folder)


def stream_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Track the passenger with the most trips and the operator with the highest-occupancy trip."""
    return run_stream(leaders.Leaders, spark, folder)


def stream_least_occupied_route(spark: SparkSession, folder: str) -> DataFrame:
    """Track the least occupied route per transport type."""
    return run_stream(leaders.LeastOccupiedRoute, spark, folder)


def stream_hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trip counts and occupancy sums per transport type and hour, using a watermark."""
    return run_stream(hourly.HourlyTripCounts, spark, folder)


def stream_last_hour_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Track the most used and least occupied transport types in a one-hour window sliding every 15 minutes."""
    return run_stream(hourly.LastHourLeaders, spark, folder)


def stream_crowding_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs of three or more consecutive crowded trips on a route."""
    return run_stream(alerts.CrowdingAlerts, spark, folder)


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the trips topic into the trip archive."""
    return run_stream(ingest.TripIngest, spark, folder)


def read_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the routes topic into the route changelog."""
    return run_stream(ingest.RouteIngest, spark, folder)
