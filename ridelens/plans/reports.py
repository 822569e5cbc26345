"""Reports on ridership, capacity, journeys, the network and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs import metrics as jobs
from ridelens.plans.launch import run_job
from ridelens.reports import capacity, journeys, network, quality, riders, ridership
from ridelens.sources.inputs import read_inputs


def ridership_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return ridership by date, transport type and operator, with subtotals."""
    return ridership.ridership_rollup(*read_inputs(spark, folder, "trips"))


def top_routes_per_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest routes per transport type and date."""
    return ridership.top_routes_per_type_daily(*read_inputs(spark, folder, "trips"))


def operator_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize capacity, ridership and occupancy per operator."""
    return ridership.operator_scorecard(
        *read_inputs(spark, folder, "trips", "route_catalog")
    )


def trailing_hour_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return trailing 60-minute trip and passenger totals for each trip's transport type."""
    return ridership.trailing_hour_per_trip(*read_inputs(spark, folder, "trips"))


def seats_left_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available seats on each current route after its latest trip."""
    return capacity.seats_left_per_route(
        *read_inputs(spark, folder, "route_log", "trips")
    )


def capacity_change_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a route's ridership in the week before and the week after each capacity change."""
    return capacity.capacity_change_effect(
        *read_inputs(spark, folder, "route_log", "trips")
    )


def weekly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean, median and 90th percentile occupancy per transport type, weekday and hour."""
    return capacity.weekly_load_profile(*read_inputs(spark, folder, "trips"))


def approx_occupancy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each operator's median and tail occupancy."""
    return capacity.approx_occupancy_quantiles(*read_inputs(spark, folder, "trips"))


def passenger_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each passenger's trips into journeys."""
    return journeys.passenger_journeys(*read_inputs(spark, folder, "trips"))


def route_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfer counts and mean transfer times per place and route pair."""
    return journeys.route_transfers(*read_inputs(spark, folder, "trips"))


def approx_riders_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct passengers per route."""
    return riders.approx_riders_per_route(*read_inputs(spark, folder, "trips"))


def approx_weekly_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and seven-day distinct passengers per transport type from stored daily sketches."""
    return run_job(jobs.approx_weekly_riders, spark, folder)


def approx_frequent_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passengers who account for at least 0.1% of trips with a passenger name."""
    return riders.approx_frequent_passengers(*read_inputs(spark, folder, "trips"))


def origin_destination_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return origin-destination flows with their reverse flows and shares."""
    return network.origin_destination_flows(*read_inputs(spark, folder, "trips"))


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the route network."""
    return network.network_components(*read_inputs(spark, folder, "route_catalog"))


def fewest_legs_from_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest path length, in legs, to each place from any of the five main hubs."""
    return network.fewest_legs_from_hubs(*read_inputs(spark, folder, "route_catalog"))


def place_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the centrality of each place in the trip flow graph."""
    return network.place_rank(*read_inputs(spark, folder, "trips"))


def trip_flow_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of trips and their data quality issues."""
    return quality.trip_flow_counters(*read_inputs(spark, folder, "trips"))


def message_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Report the reasons for decoding failures in the trip and route topics."""
    return quality.message_defects(
        *read_inputs(spark, folder, "trip_messages", "route_messages")
    )


def grace_period_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips that each candidate grace period would drop as late."""
    return quality.grace_period_losses(*read_inputs(spark, folder, "trips"))


def route_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Return headways (time between departures) and the expected wait per route."""
    return journeys.route_headways(*read_inputs(spark, folder, "trips"))


def rider_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention for each weekly cohort of new passengers."""
    return riders.rider_retention(*read_inputs(spark, folder, "trips"))
