"""Batch queries for the thirteen published metrics. ``*_as_named`` variants compute what the name implies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs import metrics as jobs
from ridelens.metrics import hourly, leaders, totals
from ridelens.plans.launch import run_job
from ridelens.sources.inputs import read_inputs


def all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write all thirteen metrics to a metrics table with a common schema."""
    return run_job(jobs.all_metrics, spark, folder)


def raw_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write each metric's raw keyed results to a separate directory."""
    return run_job(jobs.raw_results, spark, folder)


def passengers_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return passengers per route, with route attributes as of its latest trip."""
    return totals.passengers_per_route(
        *read_inputs(spark, folder, "trips", "route_log")
    )


def available_seats_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seating capacity announced by each route record."""
    return totals.available_seats_per_route(*read_inputs(spark, folder, "route_log"))


def occupancy_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occupancy percentage of each trip."""
    return totals.occupancy_per_trip(*read_inputs(spark, folder, "trips"))


def total_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return total passengers per message key."""
    return totals.total_passengers(*read_inputs(spark, folder, "trips"))


def total_passengers_as_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grand total of passengers."""
    return totals.total_passengers_as_named(*read_inputs(spark, folder, "trips"))


def total_seating_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Sum capacity over every record in the route changelog."""
    return totals.total_seating_capacity(*read_inputs(spark, folder, "route_log"))


def total_seating_capacity_as_named(spark: SparkSession, folder: str) -> DataFrame:
    """Sum capacity over the current routes."""
    return totals.total_seating_capacity_as_named(
        *read_inputs(spark, folder, "route_log")
    )


def total_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return total passengers as a percentage of all capacity ever announced."""
    return totals.total_occupancy(*read_inputs(spark, folder, "trips", "route_log"))


def total_occupancy_as_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return total passengers, the capacity of the current routes, and their ratio as a percentage."""
    return totals.total_occupancy_as_named(
        *read_inputs(spark, folder, "trips", "route_log")
    )


def avg_passengers_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean passengers per trip for each transport type."""
    return totals.avg_passengers_per_type(*read_inputs(spark, folder, "trips"))


def type_with_max_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak of each transport type's running passenger sum."""
    return totals.type_with_max_passengers(*read_inputs(spark, folder, "trips"))


def type_with_max_passengers_as_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transport type that carried the most passengers."""
    return totals.type_with_max_passengers_as_named(
        *read_inputs(spark, folder, "trips")
    )


def least_occupied_route_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route of the lowest-occupancy trip for each transport type."""
    return leaders.least_occupied_route_per_type(
        *read_inputs(spark, folder, "trips", "route_log")
    )


def operator_with_max_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum trip occupancy across all operators."""
    return leaders.operator_with_max_occupancy(*read_inputs(spark, folder, "trips"))


def operator_with_max_occupancy_as_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return each operator's highest-occupancy trip and identify the top operator."""
    return leaders.operator_with_max_occupancy_as_named(
        *read_inputs(spark, folder, "trips")
    )


def passenger_with_most_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger with the most trips."""
    return leaders.passenger_with_most_trips(*read_inputs(spark, folder, "trips"))


def most_used_type_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest trip count of any transport type within one hour."""
    return hourly.most_used_type_hourly(*read_inputs(spark, folder, "trips"))


def most_used_type_hourly_as_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most used transport type for each hour."""
    return hourly.most_used_type_hourly_as_named(*read_inputs(spark, folder, "trips"))


def least_occupied_type_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest running occupancy sum of any transport type within one hour."""
    return hourly.least_occupied_type_hourly(*read_inputs(spark, folder, "trips"))


def least_occupied_type_hourly_as_named(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transport type with the lowest mean occupancy for each hour."""
    return hourly.least_occupied_type_hourly_as_named(
        *read_inputs(spark, folder, "trips")
    )


def hourly_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per transport type and hour, both in total and as counted by the streaming metrics."""
    return hourly.hourly_trip_counts(*read_inputs(spark, folder, "trips"))


def hourly_occupancy_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip count and summed occupancy per transport type and hour."""
    return hourly.hourly_occupancy_sums(*read_inputs(spark, folder, "trips"))


def late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trips that arrive after their hourly window has closed."""
    return hourly.late_data(*read_inputs(spark, folder, "trips"))
