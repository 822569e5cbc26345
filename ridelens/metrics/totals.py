"""Passengers, seats and occupancy per trip, route and transport type, and for the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import hour_start
from ridelens.functions.occupancy import occupancy_or_zero, rounded_occupancy
from ridelens.operators.picks import union_all
from ridelens.operators.skew import Sample
from ridelens.operators.timeline import Timeline
from ridelens.routes.changelog import route_upserts, latest_routes, with_route
from ridelens.schemas import ROUTE


def sample_trips(trips: DataFrame, trip_count: int | None = None) -> Sample:
    """Draw a single sample that can be reused to plan every metric's timeline over these trips."""
    key_sets = [
        ["route_id"],
        ["msg_key"],
        ["passenger_name"],
        ["transport_type"],
        ["transport_type", "hour_start"],
    ]
    return Sample.draw(
        trips.withColumn("hour_start", hour_start()),
        key_sets,
        ["ts", "seq"],
        trip_count,
    )


def route_totals(trips: DataFrame) -> DataFrame:
    """Return ``total_passengers`` per route id, with the ``seq`` and ``ts`` of its last trip in arrival order."""
    return (
        trips.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.sum("current_passengers").alias("total_passengers"),
            F.max("seq").alias("seq"),
            F.max_by("ts", "seq").alias("ts"),
        )
    )


def type_totals(trips: DataFrame) -> DataFrame:
    """Return ``trip_count``, ``total_passengers`` and ``avg_passengers`` per transport type."""
    return (
        trips.filter(F.col("transport_type").isNotNull())
        .groupBy("transport_type")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("current_passengers").alias("total_passengers"),
        )
        .withColumn("avg_passengers", F.col("total_passengers") / F.col("trip_count"))
    )


def passengers_per_route(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Sum passengers per route id and add the route's attributes as of its last trip."""
    return with_last_route(route_totals(trips), route_log)


def with_last_route(totals: DataFrame, route_log: DataFrame) -> DataFrame:
    """Join :func:`route_totals` to each route as of its last trip, returning the total as ``metricvalue``."""
    return with_route(
        totals, route_log, ROUTE.names, "route_id", unique_keys=True
    ).select(
        "route_id",
        F.col("route").isNotNull().alias("matched"),
        *[f"route.{name}" for name in ROUTE.names],
        F.col("total_passengers").alias("metricvalue"),
    )


def available_seats_per_route(route_log: DataFrame) -> DataFrame:
    """Return the seating capacity of each route upsert. Passengers are not subtracted."""
    return route_upserts(route_log).select(
        "seq", "id", "transport_type", F.col("capacity").alias("metricvalue")
    )


def occupancy_per_trip(trips: DataFrame) -> DataFrame:
    """Return each trip's occupancy rounded to two decimals, or null for a trip without seats."""
    return trips.drop("ts", "passenger_name").withColumn(
        "metricvalue", rounded_occupancy()
    )


def total_passengers(trips: DataFrame) -> DataFrame:
    """Sum passengers per message key. Despite the name, this is not a grand total."""
    keyed_trips = trips.filter(F.col("msg_key").isNotNull())
    return keyed_trips.groupBy("msg_key").agg(
        F.sum("current_passengers").alias("metricvalue")
    )


def total_passengers_as_named(trips: DataFrame) -> DataFrame:
    """Sum passengers over all trips, with or without a key. The result is empty if there are no trips."""
    return trips.agg(
        F.count("*").alias("trip_count"),
        F.sum("current_passengers").alias("total_passengers"),
    ).dropna()


def total_seating_capacity(route_log: DataFrame) -> DataFrame:
    """Sum capacity over all route upserts. Re-sent records count again, and deletes are not subtracted."""
    totals = route_upserts(route_log).agg(
        F.count("*").alias("record_count"), F.sum("capacity").alias("metricvalue")
    )
    return totals.filter(F.col("record_count") > 0)


def total_seating_capacity_as_named(route_log: DataFrame) -> DataFrame:
    """Sum capacity over the current routes, counting each once. The result is empty if there are no routes."""
    routes = latest_routes(route_log, ["capacity"])
    return routes.agg(
        F.count("*").alias("route_count"), F.sum("capacity").alias("total_capacity")
    ).dropna()


def total_occupancy(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Return total passengers as a percentage of the capacity of all route upserts; empty if either is missing."""
    totals = _network_totals(trips, route_upserts(route_log))
    return totals.drop("route_count").withColumnRenamed("occupancy", "metricvalue")


def total_occupancy_as_named(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Return total passengers, the total capacity of the current routes, and the occupancy percentage."""
    return _network_totals(trips, latest_routes(route_log, ["capacity"]))


def avg_passengers_per_type(trips: DataFrame) -> DataFrame:
    """Return the mean passengers per trip for each transport type."""
    return type_totals(trips).withColumnRenamed("avg_passengers", "metricvalue")


def type_with_max_passengers(
    trips: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Return the peak running passenger total for each transport type. Types are not compared."""
    valid_trips = trips.filter(F.col("transport_type").isNotNull()).select(
        "seq", "transport_type", "current_passengers"
    )
    peaks = Timeline.of(valid_trips, ["transport_type"], like=sample).peak_total(
        "current_passengers"
    )
    return peaks.withColumnsRenamed(
        {"total": "total_passengers", "peak": "metricvalue"}
    )


def type_with_max_passengers_as_named(trips: DataFrame) -> DataFrame:
    """Return the transport type with the most passengers, breaking ties by ascending name."""
    totals = type_totals(trips).select("transport_type", "total_passengers")
    return totals.orderBy(F.desc("total_passengers"), "transport_type").limit(1)


def _network_totals(trips: DataFrame, routes: DataFrame) -> DataFrame:
    totals = union_all(
        [trips.select("current_passengers"), routes.select("capacity")]
    ).agg(
        F.sum("current_passengers").alias("total_passengers"),
        F.count("capacity").alias("route_count"),
        F.sum("capacity").alias("total_capacity"),
    )
    return totals.dropna().withColumn(
        "occupancy", occupancy_or_zero("total_passengers", "total_capacity")
    )
