"""Reports on trip sequences: passenger journeys, transfers and route headways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import MINUTE, SECOND, utc_date
from ridelens.operators.picks import first_per_key
from ridelens.operators.timeline import Timeline, total
from ridelens.workspace import materialize

MAX_PAUSE_MINUTES = 60


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Keep the first record per trip id. Trips with a null id cannot be identified as duplicates and are all kept."""
    keyed_trips = trips.withColumn(
        "_anonymous", F.when(F.col("trip_id").isNull(), F.col("seq"))
    )
    return first_per_key(keyed_trips, ["trip_id", "_anonymous"], "seq").drop(
        "_anonymous"
    )


def passenger_journeys(
    trips: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES
) -> DataFrame:
    """Sessionize each passenger's trips into numbered journeys, splitting at gaps over ``max_pause_minutes``."""
    is_new_journey = F.coalesce(_gap_micros() > max_pause_minutes * MINUTE, F.lit(True))
    legs = (
        _passenger_timeline(trips, "transport_type")
        .with_previous()
        .running(journey_no=total(is_new_journey.cast("int")))
        .rows
    )
    type_stats = legs.groupBy("passenger_name", "journey_no", "transport_type").agg(
        F.min(F.struct("ts", "seq", "origin")).alias("first"),
        F.max(F.struct("ts", "seq", "destination")).alias("last"),
        F.count("*").alias("leg_count"),
    )
    first_leg = F.min("first")
    last_leg = F.max("last")
    return type_stats.groupBy("passenger_name", "journey_no").agg(
        first_leg["ts"].alias("start_ts"),
        last_leg["ts"].alias("end_ts"),
        first_leg["origin"].alias("origin"),
        last_leg["destination"].alias("destination"),
        F.sum("leg_count").alias("leg_count"),
        F.count("transport_type").alias("type_count"),
    )


def route_transfers(
    trips: DataFrame, max_pause_minutes: int = MAX_PAUSE_MINUTES
) -> DataFrame:
    """Return counts and mean time gaps for transfers to another route at the previous trip's destination."""
    legs = (
        _passenger_timeline(trips, "route_id")
        .with_previous("route_id", "destination")
        .rows
    )
    transfers = legs.filter(
        (_gap_micros() <= max_pause_minutes * MINUTE)
        & (F.col("origin") == F.col("previous.destination"))
        & (F.col("route_id") != F.col("previous.route_id"))
    )
    return transfers.groupBy(
        F.col("origin").alias("place"),
        F.col("previous.route_id").alias("from_route"),
        F.col("route_id").alias("to_route"),
    ).agg(
        F.count("*").alias("transfer_count"),
        F.count_distinct("passenger_name").alias("rider_count"),
        (F.avg(_gap_micros()) / SECOND).alias("avg_gap_seconds"),
    )


def route_headways(trips: DataFrame) -> DataFrame:
    """Return each route's headways (minutes between same-day departures) and expected passenger wait.

    Trips with the same route and timestamp count as one departure. A passenger arriving at random is
    more likely to arrive during a long gap, so uneven headways raise the expected wait above half the mean.
    """
    trip_times = trips.filter(F.col("route_id").isNotNull()).select("route_id", "ts")
    departures = (
        Timeline.of(trip_times.distinct(), ["route_id"], ["ts"], like=trip_times)
        .with_previous()
        .rows
    )
    gap_minutes = _gap_micros() / MINUTE
    return (
        departures.filter(utc_date() == utc_date("previous.ts"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("gap_count"),
            F.avg(gap_minutes).alias("avg_gap_minutes"),
            F.max(gap_minutes).alias("max_gap_minutes"),
            (F.sum(gap_minutes * gap_minutes) / (2 * F.sum(gap_minutes))).alias(
                "expected_wait_minutes"
            ),
        )
    )


def _passenger_timeline(trips: DataFrame, extra_col: str) -> Timeline:
    """Order each named passenger's trips by time. Deduplicate first, since a duplicate may have a different name."""
    deduped = deduplicate_trips(
        trips.select(
            "trip_id", "seq", "ts", "passenger_name", "origin", "destination", extra_col
        )
    )
    named_trips = materialize(
        deduped.filter(F.col("passenger_name") != "").drop("trip_id")
    )
    return Timeline.of(named_trips, ["passenger_name"], ["ts", "seq"])


def _gap_micros() -> Column:
    return F.unix_micros("ts") - F.unix_micros("previous.ts")
