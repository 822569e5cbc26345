"""Data quality counters for defects that cause a metric to skip or miscount a trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ridelens.functions.clock import utc_date
from ridelens.messages import records
from ridelens.metrics import hourly
from ridelens.operators.picks import union_all
from ridelens.schemas import ROUTE, TRIP

GRACE_HOURS_OPTIONS = (0, 1, 3, 6, 12, hourly.GRACE_HOURS, 48, 168)


def trip_counters() -> list[Column]:
    """Return aggregate expressions that count trips, passengers and each row-level defect."""
    key, route_id, capacity, passengers = map(
        F.col, ("msg_key", "route_id", "capacity", "current_passengers")
    )
    defects = {
        "missing_key": key.isNull() | route_id.isNull(),
        "key_mismatch": key != route_id,
        "missing_dimension": F.isnull("transport_type")
        | F.isnull("operator_name")
        | F.isnull("passenger_name"),
        "no_capacity": capacity <= 0,
        "negative_count": passengers < 0,
        "over_capacity": (capacity > 0) & (passengers > capacity),
    }
    return [
        F.count("*").alias("trip_count"),
        F.sum(passengers).alias("total_passengers"),
        *[F.count_if(condition).alias(name) for name, condition in defects.items()],
    ]


def observe_trips(trips: DataFrame, observation: Observation | str) -> DataFrame:
    """Return the trips unchanged, with :func:`trip_counters` attached as observed metrics of the consuming job.

    A batch job reports to an ``Observation``; a streaming query reports under a name in its progress events.
    """
    return trips.observe(observation, *trip_counters())


def trip_flow_counters(trips: DataFrame) -> DataFrame:
    """Compute :func:`trip_counters` per UTC date, plus the ``resent`` count of trips with a previously seen id."""
    dated = trips.withColumn("trip_date", utc_date())
    daily = dated.groupBy("trip_date").agg(
        *trip_counters(), F.count("trip_id").alias("identified")
    )
    originals = (
        dated.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.min_by("trip_date", "seq").alias("trip_date"))
        .groupBy("trip_date")
        .agg(F.count("*").alias("originals"))
    )
    resent = F.col("identified") - F.coalesce("originals", F.lit(0))
    return (
        daily.join(originals, "trip_date", "left")
        .withColumn("resent", resent)
        .drop("identified", "originals")
    )


def message_defects(trip_messages: DataFrame, route_messages: DataFrame) -> DataFrame:
    """Count undecodable messages per topic and ``reason``, with their first and last ``seq``."""
    by_topic = {
        "trips": records.select_bad_messages(records.decode_trips(trip_messages), TRIP),
        "routes": records.select_bad_messages(
            records.decode_routes(route_messages), ROUTE
        ),
    }
    return (
        union_all(
            df.withColumn("topic", F.lit(topic)) for topic, df in by_topic.items()
        )
        .groupBy("topic", "reason")
        .agg(
            F.count("*").alias("message_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def grace_period_losses(
    trips: DataFrame, grace_hours: Sequence[int] = GRACE_HOURS_OPTIONS
) -> DataFrame:
    """Count the trips that the streaming hourly metrics would drop as late, per transport type and ``grace_hours``.

    A longer grace period drops fewer trips but keeps more hourly windows open; this report shows the trade-off.
    """
    late_counts = {
        hours: F.count_if(hourly.is_late(F.col("stream_hour"), hours))
        for hours in grace_hours
    }
    entries = [
        F.struct(F.lit(hours).alias("grace_hours"), n.alias("late_trips"))
        for hours, n in late_counts.items()
    ]
    return (
        hourly.with_stream_hour(hourly.typed_trips(trips))
        .groupBy("transport_type")
        .agg(F.count("*").alias("trip_count"), F.array(*entries).alias("choices"))
        .select("transport_type", F.inline("choices"), "trip_count")
        .withColumn("late_share", F.col("late_trips") / F.col("trip_count"))
    )
