"""Usage and occupancy per transport type and UTC clock hour."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import HOUR, hour_start, add_micros
from ridelens.functions.occupancy import occupancy_or_zero
from ridelens.operators.picks import first_per_key, mark_first
from ridelens.operators.skew import SLICE_COLUMN, Sample, RangeSlicer
from ridelens.operators.timeline import Timeline, running_max, running_count, total
from ridelens.workspace import materialize

#: Grace period after an hourly window ends during which the live metrics still accept its trips.
GRACE_HOURS = 23

#: Mean occupancies are rounded to this many decimals for comparison, so summation order cannot break ties.
COMPARED_DECIMALS = 6

#: Maximum number of distinct hours (about twenty years) whose first arrivals are collected to the driver.
MAX_LISTED_HOURS = 200_000

TYPE_AND_HOUR = ("transport_type", "hour_start")


def typed_trips(trips: DataFrame) -> DataFrame:
    """Return trips that have a transport type, with ``hour_start`` and ``occupancy`` (0 if there are no seats)."""
    return trips.filter(F.col("transport_type").isNotNull()).select(
        "seq",
        "ts",
        "transport_type",
        hour_start().alias("hour_start"),
        occupancy_or_zero().alias("occupancy"),
    )


def usage_per_type(typed: DataFrame, period: Column | str = "hour_start") -> DataFrame:
    """Aggregate :func:`typed_trips` into ``trip_count``, ``occupancy_sum`` and ``last_seq`` per type and period."""
    return typed.groupBy("transport_type", period).agg(
        F.count("*").alias("trip_count"),
        F.sum("occupancy").alias("occupancy_sum"),
        F.max("seq").alias("last_seq"),
    )


def mean_occupancy() -> Column:
    """Return the mean occupancy of a :func:`usage_per_type` row."""
    return F.col("occupancy_sum") / F.col("trip_count")


def order_by_most_used() -> list[Column]:
    """Return sort keys for usage rows: trip count descending, then whichever reached that count first."""
    return [-F.col("trip_count"), F.col("last_seq")]


def order_by_least_occupied() -> list[Column]:
    """Return sort keys for usage rows: mean occupancy ascending, then transport type."""
    return [F.round(mean_occupancy(), COMPARED_DECIMALS), F.col("transport_type")]


def with_hourly_running_totals(
    typed: DataFrame, like: DataFrame | Sample | None = None
) -> DataFrame:
    """Add ``hour_trips`` and ``hour_occupancy``, the running trip count and occupancy sum per type and hour."""
    timeline = Timeline.of(typed, TYPE_AND_HOUR, like=like)
    return timeline.running(
        hour_trips=running_count(), hour_occupancy=total("occupancy")
    ).rows


def may_set_new_minimum() -> Column:
    """Return whether a trip can set a new minimum running sum: it is first in its hour or has negative occupancy.

    Skipping other trips also prevents floating-point error from breaking a tie in favour of a later trip.
    """
    return (F.col("hour_trips") == 1) | (F.col("occupancy") < 0)


def with_stream_hour(typed: DataFrame) -> DataFrame:
    """Add ``stream_hour``, the running maximum of ``hour_start`` in arrival order.

    It only advances on the first trip of a later hour. Those boundaries are embedded in the plan as literals
    to avoid shuffling the trips. Above ``MAX_LISTED_HOURS`` distinct hours, this falls back to a ``Timeline``.
    """
    first_seq_per_hour = typed.groupBy(F.unix_micros("hour_start").alias("hour")).agg(
        F.min("seq").alias("seq")
    )
    first_arrivals = (
        first_seq_per_hour.select("seq", "hour").limit(MAX_LISTED_HOURS + 1).collect()
    )
    if len(first_arrivals) > MAX_LISTED_HOURS:
        return Timeline.of(typed).running(stream_hour=running_max("hour_start")).rows
    boundaries, hours = [], []
    for seq, hour in sorted(first_arrivals):
        if not hours or hour > hours[-1]:
            boundaries.append((seq,))
            hours.append(hour)
    hour_micros = F.get(
        F.from_json(F.lit(json.dumps(hours)), "array<long>"), F.col(SLICE_COLUMN) - 1
    )
    return (
        RangeSlicer([], ["seq"], boundaries)
        .assign(typed)
        .withColumn("stream_hour", F.timestamp_micros(hour_micros))
        .drop(SLICE_COLUMN)
    )


def is_late(stream_time: Column, grace_hours: int = GRACE_HOURS) -> Column:
    """Return whether the trip's window and grace period have ended by ``stream_time`` (only its hour matters)."""
    return stream_time >= add_micros("hour_start", (1 + grace_hours) * HOUR)


def late_data(trips: DataFrame) -> DataFrame:
    """Return trips that arrive after their window has closed and are dropped by the live hourly metrics.

    ``stream_time`` is the running maximum of ``ts``. Only trips in the latest hour can advance it,
    so other on-time trips are filtered out before it is computed.
    """
    stream_trips = with_stream_hour(typed_trips(trips).drop("occupancy"))
    candidates = stream_trips.filter(
        is_late(F.col("stream_hour")) | (F.col("hour_start") == F.col("stream_hour"))
    )
    with_stream_time = (
        Timeline.of(materialize(candidates.drop("stream_hour")))
        .running(stream_time=running_max("ts"))
        .rows
    )
    return with_stream_time.filter(is_late(F.col("stream_time")))


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Count all trips, and those on time for the live metrics, per type and hour."""
    on_time_count = F.count_if(~is_late(F.col("stream_hour"))).alias("on_time_trips")
    return (
        with_stream_hour(typed_trips(trips))
        .groupBy(*TYPE_AND_HOUR)
        .agg(F.count("*").alias("trip_count"), on_time_count)
    )


def hourly_occupancy_sums(trips: DataFrame) -> DataFrame:
    """Return the trip count and occupancy sum per type and hour."""
    usage = usage_per_type(typed_trips(trips))
    return usage.select(
        *TYPE_AND_HOUR,
        add_micros("hour_start", HOUR).alias("hour_end"),
        "trip_count",
        "occupancy_sum",
    )


def most_used_type_hourly(trips: DataFrame) -> DataFrame:
    """Return the type and hour with the all-time highest trip count."""
    busiest = usage_per_type(typed_trips(trips)).orderBy(*order_by_most_used()).limit(1)
    return busiest.select(*TYPE_AND_HOUR, F.col("trip_count").alias("metricvalue"))


def least_occupied_type_hourly(trips: DataFrame) -> DataFrame:
    """Return the all-time lowest running occupancy sum of any type and hour, and the trip that set it."""
    candidates = with_hourly_running_totals(typed_trips(trips)).filter(
        may_set_new_minimum()
    )
    overall_min = candidates.orderBy("hour_occupancy", "seq").limit(1)
    return overall_min.select(
        *TYPE_AND_HOUR, "seq", F.col("hour_occupancy").alias("metricvalue")
    )


def most_used_type_hourly_as_named(trips: DataFrame) -> DataFrame:
    """Return the most used type per hour, flagging the latest hour with ``is_last_hour``."""
    top_types = _top_type_per_hour(trips, order_by_most_used())
    return top_types.select(
        "hour_start", "transport_type", "trip_count", "is_last_hour"
    )


def least_occupied_type_hourly_as_named(trips: DataFrame) -> DataFrame:
    """Return the type with the lowest mean occupancy per hour, flagging the latest hour with ``is_last_hour``."""
    top_types = _top_type_per_hour(trips, order_by_least_occupied())
    return top_types.select(
        "hour_start",
        "transport_type",
        mean_occupancy().alias("avg_occupancy"),
        "trip_count",
        "is_last_hour",
    )


def _top_type_per_hour(trips: DataFrame, order: list[Column]) -> DataFrame:
    top_types = materialize(
        first_per_key(usage_per_type(typed_trips(trips)), ["hour_start"], *order)
    )
    return mark_first(top_types, "is_last_hour", -F.unix_micros("hour_start"))
