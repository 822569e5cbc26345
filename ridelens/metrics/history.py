"""Metric values after each input record, as a live dashboard would have shown them.

Each function plans all of its timelines from a single sample of the trips. Pass ``trip_sample`` to reuse
an existing sample of the trips, and ``route_sample`` to reuse one of the route changelog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.occupancy import occupancy_or_zero
from ridelens.metrics import hourly, leaders
from ridelens.operators.skew import Sample
from ridelens.operators.timeline import (
    Timeline,
    running_max,
    running_min,
    running_count,
    total,
)
from ridelens.routes.changelog import route_upserts
from ridelens.workspace import ScratchSpace, persistent_scratch_space

TRIP_RECORD, ROUTE_RECORD = "trip", "route"


def with_running_passengers(
    trips: DataFrame, key: str, output_col: str, trip_sample: Sample
) -> DataFrame:
    """Add ``output_col``, the running passenger total per ``key``. It is null where the key is null."""
    passengers = F.when(F.col(key).isNotNull(), F.col("current_passengers"))
    return (
        Timeline.of(trips, [key], like=trip_sample)
        .running(**{output_col: total(passengers)})
        .rows
    )


def passengers_per_route_history(trips: DataFrame) -> DataFrame:
    """Return the running passenger totals per route id and per message key after each trip."""
    counts = trips.select("seq", "route_id", "msg_key", "current_passengers")
    sample = Sample.draw(counts, [["route_id"], ["msg_key"]], ["seq"])
    with_route_total = with_running_passengers(
        counts, "route_id", "route_total", sample
    )
    with_totals = with_running_passengers(
        with_route_total, "msg_key", "key_total", sample
    )
    return with_totals.select("seq", "route_id", "route_total", "msg_key", "key_total")


def seating_capacity_history(
    route_log: DataFrame, route_sample: Sample | None = None
) -> DataFrame:
    """Return the running ``total_capacity`` after each route upsert."""
    upserts = route_upserts(route_log).select("seq", "capacity")
    return (
        Timeline.of(upserts, like=route_sample)
        .running(total_capacity=total("capacity"))
        .rows
    )


def type_passengers_history(
    trips: DataFrame, trip_sample: Sample | None = None
) -> DataFrame:
    """Return the running trip count, passenger sum, average and peak sum per transport type after each trip."""
    typed = trips.filter(F.col("transport_type").isNotNull()).select(
        "seq", "transport_type", "current_passengers"
    )
    timeline = Timeline.of(
        typed, ["transport_type"], like=trip_sample
    ).running_with_peak(
        "peak_passengers",
        "total_passengers",
        trip_count=running_count(),
        total_passengers=total("current_passengers"),
    )
    average = (F.col("total_passengers") / F.col("trip_count")).alias("avg_passengers")
    return timeline.rows.select(
        "seq",
        "transport_type",
        "trip_count",
        "total_passengers",
        average,
        "peak_passengers",
    )


def total_occupancy_history(
    trips: DataFrame, route_log: DataFrame, trip_sample: Sample | None = None
) -> DataFrame:
    """Return network-wide passengers, capacity and occupancy after each trip and route upsert.

    The two tables have no common ``seq``, so they are merged by ``ts``, with routes first on ties.
    Each total is null until its first record.
    """
    return numbered_occupancy_history(trips, route_log, trip_sample).drop("position")


def numbered_occupancy_history(
    trips: DataFrame,
    route_log: DataFrame,
    trip_sample: Sample | None = None,
    route_sample: Sample | None = None,
) -> DataFrame:
    """Return :func:`total_occupancy_history` with each record's ``position`` in the merged order."""
    route_events = route_upserts(route_log).select(
        "seq", "ts", F.lit(0).alias("is_trip"), "capacity"
    )
    trip_events = trips.select(
        "seq", "ts", F.lit(1).alias("is_trip"), "current_passengers"
    )
    order = ["ts", "is_trip", "seq"]
    route_source = (
        route_sample.with_constant("is_trip", 0) if route_sample else route_events
    )
    sample = trip_sample and trip_sample.with_constant("is_trip", 1).including(
        route_source, [], order
    )
    timeline = Timeline.of(
        route_events.unionByName(trip_events, allowMissingColumns=True),
        order=order,
        like=sample,
    ).running(
        position=running_count(),
        total_passengers=total("current_passengers"),
        total_capacity=total("capacity"),
    )
    return timeline.rows.select(
        "position",
        F.when(F.col("is_trip") == 1, TRIP_RECORD)
        .otherwise(ROUTE_RECORD)
        .alias("record_kind"),
        "seq",
        "ts",
        "total_passengers",
        "total_capacity",
        occupancy_or_zero("total_passengers", "total_capacity").alias("occupancy"),
    )


def least_occupied_route_history(
    trips: DataFrame,
    route_log: DataFrame,
    trip_sample: Sample | None = None,
    scratch: ScratchSpace | None = None,
    route_sample: Sample | None = None,
) -> DataFrame:
    """For each trip with a known route, return the least occupied trip so far for that route's transport type."""
    typed = leaders.with_route_type(
        leaders.keyed_occupancies(trips), route_log, trip_sample, route_sample
    ).drop("ts")
    occupancies, row_count = (
        scratch or persistent_scratch_space(trips.sparkSession)
    ).counted(typed)
    # Resample, since transport_type may be distributed very differently in the routes than in the trip records.
    sample = Sample.draw(occupancies, [["transport_type"]], ["seq"], row_count)
    least_occupied = running_min(_ranking_struct("occupancy", "msg_key"))
    timeline = Timeline.of(occupancies, ["transport_type"], like=sample).gathered(
        "occupancy", "seq", "msg_key"
    )
    return timeline.running(leader=least_occupied).rows.select(
        "seq",
        "transport_type",
        F.col("leader.holder").alias("leader_route"),
        F.col("leader.seq").alias("leader_seq"),
        F.col("leader.score").alias("min_occupancy"),
    )


def with_occupancy_record(occupancies: DataFrame, trip_sample: Sample) -> DataFrame:
    """Add ``overall_max``, the running max occupancy floored at 0, and its operator ``leader_name`` (null at 0)."""
    candidate = F.when(
        F.col("occupancy") > 0, _ranking_struct(-F.col("occupancy"), "operator_name")
    )
    timeline = Timeline.of(occupancies, like=trip_sample).gathered(
        "occupancy", "seq", "operator_name"
    )
    with_leader = timeline.running(leader=running_min(candidate)).rows
    return with_leader.select(
        *occupancies.columns,
        F.coalesce(-F.col("leader.score"), F.lit(0.0)).alias("overall_max"),
        F.col("leader.holder").alias("leader_name"),
    )


def operator_occupancy_history(trips: DataFrame) -> DataFrame:
    """Return the running max occupancy per operator and overall, with the leading operator, after each trip."""
    occupancies = leaders.operator_trip_occupancies(trips)
    sample = Sample.draw(occupancies, [["operator_name"]], ["seq"], trips.count())
    per_operator = (
        Timeline.of(occupancies, ["operator_name"], like=sample)
        .running(operator_max=running_max("occupancy"))
        .rows
    )
    return with_occupancy_record(per_operator, sample).drop("occupancy")


def running_leader(trips: DataFrame, trip_sample: Sample | None = None) -> DataFrame:
    """Return the passenger with the most trips so far after each trip. Ties keep the current leader."""
    named_trips = trips.filter(F.col("passenger_name").isNotNull()).select(
        "seq", "passenger_name"
    )
    sample = trip_sample or Sample.draw(
        named_trips, [["passenger_name"]], ["seq"], trips.count()
    )
    trip_counts = (
        Timeline.of(named_trips, ["passenger_name"], like=sample)
        .running(passenger_trips=running_count())
        .rows
    )
    candidate = _ranking_struct(-F.col("passenger_trips"), "passenger_name")
    timeline = Timeline.of(trip_counts, like=sample).gathered(
        "passenger_trips", "seq", "passenger_name"
    )
    with_leader = timeline.running(leader=running_min(candidate)).rows
    return with_leader.select(
        *trip_counts.columns,
        F.col("leader.holder").alias("leader_name"),
        (-F.col("leader.score")).alias("leader_trips"),
    )


def hourly_leader_history(
    trips: DataFrame,
    trip_sample: Sample | None = None,
    columns: Sequence[str] = (*hourly.TYPE_AND_HOUR, "hour_trips", "hour_occupancy"),
) -> DataFrame:
    """Return each trip's hourly ``columns`` with the highest hourly count and lowest hourly occupancy sum so far."""
    typed = hourly.typed_trips(trips)
    sample = trip_sample or Sample.draw(
        typed, [hourly.TYPE_AND_HOUR], ["seq"], trips.count()
    )
    min_candidate = F.when(
        hourly.may_set_new_minimum(),
        _ranking_struct("hour_occupancy", "transport_type"),
    )
    ranking_cols = ["seq", "transport_type", "hour_trips", "low"]
    running_totals = hourly.with_hourly_running_totals(typed, sample).withColumn(
        "low", min_candidate
    )
    timeline = (
        Timeline.of(
            running_totals.select(*dict.fromkeys([*ranking_cols, *columns])),
            like=sample,
        )
        .gathered(*ranking_cols)
        .running(
            most=running_min(_ranking_struct(-F.col("hour_trips"), "transport_type")),
            least=running_min("low"),
        )
    )
    return timeline.rows.select(
        "seq",
        *columns,
        F.col("most.holder").alias("most_used_type"),
        (-F.col("most.score")).alias("most_used_trips"),
        F.col("least.holder").alias("least_occupied_type"),
        F.col("least.score").alias("least_occupancy"),
    )


def _ranking_struct(score: Column | str, label_col: str) -> Column:
    """Build a sortable struct whose minimum has the lowest score, with ties broken by earliest ``seq``."""
    return F.named_struct(
        F.lit("score"), score, F.lit("seq"), "seq", F.lit("holder"), label_col
    )
