"""Reports comparing seating capacity with demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import DAY, day_of_week, hour_of_day, add_micros
from ridelens.functions.occupancy import occupancy
from ridelens.operators.picks import union_all
from ridelens.operators.skew import HotKeys
from ridelens.operators.timeline import Timeline, total
from ridelens.routes.changelog import route_upserts, latest_routes
from ridelens.workspace import materialize

#: Accuracy for ``percentile_approx``. The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def seats_left_per_route(route_log: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the available seats on each current route after its latest trip, or its capacity if it has no trips."""
    trip_stats = trips.groupBy(F.col("route_id").alias("msg_key")).agg(
        F.count("*").alias("trip_count"),
        F.max(F.struct("ts", "seq", "current_passengers")).alias("last"),
    )
    occupied_seats = F.coalesce("last.current_passengers", F.lit(0))
    return (
        latest_routes(route_log, ["transport_type", "capacity"])
        .join(trip_stats, "msg_key", "left")
        .select(
            "msg_key",
            "transport_type",
            "capacity",
            F.coalesce("trip_count", F.lit(0)).alias("trip_count"),
            F.col("last.ts").alias("last_trip_ts"),
            F.col("last.current_passengers").alias("last_passengers"),
            (F.col("capacity").cast("long") - occupied_seats).alias("seats_left"),
        )
    )


def capacity_changes(route_log: DataFrame) -> DataFrame:
    """Return the route upserts whose capacity differs from the key's previous upsert, in timestamp order."""
    upserts = route_upserts(route_log).select("seq", "msg_key", "ts", "capacity")
    lagged = (
        Timeline.of(upserts, ["msg_key"], ["ts", "seq"]).with_previous("capacity").rows
    )
    return lagged.filter(F.col("capacity") != F.col("previous.capacity")).select(
        "seq",
        "msg_key",
        "ts",
        F.col("previous.capacity").alias("old_capacity"),
        F.col("capacity").alias("new_capacity"),
    )


def capacity_change_effect(
    route_log: DataFrame, trips: DataFrame, days: int = 7
) -> DataFrame:
    """Return each capacity change with the route's trip count and mean passengers in the ``days`` before and after.

    Takes differences of the route's running totals at the three window boundaries, which avoids
    a many-to-many range join between changes and trips.
    """
    changes = materialize(capacity_changes(route_log))
    exploded = changes.select(
        "msg_key",
        "ts",
        "seq",
        F.explode(F.lit([-1, 0, 1]).cast("array<long>")).alias("mark"),
    )
    boundaries = exploded.withColumns(
        {"ts": add_micros("ts", F.col("mark") * (days * DAY)), "trips": F.lit(0)}
    )
    events = trips.dropna(subset="msg_key").select(
        "msg_key", "ts", "seq", "current_passengers", F.lit(1).alias("trips")
    )
    timeline = Timeline.of(
        union_all([boundaries, events]), ["msg_key"], ["ts", "trips", "seq"]
    )
    running_totals = timeline.running(
        trips_so_far=total("trips"), people_so_far=total("current_passengers")
    ).rows

    def window_delta(running_col: str, start_mark: int) -> Column:
        sign = F.when(F.col("mark") == start_mark + 1, 1).when(
            F.col("mark") == start_mark, -1
        )
        return F.sum(sign * F.col(running_col))

    effects = (
        running_totals.filter(F.col("mark").isNotNull())
        .groupBy("seq")
        .agg(
            window_delta("trips_so_far", -1).alias("trips_before"),
            window_delta("trips_so_far", 0).alias("trips_after"),
            F.try_divide(
                window_delta("people_so_far", -1), window_delta("trips_so_far", -1)
            ).alias("avg_before"),
            F.try_divide(
                window_delta("people_so_far", 0), window_delta("trips_so_far", 0)
            ).alias("avg_after"),
        )
    )
    return changes.join(effects, "seq")


def weekly_load_profile(trips: DataFrame) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of occupancy per transport type, weekday and hour.

    Percentiles are computed from a cumulative histogram, so no task has to hold an entire group.
    """
    group_cols = ["transport_type", "day_of_week", "hour_of_day"]
    histogram = materialize(
        _with_occupancy(trips, "transport_type")
        .withColumns({"day_of_week": day_of_week(), "hour_of_day": hour_of_day()})
        .groupBy(*group_cols, "occupancy")
        .count()
    )
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    cumulative = (
        Timeline.of(histogram, group_cols, ["occupancy"])
        .running(up_to=total("count"))
        .rows
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("size") * percent, F.col("occupancy"))
        )

    return (
        HotKeys.find(histogram, group_cols)
        .join(cumulative, group_sizes)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("trip_count"),
            (F.sum(F.col("count") * F.col("occupancy")) / F.sum("count")).alias(
                "avg_occupancy"
            ),
            percentile(50).alias("median_occupancy"),
            percentile(90).alias("p90_occupancy"),
        )
    )


def approx_occupancy_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate each operator's median, 90th and 99th percentile of occupancy using a mergeable sketch."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "occupancy", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        _with_occupancy(trips, "operator_name")
        .groupBy("operator_name")
        .agg(
            F.count("*").alias("trip_count"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _with_occupancy(trips: DataFrame, required_col: str) -> DataFrame:
    return trips.filter(
        F.col(required_col).isNotNull() & (F.col("capacity") > 0)
    ).withColumn("occupancy", occupancy())
