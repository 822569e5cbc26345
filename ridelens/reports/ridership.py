"""Ridership reports by date, transport type, operator and route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.clock import HOUR, utc_date
from ridelens.functions.occupancy import occupancy
from ridelens.operators.skew import salted_join
from ridelens.operators.timeline import Timeline, total
from ridelens.workspace import materialize


def ridership_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trips, passengers, seats and distinct riders by date, transport type and operator, with subtotals.

    ``detail_level`` is the number of grouping columns, which distinguishes a subtotal from a null in the data.
    """
    dimensions = ("trip_date", "transport_type", "operator_name")
    sums = {
        "trip_count": F.lit(1),
        "total_passengers": F.col("current_passengers"),
        "total_seats": F.col("capacity"),
    }
    per_rider = (
        trips.withColumn("trip_date", utc_date())
        .groupBy(*dimensions, "passenger_name")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    )
    report = per_rider.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail_level"),
        *[F.sum(name).alias(name) for name in sums],
        F.count_distinct("passenger_name").alias("rider_count"),
    )
    return report.filter(F.col("trip_count") > 0).select(
        "detail_level", *dimensions, *sums, "rider_count"
    )


def top_routes_per_type_daily(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by passengers per transport type and date. Ties are broken by route id as a string."""
    per_route = (
        trips.dropna(subset=["route_id", "transport_type"])
        .groupBy(utc_date().alias("trip_date"), "transport_type", "route_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("current_passengers").alias("total_passengers"),
        )
    )
    # Filtering on the rank lets each task keep only its local top N routes before the shuffle.
    rank_window = Window.partitionBy("trip_date", "transport_type").orderBy(
        F.desc("total_passengers"), "route_id"
    )
    ranked = per_route.withColumn(
        "route_rank", F.row_number().over(rank_window)
    ).filter(F.col("route_rank") <= top_n)
    return ranked.select(
        "trip_date",
        "transport_type",
        "route_rank",
        "route_id",
        "trip_count",
        "total_passengers",
    )


def operator_scorecard(trips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize each operator's routes, seats offered, ridership, load factor and rank by passengers."""
    has_seats = F.col("capacity") > 0
    route_stats = (
        catalog.filter(F.col("operator_name").isNotNull())
        .groupBy("operator_name")
        .agg(
            F.count("*").alias("route_count"), F.sum("capacity").alias("seats_offered")
        )
    )
    trip_stats = (
        trips.filter(F.col("operator_name").isNotNull())
        .groupBy("operator_name")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("current_passengers").alias("total_passengers"),
            F.count_distinct("passenger_name").alias("rider_count"),
            F.sum(F.when(has_seats, F.col("current_passengers"))).alias("seated"),
            F.sum(F.when(has_seats, F.col("capacity"))).alias("seats"),
            F.avg(
                F.when(
                    has_seats, F.col("current_passengers") >= F.col("capacity")
                ).cast("int")
            ).alias("full_share"),
        )
    )
    counters = [
        "route_count",
        "seats_offered",
        "trip_count",
        "total_passengers",
        "rider_count",
    ]
    operators = materialize(
        route_stats.join(trip_stats, "operator_name", "full").fillna(0, counters)
    )
    ranked = salted_join(
        operators,
        _rank_scores_desc(operators, "total_passengers"),
        ["total_passengers"],
    )
    load_factor = occupancy("seated", "seats").alias("load_factor")
    return ranked.select(
        "operator_name",
        *counters,
        load_factor,
        "full_share",
        F.col("rank").alias("passenger_rank"),
    )


def trailing_hour_per_trip(trips: DataFrame) -> DataFrame:
    """For each trip, count the trips and passengers of its transport type over the trailing sixty minutes.

    Each trip emits an increment at its timestamp, a decrement an hour later, and a read event that sorts after
    all changes at its timestamp. One running sum then replaces a sliding window frame over a busy hour.
    """
    micros = F.unix_micros("ts")
    passengers = F.col("current_passengers").cast("long")

    def make_event(ts: Column, sign: int) -> Column:
        fields = {
            "at": ts,
            "is_reading": F.lit(int(sign == 0)),
            "trips": F.lit(sign),
            "people": passengers * sign,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    events = trips.filter(F.col("transport_type").isNotNull()).select(
        "seq",
        "transport_type",
        F.inline(
            F.array(
                make_event(micros, 1),
                make_event(micros, 0),
                make_event(micros + HOUR, -1),
            )
        ),
    )
    timeline = Timeline.of(events, ["transport_type"], ["at", "is_reading", "seq"])
    running_totals = timeline.running(
        trip_count=total("trips"), total_passengers=total("people")
    ).rows
    return running_totals.filter(F.col("is_reading") == 1).select(
        "seq",
        F.timestamp_micros("at").alias("ts"),
        "transport_type",
        "trip_count",
        "total_passengers",
    )


def _rank_scores_desc(df: DataFrame, score_col: str) -> DataFrame:
    """Return each distinct ``score_col`` value with its ``rank``: 1 plus the number of rows with a higher score."""
    score_counts = (
        df.groupBy(score_col).count().withColumn("falling", -F.col(score_col))
    )
    cumulative = (
        Timeline.of(score_counts, order=["falling"])
        .running(at_least=total("count"))
        .rows
    )
    return cumulative.select(
        score_col, (F.col("at_least") - F.col("count") + 1).alias("rank")
    )
