"""Least occupied route, highest-occupancy operator and most frequent passenger. Ties go to the earliest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.occupancy import occupancy
from ridelens.operators.picks import first_per_key, mark_first
from ridelens.operators.skew import Sample
from ridelens.routes.changelog import with_route


def operator_trip_occupancies(trips: DataFrame) -> DataFrame:
    """Return the ``occupancy`` of each trip with an operator and non-zero capacity."""
    valid_trips = trips.filter(
        F.col("operator_name").isNotNull() & (F.col("capacity") != 0)
    )
    return valid_trips.select("seq", "operator_name", occupancy().alias("occupancy"))


def keyed_occupancies(trips: DataFrame) -> DataFrame:
    """Return the ``occupancy`` of each trip with a message key and non-zero capacity."""
    valid_trips = trips.filter(F.col("msg_key").isNotNull() & (F.col("capacity") != 0))
    return valid_trips.select("seq", "ts", "msg_key", occupancy().alias("occupancy"))


def with_route_type(
    df: DataFrame,
    route_log: DataFrame,
    trip_sample: Sample | None = None,
    route_sample: Sample | None = None,
) -> DataFrame:
    """Add the route's ``transport_type`` as of each row's timestamp, dropping rows without one."""
    joined = with_route(
        df, route_log, ["transport_type"], like=trip_sample, log_like=route_sample
    )
    return joined.select(*df.columns, "route.transport_type").filter(
        F.col("transport_type").isNotNull()
    )


def least_occupied_trip_per_type(occupancies: DataFrame) -> DataFrame:
    """Return the least occupied trip per transport type, breaking ties by earliest ``seq``."""
    return first_per_key(occupancies, ["transport_type"], "occupancy", "seq")


def least_occupied_route_per_type(
    trips: DataFrame, route_log: DataFrame, trip_sample: Sample | None = None
) -> DataFrame:
    """Return the route of the least occupied trip per type. The type comes from the route, not the trip record."""
    return least_occupied_trip_per_type(
        with_route_type(keyed_occupancies(trips), route_log, trip_sample)
    ).select(
        "transport_type",
        F.col("msg_key").alias("route_id"),
        "seq",
        F.col("occupancy").alias("metricvalue"),
    )


def max_occupancy_label(max_occupancy: Column) -> Column:
    """Return the label published instead of an operator name: ``global`` if any occupancy is above 0, else empty."""
    return F.when(max_occupancy > 0, "global").otherwise("")


def operator_with_max_occupancy(trips: DataFrame) -> DataFrame:
    """Return the maximum trip occupancy across operators, floored at 0, without the operator's name."""
    return overall_max_occupancy(operator_trip_occupancies(trips))


def overall_max_occupancy(occupancies: DataFrame) -> DataFrame:
    """Return the maximum ``occupancy``, floored at 0, with its ``label``, or no rows if there are no values."""
    overall_max = occupancies.agg(F.max("occupancy").alias("best")).dropna()
    return overall_max.select(
        max_occupancy_label(F.col("best")).alias("label"),
        F.greatest("best", F.lit(0.0)).alias("metricvalue"),
    )


def operator_with_max_occupancy_as_named(trips: DataFrame) -> DataFrame:
    """Return each operator's highest-occupancy trip, flagging the overall maximum with ``is_leader``."""
    top_trips = first_per_key(
        operator_trip_occupancies(trips), ["operator_name"], -F.col("occupancy"), "seq"
    )
    flagged = mark_first(top_trips, "is_leader", -F.col("occupancy"), "seq")
    return flagged.select(
        "operator_name", F.col("occupancy").alias("max_occupancy"), "seq", "is_leader"
    )


def passenger_with_most_trips(trips: DataFrame) -> DataFrame:
    """Return the passenger with the most trips. Ties go to the passenger who reached that count first."""
    return (
        trips.filter(F.col("passenger_name").isNotNull())
        .groupBy("passenger_name")
        .agg(F.count("*").alias("metricvalue"), F.max("seq").alias("last_seq"))
        .orderBy(F.desc("metricvalue"), "last_seq")
        .limit(1)
        .drop("last_seq")
    )
