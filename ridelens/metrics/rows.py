"""Common row schema for all thirteen metrics: a type, a group key, a value and four dimensions.

Unused dimensions default to 0 or the empty string, never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import truncate_to_second
from ridelens.functions.identifiers import ordered_uuid, route_number, stable_uuid
from ridelens.functions.occupancy import rounded_occupancy
from ridelens.metrics.leaders import max_occupancy_label
from ridelens.metrics.names import Metric

UNKNOWN_TYPE = "Unknown"

ROW_COLUMNS = (
    "metrictype",
    "group_key",
    "metricvalue",
    "routeid",
    "transporttype",
    "operatorname",
    "passengername",
)


def metric_row(
    metric: Metric,
    value: Column | str,
    *,
    group: Column | str | None = None,
    route: Column | str | None = None,
    transport_type: Column | str | None = None,
    passenger: Column | str | None = None,
) -> Column:
    """Build a ``row`` struct with the ``ROW_COLUMNS`` fields. String arguments are treated as column names."""

    def col_or_default(column: Column | str | None, default: int | str) -> Column:
        return (
            F.lit(default)
            if column is None
            else F.col(column) if isinstance(column, str) else column
        )

    fields = [
        F.lit(metric.value),
        col_or_default(group, "").cast("string"),
        F.coalesce(col_or_default(value, 0).cast("double"), F.lit(0.0)),
        F.coalesce(col_or_default(route, 0), F.lit(0)).cast("long"),
        col_or_default(transport_type, ""),
        F.lit(""),
        col_or_default(passenger, ""),
    ]
    return F.struct(
        *[field.alias(name) for field, name in zip(fields, ROW_COLUMNS)]
    ).alias("row")


def route_passengers_row(value: str, route_id: str, transport_type: str) -> Column:
    """Build the passenger total row for a ``route_id``, with the route record's id and type as dimensions."""
    type_or_unknown = F.coalesce(transport_type, F.lit(UNKNOWN_TYPE))
    return metric_row(
        Metric.PASSENGERS_PER_ROUTE,
        value,
        group="route_id",
        route=route_id,
        transport_type=type_or_unknown,
    )


def seats_row() -> Column:
    """Build the available seats row for a route record."""
    return metric_row(
        Metric.AVAILABLE_SEATS,
        "capacity",
        group="seq",
        route="id",
        transport_type="transport_type",
    )


def trip_occupancy_row() -> Column:
    """Build the occupancy row for a trip."""
    route = route_number(F.col("route_id"))
    return metric_row(
        Metric.OCCUPANCY_PER_TRIP,
        rounded_occupancy(),
        group="seq",
        route=route,
        transport_type="transport_type",
    )


def type_row(
    metric: Metric, value: Column | str, route: Column | None = None
) -> Column:
    """Build the row for a metric grouped by ``transport_type``."""
    return metric_row(
        metric,
        value,
        group="transport_type",
        route=route,
        transport_type="transport_type",
    )


def least_occupied_route_row(value: str, route_key: str) -> Column:
    """Build the row for a type's minimum occupancy, identifying the route by its message key."""
    return type_row(Metric.LEAST_OCCUPIED_ROUTE, value, route_number(F.col(route_key)))


def max_operator_occupancy_row(value: str) -> Column:
    """Build the row for the maximum occupancy across operators. Its label is stored in the passenger dimension."""
    label = max_occupancy_label(F.col(value))
    return metric_row(
        Metric.MAX_OPERATOR_OCCUPANCY, F.greatest(value, F.lit(0.0)), passenger=label
    )


def top_passenger_row(value: str, passenger_name: str) -> Column:
    """Build the trip count row for the passenger with the most trips."""
    return metric_row(Metric.PASSENGER_WITH_MOST_TRIPS, value, passenger=passenger_name)


def hourly_record_row(
    metric: Metric, value: str, transport_type: str = "transport_type"
) -> Column:
    """Build the row for the all-time hourly maximum or minimum, with the transport type that set it."""
    return metric_row(metric, value, transport_type=transport_type)


def to_metric_row(metric: Metric) -> Column:
    """Map a metric's result columns to the common ``row`` struct."""
    value = "metricvalue"
    match metric:
        case Metric.PASSENGERS_PER_ROUTE:
            return route_passengers_row(value, "id", "transport_type")
        case Metric.AVAILABLE_SEATS:
            return seats_row()
        case Metric.OCCUPANCY_PER_TRIP:
            return trip_occupancy_row()
        case Metric.TOTAL_PASSENGERS:
            return metric_row(metric, value, group="msg_key")
        case Metric.TOTAL_CAPACITY | Metric.TOTAL_OCCUPANCY:
            return metric_row(metric, value)
        case Metric.AVERAGE_PASSENGERS | Metric.PEAK_PASSENGERS:
            return type_row(metric, value)
        case Metric.LEAST_OCCUPIED_ROUTE:
            return least_occupied_route_row(value, "route_id")
        case Metric.MAX_OPERATOR_OCCUPANCY:
            return max_operator_occupancy_row(value)
        case Metric.PASSENGER_WITH_MOST_TRIPS:
            return top_passenger_row(value, "passenger_name")
        case Metric.MOST_USED_TYPE | Metric.LEAST_OCCUPIED_TYPE:
            return hourly_record_row(metric, value)


def add_metric_id_and_time(
    df: DataFrame, commit: str, *key_cols: str, order: str | None = None
) -> DataFrame:
    """Add the emission time and a UUID derived from the commit, the metric type and ``key_cols``.

    Rows in a commit share a timestamp, and readers break ties by id. If a commit holds several
    values of one series, pass the ``order`` column that their ids must sort by.
    """
    id_parts = (F.lit(commit), "metrictype", *key_cols)
    metric_id = (
        ordered_uuid(F.col(order), *id_parts) if order else stable_uuid(*id_parts)
    )
    return df.withColumns(
        {"metricid": metric_id, "metrictime": truncate_to_second(F.current_timestamp())}
    )
