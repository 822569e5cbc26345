"""Metric-specific results as keyed messages, for consumers that need more than the common row schema holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.occupancy import rounded_occupancy
from ridelens.messages.records import json_object, wire_fields
from ridelens.metrics.archive import Archive
from ridelens.metrics.names import Metric
from ridelens.schemas import ROUTE_ATTRIBUTES, TRIP

# Message keys for single-row metrics, and the occupancy placeholder for trips with no seats.
CAPACITY_KEY = "totalCapacity"
NETWORK_KEY = "global"
NO_OCCUPANCY = "N/A"

#: Metrics with one result per record; ``seq`` distinguishes results that share a key.
PER_RECORD_METRICS = (Metric.AVAILABLE_SEATS, Metric.OCCUPANCY_PER_TRIP)
#: Metrics with one result per type and ``hour_start``, mapped to their value column.
HOURLY_METRIC_COLUMNS = {
    Metric.MOST_USED_TYPE: "trip_count",
    Metric.LEAST_OCCUPIED_TYPE: "occupancy_sum",
}

# The field holding the numeric value in results that are JSON objects.
_VALUE_FIELDS = {
    Metric.PASSENGERS_PER_ROUTE: "totalPassengers",
    Metric.OCCUPANCY_PER_TRIP: "occupancyPercentage",
    Metric.LEAST_OCCUPIED_ROUTE: "value",
    Metric.MAX_OPERATOR_OCCUPANCY: "value",
}


def keyed_results(metric: Metric, archive: Archive) -> DataFrame:
    """Return a metric's final results as :func:`keyed_messages`, including passenger totals for unknown routes."""
    return keyed_messages(
        metric,
        archive.hours if metric in HOURLY_METRIC_COLUMNS else archive.result(metric),
    )


def keyed_messages(metric: Metric, result: DataFrame) -> DataFrame:
    """Convert a metric's result rows to messages using :func:`message_fields`."""
    return result.select(*message_fields(metric))


def message_fields(metric: Metric) -> list[Column]:
    """Return the ``msg_key`` and JSON ``msg_value`` columns for a metric's result rows.

    Per-record messages also include the record's ``seq`` and ``ts``. Hourly messages use ``hour_start`` as ``ts``.
    """
    key = F.col("transport_type")
    value = F.col(HOURLY_METRIC_COLUMNS.get(metric, "metricvalue"))
    match metric:
        case Metric.PASSENGERS_PER_ROUTE:
            key = F.col("route_id")
            value = _route_total_json()
        case Metric.AVAILABLE_SEATS:
            key, value = F.col("msg_key"), F.col("capacity")
        case Metric.OCCUPANCY_PER_TRIP:
            key, value = F.col("msg_key"), _trip_json()
        case Metric.TOTAL_PASSENGERS:
            key = F.col("msg_key")
        case Metric.TOTAL_CAPACITY:
            key = F.lit(CAPACITY_KEY)
        case Metric.TOTAL_OCCUPANCY:
            key = F.lit(NETWORK_KEY)
        case Metric.LEAST_OCCUPIED_ROUTE:
            value = _pair_json("route_id")
        case Metric.MAX_OPERATOR_OCCUPANCY:
            key = F.lit(NETWORK_KEY)
            value = _pair_json("label")
        case Metric.PASSENGER_WITH_MOST_TRIPS:
            key = F.col("passenger_name")
    record_cols = [F.col("seq"), F.col("ts")] if metric in PER_RECORD_METRICS else []
    hour_cols = (
        [F.col("hour_start").alias("ts")] if metric in HOURLY_METRIC_COLUMNS else []
    )
    return [
        *record_cols,
        *hour_cols,
        key.alias("msg_key"),
        value.cast("string").alias("msg_value"),
    ]


def to_metric_listing(metric: Metric, messages: DataFrame) -> DataFrame:
    """Project a metric's messages to the columns shared by all metrics, parsing ``metricvalue`` from the payload."""
    payload = F.col("msg_value").cast("string")
    raw_value = (
        F.get_json_object(payload, f"$.{_VALUE_FIELDS[metric]}")
        if metric in _VALUE_FIELDS
        else payload
    )
    return messages.select(
        F.lit(metric.value).alias("metrictype"),
        "msg_key",
        payload.alias("msg_value"),
        (F.col("ts") if metric in HOURLY_METRIC_COLUMNS else F.lit(None))
        .cast("timestamp_ltz")
        .alias("hour_start"),
        (F.col("seq") if metric in PER_RECORD_METRICS else F.lit(None))
        .cast("long")
        .alias("seq"),
        raw_value.try_cast("double").alias("metricvalue"),
    )


def _route_total_json() -> Column:
    total = F.col("metricvalue").alias("totalPassengers")
    enriched_json = json_object(
        F.col("id").alias("routeID"), *wire_fields(ROUTE_ATTRIBUTES), total
    )
    return F.when(F.col("matched"), enriched_json).otherwise(json_object(total))


def _trip_json() -> Column:
    fields = wire_fields(name for name in TRIP.names if name != "passenger_name")
    occupancy_json, fallback_json = (
        json_object(*fields, value.alias("occupancyPercentage"))
        for value in (rounded_occupancy(), F.lit(NO_OCCUPANCY))
    )
    return F.when(F.col("capacity") > 0, occupancy_json).otherwise(fallback_json)


def _pair_json(key_col: str) -> Column:
    return json_object(F.col(key_col).alias("key"), F.col("metricvalue").alias("value"))
