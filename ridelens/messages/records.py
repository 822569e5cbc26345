"""Encode and decode trips and routes as JSON messages. The wire format uses camelCase column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from ridelens.functions import strict_json
from ridelens.schemas import MESSAGES, ROUTE, ROUTE_LOG, TRIP, TRIPS

OK, DELETE, BAD = "ok", "delete", "bad"

_READERS = {
    StringType(): strict_json.TEXT,
    IntegerType(): strict_json.COUNT,
    LongType(): strict_json.LONG,
}


def wire_name(column: str) -> str:
    """Convert a snake_case column name to camelCase, e.g. ``transport_type`` to ``transportType``."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def wire_fields(columns: Iterable[str]) -> list[Column]:
    """Alias each column to its wire format name."""
    return [F.col(name).alias(wire_name(name)) for name in columns]


def json_object(*fields: Column | str) -> Column:
    """Serialize the fields, in order, to a compact JSON object that includes null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_trips(trips: DataFrame) -> DataFrame:
    """Encode trips as messages keyed by route id."""
    value = json_object(*wire_fields(TRIP.names))
    return trips.select(
        "seq", "ts", F.col("route_id").alias("msg_key"), value.alias("msg_value")
    )


def encode_routes(routes: DataFrame) -> DataFrame:
    """Encode routes as messages keyed by id, keeping ``seq`` and ``ts`` if present.

    A route without an id fails the job, because no later message could replace or delete it.
    """
    key = F.when(
        F.col("id").isNull(), F.raise_error("A route needs an id to be published")
    ).otherwise(F.col("id").cast("string"))
    metadata_columns = [name for name in ("seq", "ts") if name in routes.columns]
    return routes.select(
        *metadata_columns,
        key.alias("msg_key"),
        json_object(*wire_fields(ROUTE.names)).alias("msg_value"),
    )


def decode_trips(messages: DataFrame) -> DataFrame:
    """Add a ``status`` (``ok`` or ``bad``) and the trip columns. Only bad messages keep their ``msg_value``."""
    decoded = _decode(messages, TRIP, F.lit(BAD))
    return decoded.withColumn(
        "msg_value", F.when(F.col("status") == BAD, F.col("msg_value"))
    )


def decode_routes(messages: DataFrame) -> DataFrame:
    """Add a ``status`` and the route columns. Only messages without a decoded id keep their ``msg_value``.

    A null value is a tombstone with status ``delete``, while an empty value is ``bad``.
    """
    decoded = _decode(
        messages, ROUTE, F.when(F.col("msg_value").isNull(), DELETE).otherwise(BAD)
    )
    return decoded.withColumn(
        "msg_value", F.when(F.col("id").isNull(), F.col("msg_value"))
    )


def select_valid_trips(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded trips in the trip archive schema."""
    return decoded.filter(F.col("status") == OK).select(*TRIPS.names)


def select_valid_routes(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded routes and the tombstones in the route changelog schema."""
    valid_df = decoded.filter(F.col("status") != BAD)
    return valid_df.withColumn("is_delete", F.col("status") == DELETE).select(
        *ROUTE_LOG.names
    )


def select_bad_messages(decoded: DataFrame, schema: StructType) -> DataFrame:
    """Return the messages that failed to decode to ``schema``, with their original bytes and the error ``reason``."""
    reason = strict_json.decode_error_reason("msg_value", _build_record_reader(schema))
    return decoded.filter(F.col("status") == BAD).select(
        *MESSAGES.names, reason.alias("reason")
    )


def trip_json_fields(messages: DataFrame) -> DataFrame:
    """Extract the route id, transport type and occupancy from every trip message, including malformed ones.

    ``legacy_route_id`` reads the snake_case field that older producers use. Unparseable counts default
    to 0, and text fields that hold an object or an array default to the empty string.
    """
    text = strict_json.with_fallback(strict_json.TEXT, "")
    count = strict_json.with_fallback(strict_json.COUNT_OR_FLAG, 0)
    reader = strict_json.struct_reader(
        {
            "routeId": text,
            "route_id": text,
            "transportType": text,
            "currentPassengers": count,
            "capacity": count,
        }
    )
    return messages.select(
        "seq", strict_json.decode("msg_value", reader).alias("trip")
    ).select(
        "seq",
        F.col("trip.routeId").alias("route_id"),
        F.col("trip.route_id").alias("legacy_route_id"),
        F.col("trip.transportType").alias("transport_type"),
        F.coalesce(
            F.try_divide("trip.currentPassengers", "trip.capacity") * 100, F.lit(0.0)
        ).alias("occupancy"),
    )


def _build_record_reader(schema: StructType) -> strict_json.Reader:
    return strict_json.struct_reader(
        {wire_name(field.name): _READERS[field.dataType] for field in schema}
    )


def _decode(
    messages: DataFrame, schema: StructType, failure_status: Column
) -> DataFrame:
    record = F.col("_record")
    return messages.withColumn(
        "_record", strict_json.decode("msg_value", _build_record_reader(schema))
    ).select(
        *MESSAGES.names,
        F.when(record.isNotNull(), OK).otherwise(failure_status).alias("status"),
        *[record[wire_name(name)].alias(name) for name in schema.names],
    )
