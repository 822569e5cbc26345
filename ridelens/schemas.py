"""Explicit schemas for the input tables and topics. Schemas are never inferred from the data.

Several schemas share two columns. ``seq`` is the arrival order within a table: it is unique but has gaps.
``ts`` is the producer's event time: it is not unique and does not increase monotonically with ``seq``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ARRIVAL_FIELDS = build_schema(seq=LongType(), ts=TimestampType())
_HEADER_FIELDS = build_schema(_ARRIVAL_FIELDS, msg_key=StringType())
_ROUTE_DETAILS = build_schema(
    origin=StringType(),
    destination=StringType(),
    capacity=IntegerType(),
    transport_type=StringType(),
    operator_name=StringType(),
)

ROUTE_ATTRIBUTES = tuple(_ROUTE_DETAILS.names)

ROUTE = build_schema(build_schema(id=LongType()), _ROUTE_DETAILS)

TRIP = build_schema(
    trip_id=StringType(),
    route_id=StringType(),
    origin=StringType(),
    destination=StringType(),
    transport_type=StringType(),
    operator_name=StringType(),
    capacity=IntegerType(),
    current_passengers=IntegerType(),
    passenger_name=StringType(),
)

MESSAGES = build_schema(_HEADER_FIELDS, msg_value=BinaryType())

QUARANTINE = build_schema(MESSAGES, reason=StringType())

TRIPS = build_schema(_HEADER_FIELDS, TRIP)

ROUTE_LOG = build_schema(build_schema(_HEADER_FIELDS, is_delete=BooleanType()), ROUTE)

ROUTE_REQUESTS = build_schema(
    build_schema(
        _ARRIVAL_FIELDS, verb=StringType(), path_id=LongType(), body_id=LongType()
    ),
    _ROUTE_DETAILS,
)

METRICS = build_schema(
    metricid=StringType(),
    metrictype=StringType(),
    metricvalue=DoubleType(),
    metrictime=TimestampType(),
    routeid=LongType(),
    transporttype=StringType(),
    operatorname=StringType(),
    passengername=StringType(),
)

METRIC_REQUESTS = build_schema(
    ts=TimestampType(), lookup_kind=StringType(), lookup_arg=StringType()
)
