"""Builders for small test input tables. All names, places and messages are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ridelens.messages.envelopes import STANDARD_FIELDS
from ridelens.sources.inputs import INPUT_SCHEMAS

MONDAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def utc_time(time_of_day: str, day: int = 0) -> datetime:
    """Return the UTC timestamp for ``HH:MM``, ``day`` days after ``MONDAY``."""
    hours, minutes = map(int, time_of_day.split(":"))
    return MONDAY + timedelta(days=day, hours=hours, minutes=minutes)


def make_trip(seq: int, **fields) -> dict:
    """Build a half-full bus trip on route 1, keyed by its route ID. ``fields`` override the defaults."""
    defaults = {
        "seq": seq,
        "ts": utc_time("10:00"),
        "msg_key": fields.get("route_id", "1"),
        "trip_id": f"T{seq}",
        "route_id": "1",
        "origin": "North",
        "destination": "South",
        "transport_type": "Bus",
        "operator_name": "Red",
        "capacity": 50,
        "current_passengers": 25,
        "passenger_name": "Ada",
    }
    return defaults | fields


def make_route(route_id: int | None, **fields) -> dict:
    """Build a bus route with 50 seats. ``fields`` override the defaults."""
    defaults = {
        "origin": "North",
        "destination": "South",
        "capacity": 50,
        "transport_type": "Bus",
        "operator_name": "Red",
    }
    return {"id": route_id} | defaults | fields


def make_route_record(seq: int, route_id: int, **fields) -> dict:
    """Build a changelog record for a route from :func:`make_route`, keyed by its ID."""
    return {
        "seq": seq,
        "ts": utc_time("09:00"),
        "msg_key": str(route_id),
        "is_delete": False,
    } | make_route(route_id, **fields)


def make_request(seq: int, verb: str, **fields) -> dict:
    """Build a request with the route attributes from :func:`make_route`."""
    return {"seq": seq, "ts": utc_time("09:00"), "verb": verb} | make_route(
        None, **fields
    )


def make_message(seq: int, value: dict | bytes | None, **fields) -> dict:
    """Build a raw message, serializing a dict ``value`` as JSON."""
    raw = json.dumps(value).encode() if isinstance(value, dict) else value
    return {"seq": seq, "ts": utc_time("10:00"), "msg_value": raw} | fields


def as_message(record: dict) -> dict:
    """Serialize a trip or changelog record as its producer would publish it."""
    header = {name: record[name] for name in ("seq", "ts", "msg_key")}
    body = {
        name[0] + name.title().replace("_", "")[1:]: value
        for name, value in record.items()
        if name not in header
    }
    return make_message(value=None if record.get("is_delete") else body, **header)


def make_metric_id(number: int) -> str:
    """Build a deterministic UUID that contains hex letters."""
    return f"{number * 0x9E3779B1 % 2**32:08x}-abcd-4000-8000-{number:012x}"


def make_metric(number: int, **fields) -> dict:
    """Build a stored metric row. ``fields`` override the defaults."""
    defaults = {
        "metrictype": "TotalPassengersPerRoute",
        "metricvalue": 1.0,
        "metrictime": utc_time("10:00"),
        "routeid": 1,
    }
    empty_fields = dict.fromkeys(("transporttype", "operatorname", "passengername"), "")
    return {"metricid": make_metric_id(number)} | defaults | empty_fields | fields


def make_envelope(number: int, extra_fields: list | None = None, **payload) -> dict:
    """Build a valid envelope with extra ``(name, type)`` schema fields. ``payload`` overrides the defaults."""
    fields = [
        {"field": name, "type": dtype}
        for name, dtype in [*STANDARD_FIELDS.items(), *(extra_fields or [])]
    ]
    defaults = {
        "metricid": make_metric_id(number),
        "metrictype": "Trial",
        "value": 1.5,
        "timestamp": "2024-01-01 10:00:00",
    }
    return {
        "schema": {"type": "struct", "fields": fields},
        "payload": defaults | payload,
    }


def as_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def as_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Convert rows to a DataFrame with the input table's schema."""
    return spark.createDataFrame(as_arrow(table_name, rows))


def write_tables(input_dir: Path, **tables: list[dict]) -> Path:
    """Append one Parquet file to each named input table in ``input_dir``."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            as_arrow(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return input_dir
