"""Encode and decode metric rows as self-describing ``{"schema": ..., "payload": ...}`` messages."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions import strict_json
from ridelens.functions.clock import format_utc, parse_utc
from ridelens.functions.identifiers import canonical_uuid
from ridelens.messages.records import json_object
from ridelens.metrics.names import Metric

MAX_TEXT_LENGTH = 255

# The payload fields of every envelope, in order, with their declared schema types.
STANDARD_FIELDS = {
    "metricid": "string",
    "metrictype": "string",
    "value": "double",
    "timestamp": "string",
    "routeid": "int32",
    "transporttype": "string",
    "operatorname": "string",
    "passengername": "string",
}

_DIMENSIONS = ("transporttype", "operatorname", "passengername")
_READERS = {
    "string": strict_json.STRING,
    "double": strict_json.DOUBLE,
    "int32": strict_json.EXACT_LONG,
}


def encode_envelopes(metrics: DataFrame) -> DataFrame:
    """Serialize each metric row to an ``envelope``, alongside its declared ``value_type`` and ``timestamp_text``.

    Consumers expect the ``PASSENGER_WITH_MOST_TRIPS`` value to be declared as a float, and all others as doubles.
    """
    is_float = F.col("metrictype") == Metric.PASSENGER_WITH_MOST_TRIPS.value
    source_columns = {"value": "metricvalue", "timestamp": "timestamp_text"}
    payload = json_object(
        *[F.col(source_columns.get(name, name)).alias(name) for name in STANDARD_FIELDS]
    )
    schema = F.when(is_float, _schema_json("float")).otherwise(_schema_json("double"))
    return metrics.withColumn("timestamp_text", format_utc("metrictime")).select(
        "metricid",
        F.when(is_float, "float").otherwise("double").alias("value_type"),
        "timestamp_text",
        F.concat(
            F.lit('{"schema":'), schema, F.lit(',"payload":'), payload, F.lit("}")
        ).alias("envelope"),
    )


def envelope_messages(metrics: DataFrame) -> DataFrame:
    """Convert metric rows to messages with null keys for the results topic."""
    null_key = F.lit(None).cast("string")
    return encode_envelopes(metrics).select(
        null_key.alias("msg_key"), F.col("envelope").alias("msg_value")
    )


def decode_envelopes(messages: DataFrame, *, with_extras: bool = False) -> DataFrame:
    """Parse envelopes into metric rows, with the message's ``seq`` as ``source_seq``. Invalid messages are dropped.

    ``with_extras`` adds ``declared``, the schema's non-standard fields in order, and ``extra_values``,
    a map from the payload's non-standard, non-null fields to their string values.
    """
    parsed = messages.select(
        "seq",
        strict_json.decode("msg_value", _build_envelope_reader(with_extras)).alias(
            "envelope"
        ),
    )
    payload = F.col("envelope.payload")
    extras = [
        F.filter("envelope.schema.fields", _is_extra).alias("declared"),
        payload["rest"].alias("extra_values"),
    ]
    metrics = parsed.select(
        canonical_uuid(payload["metricid"]).alias("metricid"),
        payload["metrictype"].alias("metrictype"),
        payload["value"].alias("metricvalue"),
        parse_utc(payload["timestamp"]).alias("metrictime"),
        *[payload[name].alias(name) for name in ("routeid", *_DIMENSIONS)],
        F.col("seq").alias("source_seq"),
        *(extras if with_extras else []),
    )
    max_length = F.greatest(*[F.length(name) for name in ("metrictype", *_DIMENSIONS)])
    return metrics.dropna(subset=["metricid", "metrictype", "metrictime"]).filter(
        max_length <= MAX_TEXT_LENGTH
    )


def _build_envelope_reader(with_extras: bool) -> strict_json.Reader:
    payload_readers = {
        name: _READERS[field_type] for name, field_type in STANDARD_FIELDS.items()
    }
    if not with_extras:
        schema_reader = strict_json.struct_reader(
            {"name": strict_json.with_fallback(strict_json.STRING, None)}
        )
        return strict_json.struct_reader(
            {
                "schema": schema_reader,
                "payload": strict_json.struct_reader(payload_readers),
            }
        )
    entry = strict_json.struct_reader(
        {"field": strict_json.STRING, "type": strict_json.STRING}
    )
    fields = strict_json.with_fallback(
        strict_json.array_reader(strict_json.with_fallback(entry, None)), []
    )
    return strict_json.struct_reader(
        {
            "schema": strict_json.struct_reader({"fields": fields}),
            "payload": strict_json.struct_reader_with_extras(payload_readers, "rest"),
        }
    )


def _is_extra(entry: Column) -> Column:
    return ~entry["field"].isin(list(STANDARD_FIELDS)) & entry["type"].isNotNull()


def _schema_json(value_type: str) -> str:
    fields = [
        {"field": name, "type": field_type}
        for name, field_type in (STANDARD_FIELDS | {"value": value_type}).items()
    ]
    return json.dumps(
        {"type": "struct", "optional": False, "name": "Metrics", "fields": fields},
        separators=(",", ":"),
    )
