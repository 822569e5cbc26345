"""Tests for message decoding and encoding. All malformed messages are synthetic."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.functions import strict_json
from ridelens.messages import envelopes, records
from ridelens.plans import store
from ridelens.reports.quality import message_defects
from ridelens.schemas import METRICS, TRIP
from ridelens.sources.inputs import read_inputs
from tests.builders import (
    as_dataframe,
    make_envelope,
    make_message,
    make_metric_id,
    make_route,
)
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import generate_edge_case_tables

# Each case is (raw message, expected route ID, expected capacity).
VALID_TRIP_CASES = [
    (b"{}", None, 0),
    (b' {\n "routeId" : "1" ,\t"capacity" : null }\r\n', "1", 0),
    (b'{"routeId":7,"capacity":"5"}', "7", 5),
    (b'{"routeId":1.50,"capacity":5.9}', "1.50", 5),
    (b'{"routeId":1e2,"capacity":-5.9}', "1e2", -5),
    (b'{"routeId":true,"capacity":"+007"}', "true", 7),
    (b'{"routeId":"{}","capacity":1e2}', "{}", 100),
    (b'{"capacity":2147483647.99999999999}', None, 2**31 - 1),
    (b'{"capacity":"-2147483648"}', None, -(2**31)),
    (b'{"capacity":0.99999999999999999999}', None, 0),
    (b'{"capacity":1e-99999999999999999999}', None, 0),
    (b'{"capacity":"' + b"0" * 5000 + b'4"}', None, 4),
    (b'{"routeId":[],"routeId":"last","capacity":1,"capacity":null}', "last", 0),
    (b'{"RouteId":"1","other":{"routeId":"2","capacity":[]}}', None, 0),
    (b'{"route\\u0049d":"\\ud83d\\ude8c\\u0000\\\\ud83d"}', "\U0001f68c\x00\\ud83d", 0),
    (b'{"routeId":"1","remark":"cut \\ud83d","\\udc00":0}', "1", 0),
    (
        b'{"routeId":"\\ud83d\\ude8c","deep":' + b"[" * 20_000 + b"]" * 20_000 + b"}",
        "\U0001f68c",
        0,
    ),
]

INVALID_TRIP_PAYLOADS = [
    *[
        None,
        b"",
        b"null",
        b"7",
        b'"text"',
        b"[{}]",
        b"{oops",
        b"{'routeId':'1'}",
        b'{"routeId":"1",}',
    ],
    *[
        b"{} {}",
        b"{}x",
        b"\xef\xbb\xbf{}",
        b'{"other":"\xff"}',
        "{}".encode("utf-16"),
        b'{"other":"a\nb"}',
    ],
    *[
        b'{"other":NaN}',
        b'{"other":01}',
        b'{"routeId":"\\ud83d"}',
        b'{"routeId":{}}',
        b'{"origin":[]}',
    ],
    *[
        b'{"capacity":"5.9"}',
        b'{"capacity":" 5"}',
        b'{"capacity":""}',
        b'{"capacity":true}',
        b'{"capacity":"5\\n"}',
    ],
    *[
        b'{"capacity":2147483648}',
        b'{"capacity":1e999999999}',
        b'{"capacity":"\\u0665"}',
        b"[" * 100_000,
    ],
]


def create_trip_messages_df(spark, values):
    return as_dataframe(
        spark,
        "trip_messages",
        [make_message(seq, value) for seq, value in enumerate(values)],
    )


def test_decodes_valid_trip_messages(spark):
    decoded_df = records.decode_trips(
        create_trip_messages_df(spark, [raw for raw, *_ in VALID_TRIP_CASES])
    )
    expected = [
        (seq, "ok", *fields) for seq, (_, *fields) in enumerate(VALID_TRIP_CASES)
    ]
    assert collect_rows(decoded_df, "seq", "status", "route_id", "capacity") == expected


def test_invalid_trip_messages_preserve_raw_bytes(spark):
    decoded_df = records.decode_trips(
        create_trip_messages_df(spark, INVALID_TRIP_PAYLOADS)
    )
    assert collect_rows(
        records.select_bad_messages(decoded_df, TRIP), "seq", "msg_value"
    ) == list(enumerate(INVALID_TRIP_PAYLOADS))


def test_defects_are_counted_by_reason(spark):
    trips = [
        None,
        b"{oops",
        b"{}",
        b"",
        b"\xff",
        b"[]",
        {"capacity": "many"},
        {"capacity": 2**31},
        {"origin": []},
    ]
    assert collect_rows(
        message_defects(
            create_trip_messages_df(spark, trips),
            create_trip_messages_df(spark, [None, {"id": "R-1"}]),
        )
    ) == [
        ("routes", "id: not a number", 1, 1, 1),
        ("trips", "capacity: not a number", 1, 6, 6),
        ("trips", "capacity: out of range", 1, 7, 7),
        ("trips", "no value", 1, 0, 0),
        ("trips", "not JSON", 2, 1, 3),
        ("trips", "not UTF-8", 1, 4, 4),
        ("trips", "not an object", 1, 5, 5),
        ("trips", "origin: not text", 1, 8, 8),
    ]


def test_null_route_value_is_tombstone_and_empty_value_is_invalid(spark):
    values = [
        None,
        b"",
        b"{}",
        b'{"id":"9223372036854775807"}',
        b'{"id":9223372036854775808}',
    ]
    assert collect_rows(
        records.decode_routes(create_trip_messages_df(spark, values)),
        "seq",
        "status",
        "id",
        "capacity",
    ) == [
        (0, "delete", None, None),
        (1, "bad", None, None),
        (2, "ok", None, 0),
        (3, "ok", 2**63 - 1, 0),
        (4, "bad", None, None),
    ]


def test_lenient_field_extraction_keeps_all_messages(spark):
    values = [
        b"{oops",
        {
            "routeId": [1],
            "route_id": 7,
            "transportType": False,
            "currentPassengers": True,
            "capacity": "4",
        },
        {"currentPassengers": 2**31, "capacity": 5},
        {"currentPassengers": -1.9, "capacity": 2},
        {"currentPassengers": 1, "capacity": "many"},
    ]
    assert collect_rows(
        records.trip_json_fields(create_trip_messages_df(spark, values))
    ) == [
        (0, None, None, None, 0.0),
        (1, "", "7", "false", 25.0),
        (2, None, None, None, 0.0),
        (3, None, None, None, -50.0),
        (4, None, None, None, 0.0),
    ]


def test_trip_encoding_round_trips(spark, odd_folder):
    (trips_df,) = read_inputs(spark, str(odd_folder), "trips")
    encoded_df = records.encode_trips(trips_df).withColumn(
        "msg_value", F.col("msg_value").cast("binary")
    )
    assert collect_rows(
        records.decode_trips(encoded_df), "seq", *TRIP.names
    ) == collect_rows(trips_df, "seq", *TRIP.names)


def test_encoding_route_without_id_raises(spark):
    with pytest.raises(Exception, match="needs an id"):
        records.encode_routes(
            as_dataframe(spark, "route_catalog", [make_route(None)])
        ).collect()


def test_envelopes_contain_schema_and_payload_for_each_row(spark, odd_folder):
    metrics_by_id = {
        row["metricid"]: row for row in generate_edge_case_tables()["metric_store"]
    }
    encoded_rows = collect_rows(store.encode_envelopes(spark, str(odd_folder)))
    assert [row[0] for row in encoded_rows] == sorted(metrics_by_id)
    for metric_id, value_type, timestamp_text, envelope_json in encoded_rows:
        row, envelope = metrics_by_id[metric_id], json.loads(
            envelope_json, parse_constant=pytest.fail
        )
        value = row.pop("metricvalue")
        encoded_value = envelope["payload"].pop("value")
        assert repr(float(encoded_value)) == repr(value) and isinstance(
            encoded_value, str
        ) != math.isfinite(value)
        assert timestamp_text == f"{row.pop('metrictime'):%F %T}"
        assert value_type == (
            "float" if row["metrictype"] == "PassengerWithMostTrips" else "double"
        )
        field_types = [
            "string",
            "string",
            value_type,
            "string",
            "int32",
            "string",
            "string",
            "string",
        ]
        fields = [
            {"field": name, "type": field_type}
            for name, field_type in zip(envelopes.STANDARD_FIELDS, field_types)
        ]
        assert envelope == {
            "schema": {
                "type": "struct",
                "optional": False,
                "name": "Metrics",
                "fields": fields,
            },
            "payload": row | {"timestamp": timestamp_text},
        }


def test_envelope_encoding_round_trips(spark, data_root):
    (metrics_df,) = read_inputs(spark, str(data_root / "sf0.001"), "metric_store")
    encoded_df = envelopes.envelope_messages(metrics_df).select(
        F.lit(0).alias("seq"), F.col("msg_value").cast("binary")
    )
    assert_rows(
        envelopes.decode_envelopes(encoded_df).select(*METRICS.names),
        collect_rows(metrics_df),
    )


@pytest.mark.parametrize("with_extras", [False, True])
def test_only_valid_envelopes_load(spark, with_extras):
    valid = [
        make_envelope(0),
        make_envelope(1, metricid=make_metric_id(1).upper(), value=3, routeid=-(2**63)),
        make_envelope(
            2, passengername="\U0001f68c" * 255, operatorname=None, unknown=[1]
        ),
        make_envelope(3) | {"schema": {}},
        make_envelope(4) | {"schema": {"name": [], "fields": [1, None, {"field": 2}]}},
    ]
    invalid_payloads = [
        {"metricid": "x"},
        {"metrictype": None},
        {"metrictype": 5},
        {"value": None},
        {"value": "1"},
    ]
    invalid_payloads += [
        {"value": True},
        {"routeid": 1.0},
        {"routeid": "1"},
        {"routeid": 2**63},
        {"timestamp": "today"},
    ]
    invalid_payloads += [
        {"metrictype": "x" * 256},
        {"passengername": "x" * 256},
        {"transporttype": 1},
    ]
    invalid = [make_envelope(9, **payload) for payload in invalid_payloads]
    invalid += [
        make_envelope(9) | {"schema": None},
        make_envelope(9) | {"schema": "{}"},
        make_envelope(9) | {"payload": []},
        b"@\x8a",
    ]
    decoded_df = envelopes.decode_envelopes(
        create_trip_messages_df(spark, valid + invalid), with_extras=with_extras
    )
    assert collect_rows(decoded_df, "source_seq", "metricid") == [
        (seq, make_metric_id(seq)) for seq in range(len(valid))
    ]


@pytest.mark.parametrize("depth", [1200, 50_000])
def test_deeply_nested_extra_value_is_preserved(spark, depth):
    nested_json = '[{"a":' * depth + '1.50,"b":[]' + "},null]" * depth
    messages_df = create_trip_messages_df(
        spark,
        [
            json.dumps(make_envelope(1, deep="HERE"), indent=1)
            .replace('"HERE"', nested_json)
            .encode()
        ],
    )
    assert envelopes.decode_envelopes(messages_df).count() == 1
    assert envelopes.decode_envelopes(
        messages_df, with_extras=True
    ).first().extra_values == {"deep": nested_json}


@settings(max_examples=3000, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.sampled_from([*"[]{},: 1", '"a"', '"a":', "null", "[]", '{"b":2}']),
        max_size=9,
    )
)
def test_iterative_parser_matches_json_loads(parts):
    def try_parse(parser):
        try:
            return parser("".join(parts))
        except (json.JSONDecodeError, strict_json.DecodeError):
            return "refused"

    assert try_parse(
        lambda text: strict_json._parse_iteratively(text, json.JSONDecoder())
    ) == try_parse(json.loads)


def test_unpaired_surrogate_in_extra_value_stays_escaped(spark):
    decoded_df = envelopes.decode_envelopes(
        create_trip_messages_df(spark, [make_envelope(1, remark="cut \ud83d")]),
        with_extras=True,
    )
    assert decoded_df.first().extra_values == {"remark": "cut \\ud83d"}
