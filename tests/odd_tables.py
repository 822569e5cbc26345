"""Synthetic input tables that are mostly edge cases: ties, nulls, extremes, look-alike text and malformed messages.

Capacities are powers of two, so occupancies sum exactly and floating-point error cannot break ties.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests import builders

KEYS = ["1"] * 6 + ["2", "3", "4", "5", "017", "17 ", "R-17", "", "9" * 19, "1\n", None]
VEHICLE_TYPES = ["Bus"] * 3 + [
    "bus",
    "Bus ",
    "",
    "Caf\u00e9",
    "Cafe\u0301",
    "\uff21",
    "\U0001f68c",
    None,
]
LOCATIONS = ["A", "A", "B", "C", 'say "hi"\\\n\x1f', "", None]
NAMES = ["Ada"] * 3 + ["Bo", "Cy", "", None]
CAPACITIES = [0, -4, 1, 32, 32, 32, 64, 2**30]
COUNTS = [0, 0, 1, 1, -1, -16, 16, 30, 32, 32, 64, 64]
ROUTE_IDS = [1, 1, 1, 2, 3, 4, 41, 99, None]
ARGUMENTS = [
    builders.make_metric_id(1),
    builders.make_metric_id(1).upper(),
    builders.make_metric_id(999),
    "a/b=c",
    "x",
    "",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{oops",
    b"\xff\xfe",
    b"[{}]",
    b"7",
    b"{'id':1}",
    b'{"capacity":"many"}',
    b'{"origin":[]}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, with rows in no particular order."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_seqs(count: int) -> list[int]:
        return [2**40 + 3 * n for n in rng.sample(range(1000), count)]

    def random_timestamp(seq: int) -> datetime:
        """Return a timestamp that roughly increases with ``seq``, with one hot value and some days late or early."""
        if rng.random() < 0.25:
            return builders.utc_time("10:00", day=2)
        day = (seq - 2**40) // 250 + choice([0] * 8 + [-1, -2, 1])
        return builders.utc_time(
            choice(["00:00", "10:00", "10:15", "11:00"]), day
        ) - timedelta(microseconds=choice([0, 0, 1]))

    def random_attributes() -> dict:
        overrides = {
            "origin": choice(LOCATIONS),
            "destination": choice(LOCATIONS),
            "capacity": choice([*CAPACITIES, None]),
            "transport_type": choice(VEHICLE_TYPES),
            "operator_name": choice(NAMES),
        }
        return {name: value for name, value in overrides.items() if rng.random() < 0.4}

    def random_trip(seq: int) -> dict:
        route_id = choice(KEYS)
        return builders.make_trip(
            seq,
            ts=random_timestamp(seq),
            msg_key=choice([route_id] * 5 + [choice(KEYS)]),
            trip_id=choice([f"T{seq}"] * 6 + ["again", "", None]),
            route_id=route_id,
            origin=choice(LOCATIONS),
            destination=choice(LOCATIONS),
            transport_type=choice(VEHICLE_TYPES),
            operator_name=choice(NAMES),
            capacity=choice(CAPACITIES),
            current_passengers=choice(COUNTS),
            passenger_name=choice(NAMES),
        )

    def random_route_record(seq: int) -> dict:
        header = {
            "seq": seq,
            "ts": random_timestamp(seq),
            "msg_key": choice([key for key in KEYS if key != "5"]),
        }
        if rng.random() < 0.15:
            return header | {"is_delete": True}
        return (
            header
            | {"is_delete": False}
            | builders.make_route(
                choice([1, 1, 1, 2, 3, 99, None]), **random_attributes()
            )
        )

    def inject_malformed_payloads(messages: list[dict]) -> list[dict]:
        return [
            (
                msg | {"msg_value": choice(MALFORMED_PAYLOADS)}
                if rng.random() < 0.1
                else msg
            )
            for msg in messages
        ]

    def random_result_message(seq: int) -> dict:
        declared_fields = rng.choices(
            [
                ("zone", "string"),
                ("zone", "int32"),
                ("Zone", "boolean"),
                ("family", "int8"),
            ],
            k=2,
        )
        payload = choice(
            [{}] * 5
            + [{"value": "1"}, {"routeid": 1.0}, {"timestamp": "2023-02-29 00:00:00"}]
        )
        extras = {
            "zone": choice(["a", 5, None]),
            "Zone": choice([True, "maybe"]),
            "family": choice([1, 300, [1]]),
        }
        return builders.make_message(
            seq,
            builders.make_envelope(
                rng.randrange(50, 120), declared_fields, **payload, **extras
            ),
        )

    def random_metric(index: int) -> dict:
        return builders.make_metric(
            index,
            metrictype=choice(
                ["TotalPassengersPerRoute"] * 3
                + ["PassengerWithMostTrips", "", "a/b=c"]
            ),
            metricvalue=choice([0.0, 1.5, -2.0, 1e300, math.inf, -math.inf, math.nan]),
            metrictime=random_timestamp(2**40 + 10 * index),
            routeid=choice([0, None, 2**40]),
            transporttype=choice(["", None, "Bus"]),
        )

    def random_request(seq: int) -> dict:
        verb = choice(["POST", "PUT", "PUT", "put"])
        return builders.make_request(
            seq,
            verb,
            path_id=choice(ROUTE_IDS),
            body_id=choice(ROUTE_IDS),
            **random_attributes(),
        )

    def random_lookup() -> dict:
        kind = choice(["all", "id", "id", "type", "ID"])
        return {
            "ts": builders.MONDAY,
            "lookup_kind": kind,
            "lookup_arg": choice(ARGUMENTS),
        }

    extreme_values = {"capacity": 2**30, "current_passengers": 2**31 - 1}
    return {
        "trips": [
            random_trip(seq) | (extreme_values if seq % 50 == 0 else {})
            for seq in sample_seqs(600)
        ],
        "route_log": [random_route_record(seq) for seq in sample_seqs(200)],
        "trip_messages": inject_malformed_payloads(
            [builders.as_message(random_trip(seq)) for seq in sample_seqs(400)]
        ),
        "route_messages": inject_malformed_payloads(
            [builders.as_message(random_route_record(seq)) for seq in sample_seqs(120)]
        ),
        "result_messages": inject_malformed_payloads(
            [random_result_message(seq) for seq in sample_seqs(100)]
        ),
        "route_catalog": [
            builders.make_route(route_id, **random_attributes() | {"capacity": 50})
            for route_id in [-1, *range(1, 41)]
        ],
        "route_requests": [random_request(seq) for seq in sample_seqs(250)],
        "metric_store": [
            *map(random_metric, range(60)),
            builders.make_metric(60, metricid="x"),
        ],
        "metric_requests": [random_lookup() for _ in range(300)],
    }
