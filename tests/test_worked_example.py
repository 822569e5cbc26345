"""Check every metric against hand-calculated values for six route records and nine trips."""

from __future__ import annotations

import pytest

from ridelens.metrics import history, hourly, leaders, totals
from ridelens.metrics.archive import Archive
from ridelens.metrics.final import final_rows
from ridelens.metrics.keyed_results import keyed_results
from ridelens.metrics.names import Metric
from ridelens.routes.changelog import route_change_feed
from ridelens.workspace import persistent_scratch_space
from tests.builders import as_dataframe, utc_time, make_route_record, make_trip
from tests.compare import assert_rows, collect_rows

# Record 4 is a duplicate, 5 is an update, and 6 arrives after its route's only trip.
ROUTES = [
    ("09:00", 1, 50, "Bus", "Red"),
    ("09:01", 2, 200, "Train", "Green"),
    ("09:02", 3, 32, "Taxi", "Blue"),
    ("09:30", 1, 50, "Bus", "Red"),
    ("10:30", 2, 100, "Metro", "Green"),
    ("11:30", 4, 40, "Bus", "Green"),
]

TRIPS = [
    ("10:00", "1", "Bus", "Red", 50, 25, "Ada"),
    ("10:10", "2", "Train", "Green", 200, 150, "Bo"),
    ("10:20", "1", "Bus", "Red", 50, 1, "Bo"),
    ("10:40", "3", "Taxi", "Blue", 32, 32, "Ada"),
    ("10:50", "1", "Bus", "Red", 50, 1, "Cy"),
    ("11:00", "2", "Metro", "Green", 100, 100, "Bo"),
    ("11:10", "3", "Taxi", "Blue", 32, 1, "Cy"),
    ("11:20", "4", "Bus", "Green", 40, 4, "Ada"),
    ("11:40", "3", "Taxi", "Blue", 32, 16, "Cy"),
]

# Expected rows per metric: (group, value, route id, transport type, passenger name).
EXPECTED = {
    Metric.PASSENGERS_PER_ROUTE: [
        ("1", 27, 1, "Bus", ""),
        ("2", 250, 2, "Metro", ""),
        ("3", 49, 3, "Taxi", ""),
    ],
    Metric.AVAILABLE_SEATS: [
        (str(seq), route[2], route[1], route[3], "")
        for seq, route in enumerate(ROUTES, start=1)
    ],
    Metric.OCCUPANCY_PER_TRIP: [
        (str(seq), occupancy, int(trip[1]), trip[2], "")
        for seq, (trip, occupancy) in enumerate(
            zip(TRIPS, [50, 75, 2, 100, 2, 100, 3.13, 10, 50]), start=1
        )
    ],
    Metric.TOTAL_PASSENGERS: [
        ("1", 27, 0, "", ""),
        ("2", 250, 0, "", ""),
        ("3", 49, 0, "", ""),
        ("4", 4, 0, "", ""),
    ],
    Metric.TOTAL_CAPACITY: [("", 472, 0, "", "")],
    Metric.TOTAL_OCCUPANCY: [("", 33000 / 472, 0, "", "")],
    Metric.AVERAGE_PASSENGERS: [
        (transport_type, mean, 0, transport_type, "")
        for transport_type, mean in {
            "Bus": 7.75,
            "Metro": 100,
            "Taxi": 49 / 3,
            "Train": 150,
        }.items()
    ],
    Metric.PEAK_PASSENGERS: [
        (transport_type, peak, 0, transport_type, "")
        for transport_type, peak in {
            "Bus": 31,
            "Metro": 100,
            "Taxi": 49,
            "Train": 150,
        }.items()
    ],
    Metric.LEAST_OCCUPIED_ROUTE: [
        ("Bus", 2, 1, "Bus", ""),
        ("Metro", 100, 2, "Metro", ""),
        ("Taxi", 3.125, 3, "Taxi", ""),
        ("Train", 75, 2, "Train", ""),
    ],
    Metric.MAX_OPERATOR_OCCUPANCY: [("", 100, 0, "", "global")],
    Metric.PASSENGER_WITH_MOST_TRIPS: [("", 3, 0, "", "Bo")],
    Metric.MOST_USED_TYPE: [("", 3, 0, "Bus", "")],
    Metric.LEAST_OCCUPIED_TYPE: [("", 3.125, 0, "Taxi", "")],
}


@pytest.fixture(scope="module")
def route_log(spark):
    records = [
        make_route_record(
            seq,
            route_id,
            ts=utc_time(event_time),
            capacity=capacity,
            transport_type=transport_type,
            operator_name=operator,
        )
        for seq, (
            event_time,
            route_id,
            capacity,
            transport_type,
            operator,
        ) in enumerate(ROUTES, start=1)
    ]
    return as_dataframe(spark, "route_log", records)


@pytest.fixture(scope="module")
def trips(spark):
    columns = (
        "route_id",
        "transport_type",
        "operator_name",
        "capacity",
        "current_passengers",
        "passenger_name",
    )
    records = [
        make_trip(seq, ts=utc_time(event_time), **dict(zip(columns, values)))
        for seq, (event_time, *values) in enumerate(TRIPS, start=1)
    ]
    return as_dataframe(spark, "trips", records)


@pytest.fixture(scope="module")
def archive(spark, trips, route_log):
    return Archive.scan(trips, route_log, persistent_scratch_space(spark))


@pytest.mark.parametrize("metric", Metric)
def test_published_metric(archive, metric):
    expected = [(metric.value, *row[:-1], "", row[-1]) for row in EXPECTED[metric]]
    assert collect_rows(final_rows(metric, archive)) == expected


def test_as_named_metric_variants(trips, route_log):
    assert_rows(
        totals.total_occupancy_as_named(trips, route_log), [(330, 4, 222, 33000 / 222)]
    )
    assert_rows(totals.type_with_max_passengers_as_named(trips), [("Train", 150)])
    assert_rows(
        leaders.operator_with_max_occupancy_as_named(trips).filter("is_leader"),
        [("Blue", 100.0, 4, True)],
    )
    assert_rows(
        hourly.most_used_type_hourly_as_named(trips),
        [(utc_time("10:00"), "Bus", 3, False), (utc_time("11:00"), "Taxi", 2, True)],
    )
    assert_rows(
        hourly.least_occupied_type_hourly_as_named(trips),
        [
            (utc_time("10:00"), "Bus", 18.0, 3, False),
            (utc_time("11:00"), "Bus", 10.0, 1, True),
        ],
    )


def test_tie_does_not_change_running_leader(trips):
    leader_history = [
        row[1:]
        for row in collect_rows(
            history.running_leader(trips), "seq", "leader_name", "leader_trips"
        )
    ]
    assert leader_history == [("Ada", 1)] * 2 + [("Bo", 2)] * 3 + [("Bo", 3)] * 4


def test_change_feed_excludes_inserts_and_duplicates(route_log):
    assert collect_rows(route_change_feed(route_log), "seq", "changed_fields") == [
        (5, "capacity,transport_type")
    ]


def test_keyed_results(spark, trips, route_log):
    zero_capacity_trip = make_trip(
        10,
        route_id=None,
        transport_type=None,
        passenger_name=None,
        capacity=0,
        current_passengers=0,
    )
    archive = Archive.scan(
        trips.union(as_dataframe(spark, "trips", [zero_capacity_trip])),
        route_log,
        persistent_scratch_space(spark),
    )
    results = {
        metric: collect_rows(keyed_results(metric, archive), "msg_key", "msg_value")
        for metric in Metric
    }

    assert dict(results[Metric.PASSENGERS_PER_ROUTE])["2"] == (
        '{"routeID":2,"origin":"North","destination":"South","capacity":100,'
        '"transportType":"Metro","operatorName":"Green","totalPassengers":250}'
    )
    assert dict(results[Metric.PASSENGERS_PER_ROUTE])["4"] == '{"totalPassengers":4}'
    assert results[Metric.AVAILABLE_SEATS] == sorted(
        (str(route[1]), str(route[2])) for route in ROUTES
    )
    assert dict(results[Metric.OCCUPANCY_PER_TRIP])["4"].endswith(
        '"currentPassengers":4,"occupancyPercentage":10.0}'
    )
    assert dict(results[Metric.OCCUPANCY_PER_TRIP])[None].endswith(
        '"occupancyPercentage":"N/A"}'
    )
    assert results[Metric.TOTAL_PASSENGERS] == [
        ("1", "27"),
        ("2", "250"),
        ("3", "49"),
        ("4", "4"),
    ]
    assert results[Metric.TOTAL_CAPACITY] == [("totalCapacity", "472")]
    assert results[Metric.TOTAL_OCCUPANCY] == [("global", str(33000 / 472))]
    assert results[Metric.AVERAGE_PASSENGERS][0] == ("Bus", "7.75")
    assert results[Metric.PEAK_PASSENGERS][0] == ("Bus", "31")
    assert results[Metric.LEAST_OCCUPIED_ROUTE][0] == ("Bus", '{"key":"1","value":2.0}')
    assert results[Metric.MAX_OPERATOR_OCCUPANCY] == [
        ("global", '{"key":"global","value":100.0}')
    ]
    assert results[Metric.PASSENGER_WITH_MOST_TRIPS] == [("Bo", "3")]
    assert results[Metric.MOST_USED_TYPE][:2] == [("Bus", "1"), ("Bus", "3")]
    assert results[Metric.LEAST_OCCUPIED_TYPE][:2] == [("Bus", "10.0"), ("Bus", "54.0")]
