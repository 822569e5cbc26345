"""Check that streams produce correct results with few scans of a large initial batch and incremental reads afterwards."""

from __future__ import annotations

import pytest

from ridelens.sources.topics import FolderTopic
from ridelens.streaming.ingest import UniqueTrips
from ridelens.streaming.leaders import LeastOccupiedRoute
from ridelens.streaming.loader import MetricsLoader
from ridelens.streaming.service import KeyedResultsService, MetricsService
from ridelens.streaming.totals import PassengersPerRoute
from tests.builders import (
    as_dataframe,
    as_message,
    utc_time,
    make_envelope,
    make_message,
    make_route_record,
    make_trip,
)
from tests.compare import assert_matches_sql, records_read, collect_rows
from tests.test_stream_restarts import assert_keyed_results_equal_batch

NUM_RECORDS = 10_000
TRIPS = [
    make_trip(seq, route_id=str(seq % 50), current_passengers=1 + seq % 50)
    for seq in range(NUM_RECORDS)
]
RESENT_ROUTES = [make_route_record(seq, seq % 50) for seq in range(NUM_RECORDS)]


def count_records_read_to_drain(job) -> int:
    with records_read(job.spark) as get_read_count:
        job.drain()
    return get_read_count()


def make_service_messages() -> dict[str, list[dict]]:
    """Build synthetic messages with a hot route, null keys and names, duplicate trip IDs and one malformed payload."""

    def make_varied_trip(seq):
        keys = {
            "route_id": ["1", "1", "2", "9", None][seq % 5],
            "passenger_name": ["Ada", "Bo", None][seq % 3],
        }
        counts = {
            "current_passengers": seq % 50 - 20,
            "capacity": 50 if seq % 11 else 0,
        }
        details = {
            "transport_type": "Bus" if seq % 97 else None,
            "operator_name": "Red" if seq % 13 else None,
        }
        return make_trip(
            seq,
            ts=utc_time(f"08:{seq // 20}"),
            trip_id=f"T{seq // 2}",
            **keys,
            **counts,
            **details,
        )

    route_log = [
        make_route_record(1, 1),
        make_route_record(2, 2),
        make_route_record(3, 2),
        make_route_record(4, 3, msg_key=None),
    ]
    return {
        "trip_messages": [
            *[as_message(make_varied_trip(seq)) for seq in range(NUM_RECORDS)],
            make_message(NUM_RECORDS, b"{"),
        ],
        "route_messages": [
            as_message(record)
            for record in [
                *route_log,
                make_route_record(5, 2, ts=utc_time("12:00"), is_delete=True),
            ]
        ],
    }


def test_metrics_service_avoids_redundant_scans(feed, tmp_path):
    job = feed(MetricsService, **make_service_messages())
    assert count_records_read_to_drain(job) < 18 * NUM_RECORDS
    assert_matches_sql(job.result(), "metrics_service", tmp_path)


def test_keyed_results_are_computed_once_and_only_updated_hours_are_published(
    spark, feed, tmp_path
):
    job = feed(KeyedResultsService, **make_service_messages())
    assert count_records_read_to_drain(job) < 21 * NUM_RECORDS
    assert_keyed_results_equal_batch(spark, job.result(), tmp_path)

    hourly_topic = FolderTopic(
        spark, f"{job.output}/keyed/MostUsedTransportTypeInLastHour"
    )
    published_count = hourly_topic.read().count()
    null_type_message = as_message(make_trip(NUM_RECORDS + 1, transport_type=None))
    feed(
        KeyedResultsService, trip_messages=[null_type_message], route_messages=[]
    ).drain()
    assert hourly_topic.read().count() == published_count > 0


def test_batch_without_valid_rows_leaves_leader_unchanged(feed, tmp_path):
    invalid_trips = [make_trip(1, msg_key=None), make_trip(2, capacity=0)]
    assert (
        feed(
            LeastOccupiedRoute,
            trips=invalid_trips,
            route_log=[make_route_record(1, 1, msg_key=None)],
        )
        .catch_up()
        .isEmpty()
    )
    feed(LeastOccupiedRoute, trips=[], route_log=[make_route_record(2, 1)]).drain()
    feed(LeastOccupiedRoute, trips=[make_trip(3)], route_log=[]).drain()
    job = feed(LeastOccupiedRoute, trips=[make_trip(4, capacity=0)], route_log=[])
    assert collect_rows(job.catch_up()) == [("Bus", "1", 3, 50.0)]


def test_topic_assigns_increasing_seq_without_rescanning_messages(
    spark, tmp_path, monkeypatch
):
    def create_messages_df(key, count):
        return as_dataframe(
            spark, "result_messages", [make_message(0, {}, msg_key=key)] * count
        ).drop("seq")

    topic = FolderTopic(spark, str(tmp_path))
    with records_read(spark) as get_read_count:
        topic.publish(create_messages_df("a", 100), "a")
        topic.publish(create_messages_df("none", 0), "none")
    assert get_read_count() < 100
    with monkeypatch.context() as crash_before_seq_update:
        crash_before_seq_update.setattr(
            topic.last_seq, "replace", lambda rows, commit: None
        )
        topic.publish(create_messages_df("b", 100), "b")
    topic.publish(create_messages_df("b", 100), "b")
    topic.publish(create_messages_df("c", 100), "c")
    seqs, keys = zip(*collect_rows(topic.read(), "seq", "msg_key"))
    assert len(set(seqs)) == 300 and list(keys) == sorted("abc" * 100)


def test_deduplication_avoids_full_scan_of_seen_ids(feed):
    feed(UniqueTrips, trips=TRIPS).drain()
    job = feed(
        UniqueTrips,
        trips=[make_trip(NUM_RECORDS), make_trip(NUM_RECORDS + 1, trip_id="T7")],
    )
    assert count_records_read_to_drain(job) < 100
    assert job.result().count() == NUM_RECORDS + 1


def test_loader_reads_each_stored_id_only_once(feed):
    feed(
        MetricsLoader,
        result_messages=[
            make_message(seq, make_envelope(seq)) for seq in range(NUM_RECORDS)
        ],
    ).drain()
    feed(MetricsLoader, result_messages=[]).drain()
    assert (
        count_records_read_to_drain(
            feed(
                MetricsLoader,
                result_messages=[make_message(NUM_RECORDS, make_envelope(NUM_RECORDS))],
            )
        )
        < 100
    )


@pytest.mark.parametrize("job_class", [PassengersPerRoute, LeastOccupiedRoute])
def test_new_trip_and_unchanged_route_do_not_scan_archives(feed, job_class):
    feed(job_class, trips=TRIPS, route_log=RESENT_ROUTES).drain()
    assert (
        count_records_read_to_drain(
            feed(
                job_class,
                trips=[make_trip(NUM_RECORDS)],
                route_log=[make_route_record(NUM_RECORDS, 0)],
            )
        )
        < NUM_RECORDS / 10
    )


def test_deleting_leader_route_triggers_one_filtered_scan(feed, tmp_path):
    feed(LeastOccupiedRoute, trips=TRIPS, route_log=RESENT_ROUTES).drain()
    job = feed(
        LeastOccupiedRoute,
        trips=[],
        route_log=[
            make_route_record(NUM_RECORDS, 0, is_delete=True, ts=utc_time("09:30"))
        ],
    )
    assert count_records_read_to_drain(job) < 1.2 * NUM_RECORDS
    assert_matches_sql(job.result(), "stream_least_occupied_route", tmp_path)


@pytest.mark.parametrize("job_class", [PassengersPerRoute, LeastOccupiedRoute])
def test_late_update_is_superseded_by_previously_skipped_duplicate(feed, job_class):
    route_log = [
        make_route_record(1, 1, ts=utc_time("07:00")),
        make_route_record(2, 1, ts=utc_time("09:00")),
    ]
    feed(job_class, trips=[make_trip(1)], route_log=route_log).drain()
    job = feed(
        job_class,
        trips=[],
        route_log=[
            make_route_record(3, 1, ts=utc_time("08:00"), transport_type="Tram")
        ],
    )
    assert collect_rows(job.catch_up(), "transport_type") == [("Bus",)]
    assert collect_rows(job.versions.table.read(), "seq") == [(1,), (2,), (3,)]
