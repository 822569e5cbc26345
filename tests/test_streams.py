"""Tests for streaming job output and state between micro-batches."""

from __future__ import annotations

from pyspark.sql import Observation

from ridelens.jobs.messages import replay_in_order
from ridelens.plans.streams import stream_occupancy_per_trip
from ridelens.reports.quality import observe_trips
from ridelens.streaming.alerts import CrowdingAlerts
from ridelens.streaming.hourly import HourlyTripCounts
from ridelens.streaming.ingest import OccupancyPerTrip, UniqueTrips
from ridelens.streaming.loader import EvolvingMetricsLoader
from ridelens.streaming.routes import RouteCache
from ridelens.streaming.service import MetricsService
from ridelens.streaming.totals import PassengersPerRoute, TypeTotals
from tests.builders import (
    as_dataframe,
    as_message,
    utc_time,
    make_envelope,
    make_message,
    make_metric,
    make_route_record,
    make_trip,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql


def test_hourly_window_accepts_late_trips_for_23_hours_then_evicts_state(feed):
    feed(
        HourlyTripCounts,
        trips=[
            make_trip(1, ts=utc_time("10:00")),
            make_trip(2, ts=utc_time("09:59", day=1)),
        ],
    ).drain()
    feed(
        HourlyTripCounts,
        trips=[
            make_trip(3, ts=utc_time("10:30")),
            make_trip(4, ts=utc_time("10:00", day=1)),
        ],
    ).drain()
    job = feed(
        HourlyTripCounts,
        trips=[make_trip(5, ts=utc_time("10:30")), make_trip(6, ts=utc_time("11:00"))],
    )
    query = job.start()
    query.awaitTermination()
    assert collect_rows(job.result(), "hour_start", "trip_count", "occupancy_sum") == [
        (utc_time("10:00"), 2, 100.0),
        (utc_time("11:00"), 1, 50.0),
        (utc_time("09:00", day=1), 1, 50.0),
        (utc_time("10:00", day=1), 1, 50.0),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_alert_triggers_on_third_crowded_trip_and_updates_until_streak_ends(feed):
    def process_trips(*trips):
        return collect_rows(feed(CrowdingAlerts, trips=list(trips)).catch_up())

    assert (
        process_trips(
            make_trip(1, current_passengers=40),
            make_trip(2, current_passengers=45),
            make_trip(3, capacity=0),
        )
        == []
    )
    assert process_trips(make_trip(4, current_passengers=40)) == [("1", 1, 4, 3, 90.0)]
    assert process_trips(
        make_trip(5, current_passengers=60), make_trip(6, current_passengers=39)
    ) == [("1", 1, 5, 4, 120.0)]
    assert process_trips(make_trip(7, current_passengers=50)) == [("1", 1, 5, 4, 120.0)]


def test_occupancy_rows_match_batch_metric(spark, odd_folder):
    expected = run_sql(odd_folder, "occupancy_rows_without_ids")
    result_df = stream_occupancy_per_trip(spark, str(odd_folder))
    assert_rows(result_df.drop("metricid"), collect_rows(expected))
    assert len(set(collect_rows(result_df, "metricid"))) == expected.num_rows


def test_files_per_batch_limits_micro_batch_size(feed):
    for seq in range(3):
        job = feed(OccupancyPerTrip, trip_messages=[as_message(make_trip(seq))])
    job.files_per_batch = 1
    query = job.start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert collect_rows(job.catch_up(), "seq") == [(0,), (1,), (2,)]


def test_replayed_archive_streams_in_seq_order(spark, odd_folder, tmp_path):
    replay_in_order(
        spark,
        source=f"{odd_folder}/trips.parquet",
        output=f"{tmp_path}/trips",
        files=4,
        run_id="one",
    )
    paths = {
        "trips": f"{tmp_path}/trips",
        "output": f"{tmp_path}/out",
        "checkpoint": f"{tmp_path}/checkpoint",
    }
    job = UniqueTrips(spark, **paths, files_per_batch=1)
    assert_matches_sql(job.catch_up(), "stream_unique_trips", odd_folder)
    commits = [
        commit
        for _, commit in collect_rows(job.table.read_with_commit(), "seq", "commit")
    ]
    assert commits == sorted(commits) and len(set(commits)) == 4


def test_micro_batch_updates_state_store_once(feed):
    query = feed(
        PassengersPerRoute,
        trips=[make_trip(1)],
        route_log=[make_route_record(seq, 1) for seq in range(100)],
    ).start()
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1


def test_recovers_from_incomplete_initial_checkpoint(feed, tmp_path):
    offsets_dir = tmp_path / "checkpoint" / "offsets"
    offsets_dir.mkdir(parents=True)
    (offsets_dir / ".0.unfinished.tmp").touch()
    assert collect_rows(feed(TypeTotals, trips=[make_trip(1)]).catch_up()) == [
        ("Bus", 1, 25, 25.0, True)
    ]


def test_route_cache_quarantines_malformed_messages_and_null_ids(feed):
    # The first payload is intentionally malformed JSON.
    payloads = [b"{oops", {"origin": "North"}, {"id": "4"}, None]
    job = feed(
        RouteCache,
        route_messages=[
            make_message(seq, payload, msg_key="4")
            for seq, payload in enumerate(payloads)
        ],
    )
    assert collect_rows(job.catch_up(), "id", "seq") == [(4, 2)]
    assert collect_rows(job.quarantine.read(), "seq", "reason") == [
        (0, "not JSON"),
        (1, "id: missing"),
    ]


def test_declared_fields_become_typed_columns(feed):
    first_batch = [
        make_message(1, make_envelope(1, [("doors", "int32")], value=2, doors=3))
    ]
    feed(
        EvolvingMetricsLoader,
        metric_store=[make_metric(0)],
        result_messages=first_batch,
    ).drain()
    second_batch = [
        make_message(
            2,
            make_envelope(
                2,
                [("doors", "int32"), ("night", "boolean")],
                value=3,
                doors="many",
                night=True,
            ),
        ),
        make_message(
            3, make_envelope(1, [("ignored", "string")], ignored="the id is taken")
        ),
    ]
    job = feed(EvolvingMetricsLoader, metric_store=[], result_messages=second_batch)
    assert collect_rows(job.catch_up()) == [
        ("doors", "int32", 1, 2, 1),
        ("night", "boolean", 2, 1, 2),
    ]
    metrics_df = job.table.read_with_extras().orderBy("metricvalue")
    assert [
        (row.doors, row.night, row.unfit_extras or None) for row in metrics_df.collect()
    ] == [
        (None, None, None),
        (3, None, None),
        (None, True, {"doors": "many"}),
    ]


def test_running_service_retracts_metrics_on_late_tombstone(feed, tmp_path):
    job = feed(
        MetricsService,
        trip_messages=[as_message(make_trip(1))],
        route_messages=[as_message(make_route_record(1, 1))],
    )
    queries = job.start("200 milliseconds")

    def get_current_metric_types():
        for query in queries:
            query.processAllAvailable()
        return {name for (name,) in collect_rows(job.result(), "metrictype")}

    try:
        before = get_current_metric_types()
        write_tables(
            tmp_path,
            route_messages=[make_message(2, None, msg_key="1", ts=utc_time("09:30"))],
        )
        after = get_current_metric_types()
    finally:
        for query in queries:
            query.stop()
    observed_metrics = [
        progress.observedMetrics
        for query in queries
        for progress in query.recentProgress
    ]
    assert (
        sum(
            metrics["trip_flow"].trip_count
            for metrics in observed_metrics
            if "trip_flow" in metrics
        )
        == 1
    )
    assert len(before) == 13
    assert before - after == {
        "TotalPassengersPerRoute",
        "RoutesWithLeastOccupancyPerTransportType",
    }


def test_observe_trips_reports_totals_and_quality_counts(spark):
    observation = Observation()
    trips = as_dataframe(
        spark,
        "trips",
        [make_trip(1), make_trip(2, capacity=0), make_trip(3, msg_key="other")],
    )
    assert len(observe_trips(trips, observation).collect()) == 3
    assert {name: count for name, count in observation.get.items() if count} == {
        "trip_count": 3,
        "total_passengers": 75,
        "key_mismatch": 1,
        "no_capacity": 1,
    }
