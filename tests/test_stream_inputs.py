"""Check that streaming and batch reads match regardless of file layout, modification time and arrival order."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from ridelens.jobs.messages import publish_trips
from ridelens.metrics import history, hourly
from ridelens.schemas import TRIPS
from ridelens.sources.inputs import read_inputs, read_table
from ridelens.streaming.alerts import CrowdingAlerts
from ridelens.streaming.hourly import HourlyTripCounts
from ridelens.streaming.ingest import (
    OccupancyPerTrip,
    RouteIngest,
    TripIngest,
    UniqueTrips,
)
from ridelens.streaming.loader import MetricsLoader
from ridelens.streaming.routes import RouteTable
from ridelens.streaming.stages import HourlyStage
from ridelens.streaming.totals import PassengersPerRoute, TypeTotals
from tests.builders import (
    as_dataframe,
    utc_time,
    make_envelope,
    make_message,
    make_metric,
    make_route_record,
    make_trip,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql


@pytest.fixture
def places(tmp_path):
    return {"output": f"{tmp_path}/out", "checkpoint": f"{tmp_path}/checkpoint"}


@pytest.mark.parametrize("below", ["", "/2024/01"])
def test_batch_and_stream_discover_partition_columns(spark, tmp_path, places, below):
    transport_types = ["Bus", "a/b=c 100% + %41", None]
    trips_df = as_dataframe(
        spark,
        "trips",
        [
            make_trip(seq, transport_type=transport_type, origin=None)
            for seq, transport_type in enumerate(transport_types)
        ],
    )
    base_path = f"{tmp_path}/origin=outside/trips"
    trips_df.write.partitionBy("transport_type", "capacity").parquet(base_path + below)
    assert collect_rows(read_table(spark, base_path, TRIPS)) == collect_rows(trips_df)
    assert collect_rows(
        UniqueTrips(spark, trips=base_path, **places).catch_up()
    ) == collect_rows(trips_df)


def test_routes_are_read_from_nested_directories(spark, tmp_path, places):
    as_dataframe(spark, "trips", [make_trip(1)]).write.parquet(f"{tmp_path}/trips")
    as_dataframe(spark, "route_log", [make_route_record(1, 1)]).write.parquet(
        f"{tmp_path}/log/2024/01"
    )
    job = PassengersPerRoute(
        spark, trips=f"{tmp_path}/trips", route_log=f"{tmp_path}/log", **places
    )
    assert collect_rows(job.catch_up(), "matched", "transport_type") == [(True, "Bus")]


def test_file_with_old_modification_time_is_processed(feed, tmp_path):
    feed(TypeTotals, trips=[make_trip(1)]).drain()
    job = feed(TypeTotals, trips=[make_trip(2)])
    nine_days_ago = time.time() - 9 * 24 * 3600
    os.utime(
        tmp_path / "trips.parquet" / "part-1.parquet", (nine_days_ago, nine_days_ago)
    )
    assert collect_rows(job.catch_up(), "trip_count") == [(2,)]


def test_hourly_counts_include_pre_epoch_timestamps(feed):
    hours = [
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
        datetime(1970, 1, 1, 1, tzinfo=timezone.utc),
    ]
    job = feed(
        HourlyTripCounts,
        trips=[make_trip(seq, ts=hour) for seq, hour in enumerate(hours)],
    )
    assert collect_rows(job.catch_up(), "hour_start", "trip_count") == [
        (hour, 1) for hour in hours
    ]


@pytest.mark.parametrize("job_class", [CrowdingAlerts, UniqueTrips])
def test_out_of_order_file_raises_unless_allowed(feed, job_class):
    initial_rows = collect_rows(
        feed(
            job_class,
            trips=[make_trip(seq, current_passengers=50) for seq in (1, 3, 4)],
        ).catch_up()
    )
    job = feed(job_class, trips=[make_trip(2, trip_id="T4")])
    with pytest.raises(StreamingQueryException, match="does not arrive in seq order"):
        job.drain()
    job.allow_disorder = True
    assert collect_rows(job.catch_up()) == initial_rows


def test_out_of_order_rows_are_accepted_when_first_occurrences_are_unchanged(feed):
    feed(UniqueTrips, trips=[make_trip(1), make_trip(5)]).drain()
    assert collect_rows(
        feed(UniqueTrips, trips=[make_trip(2), make_trip(3, trip_id="T1")]).catch_up(),
        "seq",
    ) == [(1,), (2,), (5,)]


def test_published_trips_stream_in_order_with_one_file_per_batch(
    spark, odd_folder, tmp_path, places
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    publish_trips(
        session,
        trips=f"{odd_folder}/trips.parquet",
        output=f"{tmp_path}/topic",
        run_id="one",
    )
    job = TripIngest(
        spark, trip_messages=f"{tmp_path}/topic", files_per_batch=1, **places
    )
    job.drain()
    commits = [
        commit
        for _, commit in collect_rows(job.table.read_with_commit(), "seq", "commit")
    ]
    assert commits == sorted(commits) and len(set(commits)) > 1


def test_loader_skips_ids_added_by_another_writer_between_batches(spark, feed):
    job = feed(MetricsLoader, result_messages=[make_message(1, make_envelope(1))])
    job.drain()
    job.table.append(as_dataframe(spark, "metric_store", [make_metric(2)]), "other")
    next_batch = [
        make_message(seq, make_envelope(metric_number))
        for seq, metric_number in [(2, 1), (3, 2), (4, 3)]
    ]
    assert collect_rows(
        feed(MetricsLoader, result_messages=next_batch).catch_up(), "source_seq"
    ) == [(None,), (1,), (4,)]


@pytest.mark.parametrize(
    "job_class", [TripIngest, OccupancyPerTrip, RouteIngest, RouteTable]
)
def test_malformed_messages_are_quarantined(feed, job_class):
    # The first message is deliberately malformed.
    messages = [
        make_message(1, b"{oops", msg_key="1"),
        make_message(2, {"capacity": 5}, msg_key="1"),
    ]
    inputs = {
        (
            "trip_messages"
            if job_class in (TripIngest, OccupancyPerTrip)
            else "route_messages"
        ): messages
    }
    job = feed(
        job_class, **inputs, **({"route_log": []} if job_class is RouteTable else {})
    )
    assert collect_rows(job.catch_up(), "seq") == [(2,)]
    assert collect_rows(job.quarantine.read(), "seq", "msg_value", "reason") == [
        (1, b"{oops", "not JSON")
    ]


def test_fractional_sums_are_consistent_across_slices_and_batches(
    spark, feed, tmp_path
):
    trips = [
        make_trip(
            seq,
            ts=utc_time(f"1{seq % 2}:00"),
            capacity=[3, 7, 11][seq % 3],
            current_passengers=seq * seq % 13 - 7,
        )
        for seq in range(3000)
    ]
    for start in (0, 1000, 2000):
        job = feed(HourlyStage, trips=trips[start : start + 1000], route_log=[])
        job.drain()
    columns = ("hour_start", "trip_count", "occupancy_sum")
    assert_rows(
        job.hours.read().select(*columns),
        collect_rows(run_sql(tmp_path, "hourly_occupancy_sums"), *columns),
    )
    min_occupancy_df = (
        job.hours.read().select("low.seq", "low.value").orderBy("value").limit(1)
    )
    assert_rows(
        min_occupancy_df,
        collect_rows(
            run_sql(tmp_path, "least_occupied_type_hourly"), "seq", "metricvalue"
        ),
    )
    (trips_df,) = read_inputs(spark, str(tmp_path), "trips")
    assert_matches_sql(
        history.hourly_leader_history(trips_df), "hourly_leader_history", tmp_path
    )


def test_late_data_handling_is_unchanged_above_max_listed_hours(
    spark, odd_folder, monkeypatch
):
    (trips_df,) = read_inputs(spark, str(odd_folder), "trips")
    assert (
        "Window"
        not in hourly.hourly_trip_counts(trips_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    monkeypatch.setattr(hourly, "MAX_LISTED_HOURS", 3)
    assert_matches_sql(
        hourly.hourly_trip_counts(trips_df), "hourly_trip_counts", odd_folder
    )
