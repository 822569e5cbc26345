"""Verify that streams match batch results with incremental input, restarts and an injected failure."""

from __future__ import annotations

import inspect

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridelens.cli import STREAMING_JOBS as ALL_STREAMS
from ridelens.messages import records
from ridelens.metrics.archive import Archive
from ridelens.metrics.hourly import late_data
from ridelens.metrics.keyed_results import (
    HOURLY_METRIC_COLUMNS,
    keyed_results,
    to_metric_listing,
)
from ridelens.metrics.names import Metric
from ridelens.metrics.rows import ROW_COLUMNS
from ridelens.schemas import METRICS
from ridelens.sources.inputs import INPUT_SCHEMAS, input_paths, read_inputs
from ridelens.sources.metrics_table import MetricsTable
from ridelens.streaming import (
    alerts,
    catalog,
    hourly,
    ingest,
    leaders,
    loader,
    routes,
    service,
    totals,
)
from ridelens.streaming.job import StreamJob
from ridelens.workspace import scratch_room
from tests.builders import write_tables
from tests.compare import assert_matches_sql, assert_rows, collect_rows, run_sql
from tests.odd_tables import generate_edge_case_tables

NUM_CHUNKS = 3

STREAMS = {
    "metrics_service": (service.MetricsService, ["trip_messages", "route_messages"]),
    "stream_raw_results": (
        service.KeyedResultsService,
        ["trip_messages", "route_messages"],
    ),
    "stream_route_catalog": (catalog.CatalogService, ["route_requests"]),
    "stream_occupancy_per_trip": (ingest.OccupancyPerTrip, ["trip_messages"]),
    "stream_hourly_trip_counts": (hourly.HourlyTripCounts, ["trips"]),
    "load_metrics": (loader.MetricsLoader, ["result_messages"]),
    "ensure_metrics_table": (loader.EvolvingMetricsLoader, ["result_messages"]),
    "read_trips": (ingest.TripIngest, ["trip_messages"]),
    "read_routes": (ingest.RouteIngest, ["route_messages"]),
    "stream_unique_trips": (ingest.UniqueTrips, ["trips"]),
    "stream_route_table": (routes.RouteTable, ["route_messages"]),
    "routes_by_payload_id": (routes.RouteCache, ["route_messages"]),
    "stream_passengers_per_route": (totals.PassengersPerRoute, ["trips", "route_log"]),
    "stream_type_totals": (totals.TypeTotals, ["trips"]),
    "stream_total_occupancy": (totals.NetworkOccupancy, ["trips", "route_log"]),
    "stream_leaders": (leaders.Leaders, ["trips"]),
    "stream_least_occupied_route": (leaders.LeastOccupiedRoute, ["trips", "route_log"]),
    "stream_last_hour_leaders": (hourly.LastHourLeaders, ["trips"]),
    "stream_crowding_alerts": (alerts.CrowdingAlerts, ["trips"]),
}


def crash_before_checkpoint_commit(job: StreamJob) -> None:
    """Fail the job after it writes a micro-batch but before the checkpoint commit, so Spark replays the batch."""
    original_store = job.store

    def store_and_fail(batch, commit):
        original_store(batch, commit)
        raise RuntimeError("planned failure")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="planned failure"):
        job.drain()
    job.store = original_store


def assert_published_metrics_match_stored(spark, job: service.MetricsService) -> None:
    stored_df = MetricsTable(spark, f"{job.output}/metrics").read_with_provenance()
    assert set(collect_rows(service.MetricsService.result(job))) <= set(
        collect_rows(stored_df, *ROW_COLUMNS)
    )
    assert stored_df.groupBy("metricid").count().filter(F.col("count") > 1).isEmpty()
    paths = {"output": f"{job.output}/copy", "checkpoint": f"{job.checkpoint}/copy"}
    published_df = loader.MetricsLoader(
        spark, result_messages=f"{job.output}/results", **paths
    ).catch_up()
    assert_rows(
        published_df.select(*METRICS.names), collect_rows(stored_df, *METRICS.names)
    )


def assert_keyed_results_equal_batch(spark, result_df, data_dir) -> None:
    trip_messages, route_messages = read_inputs(
        spark, str(data_dir), "trip_messages", "route_messages"
    )
    with scratch_room(spark) as scratch:
        trips = scratch.keep(
            records.select_valid_trips(records.decode_trips(trip_messages))
        )
        route_log = scratch.keep(
            records.select_valid_routes(records.decode_routes(route_messages))
        )
        on_time_trips = trips.join(late_data(trips), "seq", "anti")
        full_archive, on_time_archive = (
            Archive.scan(df, route_log, scratch) for df in (trips, on_time_trips)
        )
        expected_dfs = [
            to_metric_listing(
                metric,
                keyed_results(
                    metric,
                    (
                        on_time_archive
                        if metric in HOURLY_METRIC_COLUMNS
                        else full_archive
                    ),
                ),
            )
            for metric in Metric
        ]
        assert_rows(result_df, [row for df in expected_dfs for row in collect_rows(df)])


def assert_hourly_counts_include_on_time_trips(result_df, data_dir) -> None:
    actual_counts = {
        (transport_type, hour): count
        for transport_type, hour, count, _ in collect_rows(result_df)
    }
    for transport_type, hour, trip_count, on_time_count in collect_rows(
        run_sql(data_dir, "hourly_trip_counts")
    ):
        assert (
            on_time_count <= actual_counts.pop((transport_type, hour), 0) <= trip_count
        )
    assert not actual_counts


@pytest.fixture(scope="module")
def outcomes(spark, run_ahead, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def verify_stream(name):
        job_class, streaming_inputs = STREAMS[name]
        data_dir = root / name
        tables = generate_edge_case_tables()
        input_names = [
            param
            for param in inspect.signature(job_class).parameters
            if param in INPUT_SCHEMAS
        ]
        write_tables(
            data_dir,
            **{
                table_name: tables[table_name]
                for table_name in input_names
                if table_name not in streaming_inputs
            },
        )
        paths = {"output": f"{data_dir}/output", "checkpoint": f"{data_dir}/checkpoint"}
        for chunk_index in range(NUM_CHUNKS):
            for table_name in streaming_inputs:
                rows = sorted(tables[table_name], key=lambda row: row["seq"])
                write_tables(
                    data_dir,
                    **{
                        table_name: rows[
                            chunk_index
                            * len(rows)
                            // NUM_CHUNKS : (chunk_index + 1)
                            * len(rows)
                            // NUM_CHUNKS
                        ]
                    },
                )
            job = job_class(spark, **input_paths(str(data_dir), *input_names), **paths)
            if chunk_index == 1:
                for stream in (
                    [job] if isinstance(job, StreamJob) else sum(job.layers(), [])
                ):
                    crash_before_checkpoint_commit(stream)
                    stream.drain()
            job.drain()
        match name:
            case "stream_raw_results":
                assert_keyed_results_equal_batch(spark, job.result(), data_dir)
            case "stream_hourly_trip_counts":
                assert_hourly_counts_include_on_time_trips(job.result(), data_dir)
            case "stream_occupancy_per_trip":
                assert_matches_sql(
                    job.result().drop("metricid"),
                    "occupancy_rows_without_ids",
                    data_dir,
                )
            case _:
                assert_matches_sql(job.result(), name, data_dir)
        if isinstance(job, service.MetricsService):
            assert_published_metrics_match_stored(spark, job)

    return run_ahead(test_stream_equals_batch, verify_stream)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_equals_batch(outcomes, name):
    outcomes[frozenset([name])].result()


def test_recovery_tests_cover_all_streaming_jobs():
    assert {job_class for job_class, _ in STREAMS.values()} == set(ALL_STREAMS)
