"""Batch jobs write the expected output, and retrying after a failure neither loses nor duplicates data."""

from __future__ import annotations

import json
from contextlib import contextmanager

import pytest

from ridelens.jobs import listings, messages, metrics, routes
from ridelens.messages.records import decode_routes
from ridelens.metrics.names import Metric
from ridelens.metrics.stored import latest_metric_values
from ridelens.schemas import ROUTE
from ridelens.sources.files import AtomicFolder
from ridelens.sources.inputs import input_paths
from ridelens.sources.metrics_table import MetricsTable
from ridelens.sources.tables import KeyedTable
from ridelens.sources.topics import open_topic
from tests.builders import (
    as_dataframe,
    as_message,
    utc_time,
    make_message,
    make_metric,
    make_metric_id,
    make_request,
    make_route,
    make_route_record,
    make_trip,
    write_tables,
)
from tests.compare import assert_matches_sql, records_read, collect_rows, run_sql

REQUESTS = [
    make_request(1, "POST", capacity=None),
    make_request(2, "PUT", path_id=7, origin=None),
    make_request(3, "PUT", path_id=7, origin=None),
    make_request(4, "PUT", path_id=8),
    make_request(5, "POST", body_id=3, capacity=9),
    make_request(6, "DELETE", path_id=3),
]

DECODERS = [
    (messages.decode_trips, "trip_messages", "trips", "read_trips"),
    (messages.decode_routes, "route_messages", "route_log", "read_routes"),
]


@pytest.fixture
def stopped_before(monkeypatch):
    """Provide a context manager that fails a job just before it commits a write to a path containing the given text."""
    original_commit = AtomicFolder._reveal

    @contextmanager
    def inject_failure(path_fragment):
        def commit_or_fail(folder, staging, name):
            if path_fragment in folder.child(name):
                raise RuntimeError("planned failure")
            original_commit(folder, staging, name)

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="planned failure"
        ):
            patch.setattr(AtomicFolder, "_reveal", commit_or_fail)
            yield

    return inject_failure


@pytest.fixture
def catalog_places(tmp_path):
    write_tables(
        tmp_path, route_catalog=[make_route(3), make_route(7)], route_requests=REQUESTS
    )
    return input_paths(str(tmp_path), "route_catalog", "route_requests") | {
        "output": str(tmp_path / "out")
    }


def test_requests_apply_exactly_once_on_retry_with_new_requests(
    spark, tmp_path, catalog_places, stopped_before
):
    catalog_places["changes_topic"] = f"{tmp_path}/updates"
    with stopped_before("/updates/"):
        routes.route_catalog_service(spark, **catalog_places)
    write_tables(
        tmp_path,
        route_requests=[
            make_request(7, "POST", capacity=70),
            make_request(8, "PUT", path_id=8, capacity=80),
        ],
    )
    routes.route_catalog_service(spark, **catalog_places)
    catalog_df = routes.route_catalog_service(spark, **catalog_places)

    assert collect_rows(catalog_df, "id", "capacity", "last_seq") == [
        (3, 9, 5),
        (7, 50, 3),
        (8, 0, 1),
        (9, 70, 7),
    ]
    published = collect_rows(
        open_topic(spark, f"{tmp_path}/out/topics/Routes").read(),
        "seq",
        "msg_key",
        "msg_value",
    )
    assert [row[:2] for row in published] == [
        (1, "8"),
        (2, "7"),
        (3, "7"),
        (5, "3"),
        (7, "9"),
    ]
    assert json.loads(published[0][2])["capacity"] == 0
    assert collect_rows(open_topic(spark, f"{tmp_path}/updates").read(), "seq") == [
        (2,),
        (5,),
    ]
    assert collect_rows(
        listings.list_routes(spark, service_output=catalog_places["output"])
    ) == collect_rows(catalog_df)
    rejects_df = spark.read.parquet(f"{tmp_path}/out/rejects")
    assert collect_rows(rejects_df, "seq", "reason") == [
        (4, "not_found"),
        (6, "unknown_verb"),
        (8, "not_found"),
    ]
    assert_matches_sql(catalog_df, "route_catalog_service", tmp_path)


def test_late_request_is_applied_or_rejected_with_reason(spark, tmp_path):
    write_tables(
        tmp_path,
        route_catalog=[make_route(3), make_route(7)],
        route_requests=[make_request(10, "PUT", path_id=7)],
    )
    paths = input_paths(str(tmp_path), "route_catalog", "route_requests") | {
        "output": str(tmp_path / "out")
    }
    routes.route_catalog_service(spark, **paths)
    write_tables(
        tmp_path,
        route_requests=[
            make_request(seq, "PUT", path_id=seq, capacity=1) for seq in (3, 7)
        ],
    )
    catalog_df = routes.route_catalog_service(spark, **paths)
    assert collect_rows(catalog_df, "id", "capacity", "last_seq") == [
        (3, 1, 3),
        (7, 50, 10),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/rejects"), "seq", "reason"
    ) == [(7, "superseded")]


def test_add_routes_writes_extended_catalog(spark, tmp_path, catalog_places):
    routes.add_routes(spark, **catalog_places, run_id="one")
    catalog_df = KeyedTable(spark, f"{tmp_path}/out/routes", ROUTE).read()
    assert collect_rows(catalog_df, "id", "capacity") == [(3, 9), (7, 50), (8, 0)]


def test_update_routes_writes_nulls_and_never_inserts(spark, tmp_path, catalog_places):
    routes.update_routes(spark, **catalog_places, run_id="one")
    catalog_df = KeyedTable(spark, f"{tmp_path}/out/routes", ROUTE).read()
    assert collect_rows(catalog_df, "id", "origin") == [(3, "North"), (7, None)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/rejects"), "seq", "reason"
    ) == [(4, "not_found")]


def test_edit_messages_are_published_exactly_once(
    spark, tmp_path, catalog_places, stopped_before
):
    with stopped_before("/DBInfo/"):
        routes.route_edit_messages(spark, **catalog_places, run_id="one")
    routes.route_edit_messages(spark, **catalog_places, run_id="one")
    assert collect_rows(open_topic(spark, f"{tmp_path}/out/Routes").read(), "seq") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert collect_rows(
        open_topic(spark, f"{tmp_path}/out/DBInfo").read(), "seq", "msg_key"
    ) == [(2, "7"), (5, "3")]


def test_merge_new_trips_is_idempotent(spark, tmp_path, stopped_before):
    archived_trips = [
        make_trip(10, trip_id="a"),
        make_trip(11, trip_id="b"),
        make_trip(12, trip_id="b"),
        make_trip(2, trip_id=None),
    ]
    # The last message is deliberately undecodable.
    new_messages = [
        as_message(make_trip(1, trip_id="a")),
        as_message(make_trip(2, trip_id=None)),
        make_message(3, b"\xff"),
    ]
    write_tables(tmp_path, trips=archived_trips, trip_messages=new_messages)
    paths = input_paths(str(tmp_path), "trips", "trip_messages") | {
        "output": str(tmp_path / "out")
    }
    for run_id, failure_point in [("one", "-snapshot-"), ("two", "-changes-")]:
        with stopped_before(failure_point):
            messages.merge_new_trips(spark, **paths, run_id=run_id)
        merged_df = messages.merge_new_trips(spark, **paths, run_id=run_id)
        assert collect_rows(merged_df, "came_from", "seq") == [
            ("archive", 2),
            ("archive", 12),
            ("message", 1),
            ("message", 2),
        ]
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/out/quarantine"), "seq", "msg_value"
        ) == [(3, b"\xff")]


def test_backfill_retry_completes_without_duplicates(
    spark, tmp_path, odd_folder, stopped_before
):
    job_args = input_paths(str(odd_folder), "trips", "route_log") | {
        "output": str(tmp_path),
        "run_id": "one",
    }
    with stopped_before("-hours"):
        metrics.metrics_backfill(spark, **job_args)
    history_df = metrics.metrics_backfill(spark, **job_args)
    assert_matches_sql(history_df, "metrics_backfill", odd_folder)
    latest_df = latest_metric_values(MetricsTable(spark, str(tmp_path)).read())
    latest_by_type = dict(collect_rows(latest_df, "metrictype", "metricvalue"))
    for metric, query in [
        (Metric.TOTAL_CAPACITY, "total_seating_capacity"),
        (Metric.TOTAL_OCCUPANCY, "total_occupancy"),
    ]:
        assert [(latest_by_type[metric.value],)] == collect_rows(
            run_sql(odd_folder, query), "metricvalue"
        )
    metrics.all_metrics(spark, **job_args)
    final_df = metrics.all_metrics(spark, **job_args)

    stored_ids = collect_rows(
        MetricsTable(spark, str(tmp_path)).read().dropna(subset="metrictime"),
        "metricid",
    )
    assert (
        len(stored_ids) == len(set(stored_ids)) == history_df.count() + final_df.count()
    )


@pytest.mark.parametrize("job", [metrics.all_metrics, metrics.raw_results])
def test_all_thirteen_metrics_take_at_most_eight_scans_of_trips(spark, tmp_path, job):
    trips = [
        make_trip(seq, route_id=str(seq % 5), current_passengers=seq % 50)
        for seq in range(20_000)
    ]
    negative_trip = make_trip(-1, ts=utc_time("12:00"), current_passengers=-1)
    write_tables(
        tmp_path, trips=[*trips, negative_trip], route_log=[make_route_record(1, 1)]
    )
    with records_read(spark) as get_read_count:
        job(
            spark,
            **input_paths(str(tmp_path), "trips", "route_log"),
            output=f"{tmp_path}/out",
            run_id="one",
        )
    assert len(trips) < get_read_count() < 8.1 * len(trips)


def test_backfill_shares_scans_with_hot_null_and_duplicate_keys(spark, tmp_path):
    def make_skewed_trip(seq):
        keys = {
            "route_id": ["1", "1", "2", "9", None][seq % 5],
            "passenger_name": ["Ada", "Bo", None][seq % 3],
        }
        counts = {
            "current_passengers": seq % 50 - 20,
            "capacity": 50 if seq % 11 else 0,
        }
        attributes = {
            "transport_type": "Bus" if seq % 97 else None,
            "operator_name": "Red" if seq % 13 else None,
        }
        return make_trip(
            seq,
            ts=utc_time(f"08:{seq}"),
            trip_id=f"T{seq // 2}",
            **keys,
            **counts,
            **attributes,
        )

    trips = [make_skewed_trip(seq) for seq in range(5000)]
    tombstone = make_route_record(3, 2, ts=utc_time("09:00", day=2), is_delete=True)
    write_tables(
        tmp_path,
        trips=trips,
        route_log=[make_route_record(1, 1), make_route_record(2, 2), tombstone],
    )
    inputs = input_paths(str(tmp_path), "trips", "route_log")
    with records_read(spark) as get_read_count:
        history_df = metrics.metrics_backfill(
            spark, **inputs, output=f"{tmp_path}/out", run_id="one"
        )
    assert get_read_count() < 17 * len(trips)
    assert_matches_sql(history_df, "metrics_backfill", tmp_path)


@pytest.mark.parametrize(("job", "source", "table", "query"), DECODERS)
def test_decoding_writes_typed_table_and_quarantines_bad_records(
    spark, tmp_path, odd_folder, job, source, table, query
):
    decoded_df = job(
        spark,
        **input_paths(str(odd_folder), source),
        output=str(tmp_path),
        run_id="one",
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/{table}").drop("commit"), query, odd_folder
    )
    malformed_df = spark.read.parquet(f"{odd_folder}/{source}.parquet").join(
        decoded_df.filter("status = 'bad'"), "seq", "semi"
    )
    assert (
        collect_rows(
            spark.read.parquet(f"{tmp_path}/quarantine"), *malformed_df.columns
        )
        == collect_rows(malformed_df)
        != []
    )


def test_envelopes_are_written_to_results_topic(spark, tmp_path, odd_folder):
    job_args = input_paths(str(odd_folder), "metric_store") | {
        "output": str(tmp_path),
        "run_id": "one",
    }
    envelopes_df = metrics.encode_envelopes(spark, **job_args)
    published_df = (
        open_topic(spark, str(tmp_path)).read().selectExpr("CAST(msg_value AS STRING)")
    )
    assert collect_rows(published_df) == collect_rows(envelopes_df, "envelope") != []


def test_change_feed_is_written_to_topic(spark, tmp_path, odd_folder):
    inputs = input_paths(str(odd_folder), "route_log")
    changes_df = routes.route_change_feed(
        spark, **inputs, output=str(tmp_path), run_id="one"
    )
    published_df = decode_routes(open_topic(spark, str(tmp_path)).read()).filter(
        "msg_key = CAST(id AS STRING)"
    )
    assert (
        collect_rows(published_df, "seq", *ROUTE.names)
        == collect_rows(changes_df, "seq", *ROUTE.names)
        != []
    )


def test_archive_retry_preserves_rows_appended_after_failure(
    spark, tmp_path, stopped_before
):
    live_table = MetricsTable(spark, f"{tmp_path}/metrics").create()
    live_table.extra_fields.append(
        spark.sql("SELECT 'doors' column_name, 'int32' declared_type, 1 first_seq"),
        "one",
    )
    for i, (day, route_id) in enumerate([(0, 1), (1, 2), (3, 1), (10, 1)]):
        metric_df = as_dataframe(
            spark,
            "metric_store",
            [make_metric(i, metrictime=utc_time("10:00", day), routeid=route_id)],
        )
        live_table.append(
            metric_df.selectExpr("*", f"map('doors', '{i}') AS extras"), f"run-{i}"
        )
    with stopped_before("/metrics/commit=compaction"):
        metrics.archive_metric_history(spark, output=str(tmp_path))
    live_table.append(
        as_dataframe(
            spark,
            "metric_store",
            [make_metric(4, metrictime=utc_time("09:00", day=10))],
        ),
        "meanwhile",
    )

    expected = sorted((make_metric_id(i), "live" if i else "archive") for i in range(5))
    for _ in range(2):
        assert (
            collect_rows(
                metrics.archive_metric_history(spark, output=str(tmp_path)),
                "metricid",
                "stored_in",
            )
            == expected
        )
    assert collect_rows(
        MetricsTable(spark, f"{tmp_path}/archive").read_with_extras(), "doors"
    ) == [(0,)]
    assert collect_rows(live_table.read_with_extras(), "doors") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]
    assert live_table.read().selectExpr("input_file_name()").distinct().count() == 1
    assert {"run-0", "meanwhile"} < set(live_table.replaced_commits())
