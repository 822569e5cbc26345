"""The streaming catalog resolves a batch of requests as if processed sequentially, and feeds the metrics service."""

from __future__ import annotations

import random

import pytest

from ridelens.metrics.names import Metric
from ridelens.routes import answers
from ridelens.streaming.catalog import CatalogService
from ridelens.streaming.keyed_topics import KeyedTopics
from ridelens.streaming.service import KeyedResultsService
from ridelens.workspace import scratch_room
from tests.builders import (
    as_dataframe,
    as_message,
    make_request,
    make_route,
    make_trip,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_rows


def test_requests_with_guessed_ids_match_sequential_processing(feed, tmp_path):
    rng = random.Random(5)

    def guess_id(seq):
        return rng.choice([None, -1, seq // 4 + rng.randint(-5, 15)] + [seq // 3] * 3)

    verbs = rng.choices(["POST", "POST", "PUT", "GET"], k=600)
    requests = [
        make_request(
            seq, verb, path_id=guess_id(seq), body_id=guess_id(seq), capacity=seq % 2
        )
        for seq, verb in enumerate(verbs)
    ]
    job = feed(CatalogService, route_catalog=[], route_requests=requests)
    result = job.catch_up()
    assert_matches_sql(result, "stream_route_catalog", tmp_path)
    assert len(set(collect_rows(result, "outcome"))) == 4
    assert collect_rows(job.rejects.read(), "seq") == collect_rows(
        result.filter("outcome = 'rejected'"), "seq"
    )


@pytest.mark.parametrize(
    ("ids", "most_per_task"),
    [
        pytest.param(range(8, 308), 0, id="in order"),
        pytest.param(
            [None] * 100 + [*range(8, 108), 2**63 - 1],
            0,
            id="given out or out of reach",
        ),
        pytest.param([8, *range(8, 208)], 50, id="one retry"),
        pytest.param(
            random.Random(1).choices([None] * 30 + [*range(7, 300)], k=400),
            50,
            id="shuffled",
        ),
    ],
)
def test_bulk_import_is_not_resolved_in_a_single_task(
    spark, monkeypatch, ids, most_per_task
):
    original_resolve = answers._settle

    def resolve_with_row_limit(batches):
        batches = list(batches)
        if sum(map(len, batches)) > most_per_task:
            raise ValueError("One task got too many adds.")
        return original_resolve(batches)

    monkeypatch.setattr(answers, "ADDS_PER_TASK", 50)
    monkeypatch.setattr(answers, "_settle", resolve_with_row_limit)
    existing_ids, expected = {7}, []
    for seq, body_id in enumerate(ids):
        expected.append(
            (seq, "unchanged", body_id)
            if body_id in existing_ids
            else (seq, "created", max(existing_ids) + 1)
        )
        existing_ids.add(expected[-1][2])
    requests = as_dataframe(
        spark,
        "route_requests",
        [
            make_request(seq, "POST", body_id=route_id)
            for seq, route_id in enumerate(ids)
        ],
    )
    with scratch_room(spark) as scratch:
        resolved_df = answers.resolve_requests(
            as_dataframe(spark, "route_catalog", [make_route(7)]), requests, scratch
        )
        assert sorted(collect_rows(resolved_df, "seq", "outcome", "id")) == expected


def test_metrics_service_consumes_routes_topic_in_bounded_batches(
    spark, feed, tmp_path
):
    requests = [
        make_request(1, "POST"),
        make_request(2, "PUT", path_id=8, transport_type="Tram"),
    ]
    feed(CatalogService, route_catalog=[make_route(7)], route_requests=requests).drain()
    for seqs, name in [([1], "Ada"), ([2, 3], "Bo")]:
        write_tables(
            tmp_path,
            trip_messages=[
                as_message(make_trip(seq, route_id="8", passenger_name=name))
                for seq in seqs
            ],
        )
    service = KeyedResultsService(
        spark,
        trip_messages=f"{tmp_path}/trip_messages.parquet",
        route_messages=f"{tmp_path}/out/topics/Routes",
        output=f"{tmp_path}/live",
        checkpoint=f"{tmp_path}/live_checkpoint",
        files_per_batch=1,
    )
    published = collect_rows(service.catch_up(), "metrictype", "msg_key", "msg_value")
    results = {name: (key, value) for name, key, value in published}
    assert len(results) == 13
    assert results[Metric.LEAST_OCCUPIED_ROUTE.value] == (
        "Tram",
        '{"key":"8","value":50.0}',
    )
    top_passenger_df = (
        KeyedTopics(spark, f"{tmp_path}/live/keyed")
        .topic(Metric.PASSENGER_WITH_MOST_TRIPS)
        .read()
    )
    updates = [
        row[1:] for row in collect_rows(top_passenger_df, "seq", "msg_key", "msg_value")
    ]
    assert updates[0] == ("Ada", b"1") and set(updates[1:]) == {
        ("Ada", None),
        ("Bo", b"2"),
    }
