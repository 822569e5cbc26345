"""Tests for graph reports on topologies missing from the generated data: long chains, dangling nodes and cycles."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ridelens.operators import graph
from ridelens.reports import network
from tests.builders import as_dataframe, make_route, make_trip
from tests.compare import assert_rows


def create_route_catalog_df(spark, edges):
    routes = [
        make_route(route_id, origin=edge[0], destination=edge[1])
        for route_id, edge in enumerate(edges)
    ]
    return as_dataframe(spark, "route_catalog", routes)


def reference_page_rank(edges):
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(origin for origin, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - set(out_degrees)) / len(nodes)
        )
        for origin, destination in edges:
            contributions[destination] += scores[origin] / out_degrees[origin]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


@pytest.mark.parametrize("links_per_task", [0, 40, graph.LINKS_PER_TASK])
def test_long_chain_is_one_connected_component(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    stops = [f"stop {i:03d}" for i in range(300)]
    edges = [*zip(stops, stops[1:]), ("loop", "loop"), ("y", "x"), ("nowhere", None)]
    expected = [(stop, stops[0], 300) for stop in stops] + [
        ("loop", "loop", 1),
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    assert_rows(
        network.network_components(create_route_catalog_df(spark, edges)), expected
    )


def test_shortest_paths_follow_directed_edges_to_any_depth(spark):
    stops = [f"stop {i:02d}" for i in range(graph.LEVELS_PER_PLAN + 2)]
    hub_edges = [(hub, node) for hub in ("B", "A") for node in (stops[0], "side", hub)]
    catalog_df = create_route_catalog_df(
        spark,
        [*hub_edges, *zip(stops, stops[1:]), (stops[-1], stops[0]), ("feeder", "A")],
    )
    expected = [("A", 0, "A"), ("B", 0, "B"), ("side", 1, "A"), ("feeder", None, None)]
    expected += [(stop, legs, "A") for legs, stop in enumerate(stops, start=1)]
    assert_rows(network.fewest_legs_from_hubs(catalog_df, hub_count=2), expected)


@pytest.mark.parametrize(
    "destinations", ["ABC", "ABCXY"], ids=["no dead ends", "dead ends"]
)
def test_place_rank_matches_reference_page_rank(spark, destinations):
    rng = random.Random(3)
    edges = [(rng.choice("AAABCD"), rng.choice(destinations)) for _ in range(60)]
    edges += [
        edge for i in range(80) for edge in [("A", f"stop {i}"), (f"stop {i}", "B")]
    ]
    trips = [
        make_trip(seq, origin=edge[0], destination=edge[1])
        for seq, edge in enumerate([*edges, ("lost", None)])
    ]
    assert_rows(
        network.place_rank(as_dataframe(spark, "trips", trips)),
        reference_page_rank(edges).items(),
    )
