"""Graph reports on the network of places connected by routes and trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators import graph
from ridelens.operators.skew import HotKeys
from ridelens.workspace import materialize


def network_components(catalog: DataFrame) -> DataFrame:
    """Return each linked place with its connected component, labeled by the component's first place name."""
    return graph.connected_components(_to_edges(catalog)).toDF(
        "place", "component", "place_count"
    )


def fewest_legs_from_hubs(catalog: DataFrame, hub_count: int = 5) -> DataFrame:
    """Return each linked place's nearest hub and the number of legs from it, or nulls if it is unreachable.

    The hubs are the origins with the most distinct destinations. Ties are broken by name.
    """
    edges = materialize(_to_edges(catalog).distinct())
    hubs = (
        edges.groupBy(F.col("src").alias("node"))
        .count()
        .orderBy(F.desc("count"), "node")
        .limit(hub_count)
    )
    distances = graph.get_nodes(edges).join(
        graph.nearest_sources(edges, hubs), "node", "left"
    )
    return distances.toDF("place", "leg_count", "nearest_hub")


def place_rank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each place, with edges weighted by trip count. The scores sum to 1."""
    edges = materialize(
        _to_edges(trips).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    return graph.page_rank(edges, iterations, damping).toDF("place", "score")


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Count trips and passengers per origin-destination pair, with its return flow and share of the origin's trips."""
    pairs = materialize(
        trips.dropna(subset=["origin", "destination"])
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("current_passengers").alias("total_passengers"),
        )
    )
    both_directions = Window.partitionBy(
        F.least("origin", "destination"), F.greatest("origin", "destination")
    )
    outbound = F.when(F.col("origin") == F.col("destination"), 0).otherwise(
        F.col("total_passengers")
    )
    flows = pairs.withColumn(
        "return_passengers", F.sum("total_passengers").over(both_directions) - outbound
    )
    departures = pairs.groupBy("origin").agg(F.sum("trip_count").alias("departures"))
    return (
        HotKeys.find(pairs, ["origin"])
        .join(flows, departures)
        .select(
            *flows.columns,
            (F.col("trip_count") / F.col("departures")).alias("origin_share"),
        )
    )


def _to_edges(df: DataFrame) -> DataFrame:
    has_endpoints = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    return df.filter(has_endpoints).select(
        F.col("origin").alias("src"), F.col("destination").alias("dst")
    )
