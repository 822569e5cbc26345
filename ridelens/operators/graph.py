"""Iterative graph algorithms on a table of directed edges (``links``) from ``src`` to ``dst``.

Each iteration is a join and an aggregation. High-degree nodes are salted, and intermediate state is checkpointed
to shared storage, so neither the query plan nor the cost of losing an executor grows with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.forest import label_pieces
from ridelens.operators.picks import union_all
from ridelens.operators.skew import HotKeys, salted_join
from ridelens.workspace import (
    ScratchSpace,
    persistent_scratch_space,
    materialize,
    scratch_room,
)

CONTRACTION_STEPS_PER_PLAN = 5
LEVELS_PER_PLAN = 16
LINKS_PER_TASK = 200_000

_DANGLING_POOL_ID = -1


def get_nodes(links: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears in ``src`` or ``dst``."""
    return links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def component_labels(
    links: DataFrame, output_space: ScratchSpace
) -> tuple[DataFrame, int]:
    """Write each ``node`` and its component's unique ``label`` to ``output_space``; return the table and node count.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. The graph is expected to shrink by a constant fraction per iteration,
    so even a long chain takes only a logarithmic number of iterations. Once at most ``LINKS_PER_TASK``
    edges remain, a single task labels the remaining graph. Edge direction is ignored.
    """
    both_directions = F.inline(
        F.array(
            F.struct("src", "dst"),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
        )
    )
    with scratch_room(links.sparkSession) as scratch:
        remaining, link_count = scratch.counted(
            links.select(both_directions).distinct()
        )
        mappings: list[tuple[DataFrame, int]] = []
        while not mappings or link_count > LINKS_PER_TASK:
            target = F.least(
                F.min(_random_priority("dst", len(mappings))),
                _random_priority("src", len(mappings)),
            )
            mappings.append(
                scratch.counted(
                    remaining.groupBy("src").agg(target["node"].alias("label"))
                )
            )
            remaining, link_count = scratch.counted(
                _contract_edges(remaining, link_count, mappings[-1][0])
            )

        labels = remaining.coalesce(1).mapInArrow(label_pieces, mappings[-1][0].schema)
        for mapping, node_count in reversed(mappings):
            joined = salted_join(
                mapping.toDF("node", "src"), labels, ["src"], "left", node_count
            )
            labels = joined.select(
                F.col("node").alias("src"), F.coalesce("label", "src").alias("label")
            )
        return output_space.counted(labels.toDF("node", "label"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (smallest member) and component ``size``, ignoring direction."""
    labels, node_count = component_labels(
        links, persistent_scratch_space(links.sparkSession)
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(labels, components, ["label"], row_count=node_count).select(
        "node", "component", "size"
    )


def nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from a ``node`` in ``sources``, with its nearest ``source`` and ``hops`` from it.

    Runs a multi-source breadth-first search. Ties are broken by the smallest source.
    """
    hot_keys = HotKeys.find(links, ["src"])
    with scratch_room(links.sparkSession) as scratch:
        frontier, frontier_size = scratch.counted(
            sources.select(
                "node", F.lit(0).alias("hops"), F.col("node").alias("source")
            )
        )
        levels = [frontier]
        while frontier_size:
            reached = (
                hot_keys.join(links, frontier.withColumnRenamed("node", "src"))
                .groupBy(F.col("dst").alias("node"))
                .agg((F.min("hops") + 1).alias("hops"), F.min("source").alias("source"))
            )
            frontier, frontier_size = scratch.counted(
                reached.join(union_all(levels), "node", "anti")
            )
            visited_levels = (
                levels
                if len(levels) < LEVELS_PER_PLAN
                else [scratch.keep(union_all(levels))]
            )
            levels = [*visited_levels, frontier]
        return materialize(union_all(levels))


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after ``iterations`` over distinct edges with positive ``weight``.

    Dangling nodes distribute their score evenly across all nodes. Their total is tracked in a virtual
    pool node, so an iteration needs no global aggregate and several fit into one query plan.
    """
    node_weights = (
        links.select("src", "weight")
        .union(links.select("dst", F.lit(0)))
        .toDF("node", "weight")
    )
    outflows = node_weights.groupBy("node").agg(F.sum("weight").alias("outflow"))
    with scratch_room(links.sparkSession) as scratch:
        indexed = outflows.withColumn("id", F.monotonically_increasing_id())
        nodes, (node_count, dangling_count) = scratch.measured(
            indexed, F.count("*"), F.count_if(F.col("outflow") == 0)
        )
        if node_count == 0:
            return outflows.select("node", F.lit(0.0).alias("score"))

        transitions, transition_count = scratch.counted(
            _transition_probabilities(links, nodes, node_count)
        )
        hot_keys = HotKeys.find(transitions, ["src"], transition_count)
        uniform = F.when(
            F.col("src") == _DANGLING_POOL_ID, dangling_count / node_count
        ).otherwise(1 / node_count)
        scores = (
            transitions.select(F.col("dst").alias("src"))
            .distinct()
            .withColumn("score", uniform)
        )
        for iteration in range(1, iterations + 1):
            inflows = (
                hot_keys.join(transitions, scores)
                .groupBy(F.col("dst").alias("src"))
                .agg(F.sum(F.col("share") * F.col("score")).alias("received"))
            )
            scores = inflows.select(
                "src",
                ((1 - damping) * uniform + damping * F.col("received")).alias("score"),
            )
            if iteration % CONTRACTION_STEPS_PER_PLAN == 0 and iteration < iterations:
                scores = scratch.keep(scores)
        return materialize(
            nodes.join(scores, F.col("id") == F.col("src")).select("node", "score")
        )


def _random_priority(node_col: str, iteration: int) -> Column:
    return F.struct(
        F.xxhash64(node_col, F.lit(iteration)).alias("hash"),
        F.col(node_col).alias("node"),
    )


def _contract_edges(links: DataFrame, link_count: int, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints and drop self-loops and duplicates. Edges are symmetric, so both ends share hot keys."""
    hot_keys = HotKeys.find(links, ["src"], link_count)
    for _ in range(2):
        links = hot_keys.join(links, labels).select(
            F.col("dst").alias("src"), F.col("label").alias("dst")
        )
    return links.filter(F.col("src") != F.col("dst")).distinct()


def _transition_probabilities(
    links: DataFrame, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Return transition probabilities (``share``) by node id. Transitions to dangling nodes also go to the pool."""
    src_nodes = nodes.select(
        F.col("node").alias("src"), F.col("id").alias("sender"), "outflow"
    )
    dst_nodes = nodes.select(
        F.col("node").alias("dst"), "id", (F.col("outflow") == 0).alias("is_dead_end")
    )
    resolved = HotKeys.find(links, ["dst"]).join(
        salted_join(links, src_nodes, ["src"]), dst_nodes
    )
    transitions = (
        resolved.select(
            "sender", "id", F.col("weight") / F.col("outflow"), "is_dead_end"
        )
        .union(
            dst_nodes.select(
                F.lit(_DANGLING_POOL_ID), "id", F.lit(1 / node_count), "is_dead_end"
            )
        )
        .toDF("src", "dst", "share", "is_dead_end")
    )
    pool_transitions = (
        transitions.filter(F.col("is_dead_end") | (F.col("src") == _DANGLING_POOL_ID))
        .groupBy("src")
        .agg(
            F.lit(_DANGLING_POOL_ID).alias("dst"),
            F.sum(F.when(F.col("is_dead_end"), F.col("share")).otherwise(0.0)).alias(
                "share"
            ),
        )
    )
    return transitions.drop("is_dead_end").unionByName(pool_transitions)
