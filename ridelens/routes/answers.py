"""Resolve a batch of route requests as if they were processed one at a time in arrival order."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.skew import Sample
from ridelens.operators.timeline import Timeline, total
from ridelens.routes.catalog import (
    ADD,
    CREATED,
    REJECTED,
    highest_id,
    with_stored_route,
)
from ridelens.schemas import ROUTE_ATTRIBUTES
from ridelens.workspace import ScratchSpace

# Serialize this module's functions with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGED, UNCHANGED = "changed", "unchanged"

#: Maximum number of add requests that a single task resolves sequentially.
ADDS_PER_TASK = 500_000


def resolve_requests(
    catalog: DataFrame, requests: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add each request's ``outcome`` and the ``id`` of the route it saves.

    A request that references a catalog route, or one created by an earlier request, replaces that route and is
    marked ``changed`` or ``unchanged``. Any other add is marked ``created`` and is assigned the next id.
    All remaining requests are ``rejected``.
    """
    max_id = catalog.agg(highest_id()).first()[0]
    is_add = F.col("verb") == ADD
    target_id = F.col("id")
    # For an add with an id above the catalog's maximum, whether it creates a route depends on earlier adds.
    creates = F.when(is_add & (target_id > max_id), None).otherwise(
        is_add & F.col("stored").isNull()
    )
    enriched, (count, pending_count) = scratch.measured(
        with_stored_route(catalog, requests).withColumn("creates", creates.cast("int")),
        F.count("*"),
        F.count_if(F.col("creates").isNull()),
    )
    sample = Sample.draw(enriched, [], ["seq"], count)

    def with_newest_id(df: DataFrame) -> DataFrame:
        counted = (
            Timeline.of(df, like=sample)
            .running(created=total(F.coalesce("creates", F.lit(0))))
            .rows
        )
        return counted.withColumn("newest_id", F.col("created") + max_id)

    if pending_count:
        adds = (
            with_newest_id(enriched.filter(is_add))
            .filter(F.col("creates").isNull())
            .select("seq", "id", "newest_id")
        )
        joined = enriched.join(
            _resolve_pending_adds(scratch.keep(adds), sample, scratch), "seq", "left"
        )
        enriched = joined.withColumn("creates", F.coalesce("creates", "settled"))

    route_exists = F.col("stored").isNotNull() | (
        (target_id > max_id) & (target_id <= F.col("newest_id"))
    )
    saved_id = F.when(F.col("creates") == 1, F.col("newest_id")).when(
        route_exists, target_id
    )
    resolved = scratch.keep(
        with_newest_id(enriched).withColumns(
            {"id": saved_id, "image": F.struct(*ROUTE_ATTRIBUTES)}
        )
    )
    by_route = Timeline.of(
        resolved, ["id"], like=Sample.draw(resolved, [["id"]], ["seq"], count)
    )
    compared = by_route.with_previous("image").rows
    outcome = (
        F.when(F.col("id").isNull(), REJECTED)
        .when(F.col("creates") == 1, CREATED)
        .when(F.col("image") != F.coalesce("previous.image", "stored"), CHANGED)
        .otherwise(UNCHANGED)
    )
    return compared.select(*requests.columns, outcome.alias("outcome"), "id")


def _resolve_pending_adds(
    adds: DataFrame, sample: Sample, scratch: ScratchSpace
) -> DataFrame:
    """Return each pending add's ``seq`` and ``settled`` flag: 1 if it creates a route, 0 if it overwrites one.

    Adds that cannot be resolved by bounds depend on each other. They are processed sequentially in chunks of
    bounded size, and the only state carried between chunks is the number of routes created.
    """
    is_unresolved = F.col("settled").isNull()
    chunk_id = F.when(
        is_unresolved, F.expr(f"(place - 1) div {ADDS_PER_TASK}")
    ).otherwise(-1)
    chunked, (unresolved_count,) = scratch.measured(
        _resolve_by_bounds(adds, sample).withColumn("turn", chunk_id),
        F.count_if(is_unresolved),
        partition_by="turn",
    )
    results = [chunked.filter(F.col("turn") == -1).select("seq", "settled")]
    created_count = 0
    for i in range(math.ceil(unresolved_count / ADDS_PER_TASK)):
        newest_id = (F.col("newest_id") + created_count).alias("newest_id")
        chunk = chunked.filter(F.col("turn") == i).select("seq", "id", newest_id)
        resolved = (
            chunk.repartition(1)
            .sortWithinPartitions("seq")
            .mapInArrow(_settle, "seq long, settled int")
        )
        result, (created_in_chunk,) = scratch.measured(resolved, F.sum("settled"))
        results.append(result)
        created_count += created_in_chunk
    return reduce(lambda left, right: left.unionByName(right), results)


def _resolve_by_bounds(adds: DataFrame, sample: Sample) -> DataFrame:
    """Set ``settled`` where earlier pending adds cannot affect the outcome, and number the other adds in ``place``.

    An add overwrites if its id is already assigned even if no earlier pending add creates a route. It creates
    if its id is still unassigned even if they all do. Routes created this way are included in ``newest_id``.
    """
    target_id = F.col("id")
    newest_id = F.col("newest_id")
    counted = Timeline.of(adds, like=sample).running(
        may_create=total((target_id > newest_id).cast("int"))
    )
    # The running count includes the current add.
    creates = F.when(target_id <= newest_id, 0).when(
        target_id >= newest_id + F.col("may_create"), 1
    )
    df = counted.running(
        created=total(F.coalesce(creates, F.lit(0))),
        place=total(creates.isNull().cast("int")),
    ).rows
    return df.select(
        "seq",
        "id",
        "place",
        creates.alias("settled"),
        (newest_id + df["created"]).alias("newest_id"),
    )


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve one chunk of adds sequentially, since each add may increment the newest id seen by the next."""
    created_count = 0
    for batch in batches:
        create_flags = []
        for target_id, newest_id in zip(
            batch["id"].to_pylist(), batch["newest_id"].to_pylist()
        ):
            create_flags.append(int(target_id > newest_id + created_count))
            created_count += create_flags[-1]
        yield pa.record_batch(
            {"seq": batch["seq"], "settled": pa.array(create_flags, pa.int32())}
        )
