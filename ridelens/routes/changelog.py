"""Views of the route changelog: current state, version history and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.asof import as_of_join
from ridelens.operators.picks import last_per_key
from ridelens.operators.skew import Sample
from ridelens.operators.timeline import Timeline
from ridelens.schemas import ROUTE, ROUTE_ATTRIBUTES
from ridelens.workspace import materialize

_MIN_TIMESTAMP = -(2**63)


def with_default_capacity(routes: DataFrame) -> DataFrame:
    """Replace a null capacity with 0."""
    return routes.withColumn("capacity", F.coalesce("capacity", F.lit(0)))


def keyed_records(route_log: DataFrame) -> DataFrame:
    """Return the upserts and deletes with a non-null message key. Records without one belong to no route."""
    keyed = route_log.filter(F.col("msg_key").isNotNull())
    return with_default_capacity(keyed) if "capacity" in keyed.columns else keyed


def route_upserts(route_log: DataFrame) -> DataFrame:
    """Return every keyed record that is not a delete, including duplicates and superseded records."""
    return keyed_records(route_log).filter(~F.col("is_delete"))


def differs_from(struct_col: str, *attributes: str) -> Column:
    """Check whether the row differs from ``struct_col`` in any of the attributes. The comparison is null-safe."""
    return F.struct(*attributes) != F.struct(
        *[f"{struct_col}.{name}" for name in attributes]
    )


def changed_fields(struct_col: str) -> Column:
    """Return the comma-separated names of the attributes that differ between the row and ``struct_col``."""
    return F.concat_ws(
        ",",
        *[F.when(differs_from(struct_col, name), name) for name in ROUTE_ATTRIBUTES],
    )


def latest_routes(
    route_log: DataFrame, columns: Sequence[str] = ("ts", *ROUTE.names)
) -> DataFrame:
    """Return the ``seq`` and ``columns`` of each key's latest record by arrival order, unless it is a delete."""
    records = keyed_records(route_log).select("msg_key", "seq", "is_delete", *columns)
    return (
        last_per_key(records, ["msg_key"], "seq")
        .filter(~F.col("is_delete"))
        .drop("is_delete")
    )


def sample_route_log(route_log: DataFrame) -> Sample:
    """Sample the changelog once for reuse by all its timelines, including lookups by ``msg_key`` and ``route_id``."""
    records = keyed_records(route_log).withColumn("route_id", F.col("msg_key"))
    return Sample.draw(records, [["msg_key"], ["route_id"]], ["ts", "seq"])


def with_route(
    df: DataFrame,
    route_log: DataFrame,
    columns: Sequence[str],
    join_key: str = "msg_key",
    *,
    unique_keys: bool = False,
    like: Sample | None = None,
    log_like: Sample | None = None,
) -> DataFrame:
    """Add a ``route`` struct with the ``columns`` of the route matching ``join_key``, as of the row's ``ts``.

    It is null if the route was unknown or deleted at that time. ``log_like`` comes from :func:`sample_route_log`.
    """
    records = keyed_records(route_log).select(
        F.col("msg_key").alias(join_key), "ts", "seq", "is_delete", *columns
    )
    joined = as_of_join(
        df,
        records,
        join_key,
        "route",
        unique_keys=unique_keys,
        like=like,
        versions_like=log_like,
    )
    return joined.withColumn("route", F.when(~F.col("route.is_delete"), F.col("route")))


def trips_with_route(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Join each trip to its route as of the trip's timestamp, and add the match ``status``.

    Unmatched trips are marked ``no_key``, ``unknown`` (never logged), ``early`` (logged only later) or ``deleted``.
    """
    records = keyed_records(route_log)
    # A sentinel before each key's first record distinguishes early trips from unknown ones in a single lookup.
    sentinels = records.select(
        "msg_key",
        F.timestamp_micros(F.lit(_MIN_TIMESTAMP)).alias("ts"),
        F.lit(0).cast("long").alias("seq"),
    ).distinct()
    versions = records.unionByName(sentinels, allowMissingColumns=True)
    route = F.col("route")
    status = (
        F.when(F.col("msg_key").isNull(), "no_key")
        .when(route.isNull(), "unknown")
        .when(route["is_delete"].isNull(), "early")
        .when(route["is_delete"], "deleted")
        .otherwise("matched")
    )
    matched = F.when(~route["is_delete"], route)
    return as_of_join(
        trips.select("seq", "ts", "msg_key"), versions, "msg_key", "route"
    ).select(
        "seq",
        "ts",
        "msg_key",
        status.alias("status"),
        matched["seq"].alias("route_seq"),
        *[matched[name].alias(name) for name in ROUTE.names],
    )


def route_versions(route_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per route version, from ``valid_from`` to ``valid_to`` (exclusive).

    Duplicates extend a version; a change or a delete closes it. For equal timestamps, the highest ``seq`` wins.
    """
    records = keyed_records(route_log)
    image = F.when(~F.col("is_delete"), F.struct(*ROUTE.names)).alias("image")
    deduplicated = last_per_key(
        records.select("msg_key", "ts", "seq", image), ["msg_key", "ts"], "seq"
    )
    compared = (
        Timeline.of(deduplicated, ["msg_key"], ["ts"], like=records)
        .with_previous("image")
        .rows
    )
    changes = compared.filter(
        ~F.col("image").eqNullSafe(F.col("previous.image"))
    ).select("msg_key", "ts", "image")
    intervals = Timeline.of(materialize(changes), ["msg_key"], ["ts"]).with_next().rows
    return intervals.filter(F.col("image").isNotNull()).select(
        "msg_key",
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        "image.*",
    )


def records_with_route_id(route_log: DataFrame) -> DataFrame:
    """Return the non-delete records that have a route id, regardless of their message key."""
    upserts = route_log.filter(~F.col("is_delete") & F.col("id").isNotNull())
    return with_default_capacity(upserts).select("seq", "ts", *ROUTE.names)


def route_change_feed(route_log: DataFrame) -> DataFrame:
    """Return the records that differ from the previous record with the same id, excluding inserts and duplicates."""
    compared = (
        Timeline.of(records_with_route_id(route_log), ["id"])
        .with_previous(*ROUTE_ATTRIBUTES)
        .rows
    )
    return compared.filter(
        F.col("previous").isNotNull() & differs_from("previous", *ROUTE_ATTRIBUTES)
    ).select(
        "seq",
        "ts",
        "id",
        F.col("previous.seq").alias("previous_seq"),
        changed_fields("previous").alias("changed_fields"),
        *ROUTE_ATTRIBUTES,
    )
