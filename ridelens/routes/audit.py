"""Reconciliation of route data across the catalog, the changelog and the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.routes.changelog import (
    changed_fields,
    differs_from,
    records_with_route_id,
    with_route,
)
from ridelens.schemas import ROUTE_ATTRIBUTES


def catalog_log_drift(catalog: DataFrame, route_log: DataFrame) -> DataFrame:
    """Return the route ids for which the catalog does not match the latest published record.

    Saving and publishing are separate steps, so ``problem`` can be ``unpublished``, ``not_in_catalog``,
    or ``differs``, in which case ``changed_fields`` lists the mismatched attributes.
    """
    published = (
        records_with_route_id(route_log)
        .groupBy("id")
        .agg(F.max_by(F.struct("seq", *ROUTE_ATTRIBUTES), "seq").alias("image"))
    )
    problem = (
        F.when(F.col("image").isNull(), "unpublished")
        .when(F.col("is_saved").isNull(), "not_in_catalog")
        .when(differs_from("image", *ROUTE_ATTRIBUTES), "differs")
    )
    compared = (
        catalog.withColumn("is_saved", F.lit(True))
        .join(published, "id", "full")
        .withColumn("problem", problem)
    )
    return compared.filter(F.col("problem").isNotNull()).select(
        "id",
        "problem",
        F.col("image.seq").alias("log_seq"),
        F.when(F.col("problem") == "differs", changed_fields("image")).alias(
            "changed_fields"
        ),
    )


def stale_trip_copies(trips: DataFrame, route_log: DataFrame) -> DataFrame:
    """Count, per route, the trips whose denormalized attributes differ from the route as of the trip's timestamp."""
    trip_attributes = trips.select("seq", "ts", "msg_key", *ROUTE_ATTRIBUTES)
    matched = with_route(trip_attributes, route_log, ROUTE_ATTRIBUTES).filter(
        F.col("route").isNotNull()
    )
    return matched.groupBy("msg_key").agg(
        F.count("*").alias("trip_count"),
        F.count_if(differs_from("route", *ROUTE_ATTRIBUTES)).alias("stale_count"),
        F.count_if(differs_from("route", "origin", "destination")).alias("place_diffs"),
        F.count_if(differs_from("route", "capacity")).alias("capacity_diffs"),
        F.count_if(differs_from("route", "transport_type")).alias("type_diffs"),
        F.count_if(differs_from("route", "operator_name")).alias("operator_diffs"),
    )
