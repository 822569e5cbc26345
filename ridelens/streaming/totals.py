"""Streaming totals per route, per transport type and for the network, aggregated in Spark's state store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.occupancy import occupancy_or_zero
from ridelens.metrics.rows import UNKNOWN_TYPE
from ridelens.metrics.totals import route_totals, type_totals
from ridelens.operators.picks import mark_first, union_all
from ridelens.routes.changelog import keyed_records, with_route
from ridelens.schemas import ROUTE_LOG, TRIPS
from ridelens.sources.tables import KeyedTable
from ridelens.streaming.job import StreamJob
from ridelens.streaming.lookups import RouteVersions


@dataclass(kw_only=True)
class PassengersPerRoute(StreamJob):
    """Maintain passenger totals per route, enriched with the route's attributes as of its latest trip.

    A route record adds nothing to its route's total but marks the group as updated, so a record that
    arrives after the trips it applies to still corrects the attributes.
    """

    trips: str
    route_log: str

    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        schema = "route_id string, total_passengers long, last_seq long, matched boolean, id long, transport_type string"
        return KeyedTable(
            self.spark, f"{self.output}/route_totals", schema, ["route_id"]
        )

    @property
    def versions(self) -> RouteVersions:
        return RouteVersions(
            self.spark,
            f"{self.output}/route_versions",
            self.route_log,
            ["id", "transport_type"],
        )

    def updates(self) -> DataFrame:
        route_log = self.follow(self.route_log, ROUTE_LOG)
        changed_routes = route_log.select(F.col("msg_key").alias("route_id"))
        totals = route_totals(
            union_all([self.follow(self.trips, TRIPS), changed_routes])
        )
        return union_all(
            [totals.filter(F.col("seq").isNotNull()), self.versions.wrapped(route_log)]
        )

    def measures(self) -> dict[str, Column]:
        return super().measures() | {"records": F.count("record")}

    def store(self, batch: DataFrame, commit: str) -> None:
        self.versions.add(batch, commit, self.measured["records"])
        totals = batch.filter(F.col("record").isNull()).drop("record")
        is_matched = F.col("route").isNotNull()
        with self.versions.of(totals.select("route_id")) as versions:
            enriched = with_route(
                totals, versions, self.versions.columns, "route_id", unique_keys=True
            ).select(
                "route_id",
                "total_passengers",
                F.col("seq").alias("last_seq"),
                is_matched.alias("matched"),
                "route.id",
                F.when(
                    is_matched, F.coalesce("route.transport_type", F.lit(UNKNOWN_TYPE))
                ).alias("transport_type"),
            )
            self.table.upsert(enriched, commit)


@dataclass(kw_only=True)
class TypeTotals(StreamJob):
    """Maintain trip counts, passenger totals and averages per transport type, and flag the top type by passengers."""

    trips: str

    output_mode = "complete"

    @property
    def table(self) -> KeyedTable:
        schema = "transport_type string, trip_count long, total_passengers long, avg_passengers double, is_leader boolean"
        return KeyedTable(self.spark, f"{self.output}/type_totals", schema)

    def updates(self) -> DataFrame:
        return type_totals(self.follow(self.trips, TRIPS))

    def store(self, batch: DataFrame, commit: str) -> None:
        self.table.replace(
            mark_first(
                batch, "is_leader", -F.col("total_passengers"), "transport_type"
            ),
            commit,
        )


@dataclass(kw_only=True)
class NetworkOccupancy(StreamJob):
    """Maintain network occupancy relative to both cumulative announced capacity and current route capacity.

    Capacity is tracked per route, so an update replaces it and a delete retracts it. Passengers
    are aggregated under the null key, which receives one partial sum per task.
    """

    trips: str
    route_log: str

    output_mode = "update"

    @property
    def per_route(self) -> KeyedTable:
        schema = "msg_key string, total_passengers long, announced_capacity long, current_capacity long"
        return KeyedTable(self.spark, f"{self.output}/per_route", schema, ["msg_key"])

    @property
    def table(self) -> KeyedTable:
        schema = (
            "total_passengers long, announced_capacity long, current_capacity long, "
            "announced_occupancy double, current_occupancy double"
        )
        return KeyedTable(self.spark, f"{self.output}/network", schema)

    def updates(self) -> DataFrame:
        seats = F.when(~F.col("is_delete"), F.col("capacity")).alias("seats")
        routes = keyed_records(self.follow(self.route_log, ROUTE_LOG)).select(
            "msg_key", "seq", seats
        )
        trips = self.follow(self.trips, TRIPS).select("current_passengers")
        return (
            routes.unionByName(trips, allowMissingColumns=True)
            .groupBy("msg_key")
            .agg(
                F.sum("current_passengers").alias("total_passengers"),
                F.sum("seats").alias("announced_capacity"),
                F.max_by(F.coalesce("seats", F.lit(0)), "seq").alias(
                    "current_capacity"
                ),
            )
        )

    def store(self, batch: DataFrame, commit: str) -> None:
        self.per_route.upsert(batch, commit)
        sum_exprs = [F.sum(name).alias(name) for name in batch.drop("msg_key").columns]
        occupancy_cols = {
            f"{basis}_occupancy": occupancy_or_zero(
                "total_passengers", f"{basis}_capacity"
            )
            for basis in ("announced", "current")
        }
        self.table.replace(
            self.per_route.read().agg(*sum_exprs).dropna().withColumns(occupancy_cols),
            commit,
        )
