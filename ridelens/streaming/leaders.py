"""Streaming leaderboards. Each batch's top rows are merged with the stored ones, so leaders persist across restarts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.metrics import leaders
from ridelens.operators.matching import prefilter_by_keys
from ridelens.operators.picks import first_per_key, union_all
from ridelens.operators.skew import Sample
from ridelens.routes.changelog import with_route
from ridelens.schemas import ROUTE_LOG, TRIPS
from ridelens.sources.inputs import read_table
from ridelens.sources.tables import KeyedTable
from ridelens.streaming.job import StreamJob
from ridelens.streaming.lookups import RouteVersions, earliest_time, is_at_or_after
from ridelens.workspace import written_out


@dataclass(kw_only=True)
class Leaders(StreamJob):
    """Track the passenger with the most trips and the operator with the highest-occupancy trip.

    Scores never decrease, so only a passenger or operator updated in the batch can become the new leader.
    """

    trips: str

    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        schema = "board string, leader_name string, score double, reached_seq long"
        return KeyedTable(self.spark, f"{self.output}/leaders", schema)

    def updates(self) -> DataFrame:
        trips = self.follow(self.trips, TRIPS)
        passengers = trips.filter(F.col("passenger_name").isNotNull()).select(
            F.lit("passenger").alias("board"),
            F.col("passenger_name").alias("leader_name"),
            "seq",
        )
        operators = leaders.operator_trip_occupancies(trips).select(
            F.lit("operator").alias("board"),
            F.col("operator_name").alias("leader_name"),
            "seq",
            "occupancy",
        )
        is_passenger_board = F.col("board") == "passenger"
        first_peak_seq = F.min_by("seq", F.struct(-F.col("occupancy"), "seq"))
        return (
            passengers.unionByName(operators, allowMissingColumns=True)
            .groupBy("board", "leader_name")
            .agg(
                F.when(is_passenger_board, F.count("*"))
                .otherwise(F.max("occupancy"))
                .alias("score"),
                F.when(is_passenger_board, F.max("seq"))
                .otherwise(first_peak_seq)
                .alias("reached_seq"),
            )
        )

    def store(self, batch: DataFrame, commit: str) -> None:
        candidates = batch.unionByName(self.table.read(before=commit))
        self.table.replace(
            first_per_key(candidates, ["board"], -F.col("score"), "reached_seq"), commit
        )


@dataclass(kw_only=True)
class LeastOccupiedRoute(StreamJob):
    """Track the least occupied trip per transport type, using the route version as of the trip's timestamp.

    The two inputs may arrive in any order. The job also stores the least occupied trip per route and
    transport type, so a change to a route's type only requires reprocessing that route's trips.
    """

    trips: str
    route_log: str

    @property
    def table(self) -> KeyedTable:
        schema = "seq long, ts timestamp_ltz, msg_key string, occupancy double, transport_type string"
        return KeyedTable(self.spark, f"{self.output}/emptiest_trips", schema)

    @property
    def per_route(self) -> KeyedTable:
        trip_fields = (
            "seq: long, ts: timestamp_ltz, occupancy: double, transport_type: string"
        )
        schema = f"msg_key string, best array<struct<{trip_fields}>>"
        return KeyedTable(
            self.spark, f"{self.output}/emptiest_per_route", schema, ["msg_key"]
        )

    @property
    def versions(self) -> RouteVersions:
        return RouteVersions(
            self.spark, f"{self.output}/route_types", self.route_log, ["transport_type"]
        )

    def updates(self) -> DataFrame:
        trips = leaders.keyed_occupancies(self.follow(self.trips, TRIPS))
        return union_all(
            [trips, self.versions.wrapped(self.follow(self.route_log, ROUTE_LOG))]
        )

    def measures(self) -> dict[str, Column]:
        return super().measures() | {
            "trips": F.count("msg_key"),
            "records": F.count("record"),
        }

    def store(self, batch: DataFrame, commit: str) -> None:
        route_changes = self.versions.add(batch, commit, self.measured["records"])
        trips = batch.filter(F.col("msg_key").isNotNull()).drop("record")
        if self.per_route.is_new(before=commit):
            sample = Sample.draw(
                trips, [["msg_key"]], ["ts", "seq"], self.measured["trips"]
            )
            self.per_route.replace(
                _emptiest_trip_per_route(trips, self.versions.table.read(), sample),
                commit,
            )
        else:
            stored = self.per_route.read(before=commit)
            with written_out(
                trips.unionByName(self._affected_trips(route_changes, stored)),
                self.spark,
            ) as candidates:
                keys = candidates.select("msg_key").distinct()
                previous_best = _as_trips(stored.join(keys, "msg_key", "semi")).drop(
                    "transport_type"
                )
                with written_out(
                    previous_best, self.spark
                ) as materialized_best, self.versions.of(keys) as versions:
                    self.per_route.upsert(
                        _emptiest_trip_per_route(
                            candidates.unionByName(materialized_best), versions
                        ),
                        commit,
                    )
        trips_with_type = _as_trips(self.per_route.read()).filter(
            F.col("transport_type").isNotNull()
        )
        self.table.replace(
            leaders.least_occupied_trip_per_type(trips_with_type), commit
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "transport_type",
            F.col("msg_key").alias("route_id"),
            "seq",
            F.col("occupancy").alias("min_occupancy"),
        )

    def _affected_trips(self, route_changes: DataFrame, stored: DataFrame) -> DataFrame:
        """Return a superset of the trips affected by ``route_changes``.

        If a stored least occupied trip is among them, also include the changed routes' earlier trips.
        """
        trips = leaders.keyed_occupancies(read_table(self.spark, self.trips, TRIPS))
        start_micros = earliest_time(route_changes)
        keys = route_changes.select("msg_key")
        if start_micros is None:
            return trips.limit(0)
        if (
            _as_trips(prefilter_by_keys(stored, "msg_key", keys))
            .filter(is_at_or_after(start_micros))
            .isEmpty()
        ):
            trips = trips.filter(is_at_or_after(start_micros))
        return prefilter_by_keys(trips, "msg_key", keys)


def _emptiest_trip_per_route(
    trips: DataFrame, versions: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Return one row per route with its least occupied trip for each transport type.

    A null type forms its own group, so a route whose trips all have an unknown type still gets a row.
    """
    enriched = with_route(trips, versions, ["transport_type"], like=sample).select(
        *trips.columns, "route.transport_type"
    )
    least_occupied = first_per_key(
        enriched, ["msg_key", "transport_type"], "occupancy", "seq"
    )
    trip_struct = F.struct("seq", "ts", "occupancy", "transport_type")
    return least_occupied.groupBy("msg_key").agg(
        F.collect_list(trip_struct).alias("best")
    )


def _as_trips(per_route: DataFrame) -> DataFrame:
    return per_route.select("msg_key", F.inline("best"))
