"""Alerts for routes with consecutive crowded trips."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.occupancy import occupancy
from ridelens.operators.picks import last_per_key
from ridelens.operators.timeline import Timeline, running_max
from ridelens.schemas import TRIPS
from ridelens.sources.tables import KeyedTable
from ridelens.streaming.job import BatchStorageMode, StreamJob
from ridelens.workspace import cached

_RUN_SCHEMA = "route_id string, first_seq long, last_seq long, trip_count long, peak_occupancy double"


@dataclass(kw_only=True)
class CrowdingAlerts(StreamJob):
    """Upsert an alert for each run of consecutive crowded trips on a route, updating it as the run grows.

    Trips without a route or a positive capacity neither extend nor break a run. Runs are detected with
    window functions and each route's open run is persisted in a table, because a per-key stateful
    function would process all trips of a busy route in a single task.
    """

    trips: str
    crowded_percent: int = 80
    min_trips: int = 3

    batch_form = BatchStorageMode.SCAN
    needs_order = True

    @property
    def open_runs(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output}/open_runs", _RUN_SCHEMA, ["route_id"]
        )

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output}/alerts", _RUN_SCHEMA, ["first_seq"]
        )

    def updates(self) -> DataFrame:
        trips_df = self.follow(self.trips, TRIPS).filter(
            F.col("route_id").isNotNull() & (F.col("capacity") > 0)
        )
        return trips_df.select("route_id", "seq", occupancy().alias("occupancy"))

    def store(self, batch_df: DataFrame, commit: str) -> None:
        is_crowded = F.col("occupancy") >= self.crowded_percent
        # Key each run by the preceding uncrowded trip's seq. Trips with none in this batch extend the open run.
        keyed_df = (
            Timeline.of(batch_df, ["route_id"])
            .running(after=running_max(F.when(~is_crowded, F.col("seq"))))
            .rows
        )
        partial_runs_df = keyed_df.select(
            "route_id",
            "after",
            F.when(is_crowded, F.col("seq")).alias("first_seq"),
            F.when(is_crowded, F.col("seq")).alias("last_seq"),
            is_crowded.cast("long").alias("trip_count"),
            F.when(is_crowded, F.col("occupancy")).alias("peak_occupancy"),
        )
        open_runs_df = self.open_runs.read(before=commit).join(
            batch_df.select("route_id").distinct(), "route_id", "semi"
        )
        runs_df = (
            partial_runs_df.unionByName(open_runs_df, allowMissingColumns=True)
            .groupBy("route_id", "after")
            .agg(
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
                F.sum("trip_count").alias("trip_count"),
                F.max("peak_occupancy").alias("peak_occupancy"),
            )
        )
        with cached(runs_df):
            self.table.upsert(
                runs_df.filter(F.col("trip_count") >= self.min_trips), commit
            )
            self.open_runs.upsert(
                last_per_key(runs_df, ["route_id"], F.struct("after")), commit
            )
