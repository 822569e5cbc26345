"""Streaming stages of the metrics service that compute metric updates from typed trips and route records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from ridelens.functions.occupancy import occupancy, occupancy_or_zero
from ridelens.metrics import hourly, leaders, rows, totals
from ridelens.metrics.keyed_results import (
    HOURLY_METRIC_COLUMNS,
    PER_RECORD_METRICS,
    keyed_messages,
    message_fields,
)
from ridelens.metrics.names import Metric
from ridelens.operators.picks import union_all
from ridelens.operators.skew import Sample
from ridelens.reports.quality import observe_trips
from ridelens.routes.changelog import route_upserts, keyed_records
from ridelens.schemas import METRICS, ROUTE, ROUTE_LOG, TRIPS, build_schema
from ridelens.sources.tables import AppendTable, KeyedTable
from ridelens.streaming.job import BatchStorageMode, StreamJob
from ridelens.streaming.keyed_topics import KeyedTopics
from ridelens.streaming.leaders import LeastOccupiedRoute
from ridelens.streaming.lookups import RouteVersions
from ridelens.workspace import written_out

_TRIP_SCOPES = ("route_id", "msg_key", "transport_type", "passenger_name")


def change_log(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the metric changelog table. ``is_withdrawn`` marks a group that no longer has a value."""
    schema = build_schema(METRICS, group_key=StringType(), is_withdrawn=BooleanType())
    return AppendTable(spark, f"{output_dir}/changes", schema)


@dataclass(kw_only=True)
class Stage(StreamJob):
    """Base class for metric stages. Each metric belongs to one stage, whose commit IDs sort chronologically."""

    trips: str
    route_log: str
    keyed_topics: str | None = None

    @property
    def table(self) -> AppendTable:
        return change_log(self.spark, self.output)

    def prepare(self) -> None:
        self.table.folder.create()

    def computed_once(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize an expensive result if it is written to both the keyed topics and the changelog."""
        return written_out(df, self.spark) if self.keyed_topics else nullcontext(df)

    def emit(self, commit: str, *metric_dfs: DataFrame) -> None:
        """Append DataFrames with a ``row`` struct and an optional ``is_withdrawn`` column to the changelog."""
        changes = union_all(metric_dfs).select("*", "row.*")
        is_withdrawn = (
            F.coalesce("is_withdrawn", F.lit(False))
            if "is_withdrawn" in changes.columns
            else F.lit(False)
        )
        log_df = rows.add_metric_id_and_time(
            changes.withColumn("is_withdrawn", is_withdrawn), commit, "group_key"
        )
        self.table.append(log_df, commit)

    def publish(
        self,
        commit: str,
        results: Mapping[Metric, DataFrame],
        withdrawn: Mapping[Metric, DataFrame] | None = None,
    ) -> None:
        """Publish changed results to the keyed topics, if configured, with a tombstone for each ``withdrawn`` key."""
        if self.keyed_topics:
            messages = {
                metric: keyed_messages(metric, result)
                for metric, result in results.items()
            }
            for metric, keys in (withdrawn or {}).items():
                messages[metric] = union_all([messages[metric], keys.toDF("msg_key")])
            KeyedTopics(self.spark, self.keyed_topics).publish(messages, commit)


class PerRecordStage(Stage):
    """Compute the stateless metrics: seats per route record and occupancy per trip."""

    batch_form = BatchStorageMode.SCAN

    def updates(self) -> DataFrame:
        inputs = route_upserts(self.follow(self.route_log, ROUTE_LOG)), self.follow(
            self.trips, TRIPS
        )
        return union_all(
            df.withColumn("feeds", F.lit(metric.value))
            for metric, df in zip(PER_RECORD_METRICS, inputs)
        )

    def store(self, batch: DataFrame, commit: str) -> None:
        filters = {
            metric: F.col("feeds") == metric.value for metric in PER_RECORD_METRICS
        }
        row = F.coalesce(
            *[
                F.when(cond, rows.to_metric_row(metric))
                for metric, cond in filters.items()
            ]
        )
        self.emit(commit, batch.select(row.alias("row")))
        if self.keyed_topics:
            self._publish_records(batch, filters, commit)

    def _publish_records(
        self, batch: DataFrame, filters: Mapping[Metric, Column], commit: str
    ) -> None:
        """Encode both metrics' messages in one scan, since sorting for each topic reads its messages twice."""
        message = F.coalesce(
            *[
                F.when(cond, F.struct(*message_fields(metric)))
                for metric, cond in filters.items()
            ]
        )
        with written_out(
            batch.select("feeds", message.alias("message")), self.spark
        ) as encoded:
            messages = {
                metric: encoded.filter(cond).select("message.*")
                for metric, cond in filters.items()
            }
            KeyedTopics(self.spark, self.keyed_topics).publish(messages, commit)


class TotalsStage(Stage):
    """Compute the seven metrics based on sums, counts and maxima in one aggregation by ``scope`` and ``key``.

    Each batch's trip and data quality counts are reported in the query progress under ``trip_flow``.
    """

    output_mode = "update"

    @property
    def passenger_leader(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/passenger_leader",
            "key string, trip_count long, seq long",
        )

    @property
    def versions(self) -> RouteVersions:
        return RouteVersions(
            self.spark, f"{self.output}/route_versions", self.route_log, ROUTE.names
        )

    def updates(self) -> DataFrame:
        network_key = F.lit("")
        route_log = self.follow(self.route_log, ROUTE_LOG)
        trips = observe_trips(self.follow(self.trips, TRIPS), "trip_flow").select(
            _explode_scopes(
                network=network_key, **{name: F.col(name) for name in _TRIP_SCOPES}
            ),
            "seq",
            "ts",
            "current_passengers",
            F.when(F.col("operator_name").isNotNull(), occupancy()).alias(
                "operator_occupancy"
            ),
        )
        routes = keyed_records(route_log).select(
            _explode_scopes(network=network_key, route_id=F.col("msg_key")),
            F.when(~F.col("is_delete"), F.col("capacity")).alias("seats"),
        )
        aggregates = (
            trips.unionByName(routes, allowMissingColumns=True)
            .filter(F.col("key").isNotNull())
            .groupBy("scope", "key")
            .agg(
                F.count("seq").alias("trip_count"),
                F.sum("current_passengers").alias("total_passengers"),
                F.max("seq").alias("seq"),
                F.max_by("ts", "seq").alias("ts"),
                F.max("operator_occupancy").alias("best"),
                F.sum("seats").alias("total_capacity"),
            )
        )
        return union_all([aggregates, self.versions.wrapped(route_log)])

    def measures(self) -> dict[str, Column]:
        route_count = F.count(F.when(F.col("scope") == "route_id", F.col("seq")))
        return super().measures() | {
            "routes": route_count,
            "records": F.count("record"),
        }

    def store(self, batch: DataFrame, commit: str) -> None:
        old_leader = self.passenger_leader.read(before=commit)
        candidates = (
            _changed_groups(batch, "passenger_name")
            .select("key", "trip_count", "seq")
            .unionByName(old_leader)
        )
        self.passenger_leader.replace(
            candidates.orderBy(F.desc("trip_count"), "seq").limit(1), commit
        )
        leader = self.passenger_leader.read()
        results = _per_group_metrics(batch)
        results[Metric.PASSENGER_WITH_MOST_TRIPS] = leader.toDF(
            "passenger_name", "metricvalue", "seq"
        )
        withdrawn = {
            Metric.PASSENGER_WITH_MOST_TRIPS: old_leader.join(
                leader, "key", "anti"
            ).select("key")
        }

        self.versions.add(batch, commit, self.measured["records"])
        routes = _changed_groups(batch, "route_id").select(
            "route_id", "total_passengers", "seq", "ts"
        )
        with (
            self.versions.of(
                routes.select("route_id"), self.measured["routes"]
            ) as versions,
            self.computed_once(totals.with_last_route(routes, versions)) as per_route,
        ):
            row = rows.to_metric_row(Metric.PASSENGERS_PER_ROUTE)
            is_unmatched = ~F.col("matched")
            self.emit(
                commit,
                per_route.select(row, is_unmatched.alias("is_withdrawn")),
                *_to_metric_rows(results),
            )
            self.publish(
                commit, results | {Metric.PASSENGERS_PER_ROUTE: per_route}, withdrawn
            )


class PeakStage(Stage):
    """Track the peak running passenger total per transport type. Each batch's peak is offset by the stored total."""

    batch_form = BatchStorageMode.SCAN
    needs_order = True

    @property
    def peaks(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/peaks",
            "transport_type string, total long, peak long",
        )

    def updates(self) -> DataFrame:
        return self.follow(self.trips, TRIPS).select(
            "seq", "transport_type", "current_passengers"
        )

    def measures(self) -> dict[str, Column]:
        return super().measures() | {"typed": F.count("transport_type")}

    def store(self, batch: DataFrame, commit: str) -> None:
        trips_with_type = batch.filter(F.col("transport_type").isNotNull())
        sample = Sample.draw(
            trips_with_type, [["transport_type"]], ["seq"], self.measured["typed"]
        )
        previous_total = F.coalesce(F.max("total"), F.lit(0))
        merged = (
            union_all(
                [
                    self.peaks.read(before=commit),
                    totals.type_with_max_passengers(batch, sample),
                ]
            )
            .groupBy("transport_type")
            .agg(
                (
                    previous_total + F.coalesce(F.max("total_passengers"), F.lit(0))
                ).alias("total"),
                F.greatest(F.max("peak"), previous_total + F.max("metricvalue")).alias(
                    "peak"
                ),
            )
        )
        self.peaks.replace(merged, commit)
        results = {
            Metric.PEAK_PASSENGERS: self.peaks.read().withColumnRenamed(
                "peak", "metricvalue"
            )
        }
        self.emit(commit, *_to_metric_rows(results))
        self.publish(commit, results)


class HourlyStage(Stage):
    """Track the most used and least occupied transport type across hourly windows, excluding late trips.

    Lateness is evaluated per trip, against the maximum event time of all preceding trips. A watermark
    advances only between micro-batches, which would make the results depend on batch boundaries.
    """

    batch_form = BatchStorageMode.SCAN
    needs_order = True

    @property
    def hours(self) -> KeyedTable:
        schema = (
            "transport_type string, hour_start timestamp_ltz, trip_count long, occupancy_sum double, "
            "last_seq long, latest_ts timestamp_ltz, low struct<value: double, seq: long>"
        )
        return KeyedTable(
            self.spark, f"{self.output}/hours", schema, hourly.TYPE_AND_HOUR
        )

    def updates(self) -> DataFrame:
        return hourly.typed_trips(self.follow(self.trips, TRIPS))

    def store(self, batch: DataFrame, commit: str) -> None:
        stored_totals = self.hours.read(before=commit)
        stream_time = F.greatest(
            "stream_hour", stored_totals.agg(F.max("latest_ts")).scalar()
        )
        on_time_trips = hourly.with_stream_hour(batch).filter(
            ~hourly.is_late(stream_time)
        )
        min_candidate = F.when(
            hourly.may_set_new_minimum(),
            F.struct(F.col("hour_occupancy").alias("value"), "seq"),
        )
        sample = Sample.draw(
            batch, [hourly.TYPE_AND_HOUR], ["seq"], self.measured["rows"]
        )
        batch_totals = (
            hourly.with_hourly_running_totals(on_time_trips, like=sample)
            .groupBy(*hourly.TYPE_AND_HOUR)
            .agg(
                F.count("*").alias("trip_count"),
                F.max_by("hour_occupancy", "seq").alias("occupancy_sum"),
                F.max("seq").alias("last_seq"),
                F.max("ts").alias("latest_ts"),
                F.min(min_candidate).alias("low"),
            )
        )
        self.hours.upsert(_merge_hourly_totals(stored_totals, batch_totals), commit)
        hours = self.hours.read()
        most_used = hours.orderBy(*hourly.order_by_most_used()).limit(1)
        least_occupied = hours.orderBy("low").limit(1)
        self.emit(
            commit,
            most_used.select(
                rows.hourly_record_row(Metric.MOST_USED_TYPE, "trip_count")
            ),
            least_occupied.select(
                rows.hourly_record_row(Metric.LEAST_OCCUPIED_TYPE, "low.value")
            ),
        )
        updated_hours = hours.filter(
            F.col("last_seq") >= F.lit(self.measured["lowest_seq"])
        )
        self.publish(commit, dict.fromkeys(HOURLY_METRIC_COLUMNS, updated_hours))


class EmptiestRouteStage(Stage):
    """Track the least occupied route per transport type. A late route record can leave a type with no trips."""

    @property
    def tracker(self) -> LeastOccupiedRoute:
        tracker = LeastOccupiedRoute(
            self.spark,
            trips=self.trips,
            route_log=self.route_log,
            output=self.output,
            checkpoint=self.checkpoint,
        )
        tracker.measured = self.measured
        return tracker

    def updates(self) -> DataFrame:
        return self.tracker.updates()

    def measures(self) -> dict[str, Column]:
        return self.tracker.measures()

    def store(self, batch: DataFrame, commit: str) -> None:
        self.tracker.store(batch, commit)
        metric = Metric.LEAST_OCCUPIED_ROUTE
        renames = {"msg_key": "route_id", "occupancy": "metricvalue"}
        previous, current = (
            self.tracker.table.read(before).withColumnsRenamed(renames)
            for before in (commit, None)
        )
        row = rows.to_metric_row(metric)
        withdrawn = previous.join(current, "transport_type", "anti")
        self.emit(
            commit,
            current.select(row),
            withdrawn.select(row, F.lit(True).alias("is_withdrawn")),
        )
        self.publish(
            commit, {metric: current}, {metric: withdrawn.select("transport_type")}
        )


def _to_metric_rows(results: Mapping[Metric, DataFrame]) -> list[DataFrame]:
    return [
        result.select(rows.to_metric_row(metric)) for metric, result in results.items()
    ]


def _explode_scopes(**keys: Column) -> Column:
    """Explode a record into one row per group it belongs to, identified by ``scope`` and ``key``."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(scope).alias("scope"), key.alias("key"))
                for scope, key in keys.items()
            ]
        )
    )


def _changed_groups(
    batch: DataFrame, scope: str, required_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return a scope's changed groups with non-null ``required_cols``, adding a key column named after the scope."""
    return (
        batch.filter(F.col("scope") == scope)
        .dropna(subset=required_cols)
        .withColumn(scope, F.col("key"))
    )


def _per_group_metrics(batch: DataFrame) -> dict[Metric, DataFrame]:
    """Compute the metrics that depend only on a changed group's own aggregates."""

    def select_metric(
        scope: str, required_cols: Sequence[str], value: Column
    ) -> DataFrame:
        return _changed_groups(batch, scope, required_cols).select(
            scope, value.alias("metricvalue")
        )

    network_occupancy = occupancy_or_zero("total_passengers", "total_capacity")
    max_df = select_metric("network", ["best"], F.greatest("best", F.lit(0.0)))
    return {
        Metric.TOTAL_PASSENGERS: select_metric(
            "msg_key", ["seq"], F.col("total_passengers")
        ),
        Metric.AVERAGE_PASSENGERS: select_metric(
            "transport_type", ["seq"], F.col("total_passengers") / F.col("trip_count")
        ),
        Metric.TOTAL_CAPACITY: select_metric(
            "network", ["total_capacity"], F.col("total_capacity")
        ),
        Metric.TOTAL_OCCUPANCY: select_metric(
            "network", ["total_capacity", "seq"], network_occupancy
        ),
        Metric.MAX_OPERATOR_OCCUPANCY: max_df.withColumn(
            "label", leaders.max_occupancy_label(F.col("metricvalue"))
        ),
    }


def _merge_hourly_totals(
    stored_totals: DataFrame, batch_totals: DataFrame
) -> DataFrame:
    """Accumulate a batch's hourly totals onto the stored totals, returning only the hours in the batch."""
    previous = stored_totals.select(
        *hourly.TYPE_AND_HOUR, F.struct("*").alias("before")
    )
    previous_sum = F.coalesce("before.occupancy_sum", F.lit(0.0))
    return batch_totals.join(previous, list(hourly.TYPE_AND_HOUR), "left").withColumns(
        {
            "trip_count": F.coalesce("before.trip_count", F.lit(0))
            + F.col("trip_count"),
            "occupancy_sum": previous_sum + F.col("occupancy_sum"),
            "latest_ts": F.greatest("before.latest_ts", "latest_ts"),
            "low": F.least(
                "before.low",
                F.col("low").withField("value", previous_sum + F.col("low.value")),
            ),
        }
    )
