"""Compute all thirteen metrics over one archive using shared scans."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import hour_start
from ridelens.functions.occupancy import occupancy, occupancy_or_zero
from ridelens.metrics import hourly, leaders, totals
from ridelens.metrics.names import Metric
from ridelens.operators.matching import prefilter_by_keys
from ridelens.operators.skew import Sample
from ridelens.routes.changelog import route_upserts
from ridelens.workspace import ScratchSpace

_GROUPINGS = {
    "route_id": ("route_id",),
    "msg_key": ("msg_key",),
    "passenger_name": ("passenger_name",),
    "hour_start": hourly.TYPE_AND_HOUR,
}


@dataclass(frozen=True)
class Archive:
    """Trips, the route changelog, trip aggregates per grouping set (``sums``) and a ``sample`` for all timelines."""

    trips: DataFrame
    route_log: DataFrame
    room: ScratchSpace
    sums: DataFrame
    sample: Sample

    @classmethod
    def scan(
        cls, trips: DataFrame, route_log: DataFrame, scratch: ScratchSpace
    ) -> Archive:
        """Scan the trips twice: once to aggregate and count them, and once to sample them."""
        scope = F.coalesce(
            *[F.when(F.grouping(name) == 0, name) for name in _GROUPINGS]
        )
        aggregates = (
            trips.withColumns(
                {"hour_start": hour_start(), "occupancy": occupancy_or_zero()}
            )
            .groupingSets(list(_GROUPINGS.values()), "transport_type", *_GROUPINGS)
            .agg(
                scope.alias("scope"),
                F.count("*").alias("trip_count"),
                F.sum("current_passengers").alias("total_passengers"),
                F.max("seq").alias("last_seq"),
                F.max_by("ts", "seq").alias("last_ts"),
                F.min("seq").alias("first_seq"),
                F.min_by("occupancy", "seq").alias("first_occupancy"),
                F.sum("occupancy").alias("occupancy_sum"),
                F.sum(F.least("occupancy", F.lit(0.0))).alias("occupancy_fall"),
                F.max(F.when(F.col("operator_name").isNotNull(), occupancy())).alias(
                    "operator_occupancy"
                ),
            )
        )
        trip_count_expr = F.sum(
            F.when(F.col("scope") == "hour_start", F.col("trip_count"))
        )
        aggregates, (trip_count,) = scratch.measured(
            aggregates, trip_count_expr, partition_by="scope"
        )
        return cls(
            trips,
            route_log,
            scratch,
            aggregates,
            totals.sample_trips(trips, trip_count or 0),
        )

    def result(self, metric: Metric) -> DataFrame:
        """Return the metric's final rows, with ``metricvalue`` and its dimension columns."""
        match metric:
            case Metric.PASSENGERS_PER_ROUTE:
                route_totals = self._by("route_id").select(
                    "route_id", "total_passengers", "last_seq", "last_ts"
                )
                return totals.with_last_route(
                    route_totals.toDF("route_id", "total_passengers", "seq", "ts"),
                    self.route_log,
                )
            case Metric.AVAILABLE_SEATS:
                return route_upserts(self.route_log)
            case Metric.OCCUPANCY_PER_TRIP:
                return self.trips
            case Metric.TOTAL_PASSENGERS:
                return self._by("msg_key").withColumnRenamed(
                    "total_passengers", "metricvalue"
                )
            case Metric.TOTAL_CAPACITY:
                return totals.total_seating_capacity(self.route_log)
            case Metric.TOTAL_OCCUPANCY:
                hourly_totals = self._all_hours.withColumnRenamed(
                    "total_passengers", "current_passengers"
                )
                return totals.total_occupancy(hourly_totals, self.route_log)
            case Metric.AVERAGE_PASSENGERS:
                average = F.sum("total_passengers") / F.sum("trip_count")
                return self.hours.groupBy("transport_type").agg(
                    average.alias("metricvalue")
                )
            case Metric.PEAK_PASSENGERS:
                return totals.type_with_max_passengers(self.trips, self.sample)
            case Metric.LEAST_OCCUPIED_ROUTE:
                return leaders.least_occupied_route_per_type(
                    self.trips, self.route_log, self.sample
                )
            case Metric.MAX_OPERATOR_OCCUPANCY:
                return leaders.overall_max_occupancy(
                    self._all_hours.withColumnRenamed("operator_occupancy", "occupancy")
                )
            case Metric.PASSENGER_WITH_MOST_TRIPS:
                return self._most_trips(self._by("passenger_name"))
            case Metric.MOST_USED_TYPE:
                return self._most_trips(self.hours)
            case Metric.LEAST_OCCUPIED_TYPE:
                return self._lowest_running_sum()

    @property
    def hours(self) -> DataFrame:
        """Aggregates per transport type and hour, including ``trip_count`` and ``occupancy_sum``."""
        return self._all_hours.filter(F.col("transport_type").isNotNull())

    @property
    def _all_hours(self) -> DataFrame:
        return self.sums.filter(F.col("scope") == "hour_start")

    def _by(self, key: str) -> DataFrame:
        return self.sums.filter((F.col("scope") == key) & F.col(key).isNotNull())

    def _most_trips(self, aggregates: DataFrame) -> DataFrame:
        return (
            aggregates.orderBy(*hourly.order_by_most_used())
            .limit(1)
            .withColumnRenamed("trip_count", "metricvalue")
        )

    def _lowest_running_sum(self) -> DataFrame:
        """Return the row with the lowest running occupancy sum across all transport types and hours.

        An hour's minimum is at its first trip unless an occupancy is negative, so running totals are computed
        only for hours with negative occupancies.
        """
        hour_key = F.struct(*hourly.TYPE_AND_HOUR)
        negative_hours = self.hours.filter(F.col("occupancy_fall") < 0).select(
            hour_key.alias("hour")
        )
        trips = self.room.keep(
            prefilter_by_keys(
                hourly.typed_trips(self.trips).withColumn("hour", hour_key),
                "hour",
                negative_hours,
            )
        )
        minima = hourly.with_hourly_running_totals(
            trips.drop("hour"), like=self.sample
        ).filter(hourly.may_set_new_minimum())
        first_trips = self.hours.select(
            "transport_type", "first_seq", "first_occupancy"
        )
        candidates = minima.select(
            "transport_type", "seq", F.col("hour_occupancy").alias("metricvalue")
        ).union(first_trips)
        return candidates.orderBy("metricvalue", "seq").limit(1)
