"""Streaming aggregations over event-time windows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import DAY, add_micros
from ridelens.metrics import hourly
from ridelens.schemas import TRIPS
from ridelens.sources.tables import KeyedTable
from ridelens.streaming.job import StreamJob

# Spark's watermark starts at the Unix epoch and would drop earlier windows. This offset shifts even year 1 past it.
_EVENT_TIME_OFFSET = 2000 * 366 * DAY


@dataclass(kw_only=True)
class HourlyTripCounts(StreamJob):
    """Maintain hourly trip counts and occupancy sums per transport type, evicting state after the grace period.

    The watermark advances between micro-batches, so a trip that is late only within its own batch is still counted.
    """

    trips: str

    output_mode = "update"

    @property
    def table(self) -> KeyedTable:
        schema = "transport_type string, hour_start timestamp_ltz, trip_count long, occupancy_sum double"
        return KeyedTable(
            self.spark, f"{self.output}/hours", schema, hourly.TYPE_AND_HOUR
        )

    def updates(self) -> DataFrame:
        trips_df = hourly.typed_trips(self.follow(self.trips, TRIPS)).withColumn(
            "ts", add_micros("ts", _EVENT_TIME_OFFSET)
        )
        watermarked_df = trips_df.withWatermark("ts", f"{hourly.GRACE_HOURS} hours")
        usage_df = hourly.usage_per_type(watermarked_df, F.window("ts", "1 hour"))
        return usage_df.withColumn(
            "hour_start", add_micros("window.start", -_EVENT_TIME_OFFSET)
        ).drop("window")

    def store(self, batch_df: DataFrame, commit: str) -> None:
        self.table.upsert(batch_df, commit)


@dataclass(kw_only=True)
class LastHourLeaders(StreamJob):
    """Track the most used and least occupied transport types over one-hour windows sliding every 15 minutes.

    There is no watermark, so late trips are always counted and the state retains one row per type and window.
    """

    trips: str

    output_mode = "update"

    @property
    def usage(self) -> KeyedTable:
        schema = "period_start timestamp_ltz, transport_type string, trip_count long, occupancy_sum double, last_seq long"
        return KeyedTable(
            self.spark,
            f"{self.output}/usage",
            schema,
            ["period_start", "transport_type"],
        )

    @property
    def table(self) -> KeyedTable:
        schema = (
            "period_start timestamp_ltz, most_used_type string, most_used_trips long, "
            "least_occupied_type string, least_occupancy double"
        )
        return KeyedTable(self.spark, f"{self.output}/board", schema, ["period_start"])

    def updates(self) -> DataFrame:
        trips_df = hourly.typed_trips(self.follow(self.trips, TRIPS))
        usage_df = hourly.usage_per_type(
            trips_df, F.window("ts", "1 hour", "15 minutes")
        )
        return usage_df.withColumn("period_start", F.col("window.start"))

    def store(self, batch_df: DataFrame, commit: str) -> None:
        self.usage.upsert(batch_df, commit)
        usage_order = F.struct(*hourly.order_by_most_used())
        occupancy_order = F.struct(*hourly.order_by_least_occupied())
        leaderboard_df = (
            self.usage.read()
            .join(batch_df.select("period_start"), "period_start", "semi")
            .groupBy("period_start")
            .agg(
                F.min_by("transport_type", usage_order).alias("most_used_type"),
                F.max("trip_count").alias("most_used_trips"),
                F.min_by("transport_type", occupancy_order).alias(
                    "least_occupied_type"
                ),
                F.min_by(hourly.mean_occupancy(), occupancy_order).alias(
                    "least_occupancy"
                ),
            )
        )
        self.table.upsert(leaderboard_df, commit)
