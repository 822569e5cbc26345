"""Anomaly detection and forecasting for hourly trip counts per transport type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridelens.functions.clock import (
    day_of_week,
    hour_of_day,
    hour_start,
    hour_starts_for_date,
    is_weekend,
    utc_date,
)
from ridelens.models.holdout import holdout_start
from ridelens.workspace import materialize

ANOMALY_THRESHOLD = 3

#: Prior weight, in days, for smoothing a day-of-week mean toward the transport type's overall daily mean.
PRIOR_DAYS = 0.5
#: Prior weight, in trips, for smoothing a transport type's hourly distribution toward the network's.
PRIOR_TRIPS = 200


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Return the zero-filled ``trip_count`` per transport type and hour for every date that has trips.

    Each type has 24 rows per date regardless of traffic, so window partitions by type stay small.
    """
    return _fill_missing_hours(_hourly_counts(trips))


def hourly_demand_anomalies(trips: DataFrame) -> DataFrame:
    """Score and classify each hour by its Poisson-scaled deviation from the median for its type, weekday and hour."""
    slot_window = Window.partitionBy(
        "transport_type", day_of_week("hour_start"), hour_of_day("hour_start")
    )
    score = F.col("score")
    return (
        hourly_demand(trips)
        .withColumn("usual_count", F.median("trip_count").over(slot_window))
        .withColumn(
            "score",
            (F.col("trip_count") - F.col("usual_count"))
            / F.sqrt(F.col("usual_count") + 1),
        )
        .withColumn(
            "verdict",
            F.when(score > ANOMALY_THRESHOLD, "surge")
            .when(score < -ANOMALY_THRESHOLD, "slump")
            .otherwise("normal"),
        )
    )


def forecast_hourly_trips(trips: DataFrame) -> DataFrame:
    """Return actual and forecast hourly trips per type for the holdout period, training only on earlier dates.

    The forecast is the type's mean trip count for that day of the week, times that hour's share of trips
    on working days or weekends. Both factors are smoothed toward a broader average to handle sparse data.
    """
    counts = _hourly_counts(trips)
    is_train = F.col("hour_start") < holdout_start(counts, "hour_start")
    hour = hour_of_day("hour_start")
    weekend = is_weekend("hour_start")

    def type_window(*columns: Column) -> WindowSpec:
        return Window.partitionBy("transport_type", *columns)

    train_trip_count = F.sum(F.when(is_train, F.col("trip_count")).otherwise(0))
    weekday_window = type_window(day_of_week("hour_start"))
    features = _fill_missing_hours(counts).withColumns(
        {
            "type_trips": train_trip_count.over(type_window()),
            "type_days": F.count_if(is_train).over(type_window()) / 24,
            "weekday_trips": train_trip_count.over(weekday_window),
            "weekday_days": F.count_if(is_train).over(weekday_window) / 24,
            "day_kind_trips": train_trip_count.over(type_window(weekend)),
            "hour_trips": train_trip_count.over(type_window(weekend, hour)),
        }
    )
    daily_mean = F.col("type_trips") / F.col("type_days")
    level = (F.col("weekday_trips") + PRIOR_DAYS * daily_mean) / (
        F.col("weekday_days") + PRIOR_DAYS
    )
    network_share = F.coalesce(
        _shares_by_hour(counts.filter(is_train)).scalar()[hour], F.lit(0.0)
    )
    share = (F.col("hour_trips") + PRIOR_TRIPS * network_share) / (
        F.col("day_kind_trips") + PRIOR_TRIPS
    )
    holdout = features.filter(~is_train & (F.col("type_trips") > 0)).withColumnRenamed(
        "trip_count", "actual_trips"
    )
    return holdout.select(
        "transport_type",
        "hour_start",
        "actual_trips",
        (level * share).alias("forecast_trips"),
    )


def _hourly_counts(trips: DataFrame) -> DataFrame:
    per_hour = trips.groupBy("transport_type", hour_start().alias("hour_start"))
    return materialize(per_hour.agg(F.count("*").alias("trip_count")))


def _shares_by_hour(counts: DataFrame) -> DataFrame:
    """Return a single row with a map from hour of day to its share of all trips."""
    by_hour = counts.groupBy(hour_of_day("hour_start").alias("hour")).agg(
        F.sum("trip_count").alias("trips")
    )
    count_map = F.map_from_entries(F.collect_list(F.struct("hour", "trips")))
    totals = by_hour.agg(count_map.alias("by_hour"), F.sum("trips").alias("all_trips"))
    return totals.select(
        F.transform_values("by_hour", lambda _, count: count / F.col("all_trips"))
    )


def _fill_missing_hours(counts: DataFrame) -> DataFrame:
    observed_dates = counts.agg(F.collect_set(utc_date("hour_start"))).scalar()
    return (
        counts.select("transport_type")
        .dropna()
        .distinct()
        .withColumn("dates", observed_dates)
        .withColumn("date", F.explode("dates"))
        .select(
            "transport_type",
            F.explode(hour_starts_for_date("date")).alias("hour_start"),
        )
        .join(counts, ["transport_type", "hour_start"], "left")
        .fillna(0, ["trip_count"])
    )
