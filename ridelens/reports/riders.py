"""Passenger counts: sketch-based estimates in bounded memory, and exact counts by weekly cohort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.clock import utc_date
from ridelens.operators.picks import union_all
from ridelens.workspace import materialize

#: HyperLogLog sketches have 2 ** 13 registers, for a standard error of about 1.2%.
SKETCH_BITS = 13

#: Hash buckets per potential frequent passenger, enough that few buckets reach the threshold by chance.
BUCKETS_PER_CANDIDATE = 8


def approx_riders_per_route(trips: DataFrame) -> DataFrame:
    """Return the exact trip count and approximate distinct passenger count for each route."""
    return (
        trips.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_estimate(_rider_sketch()).alias("rider_estimate"),
        )
    )


def daily_rider_sketches(trips: DataFrame) -> DataFrame:
    """Count trips with a passenger name and build a mergeable ``riders`` sketch per transport type and date."""
    return (
        trips.dropna(subset=["transport_type", "passenger_name"])
        .groupBy("transport_type", utc_date().alias("trip_date"))
        .agg(F.count("*").alias("trip_count"), _rider_sketch().alias("riders"))
    )


def approx_weekly_riders(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct passengers using only :func:`daily_rider_sketches` output."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(
            "transport_type", F.date_add("trip_date", "days_later").alias("trip_date")
        )
        .agg(
            F.max(F.when(is_same_day, F.col("trip_count"))).alias("trip_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("riders"))).alias(
                "day_riders"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("riders")).alias("week_riders"),
        )
        .filter(F.col("trip_count").isNotNull())
    )


def approx_frequent_passengers(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find passengers who make at least ``min_share`` of all trips with a name, without counting every name.

    The first pass counts trips per hash bucket. A frequent name's bucket always reaches the threshold, so the
    second pass only counts names in those buckets. There are no false negatives, and the counts are exact.
    """
    bucket = F.pmod(
        F.xxhash64("passenger_name"),
        F.lit(math.ceil(BUCKETS_PER_CANDIDATE / min_share)),
    )
    bucketed = trips.filter(F.col("passenger_name").isNotNull()).select(
        "passenger_name", bucket.alias("bucket")
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    named_trip_count = sum(bucket_sizes.values())
    candidate_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size / named_trip_count >= min_share
    ]
    return (
        bucketed.filter(F.col("bucket").isin(candidate_buckets))
        .groupBy("passenger_name")
        .agg(
            F.count("*").alias("trip_estimate"),
            F.lit(named_trip_count).cast("long").alias("named_trips"),
        )
        .filter(F.try_divide("trip_estimate", "named_trips") >= min_share)
    )


def rider_retention(trips: DataFrame) -> DataFrame:
    """Count the active and churned passengers of each weekly cohort, week by week.

    Weeks are identified by their Monday in UTC, and a passenger's cohort is the week of their earliest trip.
    Weeks with no riders at all are omitted. Trips with a null or empty passenger name are ignored.
    """
    week = F.date_sub(utc_date(), F.weekday(utc_date()))
    rides = trips.filter(F.col("passenger_name") != "").select(
        "passenger_name", week.alias("week")
    )
    # Each set is bounded by the number of calendar weeks, regardless of the passenger's trip count.
    riders = rides.groupBy("passenger_name").agg(F.collect_set("week").alias("weeks"))
    spans = riders.select(
        F.array_min("weeks").alias("cohort_week"),
        F.array_max("weeks").alias("last_week"),
        "weeks",
    )
    activity = materialize(
        spans.select("cohort_week", "last_week", F.explode("weeks").alias("week_start"))
        .groupBy("cohort_week", "week_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("week_start") == F.col("last_week")).alias("leaving"),
        )
    )
    all_weeks = activity.agg(F.collect_set("week_start")).scalar()
    grid = (
        activity.select("cohort_week").distinct().select("*", all_weeks.alias("weeks"))
    )
    grid = grid.select("cohort_week", F.explode("weeks").alias("week_start")).filter(
        "week_start >= cohort_week"
    )
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("active", "leaving")
    ]
    cohort = Window.partitionBy("cohort_week")
    size = F.sum("leaving").over(cohort)
    churned = F.sum("leaving").over(cohort.orderBy("week_start")) - F.col("leaving")
    return (
        union_all([activity, grid])
        .groupBy("cohort_week", "week_start")
        .agg(*counts)
        .select(
            "cohort_week",
            "week_start",
            size.alias("cohort_size"),
            F.col("active").alias("active_riders"),
            churned.alias("lost_riders"),
            (F.col("active") / size).alias("retention"),
        )
    )


def _rider_sketch() -> Column:
    """Build an HLL sketch of passenger names, hashed first because the sketch would ignore a valid empty name."""
    name = F.col("passenger_name")
    return F.hll_sketch_agg(F.when(name.isNotNull(), F.xxhash64(name)), SKETCH_BITS)
