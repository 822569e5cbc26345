"""Route clustering by hourly usage profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.concurrency import run_concurrently
from ridelens.functions.clock import hour_of_day
from ridelens.workspace import materialize

_HOURS = range(24)


def route_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return ``peak_hour`` and ``profile`` (share of trips per UTC hour) for routes with at least ``min_trips``."""
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in _HOURS])
    return (
        trips.filter(F.col("route_id").isNotNull())
        .select("route_id", hour_of_day().alias("hour"))
        .groupBy("route_id")
        .agg(F.count("*").alias("trip_count"), hourly_counts.alias("by_hour"))
        .filter(F.col("trip_count") >= min_trips)
        .select(
            "route_id",
            "trip_count",
            (F.array_position("by_hour", F.array_max("by_hour")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("by_hour", lambda count: count / F.col("trip_count")).alias(
                "profile"
            ),
        )
    )


def cluster_routes_by_hours(
    trips: DataFrame, k: int = 4, min_trips: int = 20, num_runs: int = 5
) -> DataFrame:
    """Return each route's k-means cluster and the ``squared_distance`` from its profile to the centroid.

    A single k-means run often converges to a poor local optimum, so the best of ``num_runs`` is used.
    """
    routes = materialize(route_profiles(trips, min_trips))
    route_cols = routes.drop("profile").columns
    # KMeans fails with fewer than two distinct points.
    if len(routes.select("profile").distinct().take(2)) < 2:
        return routes.select(
            *route_cols,
            F.lit(0).alias("cluster_id"),
            F.lit(0.0).alias("squared_distance"),
        )

    features = routes.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(k=k, seed=seed, predictionCol="cluster_id") for seed in range(num_runs)
    ]
    models = run_concurrently(
        trips.sparkSession,
        *[partial(estimator.fit, features) for estimator in estimators],
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )

    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS])
    centroids = clustered.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    diffs = F.zip_with("profile", "centre", lambda share, mean: share - mean)
    distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    ).alias("squared_distance")
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        *route_cols, "cluster_id", distance
    )
