"""Anomaly detection, forecasting and clustering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.models import demand, occupancy, route_clusters
from ridelens.sources.inputs import read_inputs


def hourly_demand_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores for each transport type's hourly trip counts."""
    return demand.hourly_demand_anomalies(*read_inputs(spark, folder, "trips"))


def forecast_hourly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the latest week's hourly trips per transport type from the preceding weeks."""
    return demand.forecast_hourly_trips(*read_inputs(spark, folder, "trips"))


def predict_trip_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latest week's trip occupancies from the preceding weeks."""
    return occupancy.predict_trip_occupancy(*read_inputs(spark, folder, "trips"))


def cluster_routes_by_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Group routes into four clusters by hourly usage profile."""
    return route_clusters.cluster_routes_by_hours(*read_inputs(spark, folder, "trips"))
