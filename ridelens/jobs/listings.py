"""Queries over the tables written by the catalog service and the metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.identifiers import canonical_uuid
from ridelens.sources.metrics_table import MetricsTable
from ridelens.sources.route_table import route_table


def list_routes(spark: SparkSession, *, service_output: str) -> DataFrame:
    """Return all routes that the catalog service has stored at ``service_output``."""
    return route_table(spark, service_output).read()


def list_metrics(
    spark: SparkSession,
    *,
    metrics_table: str,
    metric_type: str | None = None,
    metric_id: str | None = None,
) -> DataFrame:
    """Return the rows of a metrics table, optionally filtered by metric type or id."""
    metrics = MetricsTable(spark, metrics_table).read(metric_type)
    return (
        metrics
        if metric_id is None
        else metrics.filter(F.col("metricid") == canonical_uuid(F.lit(metric_id)))
    )
