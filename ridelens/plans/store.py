"""Queries that load and read the metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs import metrics as jobs
from ridelens.metrics import stored
from ridelens.metrics.names import Metric
from ridelens.plans.launch import run_job, run_stream
from ridelens.sources.inputs import read_inputs
from ridelens.streaming.loader import EvolvingMetricsLoader, MetricsLoader


def encode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored metrics as schema-and-payload envelopes."""
    return run_job(jobs.encode_envelopes, spark, folder)


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid envelopes from the results topic to the metrics table and return the table."""
    return run_stream(MetricsLoader, spark, folder)


def ensure_metrics_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load envelopes with schema evolution and return the columns added to the metrics table."""
    return run_stream(EvolvingMetricsLoader, spark, folder)


def serve_metric_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response status and size for each distinct lookup request."""
    return stored.serve_metric_requests(
        *read_inputs(spark, folder, "metric_requests", "metric_store")
    )


def metric_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lookup by id with its matching metric row."""
    return stored.metric_by_id(
        *read_inputs(spark, folder, "metric_requests", "metric_store")
    )


def metrics_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored history of the passengers-per-route metric."""
    return stored.metrics_by_type(
        *read_inputs(spark, folder, "metric_store"), Metric.PASSENGERS_PER_ROUTE.value
    )


def latest_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current value and latest change of each stored series."""
    return stored.latest_metric_values(*read_inputs(spark, folder, "metric_store"))


def metric_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write a summary table with one row per stored series and day."""
    return run_job(jobs.metric_daily_summary, spark, folder)


def metric_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Count regressions in each stored all-time maximum or minimum, which should be monotonic."""
    return stored.metric_regressions(*read_inputs(spark, folder, "metric_store"))


def archive_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Archive old rows, compact small files and return the stored metrics."""
    return run_job(jobs.archive_metric_history, spark, folder)
