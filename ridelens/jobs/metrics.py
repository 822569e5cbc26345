"""Batch jobs that compute metrics from the archive and store, publish, compact and aggregate metric rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.concurrency import run_concurrently
from ridelens.messages import envelopes
from ridelens.metrics import rows, stored
from ridelens.metrics.archive import Archive
from ridelens.metrics.final import final_rows
from ridelens.metrics.keyed_results import keyed_results, to_metric_listing
from ridelens.metrics.names import Metric
from ridelens.metrics.replay import history_parts
from ridelens.operators.picks import union_all
from ridelens.reports import riders
from ridelens.schemas import METRICS, ROUTE_LOG, TRIPS
from ridelens.sources.database import DatabaseTable
from ridelens.sources.inputs import read_table
from ridelens.sources.metrics_table import MetricsTable
from ridelens.sources.tables import AppendTable, DailyTable
from ridelens.sources.topics import open_topic
from ridelens.workspace import scratch_room

_log = logging.getLogger(__name__)


def all_metrics(
    spark: SparkSession, *, trips: str, route_log: str, output: str, run_id: str
) -> DataFrame:
    """Append the final values of all metrics to the metrics table at ``output``, and return them."""
    with scratch_room(spark) as scratch:
        archive = Archive.scan(
            read_table(spark, trips, TRIPS),
            read_table(spark, route_log, ROUTE_LOG),
            scratch,
        )
        parts = {
            f"final-{run_id}-{metric.value}": partial(final_rows, metric, archive)
            for metric in Metric
        }
        return _checkpoint_parts(
            MetricsTable(spark, output), parts, "group_key"
        ).select(*rows.ROW_COLUMNS)


def metrics_backfill(
    spark: SparkSession, *, trips: str, route_log: str, output: str, run_id: str
) -> DataFrame:
    """Backfill the metrics table at ``output`` with each metric's value after every record, and return those rows.

    Within a metric, ids sort in source record order, so the last value is treated as the current one.
    """
    inputs = read_table(spark, trips, TRIPS), read_table(spark, route_log, ROUTE_LOG)
    with scratch_room(spark) as scratch:
        parts = {
            f"history-{run_id}-{name}": compute
            for name, compute in history_parts(*inputs, scratch).items()
        }
        history = _checkpoint_parts(
            MetricsTable(spark, output), parts, order="position"
        )
    return history.select(
        "record_kind", F.col("source_seq").alias("seq"), *rows.ROW_COLUMNS
    )


def raw_results(
    spark: SparkSession, *, trips: str, route_log: str, output: str, run_id: str
) -> DataFrame:
    """Write each metric's keyed results to a table named after the metric under ``output``, and return them."""

    def write_results(metric: Metric, archive: Archive) -> DataFrame:
        results = keyed_results(metric, archive)
        table = AppendTable(spark, f"{output}/{metric.value}", results.schema)
        table.append(results, run_id)
        return to_metric_listing(metric, table.read(run_id))

    with scratch_room(spark) as scratch:
        archive = Archive.scan(
            read_table(spark, trips, TRIPS),
            read_table(spark, route_log, ROUTE_LOG),
            scratch,
        )
        return union_all(
            run_concurrently(
                spark, *[partial(write_results, metric, archive) for metric in Metric]
            )
        )


def encode_envelopes(
    spark: SparkSession, *, metric_store: str, output: str, run_id: str
) -> DataFrame:
    """Publish metric rows as envelopes to the results topic at ``output``, and return the envelopes."""
    metrics = read_table(spark, metric_store, METRICS)
    open_topic(spark, output).publish(envelopes.envelope_messages(metrics), run_id)
    return envelopes.encode_envelopes(metrics)


def export_metrics(
    spark: SparkSession, *, metrics_table: str, output: str
) -> DataFrame:
    """Insert missing metric rows into the database table at ``jdbc:url#table``, and return that table.

    Rows that violate its schema are reported and skipped. Extra values that fit no column are exported as JSON.
    If the database rejects a column, the job fails before inserting any rows.
    """
    metrics = MetricsTable(spark, metrics_table).read_with_extras()
    for reason, count in (
        metrics.groupBy(stored.schema_violation_reason()).count().dropna().collect()
    ):
        _log.warning("%d rows of %s are not exported: %s", count, metrics_table, reason)
    valid_metrics = metrics.filter(stored.schema_violation_reason().isNull())
    if set(metrics.columns) == {*METRICS.names, "unfit_extras"}:
        valid_metrics = valid_metrics.drop("unfit_extras")
    else:
        valid_metrics = valid_metrics.withColumn(
            "unfit_extras", F.nullif(F.to_json("unfit_extras"), F.lit("{}"))
        )
    db_table = DatabaseTable(spark, output)
    db_table.insert_missing(valid_metrics)
    return db_table.read(METRICS)


def archive_metric_history(
    spark: SparkSession,
    *,
    output: str,
    metrics_table: str | None = None,
    metric_store: str | None = None,
    retention_hours: int = 168,
) -> DataFrame:
    """Archive a metrics table's expired rows under ``output``, compact its small files, and return both tables.

    The current row of each series is retained regardless of age, and other jobs can append concurrently.
    ``metrics_table`` defaults to a directory under ``output``; a new table is seeded from ``metric_store``.
    """
    live_table = MetricsTable(spark, metrics_table or f"{output}/metrics")
    live_table.create(
        read_table(spark, metric_store, METRICS) if metric_store else None
    )
    archive_table = MetricsTable(spark, f"{output}/archive")
    live_table.compact(
        archive_table, partial(stored.with_age, retention_hours=retention_hours)
    )
    tables = {"live": live_table, "archive": archive_table}
    return union_all(
        table.read().withColumn("stored_in", F.lit(name))
        for name, table in tables.items()
    )


def metric_daily_summary(
    spark: SparkSession, *, metric_store: str, output: str
) -> DataFrame:
    """Overwrite the daily summaries for the dates in ``metric_store``, and return the summary table."""
    summary = stored.metric_daily_summary(read_table(spark, metric_store, METRICS))
    table = DailyTable(spark, output, summary.schema, "metric_date")
    table.replace_dates(summary)
    return table.read()


def approx_weekly_riders(spark: SparkSession, *, trips: str, output: str) -> DataFrame:
    """Overwrite the rider sketches for the dates in ``trips``, and estimate weekly riders from the sketch table."""
    sketches = riders.daily_rider_sketches(read_table(spark, trips, TRIPS))
    table = DailyTable(spark, output, sketches.schema, "trip_date")
    table.replace_dates(sketches)
    return riders.approx_weekly_riders(table.read())


def _checkpoint_parts(
    table: MetricsTable,
    parts: dict[str, Callable[[], DataFrame]],
    *key_cols: str,
    order: str | None = None,
) -> DataFrame:
    """Write each part as a named commit and read all parts back. A retry computes only the uncommitted parts."""

    def write_part(commit: str) -> None:
        if not table.has(commit):
            table.append(
                rows.add_metric_id_and_time(
                    parts[commit](), commit, *key_cols, order=order
                ),
                commit,
            )

    table.create()
    run_concurrently(table.spark, *[partial(write_part, commit) for commit in parts])
    return table.read_with_provenance(list(parts))
