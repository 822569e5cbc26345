"""Lookups and summaries over stored metric rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.clock import HOUR, utc_date
from ridelens.functions.identifiers import canonical_uuid
from ridelens.messages.envelopes import MAX_TEXT_LENGTH
from ridelens.metrics.names import Metric
from ridelens.operators.skew import salted_join
from ridelens.operators.timeline import Timeline, running_max
from ridelens.schemas import METRICS

SERIES_KEYS = (
    "metrictype",
    "routeid",
    "transporttype",
    "operatorname",
    "passengername",
)

LIST_ALL, BY_ID, BY_TYPE = "all", "id", "type"

# HTTP status codes for lookup responses.
OK = 200
NO_CONTENT = 204
BAD_REQUEST = 400
NOT_FOUND = 404

_RUNNING_MAX_METRICS = (
    Metric.MAX_OPERATOR_OCCUPANCY,
    Metric.PASSENGER_WITH_MOST_TRIPS,
    Metric.MOST_USED_TYPE,
)
_RUNNING_MIN_METRICS = (Metric.LEAST_OCCUPIED_ROUTE, Metric.LEAST_OCCUPIED_TYPE)


def metrics_by_type(metrics: DataFrame, metric_type: str) -> DataFrame:
    """Return all rows whose ``metrictype`` exactly matches ``metric_type``."""
    return metrics.filter(F.col("metrictype") == metric_type)


def metric_by_id(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join each id lookup to its metric row, adding ``is_found``. Requested ids are case-insensitive."""
    id_lookups = requests.filter(F.col("lookup_kind") == BY_ID).select(
        "ts", "lookup_arg", canonical_uuid(F.col("lookup_arg")).alias("wanted")
    )
    joined = salted_join(
        id_lookups, metrics.withColumn("wanted", F.col("metricid")), ["wanted"], "left"
    )
    return joined.select(
        "ts",
        "lookup_arg",
        F.col("metricid").isNotNull().alias("is_found"),
        *METRICS.names,
    )


def serve_metric_requests(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return each distinct lookup with its request count, HTTP ``status`` and response row count."""
    kind = F.col("lookup_kind")
    argument = F.col("lookup_arg")
    match_count = F.col("found")
    join_key = F.when(kind == BY_ID, canonical_uuid(argument)).when(
        kind == BY_TYPE, argument
    )
    lookups = requests.groupBy("lookup_kind", "lookup_arg").agg(
        F.count("*").alias("request_count")
    )
    # Lookups that need no match use their raw argument as the join key to avoid skew on null.
    lookups = lookups.withColumns(
        {"is_valid": join_key.isNotNull(), "wanted": F.coalesce(join_key, argument)}
    )
    counts_by_key = (
        metrics.select(F.lit(BY_ID), "metricid", F.lit(1))
        .union(metrics.groupBy(F.lit(BY_TYPE), "metrictype").count())
        .toDF("lookup_kind", "wanted", "found")
    )
    status = (
        F.when(kind == LIST_ALL, OK)
        .when(~F.col("is_valid"), BAD_REQUEST)
        .when(match_count.isNotNull(), OK)
        .when(kind == BY_ID, NOT_FOUND)
        .otherwise(NO_CONTENT)
    )
    row_count = F.when(kind == LIST_ALL, metrics.agg(F.count("*")).scalar()).when(
        F.col("is_valid"), match_count
    )
    return lookups.join(counts_by_key, ["lookup_kind", "wanted"], "left").select(
        kind,
        argument,
        "request_count",
        status.alias("status"),
        F.coalesce(row_count, F.lit(0)).alias("row_count"),
    )


def latest_metric_values(metrics: DataFrame) -> DataFrame:
    """Return the latest row of each series, with its change from the previous row and the series' row count."""
    series = _normalize_series_keys(metrics)
    # Filtering on the rank lets each map task keep only two rows per series before the shuffle.
    recency = F.row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(
            F.desc("metrictime"), F.desc("metricid")
        )
    )
    last_two = series.withColumn("recency", recency).filter(F.col("recency") <= 2)
    latest = last_two.groupBy(*SERIES_KEYS).agg(
        *[
            F.min_by(name, "recency").alias(name)
            for name in ("metricid", "metrictime", "metricvalue")
        ],
        F.max(F.when(F.col("recency") == 2, F.col("metricvalue"))).alias("before"),
    )
    with_change = latest.withColumn(
        "value_change", F.col("metricvalue") - F.col("before")
    ).drop("before")
    return with_change.join(
        series.groupBy(*SERIES_KEYS).agg(F.count("*").alias("row_count")),
        list(SERIES_KEYS),
    )


def metric_daily_summary(metrics: DataFrame) -> DataFrame:
    """Summarize finite values per series and UTC date: count, min, max, mean, and opening and closing value."""
    order = F.struct("metrictime", "metricid")
    return (
        _normalize_series_keys(metrics.filter(_is_finite()))
        .groupBy(*SERIES_KEYS, utc_date("metrictime").alias("metric_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("metricvalue").alias("min_value"),
            F.max("metricvalue").alias("max_value"),
            F.avg("metricvalue").alias("avg_value"),
            F.min_by("metricvalue", order).alias("opening_value"),
            F.max_by("metricvalue", order).alias("closing_value"),
        )
    )


def metric_regressions(metrics: DataFrame) -> DataFrame:
    """Summarize the timestamps at which each stored all-time maximum or minimum was worse than an earlier value.

    These metrics should be monotonic, so a regression indicates a writer that lost its state, or a late
    route record that removed a trip from its group. If several values share a timestamp, the best is used.
    """
    metric_type = F.col("metrictype")
    sign = F.when(
        metric_type.isin([metric.value for metric in _RUNNING_MAX_METRICS]), 1
    ).otherwise(-1)
    group = F.when(
        metric_type == Metric.LEAST_OCCUPIED_ROUTE.value, F.col("transporttype")
    ).otherwise("")
    keys = ["metrictype", "group_key"]
    scored = (
        _normalize_series_keys(metrics)
        .filter(
            metric_type.isin(
                [
                    metric.value
                    for metric in (*_RUNNING_MAX_METRICS, *_RUNNING_MIN_METRICS)
                ]
            )
            & _is_finite()
        )
        .select(
            "metrictype",
            group.alias("group_key"),
            "metrictime",
            (sign * F.col("metricvalue")).alias("score"),
        )
    )
    best_per_timestamp = scored.groupBy(*keys, "metrictime").agg(
        F.max("score").alias("score")
    )
    with_running_best = (
        Timeline.of(best_per_timestamp, keys, ["metrictime"], like=scored)
        .running(best=running_max("score"))
        .rows
    )
    regression = F.col("best") - F.col("score")
    return with_running_best.groupBy(*keys).agg(
        F.count("*").alias("moment_count"),
        F.count_if(regression > 0).alias("regression_count"),
        F.min(F.when(regression > 0, F.col("metrictime"))).alias("first_regression"),
        F.max(regression).alias("largest_setback"),
    )


def with_age(metrics: DataFrame, retention_hours: int) -> DataFrame:
    """Add ``is_old``, flagging non-current rows older than the retention period, measured from the newest row.

    The current row of a series is its latest by time, then by id.
    """
    latest_micros = metrics.agg(F.max(F.unix_micros("metrictime"))).first()[0] or 0
    is_expired = F.unix_micros("metrictime") < latest_micros - retention_hours * HOUR
    latest_per_series = (
        _normalize_series_keys(metrics)
        .groupBy(*SERIES_KEYS)
        .agg(F.max(F.struct("metrictime", "metricid")).alias("last"))
    )
    expired_current = latest_per_series.select(
        "last.*", F.lit(True).alias("_is_current")
    ).filter(is_expired)
    flagged = metrics.join(
        expired_current.distinct(), ["metricid", "metrictime"], "left"
    )
    return flagged.withColumn(
        "is_old", is_expired & F.col("_is_current").isNull()
    ).drop("_is_current")


def schema_violation_reason() -> Column:
    """Return the reason a row violates the database's metrics table schema, or null if it is valid."""
    max_length = F.greatest(
        *[F.length(name) for name in SERIES_KEYS if name != "routeid"]
    )
    return (
        F.when(
            ~canonical_uuid(F.col("metricid")).eqNullSafe(F.col("metricid")),
            "id is not a lower-case UUID",
        )
        .when(~_is_finite(), "value is not finite")
        .when(max_length > MAX_TEXT_LENGTH, "text is too long")
    )


def _is_finite() -> Column:
    return F.abs("metricvalue") < math.inf


def _normalize_series_keys(metrics: DataFrame) -> DataFrame:
    """Fill null dimensions with 0 or the empty string, since writers use either form for an unused dimension."""
    return metrics.fillna(
        {"routeid": 0, "transporttype": "", "operatorname": "", "passengername": ""}
    )
