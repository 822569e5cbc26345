"""Full history of all metrics in the common row schema, with one row per input record and metric it feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.metrics import history, rows
from ridelens.metrics.history import ROUTE_RECORD, TRIP_RECORD
from ridelens.metrics.leaders import operator_trip_occupancies
from ridelens.metrics.names import Metric
from ridelens.metrics.totals import sample_trips
from ridelens.operators.skew import Sample
from ridelens.routes.changelog import route_upserts, sample_route_log, with_route
from ridelens.workspace import ScratchSpace


def history_parts(
    trips: DataFrame, route_log: DataFrame, scratch: ScratchSpace
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each named part of the history, so parts can be computed and stored independently.

    Each part contains the record's ``record_kind`` and ``source_seq``, a ``position`` that orders the
    metric's values, and the common metric columns. Each input is counted and sampled once for all parts.
    """
    trip_sample = sample_trips(trips)
    route_sample = sample_route_log(route_log)
    return {
        "route-passengers": lambda: _route_passengers(
            trips, route_log, trip_sample, route_sample
        ),
        "seats": lambda: _explode_metric_rows(
            route_upserts(route_log), rows.seats_row(), kind=F.lit(ROUTE_RECORD)
        ),
        "trip-occupancy": lambda: _explode_metric_rows(
            trips, rows.trip_occupancy_row()
        ),
        "key-passengers": lambda: _explode_metric_rows(
            _running_passengers(trips, "msg_key", trip_sample),
            rows.metric_row(Metric.TOTAL_PASSENGERS, "total", group="msg_key"),
        ),
        "capacity": lambda: _explode_metric_rows(
            history.seating_capacity_history(route_log, route_sample),
            rows.metric_row(Metric.TOTAL_CAPACITY, "total_capacity"),
            kind=F.lit(ROUTE_RECORD),
        ),
        "network-occupancy": lambda: _explode_metric_rows(
            history.numbered_occupancy_history(
                trips, route_log, trip_sample, route_sample
            ).filter("occupancy IS NOT NULL"),
            rows.metric_row(Metric.TOTAL_OCCUPANCY, "occupancy"),
            kind=F.col("record_kind"),
            position="position",
        ),
        "types": lambda: _explode_metric_rows(
            history.type_passengers_history(trips, trip_sample),
            rows.type_row(Metric.AVERAGE_PASSENGERS, "avg_passengers"),
            rows.type_row(Metric.PEAK_PASSENGERS, "peak_passengers"),
        ),
        "emptiest-routes": lambda: _explode_metric_rows(
            history.least_occupied_route_history(
                trips, route_log, trip_sample, scratch, route_sample
            ),
            rows.least_occupied_route_row("min_occupancy", "leader_route"),
        ),
        "operators": lambda: _explode_metric_rows(
            history.with_occupancy_record(
                operator_trip_occupancies(trips), trip_sample
            ),
            rows.max_operator_occupancy_row("overall_max"),
        ),
        "passengers": lambda: _explode_metric_rows(
            history.running_leader(trips, trip_sample),
            rows.top_passenger_row("leader_trips", "leader_name"),
        ),
        "hours": lambda: _explode_metric_rows(
            history.hourly_leader_history(trips, trip_sample, columns=()),
            rows.hourly_record_row(
                Metric.MOST_USED_TYPE, "most_used_trips", "most_used_type"
            ),
            rows.hourly_record_row(
                Metric.LEAST_OCCUPIED_TYPE, "least_occupancy", "least_occupied_type"
            ),
        ),
    }


def _running_passengers(trips: DataFrame, key: str, trip_sample: Sample) -> DataFrame:
    keyed_trips = trips.filter(F.col(key).isNotNull()).select(
        "seq", "ts", key, "current_passengers"
    )
    return history.with_running_passengers(keyed_trips, key, "total", trip_sample).drop(
        "current_passengers"
    )


def _route_passengers(
    trips: DataFrame, route_log: DataFrame, trip_sample: Sample, route_sample: Sample
) -> DataFrame:
    running_totals = _running_passengers(trips, "route_id", trip_sample)
    joined = with_route(
        running_totals,
        route_log,
        ["id", "transport_type"],
        "route_id",
        like=trip_sample,
        log_like=route_sample,
    )
    matched = joined.filter(F.col("route").isNotNull())
    return _explode_metric_rows(
        matched, rows.route_passengers_row("total", "route.id", "route.transport_type")
    )


def _explode_metric_rows(
    records: DataFrame,
    *metric_rows: Column,
    kind: Column | None = None,
    position: str = "seq",
) -> DataFrame:
    source_cols = {
        "record_kind": F.lit(TRIP_RECORD) if kind is None else kind,
        "source_seq": F.col("seq"),
    }
    metadata_cols = [
        column.alias(name)
        for name, column in (source_cols | {"position": F.col(position)}).items()
    ]
    return records.select(*metadata_cols, F.inline(F.array(*metric_rows)))
