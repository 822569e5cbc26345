"""Ingest raw topics into typed tables. Undecodable messages are quarantined instead of failing the stream."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.messages import records
from ridelens.metrics import rows
from ridelens.schemas import MESSAGES, QUARANTINE, ROUTE, ROUTE_LOG, TRIP, TRIPS
from ridelens.sources.metrics_table import MetricsTable
from ridelens.sources.tables import AppendTable
from ridelens.streaming.firsts import StreamDeduplicator
from ridelens.streaming.job import BatchStorageMode, StreamJob

_log = logging.getLogger(__name__)


class DecodingJob(StreamJob):
    """Base class for jobs that decode messages from a raw topic."""

    batch_form = BatchStorageMode.CACHED

    @property
    def quarantine(self) -> AppendTable:
        """The table of invalid messages, with their original bytes and the rejection reason."""
        return AppendTable(self.spark, f"{self.output}/quarantine", QUARANTINE)

    def report(self, invalid_messages: DataFrame, commit: str) -> None:
        """Quarantine a batch's invalid messages and log a warning, if there are any."""
        invalid_count = invalid_messages.count()
        if invalid_count:
            self.quarantine.append(invalid_messages, commit)
            _log.warning(
                "%d unusable messages are in %s, commit %s",
                invalid_count,
                self.quarantine.folder.path,
                commit,
            )


@dataclass(kw_only=True)
class TripIngest(DecodingJob):
    """Append the decoded trip messages to a trip archive.

    If ``files_per_batch`` is set, files are written in ``seq`` order so the archive can also be streamed
    in bounded batches.
    """

    trip_messages: str

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/trips", TRIPS)

    def prepare(self) -> None:
        self.table.folder.create()

    def updates(self) -> DataFrame:
        return records.decode_trips(self.follow(self.trip_messages, MESSAGES))

    def store(self, batch: DataFrame, commit: str) -> None:
        self.report(records.select_bad_messages(batch, TRIP), commit)
        trips = records.select_valid_trips(batch)
        if self.files_per_batch:
            self.table.append_in_order(trips.repartitionByRange("seq"), commit)
        else:
            self.table.append(trips, commit)


@dataclass(kw_only=True)
class RouteIngest(DecodingJob):
    """Append the decoded route messages and deletes to a route changelog."""

    route_messages: str

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/route_log", ROUTE_LOG)

    def prepare(self) -> None:
        self.table.folder.create()

    def updates(self) -> DataFrame:
        return records.decode_routes(self.follow(self.route_messages, MESSAGES))

    def store(self, batch: DataFrame, commit: str) -> None:
        self.report(records.select_bad_messages(batch, ROUTE), commit)
        self.table.append(records.select_valid_routes(batch), commit)


@dataclass(kw_only=True)
class OccupancyPerTrip(DecodingJob):
    """Append an occupancy row to a metrics table for every trip message."""

    trip_messages: str

    @property
    def table(self) -> MetricsTable:
        return MetricsTable(self.spark, f"{self.output}/metrics")

    def prepare(self) -> None:
        self.table.create()

    def updates(self) -> DataFrame:
        return records.decode_trips(self.follow(self.trip_messages, MESSAGES))

    def store(self, batch: DataFrame, commit: str) -> None:
        self.report(records.select_bad_messages(batch, TRIP), commit)
        metrics = records.select_valid_trips(batch).select(
            F.col("seq").alias("source_seq"), rows.trip_occupancy_row()
        )
        self.table.append(
            rows.add_metric_id_and_time(
                metrics.select("source_seq", "row.*"), commit, "source_seq"
            ),
            commit,
        )

    def result(self) -> DataFrame:
        return self.table.read_with_provenance().select(
            F.col("source_seq").alias("seq"),
            "metricid",
            "metrictype",
            "metricvalue",
            "routeid",
            "transporttype",
        )


@dataclass(kw_only=True)
class UniqueTrips(StreamJob):
    """Deduplicate trips into a table, keeping the first record per trip id and all trips with a null id.

    Duplicates can arrive arbitrarily late, so ids are never evicted from the state store.
    """

    trips: str

    output_mode = "update"
    arrivals = StreamDeduplicator("trip_id", "seq")

    @property
    def table(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/trips", TRIPS)

    def updates(self) -> DataFrame:
        return self.arrivals.announced(
            self.follow(self.trips, TRIPS), self.allow_disorder
        )

    def store(self, batch: DataFrame, commit: str) -> None:
        trips_without_id = self.arrivals.records(batch).filter(
            F.col("trip_id").isNull()
        )
        self.table.append(
            self.arrivals.firsts(batch).unionByName(trips_without_id), commit
        )
