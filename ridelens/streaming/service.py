"""End-to-end streaming service that computes all thirteen metrics from the raw topics.

The pipeline has three layers of streaming jobs, each reading the previous layer's tables::

    trip and route messages -> ingest -> typed trips and changelog, quarantine tables
                            -> stages -> metric changelog and optional per-metric keyed topics
                            -> publisher -> metrics table and results topic
"""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.concurrency import run_concurrently
from ridelens.messages.envelopes import envelope_messages
from ridelens.metrics import rows
from ridelens.metrics.keyed_results import PER_RECORD_METRICS
from ridelens.operators.picks import last_per_key
from ridelens.sources.metrics_table import MetricsTable
from ridelens.sources.topics import is_kafka, open_topic
from ridelens.streaming import stages
from ridelens.streaming.ingest import RouteIngest, TripIngest
from ridelens.streaming.job import BatchStorageMode, StreamJob
from ridelens.streaming.keyed_topics import KeyedTopics

_STAGES = {
    "per_record": stages.PerRecordStage,
    "totals": stages.TotalsStage,
    "peaks": stages.PeakStage,
    "hourly": stages.HourlyStage,
    "emptiest_route": stages.EmptiestRouteStage,
}


@dataclass(kw_only=True)
class Publisher(StreamJob):
    """Append each changed value to the metrics table, and publish it to the results topic as an envelope."""

    state: str
    results_topic: str

    batch_form = BatchStorageMode.SCAN

    @property
    def table(self) -> MetricsTable:
        return MetricsTable(self.spark, f"{self.output}/metrics")

    def prepare(self) -> None:
        self.table.create()

    def updates(self) -> DataFrame:
        changelog = stages.change_log(self.spark, self.state)
        return self.follow(changelog.folder.path, changelog.schema).filter(
            ~F.col("is_withdrawn")
        )

    def store(self, batch: DataFrame, commit: str) -> None:
        self.table.append(batch, commit)
        open_topic(self.spark, self.results_topic).publish(
            envelope_messages(batch), commit
        )


@dataclass
class MetricsService:
    """Maintain all thirteen metrics from the raw trip and route topics, publishing and storing every change.

    Results match the batch metrics over the decodable messages, except that the two hourly metrics
    ignore late trips. They do not depend on batch boundaries, restarts, or whether a route record
    arrives before or after the trips that it applies to.

    ``files_per_batch`` limits the batch size in every layer, and ``messages_per_batch`` limits Kafka reads.
    """

    spark: SparkSession
    _: KW_ONLY
    trip_messages: str
    route_messages: str
    output: str
    checkpoint: str
    results_topic: str | None = None
    files_per_batch: int | None = None
    messages_per_batch: int | None = None
    allow_disorder: bool = False

    def start(self, interval: str) -> list[StreamingQuery]:
        """Start all streaming queries, each triggering every ``interval``."""
        return [job.start(interval) for layer in self.layers() for job in layer]

    def drain(self) -> None:
        """Process all available input, layer by layer."""
        for layer in self.layers():
            run_concurrently(self.spark, *[job.drain for job in layer])

    def catch_up(self) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.drain()
        return self.result()

    def result(self) -> DataFrame:
        """Return the current value for each metric and group."""
        changes = stages.change_log(self.spark, self._state).read_with_commit()
        is_per_record = F.col("metrictype").isin(
            [metric.value for metric in PER_RECORD_METRICS]
        )
        latest = last_per_key(
            changes.filter(~is_per_record), ["metrictype", "group_key"], "commit"
        )
        return (
            changes.filter(is_per_record)
            .unionByName(latest.filter(~F.col("is_withdrawn")))
            .select(*rows.ROW_COLUMNS)
        )

    def layers(self) -> list[list[StreamJob]]:
        """Return the service's jobs grouped into layers, each depending only on earlier layers."""
        # Kafka offsets are per partition, so arrival order is the only ordering across partitions.
        allow_disorder = self.allow_disorder or is_kafka(self.trip_messages)

        def create_job(
            job_class: type[StreamJob], name: str, output: str, **inputs: str | None
        ) -> StreamJob:
            batch_limits = {
                "files_per_batch": self.files_per_batch,
                "messages_per_batch": self.messages_per_batch,
            }
            paths = {"output": output, "checkpoint": f"{self.checkpoint}/{name}"}
            return job_class(
                self.spark,
                **inputs,
                **paths,
                **batch_limits,
                allow_disorder=allow_disorder,
            )

        trip_ingest = create_job(
            TripIngest,
            "trip_ingest",
            f"{self.output}/trip_ingest",
            trip_messages=self.trip_messages,
        )
        route_ingest = create_job(
            RouteIngest,
            "route_ingest",
            f"{self.output}/route_ingest",
            route_messages=self.route_messages,
        )
        stage_inputs = {
            "trips": trip_ingest.table.folder.path,
            "route_log": route_ingest.table.folder.path,
        }
        metric_jobs = [
            create_job(
                stage, name, self._state, **stage_inputs, keyed_topics=self._keyed
            )
            for name, stage in _STAGES.items()
        ]
        topic = self.results_topic or f"{self.output}/results"
        publisher = create_job(
            Publisher, "publisher", self.output, state=self._state, results_topic=topic
        )
        return [[trip_ingest, route_ingest], metric_jobs, [publisher]]

    @property
    def _state(self) -> str:
        return f"{self.output}/state"

    @property
    def _keyed(self) -> str | None:
        return None


@dataclass(kw_only=True)
class KeyedResultsService(MetricsService):
    """Run the metrics service and also stream each metric's keyed results to its own topic.

    ``keyed_topics`` is either a directory (by default under ``output``) or a Kafka topic name prefix.
    """

    keyed_topics: str | None = None

    def result(self) -> DataFrame:
        """Return the latest published message for each result, excluding retracted results."""
        return KeyedTopics(self.spark, self._keyed).latest()

    @property
    def _keyed(self) -> str:
        return self.keyed_topics or f"{self.output}/keyed"
