"""Per-metric topics to which the service publishes keyed result updates."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.concurrency import run_concurrently
from ridelens.metrics.keyed_results import (
    HOURLY_METRIC_COLUMNS,
    PER_RECORD_METRICS,
    to_metric_listing,
)
from ridelens.metrics.names import Metric
from ridelens.operators.picks import last_per_key, union_all
from ridelens.sources.topics import FolderTopic, KafkaTopic, is_kafka, open_topic


@dataclass(frozen=True)
class KeyedTopics:
    """One topic per metric: the directory ``<location>/<metric>`` or the Kafka topic ``<location>.<metric>``.

    A message supersedes earlier ones with the same key (or key and hour, for hourly metrics).
    A null value is a tombstone that retracts the result.
    """

    spark: SparkSession
    location: str

    def topic(self, metric: Metric) -> FolderTopic | KafkaTopic:
        """Return the topic for ``metric``."""
        return open_topic(
            self.spark,
            f"{self.location}{'.' if is_kafka(self.location) else '/'}{metric.value}",
        )

    def publish(self, messages: Mapping[Metric, DataFrame], commit: str) -> None:
        """Publish a batch's messages. Only per-record metrics have multiple messages per result key and need sorting."""

        def publish_metric(metric: Metric) -> None:
            topic = self.topic(metric)
            (topic.publish_in_order if metric in PER_RECORD_METRICS else topic.publish)(
                messages[metric], commit
            )

        run_concurrently(
            self.spark, *[partial(publish_metric, metric) for metric in messages]
        )

    def latest(self) -> DataFrame:
        """Return the latest message for each result, excluding retracted results."""
        return union_all(map(self._latest, Metric))

    def _latest(self, metric: Metric) -> DataFrame:
        messages = self.topic(metric).read()
        if metric not in PER_RECORD_METRICS:
            messages = last_per_key(
                messages,
                ["msg_key", "ts"] if metric in HOURLY_METRIC_COLUMNS else ["msg_key"],
                "seq",
            )
        return to_metric_listing(
            metric, messages.filter(F.col("msg_value").isNotNull())
        )
