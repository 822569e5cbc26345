"""Message topics backed by a directory or Kafka. Both expose ``seq``, ``ts``, ``msg_key`` and ``msg_value``."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelens.schemas import MESSAGES
from ridelens.sources.tables import AppendTable, KeyedTable

MAX_KAFKA_PARTITIONS = 2**16
MAX_TASKS = 2**22


class FolderTopic:
    """A single-writer topic backed by Parquet files, with exactly-once publishing per commit name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = AppendTable(spark, path, MESSAGES)
        self.last_seq = KeyedTable(spark, f"{path}/_numbering/last_seq", "seq long")

    def create(self) -> None:
        """Create the directory so a stream can subscribe before the first message is published."""
        self.table.folder.create()

    def publish(self, df: DataFrame, commit: str) -> None:
        """Append keyed messages, defaulting ``ts`` to the current timestamp if the column is missing.

        Consumers process messages in ``seq`` order. A topic's messages must either all provide ``seq`` or all
        omit it. If omitted, it is assigned in arbitrary order, starting above that of earlier commits.
        """
        df = _to_storage_format(df)
        if "seq" in df.columns:
            self.table.append(df, commit)
            return
        (prev_seq,) = self.last_seq.read(before=commit).first() or (0,)
        max_seq = (
            self._append_numbered(
                df.withColumn("seq", _unique_row_id() + (prev_seq + 1)), commit
            )
            or prev_seq
        )
        self.last_seq.replace(
            self.table.spark.range(max_seq, max_seq + 1, numPartitions=1).toDF("seq"),
            commit,
        )

    def publish_in_order(self, df: DataFrame, commit: str) -> None:
        """Append messages with files and rows in ``seq`` order. Range partitioning spreads hot keys across tasks."""
        self.table.append_in_order(
            _to_storage_format(df)
            .repartitionByRange("seq")
            .sortWithinPartitions("seq"),
            commit,
        )

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""
        return self.table.read()

    def _append_numbered(self, df: DataFrame, commit: str) -> int | None:
        """Append messages and return the commit's max ``seq``, observed during the write and re-read only on retry."""
        max_seq = F.max("seq").alias("seq")
        if self.table.has(commit):
            return self.table.read(commit).agg(max_seq).first().seq
        observation = Observation()
        self.table.append(df.observe(observation, max_seq), commit)
        return observation.get["seq"]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    Each micro-batch reads all pending messages, or up to ``messages_per_batch`` if set.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int | None = None

    def create(self) -> None:
        """Do nothing, since the brokers auto-create topics on first use."""

    def publish(self, df: DataFrame, commit: str) -> None:
        """Publish keyed messages with the commit name in a header, so consumers can detect duplicates."""
        writer = to_kafka_records(df, commit).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def publish_in_order(self, df: DataFrame, commit: str) -> None:
        """Publish each key's messages in ``seq`` order, which Kafka preserves only if one producer sends them all."""
        self.publish(df.repartition("msg_key").sortWithinPartitions("seq"), commit)

    def read(self) -> DataFrame:
        """Read all available messages as a batch."""
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self._subscription)
        )

    def stream(self) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offsets."""
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.stream_options)
        )

    @property
    def stream_options(self) -> dict[str, str]:
        """The options for Spark's streaming Kafka source."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return self._subscription | rate_limit

    @property
    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


def is_kafka(location: str) -> bool:
    """Return whether the location is a Kafka URI (``kafka://host:port/name``)."""
    return location.startswith("kafka://")


def open_topic(
    spark: SparkSession, location: str, messages_per_batch: int | None = None
) -> FolderTopic | KafkaTopic:
    """Open a Kafka topic for a ``kafka://host:port/name`` location, or a directory-backed topic otherwise."""
    if is_kafka(location):
        uri = urlsplit(location)
        return KafkaTopic(spark, uri.netloc, uri.path.strip("/"), messages_per_batch)
    return FolderTopic(spark, location)


def to_kafka_records(df: DataFrame, commit: str) -> DataFrame:
    """Convert messages to the Kafka sink schema. The sink cannot set order or timestamps, so headers carry them."""
    metadata = {"seq": F.col("seq"), "ts": F.unix_micros("ts")}
    headers = {
        name: value.cast("string")
        for name, value in metadata.items()
        if name in df.columns
    }
    headers["commit"] = F.lit(commit)
    entries = [
        F.struct(F.lit(key).alias("key"), value.cast("binary").alias("value"))
        for key, value in headers.items()
    ]
    return df.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.array(*entries).alias("headers"),
    )


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema.

    If the ``seq`` header is missing, derive a unique value from the offset and partition that preserves per-key order.
    """

    def parse_header(name: str) -> Column:
        return (
            F.get(F.filter("headers", lambda header: header["key"] == name), 0)["value"]
            .cast("string")
            .try_cast("long")
        )

    fallback_seq = F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")
    return df.select(
        F.coalesce(parse_header("seq"), fallback_seq).alias("seq"),
        F.coalesce(F.timestamp_micros(parse_header("ts")), "timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def _to_storage_format(df: DataFrame) -> DataFrame:
    timestamped_df = (
        df if "ts" in df.columns else df.withColumn("ts", F.current_timestamp())
    )
    return timestamped_df.withColumn("msg_value", F.col("msg_value").cast("binary"))


def _unique_row_id() -> Column:
    """Generate row ids interleaved across tasks. Spark's built-in ids jump 2 ** 33 per task and would overflow."""
    return F.monotonically_increasing_id() % 2**33 * MAX_TASKS + F.spark_partition_id()
