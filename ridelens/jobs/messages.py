"""Batch jobs that move trips and routes between typed tables and raw topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.messages import records
from ridelens.operators.picks import last_per_key
from ridelens.schemas import MESSAGES, QUARANTINE, ROUTE, ROUTE_LOG, TRIP, TRIPS
from ridelens.sources.inputs import read_table
from ridelens.sources.tables import AppendTable, KeyedTable
from ridelens.sources.topics import open_topic
from ridelens.workspace import materialize, written_out

# Source labels for merged trips. Messages are newer than any archived row, and MESSAGE sorts after ARCHIVE.
ARCHIVE, MESSAGE = "archive", "message"

_TRIP_KEY = ("trip_id", "stand_in_id")
_TRIP_VERSION_ORDER = ("came_from", "seq")


def publish_trips(
    spark: SparkSession, *, trips: str, output: str, run_id: str
) -> DataFrame:
    """Publish trips to the ``output`` topic as JSON messages keyed by route id, and return the topic's messages.

    Trips are published in ``seq`` order so a stream can consume the topic's files one at a time.
    """
    topic = open_topic(spark, output)
    topic.publish_in_order(
        records.encode_trips(read_table(spark, trips, TRIPS)), run_id
    )
    return topic.read().select("seq", "msg_key", F.col("msg_value").cast("string"))


def publish_routes(
    spark: SparkSession, *, route_catalog: str, output: str, run_id: str
) -> DataFrame:
    """Publish the catalog to the ``output`` topic as JSON messages keyed by id, and return the topic's messages."""
    topic = open_topic(spark, output)
    topic.publish(
        records.encode_routes(read_table(spark, route_catalog, ROUTE)), run_id
    )
    return topic.read().select("msg_key", F.col("msg_value").cast("string"))


def decode_trips(
    spark: SparkSession, *, trip_messages: str, output: str, run_id: str
) -> DataFrame:
    """Decode trip messages into the ``trips`` and ``quarantine`` tables, and return each with its status."""
    decoded = materialize(
        records.decode_trips(read_table(spark, trip_messages, MESSAGES))
    )
    AppendTable(spark, f"{output}/trips", TRIPS).append(
        records.select_valid_trips(decoded), run_id
    )
    _quarantine(records.select_bad_messages(decoded, TRIP), output, run_id)
    return decoded.drop("msg_value")


def decode_routes(
    spark: SparkSession, *, route_messages: str, output: str, run_id: str
) -> DataFrame:
    """Decode route messages into the ``route_log`` and ``quarantine`` tables, and return each with its status."""
    decoded = materialize(
        records.decode_routes(read_table(spark, route_messages, MESSAGES))
    )
    AppendTable(spark, f"{output}/route_log", ROUTE_LOG).append(
        records.select_valid_routes(decoded), run_id
    )
    _quarantine(records.select_bad_messages(decoded, ROUTE), output, run_id)
    return decoded.drop("msg_value")


def merge_new_trips(
    spark: SparkSession, *, trips: str, trip_messages: str, output: str, run_id: str
) -> DataFrame:
    """Upsert trip messages into a stored copy of the archive, keeping the latest version of each trip.

    The first run copies the archive; later runs write only their messages. Version order depends
    only on the records themselves, so reprocessing old messages has no effect.
    """
    with written_out(
        records.decode_trips(read_table(spark, trip_messages, MESSAGES)), spark
    ) as decoded:
        _quarantine(records.select_bad_messages(decoded, TRIP), output, run_id)
        updates = _to_trip_versions(records.select_valid_trips(decoded), MESSAGE)
        table = KeyedTable(
            spark, f"{output}/trips", updates.schema, _TRIP_KEY, _TRIP_VERSION_ORDER
        )
        if table.is_new():
            all_versions = _to_trip_versions(
                read_table(spark, trips, TRIPS), ARCHIVE
            ).unionByName(updates)
            table.replace(
                last_per_key(all_versions, _TRIP_KEY, *_TRIP_VERSION_ORDER), run_id
            )
        else:
            table.upsert(last_per_key(updates, _TRIP_KEY, "seq"), run_id)
    return table.read().drop("stand_in_id")


def replay_in_order(
    spark: SparkSession, *, source: str, output: str, files: int, run_id: str
) -> DataFrame:
    """Copy a table or topic into ``files`` files, range-partitioned by ``seq`` for incremental streaming reads."""
    source_df = spark.read.parquet(source).drop("commit")
    table = AppendTable(spark, output, source_df.schema)
    table.append_in_order(
        source_df.repartitionByRange(files, "seq").sortWithinPartitions("seq"), run_id
    )
    return table.read(run_id)


def _quarantine(bad_messages: DataFrame, output: str, run_id: str) -> None:
    table = AppendTable(bad_messages.sparkSession, f"{output}/quarantine", QUARANTINE)
    table.append(bad_messages.join(table.read(), "seq", "anti"), run_id)


def _to_trip_versions(trips: DataFrame, came_from: str) -> DataFrame:
    """Tag trips with their source. Trips without an id get a surrogate key (source and ``seq``) to stay distinct."""
    surrogate_key = F.when(
        F.col("trip_id").isNull(), F.concat_ws(":", F.lit(came_from), "seq")
    )
    return trips.select(
        F.lit(came_from).alias("came_from"), "*", surrogate_key.alias("stand_in_id")
    )
