"""Streaming service that maintains the route catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ridelens.concurrency import run_concurrently
from ridelens.messages.records import encode_routes
from ridelens.operators.picks import union_all
from ridelens.routes import catalog
from ridelens.routes.answers import CHANGED, resolve_requests
from ridelens.schemas import ROUTE, ROUTE_REQUESTS, build_schema
from ridelens.sources.inputs import read_table
from ridelens.sources.route_table import route_table
from ridelens.sources.tables import AppendTable, KeyedTable
from ridelens.sources.topics import FolderTopic, KafkaTopic, open_topic
from ridelens.streaming.job import BatchStorageMode, StreamJob
from ridelens.workspace import scratch_room


@dataclass(kw_only=True)
class CatalogService(StreamJob):
    """Resolve incoming route requests, upsert the accepted ones, and publish to the routes and changes topics.

    The table is seeded from ``route_catalog``. Every accepted request goes to ``routes_topic``, which the metrics
    service can consume, and updates that change a route also go to ``changes_topic``. Both default to directories
    under ``output``. Each batch's responses are persisted first and all other outputs are derived from them, so
    ids are stable across restarts.
    """

    route_catalog: str
    route_requests: str
    routes_topic: str | None = None
    changes_topic: str | None = None

    batch_form = BatchStorageMode.SCAN
    needs_order = True

    @property
    def table(self) -> KeyedTable:
        return route_table(self.spark, self.output)

    @property
    def answers(self) -> AppendTable:
        """The response log: every request with its ``outcome`` and the ``id`` of the saved route."""
        schema = build_schema(ROUTE_REQUESTS, outcome=StringType(), id=LongType())
        return AppendTable(self.spark, f"{self.output}/answers", schema)

    @property
    def rejects(self) -> AppendTable:
        """The table of rejected requests, each with its ``reason``."""
        return AppendTable(
            self.spark,
            f"{self.output}/rejects",
            build_schema(ROUTE_REQUESTS, reason=StringType()),
        )

    def topic(self, name: str) -> FolderTopic | KafkaTopic:
        """Open the routes topic or the changes topic by name."""
        location = {
            catalog.ROUTES_TOPIC: self.routes_topic,
            catalog.CHANGES_TOPIC: self.changes_topic,
        }[name]
        return open_topic(self.spark, location or f"{self.output}/topics/{name}")

    def prepare(self) -> None:
        for name in (catalog.ROUTES_TOPIC, catalog.CHANGES_TOPIC):
            self.topic(name).create()
        if self.table.is_new():
            routes_df = read_table(self.spark, self.route_catalog, ROUTE)
            self.table.replace(routes_df.withColumn("last_seq", F.lit(None)), "initial")

    def updates(self) -> DataFrame:
        return self.follow(self.route_requests, ROUTE_REQUESTS)

    def store(self, batch_df: DataFrame, commit: str) -> None:
        if not self.answers.has(commit):
            with scratch_room(self.spark) as workspace:
                self.answers.append(
                    resolve_requests(self.table.read(), batch_df, workspace), commit
                )
        responses_df = self.answers.read(commit)
        accepted_df = catalog.accepted_requests(responses_df)
        changed_df = responses_df.filter(F.col("outcome") == CHANGED)
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(catalog.saved_routes(responses_df), commit),
            lambda: self.rejects.append(
                catalog.rejected_requests(responses_df), commit
            ),
            lambda: self.topic(catalog.ROUTES_TOPIC).publish_in_order(
                encode_routes(accepted_df), commit
            ),
            lambda: self.topic(catalog.CHANGES_TOPIC).publish_in_order(
                encode_routes(changed_df), commit
            ),
        )

    def result(self) -> DataFrame:
        """Return each request's response, its message count per topic, and whether its saved route is still current."""
        outputs = {
            "routes_sent": self.topic(catalog.ROUTES_TOPIC).read(),
            "dbinfo_sent": self.topic(catalog.CHANGES_TOPIC).read(),
            "stored": self.table.read().select(F.col("last_seq").alias("seq")),
        }
        indicators_df = union_all(
            df.select("seq", F.lit(1).alias(name)) for name, df in outputs.items()
        )
        counts_df = indicators_df.groupBy("seq").agg(
            *[F.count(name).alias(name) for name in outputs]
        )
        route_cols = [
            F.when(F.col("id").isNotNull(), F.col(name)).alias(name)
            for name in ROUTE.names
        ]
        return (
            self.answers.read()
            .join(counts_df, "seq", "left")
            .fillna(0, list(outputs))
            .select(
                "seq",
                "outcome",
                *route_cols,
                "routes_sent",
                "dbinfo_sent",
                (F.col("stored") > 0).alias("is_current"),
            )
        )
