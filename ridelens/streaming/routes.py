"""Streaming route tables. Rows are versioned by ``seq``, so an older record never overwrites a newer one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ridelens.messages import records
from ridelens.operators.picks import last_per_key
from ridelens.routes.changelog import keyed_records
from ridelens.schemas import MESSAGES, ROUTE, ROUTE_ATTRIBUTES, ROUTE_LOG, build_schema
from ridelens.sources.inputs import read_table
from ridelens.sources.tables import KeyedTable
from ridelens.streaming.ingest import DecodingJob

# Route source labels. Messages are newer than any archived changelog record, so MESSAGE must sort after LOG.
LOG, MESSAGE = "log", "message"


@dataclass(kw_only=True)
class RouteTable(DecodingJob):
    """Maintain the current route per message key, bootstrapping from the archived changelog and applying deletes."""

    route_log: str
    route_messages: str

    @property
    def table(self) -> KeyedTable:
        schema = build_schema(ROUTE_LOG, came_from=StringType())
        return KeyedTable(
            self.spark,
            f"{self.output}/routes",
            schema,
            ["msg_key"],
            ["came_from", "seq"],
        )

    def prepare(self) -> None:
        if self.table.is_new():
            self.table.replace(
                _get_latest_records(
                    read_table(self.spark, self.route_log, ROUTE_LOG), LOG
                ),
                LOG,
            )

    def updates(self) -> DataFrame:
        return records.decode_routes(self.follow(self.route_messages, MESSAGES))

    def store(self, batch: DataFrame, commit: str) -> None:
        self.report(records.select_bad_messages(batch, ROUTE), commit)
        self.table.upsert(
            _get_latest_records(records.select_valid_routes(batch), MESSAGE), commit
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter(~F.col("is_delete"))
            .select("msg_key", "came_from", "seq", *ROUTE.names)
        )


@dataclass(kw_only=True)
class RouteCache(DecodingJob):
    """Upsert the latest route per payload id, ignoring message keys and tombstones."""

    route_messages: str

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.output}/routes",
            build_schema(ROUTE, seq=LongType()),
            ["id"],
            ["seq"],
        )

    def updates(self) -> DataFrame:
        return records.decode_routes(
            self.follow(self.route_messages, MESSAGES).filter(
                F.col("msg_value").isNotNull()
            )
        )

    def store(self, batch: DataFrame, commit: str) -> None:
        has_id = F.col("id").isNotNull()
        messages_without_id = batch.filter(
            ~has_id & (F.col("status") == records.OK)
        ).select(*MESSAGES.names, F.lit("id: missing"))
        self.report(
            records.select_bad_messages(batch, ROUTE).union(messages_without_id), commit
        )
        self.table.upsert(
            last_per_key(
                batch.filter(has_id).select("seq", *ROUTE.names), ["id"], "seq"
            ),
            commit,
        )

    def result(self) -> DataFrame:
        return self.table.read().select("id", "seq", *ROUTE_ATTRIBUTES)


def _get_latest_records(route_log: DataFrame, source: str) -> DataFrame:
    return last_per_key(keyed_records(route_log), ["msg_key"], "seq").withColumn(
        "came_from", F.lit(source)
    )
