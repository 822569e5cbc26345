"""The route table maintained by the catalog service."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType

from ridelens.schemas import ROUTE, build_schema
from ridelens.sources.tables import KeyedTable


def route_table(spark: SparkSession, service_output_dir: str) -> KeyedTable:
    """Return the route table, keyed by id. ``last_seq`` identifies the last request applied to a route, if any."""
    return KeyedTable(
        spark,
        f"{service_output_dir}/routes",
        build_schema(ROUTE, last_seq=LongType()),
        ["id"],
    )
