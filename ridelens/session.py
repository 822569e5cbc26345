"""SparkSession setup for the CLI.

The library itself works in any session: it does not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A stream killed during its first start leaves a temporary file that this check mistakes for another query's data.
    "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart": "false",
    # Keeping one writer open per metric avoids a sort when writing the metrics table.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streams rerun the same large set of plans in every micro-batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ridelens").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
