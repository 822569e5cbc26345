"""Load messages from the results topic into the metrics table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.messages.envelopes import decode_envelopes
from ridelens.operators.matching import get_new_rows
from ridelens.operators.skew import salted_join
from ridelens.schemas import MESSAGES, METRICS
from ridelens.sources.files import ParquetSource
from ridelens.sources.inputs import read_table
from ridelens.sources.metrics_table import MetricsTable
from ridelens.streaming.firsts import StreamDeduplicator
from ridelens.streaming.job import StreamJob
from ridelens.workspace import cached


@dataclass(kw_only=True)
class MetricsLoader(StreamJob):
    """Append the rows of valid envelopes to the metrics table, and skip all other messages.

    A new table is seeded from ``metric_store``, if given. Rows are deduplicated by metric id and never
    updated or deleted. The stream also reads the table's own ids to deduplicate against rows from other writers.
    """

    result_messages: str
    metric_store: str | None = None

    output_mode = "update"
    arrivals = StreamDeduplicator("metricid", "source_seq")
    keeps_extras = False

    @property
    def table(self) -> MetricsTable:
        return MetricsTable(self.spark, f"{self.output}/metrics")

    def prepare(self) -> None:
        self.table.create(
            read_table(self.spark, self.metric_store, METRICS)
            if self.metric_store
            else None
        )

    def updates(self) -> DataFrame:
        decoded = decode_envelopes(
            self.follow(self.result_messages, MESSAGES), with_extras=self.keeps_extras
        )
        stored = ParquetSource(self.spark, self.table.path, METRICS).stream()
        return self.arrivals.announced(decoded, self.allow_disorder, stored)

    def store(self, batch: DataFrame, commit: str) -> None:
        self.table.append(self.arrivals.firsts(batch), commit)

    def result(self) -> DataFrame:
        return self.table.read_with_provenance().select(*METRICS.names, "source_seq")


class EvolvingMetricsLoader(MetricsLoader):
    """Load envelopes with schema evolution, adding a metrics table column for each extra field they declare.

    The first loaded message to declare a field determines its type. A value is stored only if its message
    declares the field with that type.
    """

    keeps_extras = True

    def store(self, batch: DataFrame, commit: str) -> None:
        fields_table = self.table.extra_fields
        with cached(self.arrivals.firsts(batch)) as new_metrics:
            declarations = new_metrics.select(
                "source_seq", "extra_values", F.posexplode("declared")
            ).select(
                F.col("col.field").alias("column_name"),
                F.col("col.type").alias("declared_type"),
                "source_seq",
                F.struct("source_seq", "pos").alias("position"),
                F.col("extra_values")[F.col("col.field")].alias("value"),
            )
            new_fields = get_new_rows(
                declarations.drop("value"),
                fields_table.read(),
                "column_name",
                "position",
            )
            fields_table.append(
                new_fields.withColumnRenamed("source_seq", "first_seq"), commit
            )

            non_null_values = declarations.filter(F.col("value").isNotNull())
            type_matched = salted_join(
                non_null_values,
                fields_table.read(),
                ["column_name", "declared_type"],
                "semi",
            )
            extras_map = F.map_from_entries(
                F.collect_set(F.struct("column_name", "value"))
            )
            extras = type_matched.groupBy("source_seq").agg(extras_map.alias("extras"))
            self.table.append(
                new_metrics.drop("declared", "extra_values").join(
                    extras, "source_seq", "left"
                ),
                commit,
            )

    def result(self) -> DataFrame:
        """Return the table's extra columns and their non-null row counts."""
        return self.table.describe_extras()
