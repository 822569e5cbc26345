"""Base class for streaming jobs, handling query startup and exactly-once micro-batch writes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from concurrent.futures import Future
from dataclasses import KW_ONLY, dataclass, field
from enum import Enum, auto
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelens.sources.files import AtomicFolder
from ridelens.sources.inputs import open_source
from ridelens.sources.metrics_table import MetricsTable
from ridelens.sources.tables import AppendTable, KeyedTable
from ridelens.workspace import cached, scratch_room

OUT_OF_ORDER_MESSAGE = (
    "The input does not arrive in seq order. Start anew with all files in one batch or with a copy made by "
    "replay_in_order, or set allow_disorder to go by the order of arrival."
)

_log = logging.getLogger(__name__)


class BatchStorageMode(Enum):
    """How a micro-batch is persisted for reuse across multiple writes."""

    #: Re-read the source, which is cheapest for a plain file scan.
    SCAN = auto()
    #: Cache the result of expensive stateless transformations. Lost partitions are recomputed.
    CACHED = auto()
    #: Materialize the batch to storage so it is fully evaluated exactly once, which Spark needs to commit its state.
    #: Caching is not enough: a self-join of a stateful batch misses the cache and re-runs the stateful operator.
    WRITTEN = auto()


@dataclass
class StreamJob(ABC):
    """A streaming job that writes results under ``output`` and keeps offsets and state under ``checkpoint``.

    Spark replays the last micro-batch after a failure. To make writes idempotent, each batch has a commit name
    built from the persistent query id and the batch id, and tables skip commits that they already contain.

    By default a batch reads all available input; ``files_per_batch`` limits it for file sources and
    ``messages_per_batch`` for Kafka. Row order within a batch does not matter. An order-dependent job fails
    if a later batch contains a lower ``seq``, unless ``allow_disorder`` is set, in which case batches are applied
    in arrival order. ``replay_in_order`` copies an archive into files ordered by ``seq``.
    """

    spark: SparkSession
    _: KW_ONLY
    output: str
    checkpoint: str
    files_per_batch: int | None = None
    messages_per_batch: int | None = None
    allow_disorder: bool = False
    #: The values of :meth:`measures` for the current batch.
    measured: dict[str, Any] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    output_mode: ClassVar[str] = "append"
    batch_form: ClassVar[BatchStorageMode] = BatchStorageMode.WRITTEN
    #: Whether batches must arrive in ascending ``seq`` order.
    needs_order: ClassVar[bool] = False

    @property
    @abstractmethod
    def table(self) -> AppendTable | KeyedTable | MetricsTable:
        """The job's output table."""

    def prepare(self) -> None:
        """Run any setup required before the first batch."""

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    def measures(self) -> dict[str, Column]:
        """Return aggregates to compute during materialization or the order check, saving a scan in :meth:`store`."""
        seq_bounds = (
            {"lowest_seq": F.min("seq"), "highest_seq": F.max("seq")}
            if self.needs_order
            else {}
        )
        return {"rows": F.count("*")} | seq_bounds

    @abstractmethod
    def store(self, batch: DataFrame, commit: str) -> None:
        """Write one micro-batch under the given commit name."""

    def result(self) -> DataFrame:
        """Return the output written so far."""
        return self.table.read()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If omitted, process the available input and stop."""
        self.prepare()
        writer = (
            self.updates()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query_id: Future[str] = Future()
        writer = writer.foreachBatch(
            lambda batch, batch_id: self._handle(batch, query_id.result(), batch_id)
        )
        query = writer.trigger(**trigger).start()
        query_id.set_result(query.id)
        return query

    def drain(self) -> None:
        """Process all available input, blocking until done."""
        self.start().awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.drain()
        return self.result()

    def follow(self, location: str, schema: StructType) -> DataFrame:
        """Read ``location`` as a stream with the given schema."""
        return open_source(
            self.spark, location, schema, self.files_per_batch, self.messages_per_batch
        ).stream()

    def _handle(self, batch: DataFrame, query_id: str, batch_id: int) -> None:
        commit = f"{query_id}-{batch_id:010d}"
        aggregates = self.measures()
        if self.needs_order:
            self.measured = dict(
                zip(aggregates, batch.agg(*aggregates.values()).first())
            )
            self._check_order(
                self.measured["lowest_seq"], self.measured["highest_seq"], batch_id
            )
        match self.batch_form:
            case BatchStorageMode.SCAN:
                self.store(batch, commit)
            case BatchStorageMode.CACHED:
                with cached(batch):
                    self.store(batch, commit)
            case BatchStorageMode.WRITTEN:
                with scratch_room(self.spark) as scratch:
                    materialized, values = scratch.measured(batch, *aggregates.values())
                    self.measured = dict(zip(aggregates, values))
                    _log.info(
                        "%s: batch %s has %d rows",
                        type(self).__name__,
                        commit,
                        self.measured["rows"],
                    )
                    if self.measured["rows"]:
                        self.store(materialized, commit)

    def _check_order(
        self, min_seq: int | None, max_seq: int | None, batch_id: int
    ) -> None:
        """Check the batch against the previous ``seq`` high-water mark, and save the new mark as a directory name."""
        marker_dir = f"{self.checkpoint}/highest_seq"
        high_water_marks = [
            int(name)
            for name in AtomicFolder(
                self.spark, f"{marker_dir}/{batch_id - 1}"
            ).names_backwards("*")
        ]
        if max_seq is not None:
            if (
                high_water_marks
                and min_seq < max(high_water_marks)
                and not self.allow_disorder
            ):
                raise ValueError(
                    f"seq {min_seq} came after seq {max(high_water_marks)}. {OUT_OF_ORDER_MESSAGE}"
                )
            high_water_marks.append(max_seq)
        if high_water_marks:
            AtomicFolder(
                self.spark, f"{marker_dir}/{batch_id}/{max(high_water_marks)}"
            ).create()
