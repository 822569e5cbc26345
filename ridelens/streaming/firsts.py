"""Streaming deduplication by key. Seen keys are tracked in Spark's state store, so cost scales with batch size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.picks import first_per_key, union_all
from ridelens.streaming.job import OUT_OF_ORDER_MESSAGE

_MIN_ORDER = -(2**63)


@dataclass(frozen=True)
class StreamDeduplicator:
    """Keep the record with the lowest ``order`` for each non-null ``key``. Requires update output mode."""

    key: str
    order: str

    def announced(
        self,
        df: DataFrame,
        allow_out_of_order: bool,
        existing_df: DataFrame | None = None,
    ) -> DataFrame:
        """Union the stream ``df`` with a marker row for each key, emitted in the micro-batch where it is first seen.

        Keys in the stream ``existing_df`` are never treated as new. The query fails if a record has a lower
        ``order`` than the one already kept for its key. Set ``allow_out_of_order`` to keep the first arrival instead.
        """
        key_dfs = [
            df.select(self.key, self.order),
            *([existing_df.select(self.key)] if existing_df else []),
        ]
        arrival_order = F.struct(
            "_batch", F.coalesce(self.order, F.lit(_MIN_ORDER)).alias("order")
        )
        state_df = (
            union_all(key_dfs)
            .filter(F.col(self.key).isNotNull())
            .withColumn("_batch", F.current_timestamp())
            .groupBy(self.key)
            .agg(
                F.min(arrival_order).alias("first"),
                F.max("_batch").alias("last_batch"),
                F.min(self.order).alias("lowest"),
            )
        )
        is_new = (F.col("first._batch") == F.col("last_batch")) & (
            F.col("first.order") == F.col("lowest")
        )
        if not allow_out_of_order:
            is_new = F.when(
                F.col("lowest") < F.col("first.order"),
                F.raise_error(OUT_OF_ORDER_MESSAGE),
            ).otherwise(is_new)
        return union_all(
            [
                df,
                state_df.filter(is_new).select(
                    self.key, F.lit(True).alias("_is_notice")
                ),
            ]
        )

    def records(self, batch_df: DataFrame) -> DataFrame:
        """Return the records in a micro-batch from :meth:`announced`, excluding marker rows."""
        return batch_df.filter(F.col("_is_notice").isNull()).drop("_is_notice")

    def firsts(self, batch_df: DataFrame) -> DataFrame:
        """Return the first record for each new key in a micro-batch from :meth:`announced`."""
        keyed_df = self.records(batch_df).filter(F.col(self.key).isNotNull())
        new_keys_df = batch_df.filter("_is_notice").select(self.key)
        return first_per_key(keyed_df, [self.key], self.order).join(
            new_keys_df, self.key, "semi"
        )
