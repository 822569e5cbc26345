"""Spark helpers shared by the operators: text UDFs, model broadcasting and lookup joins."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from ridelens.llm.words import text_batch_slices
from ridelens.operators.skew import salted_join

#: Maximum row count for broadcasting a lookup table, assuming a few fixed-width columns.
MAX_BROADCAST_ROWS = 500_000

Value = TypeVar("Value")


def apply_text_udf(
    function: Callable[[pa.Array], object], text: Column | str, result_type: pa.DataType
) -> Column:
    """Apply ``function`` to a text column as an Arrow UDF, in batches of bounded size."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(function(texts[text_slice].fill_null("")), result_type)
            for text_slice in text_batch_slices(texts)
        ]
        return pa.chunked_array(chunks, result_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(
        apply_in_batches, from_arrow_type(result_type)
    ).asNondeterministic()(text)


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter that caches one copy per worker across tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_value


def row_struct(rows: DataFrame, without: Iterable[str] = ()) -> Column:
    """Pack the columns of ``rows``, except those in ``without``, into a struct to avoid name collisions."""
    columns = rows.drop(*without).columns
    return F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in columns])


def unused_column_name(rows: DataFrame) -> str:
    """Return a column name that does not exist in ``rows``."""
    return "_" * (max(map(len, rows.columns)) + 1)


def row_key(id_column: str, content: Column | str) -> Column:
    """Build a non-null key that distinguishes null or duplicate ids by content hash. Null ids sort last."""
    identifier = F.col(id_column)
    return F.struct(
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        F.xxhash64(content).alias("content"),
    )


def schema_with_id(rows: DataFrame, id_column: str, fields: str) -> StructType:
    """Build a schema with an ``id`` field of the same type as ``id_column``, followed by the DDL ``fields``."""
    return StructType(
        [
            StructField("id", rows.select(id_column).schema[0].dataType),
            *StructType.fromDDL(fields),
        ]
    )


def group_round_robin(
    rows: DataFrame, group_column: str, group_count: int
) -> GroupedData:
    """Group by an integer below ``group_count``, partitioning round-robin to avoid hash partitioning skew."""
    partition_count = min(
        group_count, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartitionById(partition_count, group_column).groupBy(group_column)


def join_lookup_table(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: list[str],
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join a narrow lookup table of known size. Broadcast it if it is small; otherwise salt the hot keys."""
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, row_count)
