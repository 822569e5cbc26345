"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ridelens.plans.expected import expected_sql
from ridelens.sources.inputs import INPUT_SCHEMAS


def run_sql(input_dir: Path, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB over the tables in ``input_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = input_dir / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(expected_sql(query_name)).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    if columns:
        table = table.select(list(columns))
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = collect_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, query_name: str, input_dir: Path) -> None:
    """Assert that the columns, types and rows match the result of the reference SQL query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(input_dir, query_name)
    assert [
        (field.name, _normalize_type(field.type)) for field in actual_table.schema
    ] == [(field.name, _normalize_type(field.type)) for field in expected_table.schema]
    assert_rows(actual_table, collect_rows(expected_table))


@contextmanager
def records_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the records Spark has read from files since the context was entered."""
    sc = spark.sparkContext._jsc.sc()

    def count_input_records() -> int:
        sc.listenerBus().waitUntilEmpty()
        job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
        jobs = map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
        stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
        return sum(
            sc.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    first_job_id = sc.dagScheduler().numTotalJobs()
    yield count_input_records


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in (None if isinstance(x, float) else x for x in row)
        ]
        return exact_values, [x for x in row if isinstance(x, float)]

    return sorted(rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(dtype)
        else str(dtype).removeprefix("large_")
    )
