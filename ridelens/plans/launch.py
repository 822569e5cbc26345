"""Helpers to run a job once on a directory of input tables, writing to a new output directory."""

from __future__ import annotations

import inspect
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.inputs import INPUT_SCHEMAS, input_paths
from ridelens.workspace import new_folder


def run_job(
    job: Callable[..., DataFrame], spark: SparkSession, folder: str
) -> DataFrame:
    """Run a batch job."""
    return job(spark, **_job_input_paths(job, spark, folder))


def run_stream(job_cls: type, spark: SparkSession, folder: str) -> DataFrame:
    """Run a streaming job until all available input is processed, and return the stored result."""
    return job_cls(spark, **_job_input_paths(job_cls, spark, folder)).catch_up()


def _job_input_paths(job: Callable, spark: SparkSession, folder: str) -> dict[str, str]:
    """Build the path and run id kwargs that ``job`` accepts. Its input parameters must be named after the tables."""
    run_dir = new_folder(spark, job.__name__)
    run_kwargs = {
        "output": f"{run_dir}/output",
        "checkpoint": f"{run_dir}/checkpoint",
        "run_id": uuid.uuid4().hex,
    }
    available_kwargs = input_paths(folder, *INPUT_SCHEMAS) | run_kwargs
    return {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
