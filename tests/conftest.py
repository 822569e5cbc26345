"""Shared fixtures, including a single Spark session for all tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ridelens.operators import skew
from ridelens.session import build_session
from ridelens.sources.inputs import input_paths
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables

# On small inputs the JVM's optimising compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with a half-hour offset and DST, to catch time zone dependence."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.retainedStages": "100000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def salt_small_tables():
    """Enable salting for small inputs so they use the same join plans as large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_SALTED_ROWS", 0)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at several scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> Path:
    """Return a directory containing the small, tie-heavy tables from :func:`generate_edge_case_tables`."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory that appends rows to the named inputs and builds a job resuming from the last checkpoint."""

    def make_job(job_class, **tables):
        write_tables(tmp_path, **tables)
        job_paths = {
            "output": f"{tmp_path}/out",
            "checkpoint": f"{tmp_path}/checkpoint",
        }
        return job_class(spark, **input_paths(str(tmp_path), *tables), **job_paths)

    return make_job


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits ``check`` to a thread pool for each selected case of a parametrized test.

    Small Spark jobs spend most of their time waiting on stages, so running them concurrently saves minutes.
    """
    with ThreadPoolExecutor(5) as pool:

        def submit_cases(test, check):
            cases = [
                item.callspec.params
                for item in request.session.items
                if item.function is test
            ]
            return {
                frozenset(case.values()): pool.submit(check, **case) for case in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)
