"""Check named queries against their reference SQL on generated, edge-case and empty tables."""

from __future__ import annotations

import re

import pytest

from ridelens.plans.directory import named_queries
from ridelens.plans.expected import has_expected_sql
from ridelens.sources.inputs import INPUT_SCHEMAS
from tests.builders import write_tables
from tests.compare import assert_matches_sql

QUERIES = named_queries()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def outcomes(spark, run_ahead, data_root, odd_folder, tmp_path_factory):
    dataset_dirs = {
        "generated": data_root / "sf0.001",
        "odd": odd_folder,
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
        ),
    }

    def check_query(name, tables):
        result_df = QUERIES[name](spark, str(dataset_dirs[tables]))
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            get_executed_plan(result_df),
        )
        if has_expected_sql(name):
            assert_matches_sql(result_df, name, dataset_dirs[tables])
        else:
            assert (result_df.toArrow().num_rows == 0) == (tables == "empty")

    return run_ahead(test_query, check_query)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["generated", "odd", "empty"])
def test_query(outcomes, name, tables):
    outcomes[frozenset([name, tables])].result()


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_folder):
    assert "EqualTo(metrictype,TotalPassengersPerRoute)" in get_executed_plan(
        QUERIES["metrics_by_type"](spark, str(odd_folder))
    )
    read_schemas = re.findall(
        "ReadSchema: (.*)",
        get_executed_plan(QUERIES["running_leader"](spark, str(odd_folder))),
    )
    assert set(read_schemas) == {"struct<seq:bigint,passenger_name:string>"}
