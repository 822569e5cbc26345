"""Tests for the CLI, run in-process against the test Spark session."""

from __future__ import annotations

import pytest

from ridelens.cli import main
from ridelens.schemas import TRIP
from ridelens.sources.metrics_table import MetricsTable
from tests.builders import as_dataframe, make_metric, make_metric_id
from tests.compare import assert_matches_sql, collect_rows


def test_query_prints_or_saves_results(spark, odd_folder, tmp_path, capsys):
    main(["query", "passenger_with_most_trips", "--tables", str(odd_folder)])
    assert "Ada" in capsys.readouterr().out
    main(
        [
            "query",
            "total_passengers",
            "--tables",
            str(odd_folder),
            "--save",
            f"{tmp_path}/totals",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/totals"), "total_passengers", odd_folder
    )


def test_stream_ingests_trips_published_by_job(spark, odd_folder, tmp_path):
    trips_path = f"{odd_folder}/trips.parquet"
    topic_path = f"{tmp_path}/topic"
    for _ in range(2):
        main(
            [
                "job",
                "publish_trips",
                "--trips",
                trips_path,
                "--output",
                topic_path,
                "--run-id",
                "monday",
            ]
        )
    path_args = [
        "--output",
        f"{tmp_path}/out",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(
        [
            "stream",
            "trip_ingest",
            "--trip-messages",
            topic_path,
            "--files-per-batch",
            "5",
            *path_args,
        ]
    )
    ingested_df = spark.read.parquet(f"{tmp_path}/out/trips")
    assert collect_rows(ingested_df, "seq", "ts", *TRIP.names) == collect_rows(
        spark.read.parquet(trips_path), "seq", "ts", *TRIP.names
    )


@pytest.mark.parametrize(
    ("filters", "found"),
    [
        ([], [1, 2]),
        (["--metric-type", "Trial"], [2]),
        (["--metric-id", make_metric_id(1).upper()], [1]),
    ],
)
def test_list_metrics_applies_filters(spark, tmp_path, capsys, filters, found):
    metrics_df = as_dataframe(
        spark, "metric_store", [make_metric(1), make_metric(2, metrictype="Trial")]
    )
    MetricsTable(spark, str(tmp_path)).create(metrics_df)
    main(["list_metrics", "--metrics-table", str(tmp_path), *filters])
    stdout = capsys.readouterr().out
    assert [n for n in (1, 2) if make_metric_id(n) in stdout] == found


def test_error_names_missing_path_argument(capsys):
    with pytest.raises(SystemExit):
        main(["job", "all_metrics", "--trips", "somewhere"])
    assert "--route-log" in capsys.readouterr().err
