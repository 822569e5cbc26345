"""Tests for write idempotency and failure handling in tables and topics."""

from __future__ import annotations

import uuid
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ridelens.jobs.metrics import export_metrics
from ridelens.schemas import MESSAGES, METRICS, ROUTE
from ridelens.sources import tables, topics
from ridelens.sources.database import DatabaseTable
from ridelens.sources.inputs import open_source, read_table
from ridelens.sources.metrics_table import MetricsTable
from ridelens.sources.tables import AppendTable, DailyTable, KeyedTable
from ridelens.workspace import materialize, shared_folder, written_out
from tests.builders import as_dataframe, utc_time, make_message, make_metric, make_route
from tests.compare import records_read, collect_rows


def create_key_value_df(spark, **values):
    entries = [F.lit(item) for pair in values.items() for item in pair]
    return spark.range(1).select(F.explode(F.create_map(*entries)))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "key string, value int")
    assert collect_rows(table.read()) == []
    with pytest.raises(Exception, match="planned failure"):
        table.append(
            create_key_value_df(spark, a=0).withColumn(
                "value", F.raise_error("planned failure").cast("int")
            ),
            "first",
        )
    for commit, value in [("first", 1), ("first", 2), ("007", 3)]:
        table.append(create_key_value_df(spark, a=value), commit)
    assert collect_rows(table.read_with_commit()) == [
        ("a", 1, "first"),
        ("a", 3, "007"),
    ]
    with pytest.raises(ValueError, match="commit name"):
        table.append(create_key_value_df(spark, a=4), "../elsewhere")


def test_upserts_survive_compaction_and_retries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.replace(create_key_value_df(spark, kept=0, changed=0), "initial")
    for step in [1, 2, 3, 3, 4]:
        table.upsert(
            create_key_value_df(spark, changed=step, **{f"new{step}": step}),
            f"step-{step}",
        )
        assert (
            dict(collect_rows(table.read(before=f"step-{step}")))["changed"] == step - 1
        )
    table.upsert(create_key_value_df(spark, changed=-1), "step-2")
    assert dict(collect_rows(table.read())) == {
        "kept": 0,
        "changed": 4,
        "new1": 1,
        "new2": 2,
        "new3": 3,
        "new4": 4,
    }
    assert not any(
        "initial" in path or "step-2" in path for path in table.read().inputFiles()
    )


def test_small_upserts_do_not_rewrite_large_snapshot_and_read_scans_it_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "CHANGES_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.replace(
        spark.range(20_000).selectExpr("CAST(id AS STRING) AS key", "0 AS value"),
        "initial",
    )
    for step in range(1, 7):
        table.upsert(
            create_key_value_df(spark, **{"0": step, str(step): -1}), f"step-{step}"
        )
    assert dict(collect_rows(table.read().filter("value <> 0"))) == {
        "0": 6
    } | dict.fromkeys("123456", -1)
    assert dict(collect_rows(table.read(before="step-6").filter("value > 0"))) == {
        "0": 5
    }
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1
    with records_read(spark) as get_read_count:
        assert table.read().count() == 20_000
    assert get_read_count() < 21_000


def test_extra_fields_beyond_first_thousand_become_columns(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path)).create()
    extra_fields_df = spark.range(1001).selectExpr(
        "'f' || id AS column_name", "'int32' AS declared_type", "id AS first_seq"
    )
    table.extra_fields.append(extra_fields_df, "one")
    table.append(
        as_dataframe(spark, "metric_store", [make_metric(1)]).withColumn(
            "extras", F.expr("map('f1000', '7')")
        ),
        "one",
    )
    assert collect_rows(table.read_with_extras(), "f0", "f1000", "unfit_extras") == [
        (None, 7, [])
    ]


def test_upsert_ignores_stale_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], newest_by=["value"]
    )
    table.replace(create_key_value_df(spark, a=5, b=5), "initial")
    table.upsert(create_key_value_df(spark, a=4, b=6), "later")
    assert collect_rows(table.read()) == [("a", 5), ("b", 6)]


def test_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "key string, day date", "day")
    for days_by_key in [{"old": 0, "gone": 1}, {"new": 1}, {"new": 1}]:
        table.replace_dates(
            create_key_value_df(spark, **days_by_key).withColumn(
                "day", F.date_from_unix_date("value")
            )
        )
    assert collect_rows(table.read()) == [
        ("new", date(1970, 1, 2)),
        ("old", date(1970, 1, 1)),
    ]


def test_new_metrics_table_exposes_schema_to_parquet_readers(spark, tmp_path):
    MetricsTable(spark, str(tmp_path)).create().create()
    assert spark.read.parquet(str(tmp_path)).columns[:8] == METRICS.names


def test_read_by_metric_type_prunes_partitions(spark, tmp_path):
    metrics = [
        make_metric(1),
        make_metric(2, metrictype=""),
        make_metric(3, metrictype="AvailableSeatsPerRoute"),
    ]
    table = MetricsTable(spark, str(tmp_path)).create(
        as_dataframe(spark, "metric_store", metrics)
    )
    for path in tmp_path.glob("*/family=AvailableSeatsPerRoute/*.parquet"):
        # Deliberately corrupt the file so any scan that opens it fails.
        path.write_bytes(b"not Parquet")
    assert collect_rows(table.read("TotalPassengersPerRoute"), "metricid") == [
        (metrics[0]["metricid"],)
    ]
    assert collect_rows(table.read(""), "metricid") == [(metrics[1]["metricid"],)]


def test_messages_without_seq_are_ordered_after_existing_messages(spark, tmp_path):
    topic = topics.open_topic(spark, str(tmp_path))
    for key in ["first", "second", "second"]:
        topic.publish(
            spark.range(2).select(
                F.lit(key).alias("msg_key"), F.lit("{}").alias("msg_value")
            ),
            key,
        )
    assert [key for _, key in collect_rows(topic.read(), "seq", "msg_key")] == [
        "first",
        "first",
        "second",
        "second",
    ]


def test_kafka_records_preserve_seq_or_derive_it_from_offset(spark):
    assert topics.open_topic(
        spark, "kafka://one:9092,two:9092/Trips"
    ) == topics.KafkaTopic(spark, "one:9092,two:9092", "Trips")
    sent_df = as_dataframe(spark, "trip_messages", [make_message(7, None, msg_key="1")])
    broker_fields = {
        "offset": F.lit(2),
        "partition": F.lit(3),
        "timestamp": F.lit(utc_time("10:00")),
    }
    for messages_df, expected_seq in [
        (sent_df, 7),
        (sent_df.drop("seq"), 2 * topics.MAX_KAFKA_PARTITIONS + 3),
    ]:
        received_df = topics.from_kafka_records(
            topics.to_kafka_records(messages_df, "run").withColumns(broker_fields)
        )
        assert collect_rows(received_df) == [
            (expected_seq, utc_time("10:00"), "1", None)
        ]


@pytest.fixture
def database_url():
    """Return the JDBC URL of an embedded in-memory Derby database, which needs no server or port."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_route_catalog_round_trips_through_jdbc(spark, database_url):
    catalog_df = as_dataframe(
        spark, "route_catalog", [make_route(route_id) for route_id in (-5, 1, 2, 2**40)]
    )
    DatabaseTable(spark, f"{database_url}#routes").insert_missing(catalog_df)
    assert collect_rows(
        read_table(spark, f"{database_url}#routes", ROUTE)
    ) == collect_rows(catalog_df)


def test_export_metrics_adds_only_new_rows_and_columns(spark, tmp_path, database_url):
    table = MetricsTable(spark, str(tmp_path)).create(
        as_dataframe(spark, "metric_store", [make_metric(n) for n in range(40)])
    )
    export_kwargs = {
        "metrics_table": str(tmp_path),
        "output": f"{database_url}#metrics",
    }
    export_metrics(spark, **export_kwargs)
    table.extra_fields.append(
        spark.sql("SELECT 'doors' column_name, 'int32' declared_type, 1 first_seq"),
        "later",
    )
    extras_map = F.create_map(F.lit("doors"), F.lit("3"))
    table.append(
        as_dataframe(spark, "metric_store", [make_metric(40)]).withColumn(
            "extras", extras_map
        ),
        "later",
    )
    assert collect_rows(export_metrics(spark, **export_kwargs)) == collect_rows(
        table.read()
    )
    assert collect_rows(
        spark.read.jdbc(database_url, "metrics").filter("doors IS NOT NULL"),
        "value",
        "doors",
    ) == [(1.0, 3)]


def test_export_metrics_logs_invalid_rows_and_preserves_uncastable_extras(
    spark, tmp_path, database_url, caplog
):
    invalid_metrics = [
        make_metric(1, metricid="x"),
        make_metric(2, metricvalue=float("nan")),
        make_metric(3, operatorname="x" * 256),
    ]
    table = MetricsTable(spark, str(tmp_path)).create(
        as_dataframe(spark, "metric_store", invalid_metrics)
    )
    table.extra_fields.append(
        spark.sql("SELECT 'doors' column_name, 'int32' declared_type, 1 first_seq"),
        "later",
    )
    table.append(
        as_dataframe(spark, "metric_store", [make_metric(4)]).selectExpr(
            "*", "map('doors', 'many') extras"
        ),
        "later",
    )
    export_metrics(spark, metrics_table=str(tmp_path), output=f"{database_url}#metrics")
    assert collect_rows(
        spark.read.jdbc(database_url, "metrics"), "doors", "unfit_extras"
    ) == [(None, '{"doors":"many"}')]
    assert caplog.text.count("1 rows of") == 3


def test_kafka_source_sets_max_offsets_per_trigger(spark):
    source = open_source(
        spark, "kafka://one:9092/Trips", MESSAGES, messages_per_batch=500
    )
    assert source.stream_options["maxOffsetsPerTrigger"] == "500"


def test_written_out_cleans_up_only_its_own_directory(spark):
    other_df = materialize(spark.range(2))
    with written_out(spark.range(3), spark) as df:
        assert df.count() == 3
        temp_dir = df.inputFiles()[0].rpartition("/")[0]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        spark.read.parquet(temp_dir)
    assert other_df.count() == 2


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_folder(make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session({}))
