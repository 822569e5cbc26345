"""Check that skew-resistant operators match reference implementations and distribute hot keys."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.operators import matching, skew
from ridelens.operators.asof import as_of_join
from ridelens.operators.skew import SLICE_COLUMN, HotKeys, Sample, RangeSlicer
from ridelens.operators.timeline import (
    Timeline,
    running_max,
    running_min,
    running_count,
    total,
)
from tests.builders import as_dataframe, utc_time, make_route_record, make_trip
from tests.compare import assert_rows, records_read, collect_rows

EXTREME_SEQS = [-(2**63), -(2**53) - 1, 2**53, 2**53 + 1, 2**63 - 1]


def create_series_df(spark, rows):
    schema = pa.schema({"key": pa.string(), "seq": pa.int64(), "value": pa.int64()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[1]):
        groups[row[0]].append(row)
    return groups.values()


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    seqs = rng.sample(range(10**6), 3000) + EXTREME_SEQS
    return [
        (
            rng.choice(["hot", None, f"cold{rng.randrange(300)}"]),
            seq,
            rng.randint(-9, 9),
        )
        for seq in seqs
    ]


def test_running_aggregates_span_slices(spark, skewed):
    timeline = Timeline.of(create_series_df(spark, skewed), ["key"])
    assert len(timeline.slices.cuts) > 20
    result = timeline.running(
        count=running_count(), sum=total("value"), low=running_min("value")
    ).running(peak=running_max("sum"))
    expected = []
    for rows in group_by_key(skewed):
        values = [value for _, _, value in rows]
        sums = list(accumulate(values))
        running_aggregates = zip(
            range(1, len(rows) + 1),
            sums,
            accumulate(values, min),
            accumulate(sums, max),
        )
        expected += [
            row + aggregates for row, aggregates in zip(rows, running_aggregates)
        ]
    assert_rows(result.rows, expected)


def test_running_peak_equals_max_running_total(spark, skewed):
    rows_with_nulls = [
        (key, seq, None if seq < 10**5 or seq % 3 == 0 else value)
        for key, seq, value in skewed
    ]
    timeline = Timeline.of(create_series_df(spark, rows_with_nulls), ["key"])
    chained = timeline.running(sum=total("value")).running(peak=running_max("sum"))
    assert_rows(
        timeline.running_with_peak("peak", "sum", sum=total("value")).rows,
        collect_rows(chained.rows),
    )


def test_gathered_timeline_scans_input_once(spark, skewed, tmp_path):
    create_series_df(spark, skewed).write.parquet(f"{tmp_path}/rows")
    timeline = Timeline.of(spark.read.parquet(f"{tmp_path}/rows"))
    min_aggregate = running_min(F.struct("value", "seq", "key"))
    expected = collect_rows(timeline.running(low=min_aggregate).rows, "seq", "low.seq")
    with records_read(spark) as get_read_count:
        assert (
            collect_rows(
                timeline.gathered("value", "seq", "key")
                .running(low=min_aggregate)
                .rows,
                "seq",
                "low.seq",
            )
            == expected
        )
    assert get_read_count() == len(skewed)
    assert timeline.gathered("value", "seq") is timeline


def test_lag_and_lead_span_slices(spark, skewed):
    result_df = (
        Timeline.of(create_series_df(spark, skewed), ["key"])
        .with_previous("value")
        .with_next()
        .rows
    )
    expected = []
    for rows in group_by_key(skewed):
        _, seqs, values = zip(*rows)
        expected += zip(seqs, [None, *values], [*seqs[1:], None])
    assert_rows(
        result_df.select("seq", "previous.value", F.col("next.seq").alias("next_seq")),
        expected,
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(st.integers(-5, 5), min_size=1, max_size=40),
    cuts=st.sets(st.integers(-1, 41), max_size=10),
)
def test_peak_total_is_independent_of_slice_boundaries(spark, values, cuts):
    slicer = RangeSlicer([], ["seq"], [(cut,) for cut in sorted(cuts)])
    df = create_series_df(
        spark, [(None, seq, value) for seq, value in enumerate(values)]
    )
    assert_rows(
        Timeline(slicer.assign(df), slicer).peak_total("value"),
        [(sum(values), max(accumulate(values)))],
    )


def test_slicer_splits_hot_key_with_identical_timestamps(spark):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(60_000).select(
        F.when(is_hot, -1).otherwise(F.col("id")).alias("key"),
        F.timestamp_seconds(F.when(is_hot, 0).otherwise(F.col("id"))).alias("ts"),
        F.col("id").alias("seq"),
    )
    slice_sizes_df = (
        RangeSlicer.plan(df, ["key"], ["ts", "seq"])
        .assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 3000


def test_slicer_preserves_order_beyond_double_precision(spark):
    df = spark.range(2000).select(
        (F.col("id") + 2**60).alias("at"), (-F.col("id")).alias("seq")
    )
    timeline = Timeline.of(df, order=["at", "seq"])
    assert timeline.sliced.select(SLICE_COLUMN).distinct().count() > 20
    assert (
        timeline.running(place=running_count())
        .rows.filter(F.col("place") != 1 - F.col("seq"))
        .isEmpty()
    )


def test_slicer_splits_rows_with_sentinel_timestamp(spark):
    sentinel_ts = F.lit("9999-12-31 00:00:00").cast("timestamp")
    df = spark.range(20_000).select(
        F.lit("hot").alias("key"), sentinel_ts.alias("ts"), F.col("id").alias("seq")
    )
    slice_sizes_df = (
        RangeSlicer.plan(df, ["key"], ["ts", "seq"])
        .assign(df)
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2000


def test_slicer_handles_boundaries_beyond_double_precision(spark):
    rng = random.Random(4)

    def random_int64():
        return rng.randrange(-(2**63), 2**63)

    boundaries = sorted(
        (random_int64(), random_int64(), random_int64()) for _ in range(3000)
    )
    rows = [
        (*boundary[:prefix_len], *[random_int64() for _ in range(3 - prefix_len)])
        for boundary in boundaries[::10]
        for prefix_len in range(4)
    ]
    sliced_df = RangeSlicer([], ["a", "b", "c"], boundaries).assign(
        spark.createDataFrame(rows, "a long, b long, c long")
    )
    assert_rows(sliced_df, [(*row, bisect_right(boundaries, row)) for row in rows])


def test_every_hot_key_is_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
    df = spark.range(40_000).select((F.col("id") % 400).alias("key"), "id")
    hot_keys = HotKeys.find(df, ["key"])
    assert len(hot_keys.shards) == 400
    assert hot_keys.join(df, spark.range(300).toDF("key")).count() == 30_000


def test_as_of_join_selects_latest_version_at_or_before_event_time(spark):
    rng = random.Random(2)

    def random_ts_and_key(seq):
        return {
            "ts": utc_time(f"10:{rng.randrange(6)}"),
            "msg_key": rng.choice(["1", "1", str(seq % 40), None]),
        }

    trips = [make_trip(seq, **random_ts_and_key(seq)) for seq in range(600)]
    route_log = [
        make_route_record(seq, 1, **random_ts_and_key(seq)) for seq in range(150)
    ]

    def get_expected_route_seq(trip):
        candidates = [
            route
            for route in route_log
            if route["msg_key"] == trip["msg_key"] and route["ts"] <= trip["ts"]
        ]
        return (
            max(candidates, key=lambda route: (route["ts"], route["seq"]))["seq"]
            if candidates and trip["msg_key"]
            else None
        )

    joined_df = as_of_join(
        as_dataframe(spark, "trips", trips),
        as_dataframe(spark, "route_log", route_log),
        "msg_key",
        "route",
    )
    assert_rows(
        joined_df.select("seq", F.col("route.seq").alias("found")),
        [(trip["seq"], get_expected_route_seq(trip)) for trip in trips],
    )


def test_as_of_join_forward_fills_across_slices_in_single_scan(spark, tmp_path):
    trips = [
        make_trip(
            seq,
            ts=utc_time(f"10:{seq // 4}"),
            msg_key=["1", "2", "unlogged", None][seq % 4],
        )
        for seq in range(4000)
    ]
    version_starts = {0: ("1", 200), 1: ("1", 700), 2: ("2", 0), 3: (None, 0)}
    route_log = [
        make_route_record(seq, 1, msg_key=key, ts=utc_time(f"10:{minute}"))
        for seq, (key, minute) in version_starts.items()
    ]
    as_dataframe(spark, "trips", trips).write.parquet(f"{tmp_path}/trips")
    trips_df = spark.read.parquet(f"{tmp_path}/trips")
    sample = Sample.draw(trips_df, [["msg_key"]], ["ts", "seq"])

    def get_expected_route_seq(trip):
        candidate_seqs = [
            route["seq"]
            for route in route_log
            if route["msg_key"] == trip["msg_key"] and route["ts"] <= trip["ts"]
        ]
        return max(candidate_seqs) if candidate_seqs and trip["msg_key"] else None

    with records_read(spark) as get_read_count:
        joined_df = as_of_join(
            trips_df,
            as_dataframe(spark, "route_log", route_log),
            "msg_key",
            "route",
            like=sample,
        )
        result_df = joined_df.select("seq", F.col("route.seq").alias("found"))
        assert_rows(
            result_df, [(trip["seq"], get_expected_route_seq(trip)) for trip in trips]
        )
    assert get_read_count() == len(trips)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    skewed_df = create_series_df(spark, skewed).repartition(5, "seq")
    lookup_df = create_series_df(
        spark, [(key, 0, 1) for key in ("hot", "cold1", "absent", None)]
    ).toDF("key", "zero", "one")
    hot_keys = HotKeys.find(skewed_df, ["key"])
    assert len(hot_keys.shards) == 2
    assert_rows(
        hot_keys.join(skewed_df, lookup_df, how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_prefilter_respects_broadcast_key_limit(spark, monkeypatch):
    df, keys_df = spark.range(100), spark.range(3)
    assert matching.prefilter_by_keys(df, "id", keys_df).count() == 3
    monkeypatch.setattr(matching, "MAX_BROADCAST_KEYS", 2)
    assert matching.prefilter_by_keys(df, "id", keys_df) is df
