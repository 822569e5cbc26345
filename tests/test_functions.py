"""Check column expressions against Python's own arithmetic and date handling."""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ridelens.functions import clock, identifiers
from ridelens.functions.occupancy import rounded_occupancy
from tests.builders import as_dataframe, make_metric_id, make_trip
from tests.compare import assert_rows, collect_rows


def apply_column_function(spark, function, texts):
    df = spark.range(1).select(F.explode(F.lit(texts)).alias("text"))
    return df.select(function(F.col("text"))).toArrow().column(0).to_pylist()


def test_occupancy_rounds_half_away_from_zero(spark):
    counts = [*range(-40, 41), 201, -(2**31), 2**31 - 1]
    pairs = [
        (count, capacity)
        for count in counts
        for capacity in (1, 3, 32, 160, 4000, 20_000, 2**31 - 1)
    ]
    trips = as_dataframe(
        spark,
        "trips",
        [
            make_trip(0, current_passengers=count, capacity=capacity)
            for count, capacity in pairs
        ],
    )
    two_places = Decimal("0.01")
    expected = [
        (
            *pair,
            float(
                (Decimal(100 * pair[0]) / pair[1]).quantize(two_places, ROUND_HALF_UP)
            ),
        )
        for pair in pairs
    ]
    assert collect_rows(
        trips.select("current_passengers", "capacity", rounded_occupancy())
    ) == sorted(expected)


def test_time_functions_use_utc_before_1970_and_around_daylight_saving(spark):
    texts = [
        "1969-12-31T23:59:59.999999",
        "2024-03-10T02:30:00",
        "2024-11-03T04:15:00.500000",
        "2024-02-29T00:00:00",
    ]
    timestamps = [datetime.fromisoformat(f"{text}+00:00") for text in texts]
    text = clock.format_utc("ts")
    actual_df = as_dataframe(
        spark, "trips", [make_trip(0, ts=ts) for ts in timestamps]
    ).select(
        clock.hour_start(),
        clock.utc_date(),
        clock.hour_of_day(),
        clock.day_of_week(),
        text,
        clock.parse_utc(text),
    )
    truncated_timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    assert_rows(
        actual_df,
        [
            (
                ts.replace(minute=0, second=0),
                ts.date(),
                ts.hour,
                ts.isoweekday(),
                f"{ts:%F %T}",
                ts,
            )
            for ts in truncated_timestamps
        ],
    )


def test_parse_utc_returns_null_for_invalid_or_noncanonical_timestamps(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00.0",
    ]
    assert apply_column_function(spark, clock.parse_utc, invalid) == [None] * len(
        invalid
    )


def test_route_number_accepts_only_ascii_digits(spark):
    texts = ["17", "017", "9" * 18, "1" * 19, "17 ", "17\n", "-17", "", "١"]
    assert (
        apply_column_function(spark, identifiers.route_number, texts)
        == [17, 17, 10**18 - 1] + [None] * 6
    )


def test_uuids_are_canonical_and_deterministic(spark):
    valid_id = make_metric_id(1)
    assert apply_column_function(
        spark,
        identifiers.canonical_uuid,
        [valid_id.upper(), valid_id + "\n", valid_id[1:]],
    ) == [valid_id, None, None]
    first, repeated, other = apply_column_function(
        spark, identifiers.stable_uuid, ["a", "a", "b"]
    )
    assert first == repeated != other
    assert str(uuid.UUID(first)) == first and uuid.UUID(first).version == 3
