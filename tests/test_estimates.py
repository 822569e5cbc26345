"""Check sketch estimates against exact counts and evaluate models on held-out days."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.models import demand, occupancy, route_clusters
from ridelens.models.holdout import holdout_start
from ridelens.plans import models, reports
from ridelens.sources.inputs import read_inputs
from tests.builders import as_dataframe, make_trip
from tests.compare import assert_rows, collect_rows, run_sql


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def generated(request, data_root):
    return data_root / request.param


@pytest.fixture(params=["generated", "odd"])
def large_or_odd(request, data_root, odd_folder):
    return odd_folder if request.param == "odd" else data_root / "sf0.1"


def assert_close_counts(estimates, exact_counts):
    errors = np.abs(np.subtract(estimates, exact_counts))
    exact_counts = np.array(exact_counts)
    assert np.mean(errors <= np.maximum(0.05 * exact_counts, 2)) >= 0.99
    assert np.all(errors <= np.maximum(0.15 * exact_counts, 5))
    assert np.array_equal(np.array(estimates) == 0, exact_counts == 0)


def test_riders_per_route(spark, large_or_odd):
    *expected, exact_counts = zip(
        *collect_rows(run_sql(large_or_odd, "exact_riders_per_route"))
    )
    *actual, estimates = zip(
        *collect_rows(reports.approx_riders_per_route(spark, str(large_or_odd)))
    )
    assert actual == expected
    assert_close_counts(estimates, exact_counts)


def test_weekly_riders(spark, large_or_odd):
    *expected, exact_daily, exact_weekly = zip(
        *collect_rows(run_sql(large_or_odd, "exact_weekly_riders"))
    )
    *actual, approx_daily, approx_weekly = zip(
        *collect_rows(reports.approx_weekly_riders(spark, str(large_or_odd)))
    )
    assert actual == expected
    assert_close_counts(approx_daily, exact_daily)
    assert_close_counts(approx_weekly, exact_weekly)


def test_occupancy_quantiles(spark, large_or_odd):
    exact = dict(collect_rows(run_sql(large_or_odd, "sorted_operator_occupancies")))
    actual = collect_rows(reports.approx_occupancy_quantiles(spark, str(large_or_odd)))
    assert [row[:2] for row in actual] == [
        (name, len(values)) for name, values in exact.items()
    ]
    for name, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            low = max(1, math.floor((quantile - 0.005) * count))
            high = min(count, math.ceil((quantile + 0.005) * count))
            assert exact[name][low - 1] <= estimate <= exact[name][high - 1]


def compute_result_and_baseline_errors(result, baseline):
    """Return each table's prediction errors (last column minus the one before), asserting all but the last match."""
    result_rows = collect_rows(result)
    baseline_rows = collect_rows(baseline)
    assert [row[:-1] for row in result_rows] == [row[:-1] for row in baseline_rows]
    return [
        np.array([row[-1] - row[-2] for row in rows])
        for rows in (result_rows, baseline_rows)
    ]


def test_occupancy_predictions_beat_mean_baseline(spark, generated):
    result = models.predict_trip_occupancy(spark, str(generated))
    errors, baseline_errors = compute_result_and_baseline_errors(
        result, run_sql(generated, "mean_occupancy_prediction")
    )
    assert np.abs(errors).mean() <= 0.7 * np.abs(baseline_errors).mean()


def test_forecast_beats_flat_rate_baseline(spark, generated):
    result = models.forecast_hourly_trips(spark, str(generated)).toArrow()
    errors, baseline_errors = compute_result_and_baseline_errors(
        result, run_sql(generated, "flat_rate_forecast")
    )
    assert result["forecast_trips"].to_numpy().min() >= 0
    # A sparse week is dominated by noise, which no forecast can predict.
    is_dense = result["actual_trips"].to_numpy().sum() >= 2000
    assert (errors**2).sum() <= (0.75 if is_dense else 1.0) * (baseline_errors**2).sum()


def test_holdout_data_does_not_leak_into_training(spark, odd_folder):
    (trips,) = read_inputs(spark, str(odd_folder), "trips")
    is_held_out = F.col("ts") >= holdout_start(trips)
    zeroed_df = trips.withColumn(
        "current_passengers",
        F.when(is_held_out, 0).otherwise(F.col("current_passengers")),
    )
    predictions = [
        occupancy.predict_trip_occupancy(df).drop("actual_occupancy")
        for df in (trips, zeroed_df)
    ]
    assert_rows(predictions[0], collect_rows(predictions[1]))
    duplicated_df = trips.union(trips.filter(is_held_out))
    forecasts = [
        demand.forecast_hourly_trips(df).drop("actual_trips")
        for df in (trips, duplicated_df)
    ]
    assert_rows(forecasts[0], collect_rows(forecasts[1]))


def test_unseen_and_null_routes_get_a_prediction(spark):
    model = occupancy.OccupancyModel.fit(as_dataframe(spark, "trips", [make_trip(1)]))
    unseen_trips = [
        make_trip(2, route_id="new", transport_type="new"),
        make_trip(3, route_id=None, transport_type=None),
    ]
    assert collect_rows(
        model.predict(as_dataframe(spark, "trips", unseen_trips)), "predicted_occupancy"
    ) == [(50.0,), (50.0,)]


def test_clustering_beats_single_cluster_baseline(spark, generated):
    hours_by_route = dict(collect_rows(run_sql(generated, "route_trip_hours")))
    profiles = np.array(
        [
            np.bincount(hours, minlength=24) / len(hours)
            for hours in hours_by_route.values()
        ]
    )
    actual = collect_rows(models.cluster_routes_by_hours(spark, str(generated)))
    assert [row[:3] for row in actual] == list(
        zip(hours_by_route, map(len, hours_by_route.values()), profiles.argmax(axis=1))
    )

    clusters = np.array([row[3] for row in actual])
    distances = [row[4] for row in actual]
    assert set(clusters) <= {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert np.allclose(distances, ((profiles - centroids) ** 2).sum(axis=1))
    assert sum(distances) <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_fewer_profiles_than_clusters(spark):
    trips = as_dataframe(
        spark, "trips", [make_trip(seq, route_id=str(seq % 2)) for seq in range(40)]
    )
    assert_rows(
        route_clusters.cluster_routes_by_hours(trips),
        [("0", 20, 10, 0, 0.0), ("1", 20, 10, 0, 0.0)],
    )
