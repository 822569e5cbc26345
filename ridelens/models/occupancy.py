"""Trip occupancy prediction from route and time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import hour_of_day, is_weekend
from ridelens.functions.occupancy import occupancy
from ridelens.models.holdout import holdout_start
from ridelens.operators.skew import HotKeys
from ridelens.workspace import materialize

# Prior weights, in trips, for smoothing each level of the hierarchy toward its parent.
SLOT_PRIOR = 20
TYPE_PRIOR = 10
ROUTE_PRIOR = 1
ROUTE_SLOT_PRIOR = 8

_NUM_TIME_SLOTS = 48


@dataclass(frozen=True)
class OccupancyModel:
    """Hierarchical model: a baseline per time slot, plus an offset refined by type, route, then route and slot.

    A slot is an hour of a working day or of a weekend day. Where a level has few trips or none, its
    offset falls back to the parent level, so every trip gets a prediction.
    """

    slot_levels: list[float]
    types: DataFrame
    routes: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> OccupancyModel | None:
        """Fit the model on trips with positive capacity, or return ``None`` if there are none."""
        aggregates = materialize(
            trips.filter(F.col("capacity") > 0)
            .groupBy("transport_type", "route_id", _time_slot().alias("slot"))
            .agg(F.count("*").alias("trips"), F.sum(occupancy()).alias("total"))
        )
        slot_stats = {
            row.slot: row.evidence
            for row in aggregates.groupBy("slot").agg(_occupancy_stats()).collect()
        }
        if not slot_stats:
            return None
        mean = sum(stats.total for stats in slot_stats.values()) / sum(
            stats.trips for stats in slot_stats.values()
        )
        filled_stats = [
            slot_stats.get(slot, (0, 0.0)) for slot in range(_NUM_TIME_SLOTS)
        ]
        baselines = [
            (total + SLOT_PRIOR * mean) / (count + SLOT_PRIOR)
            for count, total in filled_stats
        ]

        residuals = aggregates.withColumn(
            "total", F.col("total") - F.col("trips") * F.get(F.lit(baselines), "slot")
        )
        per_slot = (
            residuals.groupBy("route_id", "slot")
            .agg(_occupancy_stats())
            .select("*", "evidence.*")
        )
        slot_map = F.map_from_entries(F.collect_list(F.struct("slot", "evidence")))
        return cls(
            baselines,
            materialize(
                residuals.groupBy("transport_type").agg(
                    _occupancy_stats().alias("of_type")
                )
            ),
            materialize(
                per_slot.groupBy("route_id").agg(
                    _occupancy_stats().alias("of_route"), slot_map.alias("of_slot")
                )
            ),
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_occupancy``, which depends only on a trip's time, type and route id."""
        with_type_stats = HotKeys.find(trips, ["transport_type"]).join(
            trips, self.types, "left"
        )
        with_all_stats = HotKeys.find(trips, ["route_id"]).join(
            with_type_stats, self.routes, "left"
        )
        offset = _smoothed_mean(F.col("of_type"), F.lit(0.0), TYPE_PRIOR)
        offset = _smoothed_mean(F.col("of_route"), offset, ROUTE_PRIOR)
        offset = _smoothed_mean(
            F.col("of_slot")[_time_slot()], offset, ROUTE_SLOT_PRIOR
        )
        prediction = F.get(F.lit(self.slot_levels), _time_slot()) + offset
        return with_all_stats.select(
            *trips.columns, prediction.alias("predicted_occupancy")
        )


def predict_trip_occupancy(trips: DataFrame) -> DataFrame:
    """Return actual and predicted occupancy for holdout trips with positive capacity, training on earlier dates."""
    cutoff = holdout_start(trips)
    model = OccupancyModel.fit(trips.filter(F.col("ts") < cutoff))
    holdout = trips.filter((F.col("ts") >= cutoff) & (F.col("capacity") > 0)).select(
        "seq", "ts", "transport_type", "route_id", occupancy().alias("actual_occupancy")
    )
    scored = (
        model.predict(holdout)
        if model
        else holdout.limit(0).withColumn("predicted_occupancy", F.lit(0.0))
    )
    return scored.select("seq", "actual_occupancy", "predicted_occupancy")


def _time_slot() -> Column:
    return hour_of_day() + 24 * is_weekend().cast("int")


def _occupancy_stats() -> Column:
    return F.struct(F.sum("trips").alias("trips"), F.sum("total").alias("total")).alias(
        "evidence"
    )


def _smoothed_mean(stats: Column, prior: Column, prior_weight: int) -> Column:
    total = F.coalesce(stats["total"], F.lit(0.0))
    trip_count = F.coalesce(stats["trips"], F.lit(0))
    return (total + prior_weight * prior) / (trip_count + prior_weight)
