"""Column expressions for vehicle and network occupancy, as a percentage.

Metrics handle zero-capacity trips differently, so each definition has its own function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def occupancy(
    passengers_col: str = "current_passengers", capacity_col: str = "capacity"
) -> Column:
    """Return passengers as a percentage of capacity, or null if capacity is 0."""
    return F.try_divide(F.lit(100.0) * F.col(passengers_col), F.col(capacity_col))


def occupancy_or_zero(
    passengers_col: str = "current_passengers", capacity_col: str = "capacity"
) -> Column:
    """Return passengers as a percentage of capacity; 0 if capacity is 0 or less, and null if either input is null."""
    has_no_capacity = (F.col(capacity_col) <= 0) & F.col(passengers_col).isNotNull()
    return F.when(has_no_capacity, 0.0).otherwise(
        occupancy(passengers_col, capacity_col)
    )


def rounded_occupancy() -> Column:
    """Return trip occupancy rounded to two decimals (half away from zero), or null if capacity is 0 or less.

    Uses integer arithmetic because rounding a double would not detect ties exactly.
    """
    passengers = F.col("current_passengers").cast("long")
    capacity = F.col("capacity").cast("long")
    rounding_offset = F.when(passengers < 0, -capacity).otherwise(capacity)
    hundredths = F.call_function(
        "div", passengers * 20_000 + rounding_offset, capacity * 2
    )
    return F.when(capacity > 0, hundredths / 100.0)
