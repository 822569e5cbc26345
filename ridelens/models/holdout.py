"""Time-based train/test split that holds out the latest dates for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.clock import DAY, utc_date

HOLDOUT_DAYS = 7


def holdout_start(
    df: DataFrame, ts_col: str = "ts", num_days: int = HOLDOUT_DAYS
) -> Column:
    """Return the start of the latest ``num_days`` distinct UTC dates in ``df`` as a constant timestamp."""
    latest = (
        df.select(F.unix_date(utc_date(ts_col)).alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(num_days)
    )
    return F.timestamp_micros(F.lit(latest[-1].day * DAY if latest else 0))
