"""Final values of all metrics in the common metric row schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridelens.metrics.archive import Archive
from ridelens.metrics.names import Metric
from ridelens.metrics.rows import to_metric_row


def final_rows(metric: Metric, archive: Archive) -> DataFrame:
    """Return one metric's rows over the whole archive, excluding passenger totals with no matching route."""
    result = archive.result(metric)
    valid_df = (
        result.filter("matched") if metric is Metric.PASSENGERS_PER_ROUTE else result
    )
    return valid_df.select(to_metric_row(metric)).select("row.*")
