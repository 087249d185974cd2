"""Pivot long-format readings into a wide series.

All feeds are pivoted together using conditional aggregation. This takes one shuffle, whereas pivoting each
feed and joining the results would take several, and the output schema never depends on the data.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, min_by, struct, when

from gridtide.feeds import FIELD_METRICS
from gridtide.functions.fields import (
    FieldMetrics,
    is_valid_reading,
    build_metric_conditions,
)

WIDE_KEY = ("region", "date", "time")


def pivot_first(
    readings: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = WIDE_KEY,
    field_metrics: FieldMetrics = FIELD_METRICS,
) -> DataFrame:
    """Pivot valid readings to one row per key, taking each metric's first value by ``order``."""
    # A single column allows hash aggregation; a struct forces sort-based aggregation.
    sort_key = col(order[0]) if len(order) == 1 else struct(*order)
    metrics = [
        min_by("value", when(condition, sort_key)).alias(metric)
        for metric, condition in build_metric_conditions(field_metrics).items()
    ]
    return readings.filter(is_valid_reading()).groupBy(*keys).agg(*metrics)


def pivot_mean(
    readings: DataFrame,
    keys: Sequence[str] = WIDE_KEY,
    field_metrics: FieldMetrics = FIELD_METRICS,
) -> DataFrame:
    """Pivot valid readings to one row per key, averaging each metric's values.

    ``n_readings`` counts the valid readings, including those of unknown fields.
    """
    metrics = [
        avg(when(condition, col("value"))).alias(metric)
        for metric, condition in build_metric_conditions(field_metrics).items()
    ]
    return (
        readings.filter(is_valid_reading())
        .groupBy(*keys)
        .agg(*metrics, count("*").alias("n_readings"))
    )


def outer_join_feeds(
    feed_dfs: Sequence[DataFrame], keys: Sequence[str] = WIDE_KEY
) -> DataFrame:
    """Combine wide-format feeds with a full outer join on ``keys``."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), feed_dfs)
