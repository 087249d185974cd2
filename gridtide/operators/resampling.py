"""Hourly resampling of time series, and downsampling for charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from gridtide.functions.times import MINUTES_PER_HOUR, floor_time, time_bucket_index
from gridtide.operators.cleaning import REGION_KEY, REGION_DAY_KEY, select_numeric

_DENSIFY_CHUNK_HOURS = 365 * 24


def resample_hourly_last(
    wide: DataFrame, keys: Sequence[str] = REGION_DAY_KEY
) -> DataFrame:
    """Resample to one row per key and non-empty hour; ``time`` is the hour's start and ``n_rows`` its input row count.

    Each numeric column independently takes its last non-null value in the hour, so a row may mix 15-minute intervals.
    """
    metrics = select_numeric(wide.drop(*keys), keys=()).columns
    last_values = [
        max_by(name, when(col(name).isNotNull(), col("time"))).alias(name)
        for name in metrics
    ]
    by_hour = wide.groupBy(
        *keys, floor_time(col("time"), MINUTES_PER_HOUR).alias("_hour")
    )
    return by_hour.agg(count("*").alias("n_rows"), *last_values).withColumnRenamed(
        "_hour", "time"
    )


def densify_hours(hourly: DataFrame, keys: Sequence[str] = REGION_DAY_KEY) -> DataFrame:
    """Fill gaps in the output of :func:`resample_hourly_last` with hours that have null metrics and ``n_rows`` 0."""
    metrics = [name for name in hourly.columns if name not in (*keys, "time", "n_rows")]
    hour_index = time_bucket_index(col("time"), MINUTES_PER_HOUR)
    n_empty = coalesce(
        lead(hour_index).over(Window.partitionBy(*keys).orderBy("time"))
        - hour_index
        - 1,
        lit(0),
    )
    # A mistyped year can leave a gap of millions of hours, so explode each gap into chunks, then each chunk into hours.
    gaps = hourly.withColumn("_empty", n_empty.cast("int"))
    chunks = gaps.withColumn(
        "_from", explode(sequence(lit(0), "_empty", lit(_DENSIFY_CHUNK_HOURS)))
    )
    chunk_end = least("_empty", col("_from") + _DENSIFY_CHUNK_HOURS - 1)
    expanded = chunks.withColumn("_step", explode(sequence("_from", chunk_end)))
    is_original = col("_step") == 0
    return expanded.select(
        *keys,
        (col("time") + make_dt_interval(hours=col("_step"))).alias("time"),
        when(is_original, col("n_rows")).otherwise(0).alias("n_rows"),
        *(when(is_original, col(name)).alias(name) for name in metrics),
    )


def downsample(
    wide: DataFrame,
    metrics: Sequence[str],
    minutes: int = 6 * MINUTES_PER_HOUR,
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Keep each metric's first, last, minimum and maximum point per bucket, breaking ties by earliest time.

    A line through these four points covers the same range as one through all points (the M4 aggregation of
    Jugel et al., 2014).
    """

    def select_m4_points(metric: str) -> Column:
        time, value = col("time"), col(metric)
        point = struct(lit(metric).alias("metric"), time, value.alias("value"))
        valid_point = when(value.isNotNull(), point)
        min_point, max_point = (
            min_by(point, when(value.isNotNull(), struct(sort_value, time)))
            for sort_value in (value, -value)
        )
        return array_compact(
            array_distinct(
                array(F.min(valid_point), F.max(valid_point), min_point, max_point)
            )
        )

    buckets = wide.groupBy(
        *keys, floor_time(col("time"), minutes).alias("bucket_start")
    )
    points = buckets.agg(concat(*map(select_m4_points, metrics)).alias("points"))
    return points.select(*keys, "bucket_start", inline("points")).select(
        *keys, "metric", "time", "bucket_start", "value"
    )
