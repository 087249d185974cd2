"""Detect and interpolate gaps in a wide series, and measure the bias introduced by zero-filling them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    isnotnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from gridtide.functions.measures import percent_of_demand, renewable_percentage
from gridtide.functions.numbers import zero_if_null
from gridtide.functions.times import (
    MINUTES_PER_QUARTER_HOUR,
    quarter_hours_between,
    seconds_between,
)
from gridtide.operators.calendar import with_day_overlap
from gridtide.operators.cleaning import REGION_KEY, with_date

READING_INTERVAL = timedelta(minutes=MINUTES_PER_QUARTER_HOUR)


def _when_not_null(metric: str, value: Column) -> Column:
    return when(col(metric).isNotNull(), value)


def find_gaps(
    wide_df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Find consecutive non-null values of each metric that are over a quarter-hour apart, including across days.

    Rows are sorted within daily partitions. Only each day's first value needs to look further back, and
    it uses a window with one row per day.
    """
    day_window = Window.partitionBy(*keys, "date").orderBy("time")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time = col("time")
    metric_structs = [
        struct(
            _when_not_null(metric, lit(metric)).alias("metric"),
            F.max(_when_not_null(metric, time))
            .over(preceding_window)
            .alias("last_seen"),
            F.max(_when_not_null(metric, time)).over(full_day_window).alias("day_end"),
        )
        for metric in metrics
    ]
    last_seen = col("last_seen")
    next_seen = col("next_seen")
    is_gap = next_seen - last_seen > lit(READING_INTERVAL)
    candidates_df = (
        with_date(wide_df)
        .select(
            *keys,
            "date",
            time.alias("next_seen"),
            array(*metric_structs).alias("steps"),
        )
        .select(*keys, "date", "next_seen", inline_outer("steps"))
        .filter(col("metric").isNotNull() & (last_seen.isNull() | is_gap))
    )

    # Intraday gaps are already resolved and stay partitioned by date. Each day's first value goes to the null partition.
    boundary_window = Window.partitionBy(
        *keys, "metric", when(last_seen.isNotNull(), col("date"))
    ).orderBy("next_seen")
    resolved_df = candidates_df.withColumn(
        "last_seen", coalesce(last_seen, lag("day_end").over(boundary_window))
    )
    n_missing = quarter_hours_between(last_seen, next_seen)
    return resolved_df.filter(is_gap).select(
        *keys, "metric", "last_seen", "next_seen", n_missing.alias("n_missing")
    )


def interpolate_gaps(
    wide_df: DataFrame,
    metrics: Sequence[str],
    max_span: timedelta = timedelta(hours=2),
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Linearly interpolate nulls whose nearest non-null neighbours are at most ``max_span`` apart.

    ``n_filled`` counts the interpolated metrics in each row. Each day is processed independently, padded
    with copies of the rows within ``max_span`` of its boundaries.
    """
    time = col("time")
    max_interval = lit(max_span)
    padded_df = with_day_overlap(
        wide_df.select(*keys, "time", *metrics), max_span, max_span
    )
    padded_df = padded_df.withColumns(
        {f"{metric}_at": _when_not_null(metric, time) for metric in metrics}
    )
    day_window = Window.partitionBy(*keys, "date").orderBy("time")

    def get_neighbours(name: str) -> list[Column]:
        return [
            expr(f"{window_func}(`{name}`) IGNORE NULLS").over(day_window)
            for window_func in ("lag", "lead")
        ]

    def interpolate(metric: str) -> Column:
        start, end = get_neighbours(f"{metric}_at")
        before, after = get_neighbours(metric)
        estimate = before + (after - before) * try_divide(
            seconds_between(start, time), seconds_between(start, end)
        )
        return when(col(metric).isNull() & (end - start <= max_interval), estimate)

    interpolated_df = padded_df.withColumns(
        {f"{metric}_repair": interpolate(metric) for metric in metrics}
    )
    return interpolated_df.filter("is_own").select(
        *keys,
        "time",
        *(coalesce(metric, f"{metric}_repair").alias(metric) for metric in metrics),
        sum(isnotnull(f"{metric}_repair").cast("int") for metric in metrics).alias(
            "n_filled"
        ),
    )


def compare_zero_fill(
    wide_df: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Compare daily mean renewable share and CO2 before and after the zero-filling used by the emissions table."""
    share = renewable_percentage()
    # Average each case of the whole-day default and choose one after aggregating, to avoid shuffling the input rows.
    share_filled = (
        when(count("wind") == 0, avg(zero_if_null(percent_of_demand(col("solar")))))
        .when(count("solar") == 0, avg(zero_if_null(percent_of_demand(col("wind")))))
        .otherwise(avg(zero_if_null(share)))
    )
    grouped_by_day = with_date(wide_df).groupBy(*keys, "date")
    return grouped_by_day.agg(
        count("*").alias("n_rows"),
        count_if(share.isNull()).alias("n_share_gaps"),
        avg(share).alias("share_observed"),
        share_filled.alias("share_filled"),
        count_if(col("co2emission").isNull()).alias("n_co2_gaps"),
        avg("co2emission").alias("co2_observed"),
        avg(zero_if_null("co2emission")).alias("co2_filled"),
    )
