"""Daily aggregates and views of the hourly table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, lead, row_number, unix_date

from gridtide.functions.numbers import zero_if_null
from gridtide.functions.times import day_label
from gridtide.operators.calendar import fill_missing_dates, select_day_or_latest
from gridtide.operators.cleaning import REGION_KEY, REGION_DAY_KEY


def compute_daily_trend(
    hourly: DataFrame, keys: Sequence[str] = REGION_DAY_KEY
) -> DataFrame:
    """Compute ``n_rows`` and ``avg_ratio`` per day. The mean of the hourly ratios is not weighted by demand."""
    return hourly.groupBy(*keys).agg(
        count("*").alias("n_rows"), avg("renewable_ratio").alias("avg_ratio")
    )


def build_month_calendar(
    trend: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Fill and flag missing dates in :func:`compute_daily_trend` output, marking each key's last day as selected."""
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    return fill_missing_dates(trend, keys).select(
        *keys,
        "date",
        day_label(col("date")).alias("day_label"),
        zero_if_null("n_rows").alias("n_rows"),
        "is_missing",
        next_date.isNull().alias("is_selected"),
        "avg_ratio",
    )


def get_day_detail(
    hourly: DataFrame, day: Column | None = None, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Return the full rows for ``day`` (by default each key's latest day), with their ``position`` in time order."""
    position = row_number().over(Window.partitionBy(*keys, "date").orderBy("time"))
    return select_day_or_latest(hourly, day, keys).withColumn(
        "position", position.cast("long")
    )


def compute_rolling_trend(
    trend: DataFrame,
    window_sizes: Sequence[int] = (7, 30),
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Add a trailing moving average to :func:`compute_daily_trend` output for each window size, in calendar days.

    Days without a ratio are excluded from the mean and the count. They are not treated as 0 and do not extend the window.
    """
    calendar = fill_missing_dates(trend, keys).withColumn("_day", unix_date("date"))
    rolling_columns = []
    for window_size in window_sizes:
        trailing_window = (
            Window.partitionBy(*keys).orderBy("_day").rangeBetween(1 - window_size, 0)
        )
        rolling_columns.append(
            avg("avg_ratio").over(trailing_window).alias(f"avg_{window_size}d")
        )
        rolling_columns.append(
            count("avg_ratio")
            .over(trailing_window)
            .cast("int")
            .alias(f"n_days_{window_size}d")
        )
    return calendar.select(*keys, "date", "avg_ratio", *rolling_columns)
