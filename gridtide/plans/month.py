"""Monthly report built from the hourly history: available and missing dates, trends and single-day detail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridtide.feeds import POWER_METRICS
from gridtide.functions.times import parse_day_label
from gridtide.operators import calendar, trends
from gridtide.sources.inputs import read_table


def _load_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily trend, aggregating first so that each day label is parsed once per day, not once per hour."""
    hourly_df = read_table(spark, data_dir, "hourly_history")
    return calendar.with_date_from_label(
        trends.compute_daily_trend(hourly_df, ["region", "day_label"])
    )


def month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's available days, missing days, default day and daily renewable trend."""
    return trends.build_month_calendar(_load_daily_trend(spark, data_dir))


def month_report_day(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Return the hourly chart data for ``day`` (e.g. ``09-Apr-2025``), defaulting to each region's latest day."""
    hourly_df = calendar.with_date_from_label(
        read_table(spark, data_dir, "hourly_history"), [lit(day)] if day else None
    )
    day_detail_df = trends.get_day_detail(
        hourly_df, parse_day_label(lit(day)) if day else None
    )
    return day_detail_df.select(
        "region", "time", "date", "position", *POWER_METRICS, "renewable_ratio"
    )


def rolling_renewable_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day rolling averages of each region's daily renewable trend."""
    return trends.compute_rolling_trend(_load_daily_trend(spark, data_dir))


def daily_renewable_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly renewable ratio for each region and stored day."""
    return _load_daily_trend(spark, data_dir).select("region", "date", "avg_ratio")


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates available for reporting, with their labels."""
    return _load_daily_trend(spark, data_dir).select("region", "date", "day_label")


def rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hourly rows per region and day to identify incomplete days."""
    return _load_daily_trend(spark, data_dir).select("region", "date", "n_rows")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's earliest and latest stored date, comparing parsed dates rather than label strings."""
    return calendar.get_date_bounds(_load_daily_trend(spark, data_dir))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with no hourly rows between each region's earliest and latest date."""
    return calendar.find_missing_dates(_load_daily_trend(spark, data_dir))
