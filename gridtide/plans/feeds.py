"""Wide tables built from each feed's latest responses, without filling defaults or dropping incomplete days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtide.feeds import FIELD_METRICS
from gridtide.operators.pivots import pivot_mean
from gridtide.operators.responses import current_readings, decode_responses
from gridtide.sources.inputs import read_responses


def build_feed_table(responses_df: DataFrame, *feeds: str) -> DataFrame:
    """Pivot the latest valid responses for ``feeds`` into one row per region, request date and time.

    Duplicate readings are averaged. Other feeds are filtered out before their response bodies are parsed.
    """
    readings_df = current_readings(
        decode_responses(responses_df.filter(col("feed").isin(*feeds))),
        feeds,
        complete=False,
    )
    return pivot_mean(
        readings_df, field_metrics={feed: FIELD_METRICS[feed] for feed in feeds}
    ).drop("n_readings")


def feed_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind and solar generation from the latest valid responses."""
    return build_feed_table(read_responses(spark, data_dir), "generation")


def feed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return system demand from the latest valid responses."""
    return build_feed_table(read_responses(spark, data_dir), "demand")


def feed_interconnection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-interconnector and net flows from the latest valid responses."""
    return build_feed_table(read_responses(spark, data_dir), "interconnection")


def feed_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CO2 emissions from the latest valid responses."""
    return build_feed_table(read_responses(spark, data_dir), "co2")


def aligned_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all four feeds into one wide table, including days that the daily loads skip due to a missing feed."""
    return build_feed_table(read_responses(spark, data_dir), *FIELD_METRICS)
