"""Sustainability scores, gauges and chart series computed from the stored emissions history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode

from gridtide import defaults
from gridtide.feeds import EMISSIONS_METRICS
from gridtide.functions.numbers import zero_if_null, parse_number
from gridtide.operators import gauges, scoring
from gridtide.operators.calendar import filter_day
from gridtide.operators.cleaning import REGION_KEY, REGION_DAY_KEY
from gridtide.operators.ordering import get_earliest_rows
from gridtide.operators.payloads import SCORE_SERIES, build_daily_series
from gridtide.sources.exports import read_json_documents, write_json_documents
from gridtide.sources.inputs import read_history, read_table
from gridtide.sources.warehouse import Warehouse

SCORE_DOCUMENT_SCHEMA = (
    "region string, date date, time array<string>, sustainability array<double>"
)


def sustainability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each 15-minute interval from 0 to 100, normalized against its region's full history."""
    scored_df = scoring.with_scores(read_history(spark, data_dir))
    return scored_df.select("row_id", "region", "time", *scoring.SCORE_COLUMNS)


def scored_day(
    spark: SparkSession, data_dir: str, day: str | None = defaults.DASHBOARD_DAY
) -> DataFrame:
    """Return the rows for ``day`` (``yyyy-MM-dd``) in time order, scored against the full history.

    If ``day`` is None or empty, all days are returned. A malformed ``day`` returns no rows.
    """
    scored_df = scoring.score_day(read_history(spark, data_dir), day)
    return scored_df.select(
        "row_id",
        "region",
        "time",
        "position",
        *EMISSIONS_METRICS,
        "renewable_percentage",
        "sustainability",
    )


def _load_scored_history(
    spark: SparkSession, data_dir: str, day: str | None
) -> DataFrame:
    history_df = read_history(spark, data_dir)
    return scoring.with_scores(filter_day(history_df, day), history_df)


def dashboard_series(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Build each region's reading series, score series and latest score for ``day`` (default: every day)."""
    return build_daily_series(_load_scored_history(spark, data_dir, day))


def score_series_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write one JSON score document per region for ``day`` (default: every day), then read back and explode them.

    Every run overwrites all documents, because a new minimum or maximum rescales historical scores.
    """
    output_path = Warehouse.at(spark, output_dir).path("score_series")
    documents_df = build_daily_series(
        _load_scored_history(spark, data_dir, day), SCORE_SERIES
    )
    write_json_documents(documents_df.drop("latest_sustainability"), output_path)
    elements = posexplode(arrays_zip("time", "sustainability")).alias(
        "index", "element"
    )
    exploded_df = read_json_documents(spark, output_path, SCORE_DOCUMENT_SCHEMA).select(
        *REGION_DAY_KEY, elements
    )
    return exploded_df.select(
        *REGION_DAY_KEY,
        (col("index") + 1).cast("long").alias("position"),
        col("element.time").alias("time_label"),
        "element.sustainability",
    )


def dashboard_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Write one full JSON dashboard document per region for ``day`` (default: every day) and read them back."""
    output_path = Warehouse.at(spark, output_dir).path("dashboards")
    documents_df = dashboard_series(spark, data_dir, day)
    write_json_documents(documents_df, output_path)
    return read_json_documents(spark, output_path, documents_df.schema.toDDL())


def score_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's normalization bounds: maximum CO2, and minimum and maximum raw score."""
    return scoring.score_scale(read_history(spark, data_dir))


def latest_score(
    spark: SparkSession, data_dir: str, day: str | None = None
) -> DataFrame:
    """Return each region's latest score for ``day`` (``yyyy-MM-dd``) or overall, or 0 if its rows have no score."""
    return scoring.get_latest_scores(_load_scored_history(spark, data_dir, day))


def daily_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gauge for each region and day: latest score, colour band and label."""
    return gauges.compute_daily_gauges(read_history(spark, data_dir))


def gauge_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's point-in-time gauge with its restated value after rescaling by later extremes."""
    return gauges.compute_restated_gauges(read_history(spark, data_dir))


def pooled_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all regions on a shared scale and rank them within each day."""
    return scoring.rank_regions(
        scoring.with_scores(read_history(spark, data_dir), keys=())
    )


def earliest_readings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return each region's earliest ``n`` rows with the stored and served (parsed) wind values, for spot checks."""
    history_df = read_table(spark, data_dir, "emissions_history")
    return get_earliest_rows(history_df, n, REGION_KEY, scoring.ROW_ORDER).select(
        "region",
        "position",
        "row_id",
        "time",
        col("wind").alias("stored_wind"),
        zero_if_null(parse_number(col("wind"))).alias("served_wind"),
    )
