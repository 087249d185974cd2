"""Dashboard views over the warehouse tables written by the load and backfill jobs."""

import hashlib
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date

from gridtide.functions.times import to_calendar_date
from gridtide.operators import gauges, scoring, trends
from gridtide.operators.calendar import filter_day
from gridtide.operators.cleaning import REGION_KEY, REGION_DAY_KEY
from gridtide.operators.ordering import get_latest_rows, sort_by_time
from gridtide.operators.payloads import SCORE_SERIES, build_daily_series
from gridtide.plans.backfill import get_hourly_table
from gridtide.plans.loads import EMISSIONS_LOAD, RATIOS_LOAD
from gridtide.plans.series import LATEST_ROW_LIMIT
from gridtide.sources import files
from gridtide.sources.warehouse import Warehouse


def _load_history(warehouse: Warehouse) -> DataFrame:
    """Read the emissions table. Midnight can appear under two request dates, so the date is the tiebreaker."""
    return (
        EMISSIONS_LOAD.table(warehouse)
        .read()
        .withColumn("row_id", unix_date("date").cast("long"))
    )


def _kept(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return a summary of ``source_df``, cached under ``name`` and recomputed only when its input files change."""
    spark = warehouse.spark
    metadata_path = warehouse.path(f"{name}/_source.json")
    fingerprint = {
        "files": hashlib.sha256(
            "\n".join(sorted(source_df.inputFiles())).encode()
        ).hexdigest()
    }
    if files.read_json_metadata(spark, metadata_path) != fingerprint:
        warehouse.save(name, summarise(source_df))
        files.write_json_metadata(spark, metadata_path, fingerprint)
    return spark.read.parquet(warehouse.path(name))


def _days_by_date(history: DataFrame) -> DataFrame:
    """Map each request date to the calendar days it covers. A response may run past midnight or be misdated."""
    return history.select("date", to_calendar_date(col("time")).alias("day")).distinct()


def _load_scored_history(warehouse: Warehouse, day: date | None) -> DataFrame:
    """Read and score the history. Only the first view after a load does a full scan; later ones prune by ``day``."""
    history = _load_history(warehouse)
    scale_df = _kept(warehouse, "emissions_scales", history, scoring.score_scale)
    if day:
        request_dates_df = _kept(
            warehouse, "emissions_days", history, _days_by_date
        ).filter(col("day") == day)
        history = filter_day(
            history.filter(
                col("date").isin([row.date for row in request_dates_df.collect()])
            ),
            str(day),
        )
    return scoring.with_scores_from_scale(history, scale_df)


def scores(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return the quarter-hour rows for ``day``, or for all days, scored against the whole table."""
    return sort_by_time(_load_scored_history(warehouse, day).drop("row_id"))


def dashboard(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return the chart series and latest score for ``day``, or for each day."""
    return build_daily_series(_load_scored_history(warehouse, day)).orderBy(
        *REGION_DAY_KEY
    )


def score_series(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return only the score series for ``day``, or for each day."""
    return (
        build_daily_series(_load_scored_history(warehouse, day), SCORE_SERIES)
        .drop("latest_sustainability")
        .orderBy(*REGION_DAY_KEY)
    )


def gauge(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return the gauge for ``day``, or for each day."""
    gauges_df = gauges.compute_daily_gauges(_load_history(warehouse))
    return (gauges_df.filter(col("date") == day) if day else gauges_df).orderBy(
        *REGION_DAY_KEY
    )


def month(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return the hourly table's calendar and trend with ``day`` selected (default: each region's last day)."""
    calendar_df = trends.build_month_calendar(
        trends.compute_daily_trend(get_hourly_table(warehouse).read())
    )
    return (
        calendar_df.withColumn("is_selected", col("date") == day)
        if day
        else calendar_df
    ).orderBy(*REGION_DAY_KEY)


def hours(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return the full hourly rows for ``day``, or for each region's last day."""
    return sort_by_time(
        trends.get_day_detail(get_hourly_table(warehouse).read(), day and lit(day))
    )


def latest(warehouse: Warehouse, day: date | None = None) -> DataFrame:
    """Return each region's latest rows from the ratio table, up to the end of ``day`` if given."""
    ratios_df = RATIOS_LOAD.table(warehouse).read()
    if day:
        ratios_df = ratios_df.filter(to_calendar_date(col("time")) <= day)
    return sort_by_time(
        get_latest_rows(ratios_df, LATEST_ROW_LIMIT, REGION_KEY, ["time", "date"])
    )


VIEWS = {
    view.__name__: view
    for view in (scores, dashboard, score_series, gauge, month, hours, latest)
}
