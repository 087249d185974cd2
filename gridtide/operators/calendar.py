"""Date filters, date spines and detection of missing dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from gridtide.functions.times import to_calendar_date, parse_day_label, parse_iso_day
from gridtide.operators.cleaning import REGION_KEY
from gridtide.operators.distribution import evaluate_once, join_summary


def get_previous_days(run_date: date, n_days: int) -> list[date]:
    """Return the ``n_days`` dates immediately before ``run_date``, oldest first."""
    return [run_date - timedelta(days=offset) for offset in range(n_days, 0, -1)]


def filter_trailing_days(df: DataFrame, run_date: date, n_days: int) -> DataFrame:
    """Keep rows whose ``date`` is within the ``n_days`` days before ``run_date``, excluding ``run_date`` itself."""
    return df.filter(
        col("date").between(
            run_date - timedelta(days=n_days), run_date - timedelta(days=1)
        )
    )


def filter_day(df: DataFrame, day: str | None) -> DataFrame:
    """Keep rows whose ``time`` falls on ``day`` (``yyyy-MM-dd``): all rows if it is unset, none if it is malformed."""
    if not day:
        return df
    # A range filter on the raw column can be pushed down to Parquet statistics; a filter on its date cannot.
    midnight = parse_iso_day(lit(day)).cast("timestamp_ntz")
    next_midnight = date_add(to_calendar_date(midnight), 1).cast("timestamp_ntz")
    return df.filter((col("time") >= midnight) & (col("time") < next_midnight))


def with_date_from_label(
    df: DataFrame, labels: Sequence[Column] | None = None
) -> DataFrame:
    """Add ``date`` parsed from ``day_label``, which does not sort chronologically. Drop unparseable labels.

    Use ``labels`` to select days: unlike a filter on the parsed date, it is pushed down to the scan.
    """
    if labels is not None:
        df = df.filter(col("day_label").isin(*labels))
    return evaluate_once(df, "date", parse_day_label(col("day_label"))).dropna(
        subset="date"
    )


def select_day_or_latest(
    df: DataFrame, day: Column | None = None, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Keep rows whose ``date`` equals ``day``, defaulting to the latest date for each key."""
    if day is not None:
        return df.filter(col("date") == day)
    latest_df = get_date_bounds(df, keys).drop("first_date")
    return (
        join_summary(df, latest_df, keys)
        .filter(col("date") == col("last_date"))
        .drop("last_date")
    )


def get_available_dates(df: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Return the distinct dates present for each key."""
    return df.select(*keys, "date").distinct()


def get_date_bounds(df: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Return ``first_date`` and ``last_date`` for each key."""
    return df.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def count_rows_per_day(df: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Return ``n_rows`` for each key and date present in the input."""
    return df.groupBy(*keys, "date").agg(count("*").alias("n_rows"))


def date_spine(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one per ``date`` from ``start`` to ``end`` inclusive; drop it if ``start`` > ``end``."""
    # Use epoch days because a sequence of dates would depend on the session time zone.
    ranges_df = df.withColumns({"_first": unix_date(start), "_last": unix_date(end)})
    epoch_days = when(col("_first") <= col("_last"), sequence("_first", "_last"))
    exploded_df = ranges_df.withColumn("date", explode(epoch_days)).drop(
        "_first", "_last"
    )
    return exploded_df.withColumn("date", date_from_unix_date("date"))


def with_day_overlap(
    df: DataFrame, lookback: timedelta, lookahead: timedelta = timedelta(0)
) -> DataFrame:
    """Add ``date``, replicating each row into every other day whose ``lookback`` or ``lookahead`` covers it.

    This lets a window partitioned by ``date`` span midnight, so no task has to hold an entire series.
    ``is_own`` is true for the copy assigned to the row's own date.
    """
    time = col("time")
    overlap_df = date_spine(
        df,
        to_calendar_date(time - lit(lookahead)),
        to_calendar_date(time + lit(lookback)),
    )
    return overlap_df.withColumn("is_own", col("date") == to_calendar_date(time))


def fill_missing_dates(
    daily_df: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Fill each key's date gaps with rows of nulls flagged ``is_missing``. Expects one row per key and date.

    Each window partition holds only one row per day, even for skewed keys.
    """
    value_cols = [name for name in daily_df.columns if name not in (*keys, "date")]
    day_before_next = date_sub(
        lead("date").over(Window.partitionBy(*keys).orderBy("date")), 1
    )
    ranges_df = daily_df.withColumns(
        {"_start": col("date"), "_end": coalesce(day_before_next, "date")}
    )
    is_original = col("date") == col("_start")
    return date_spine(ranges_df, col("_start"), col("_end")).select(
        *keys,
        "date",
        *(when(is_original, col(name)).alias(name) for name in value_cols),
        (~is_original).alias("is_missing"),
    )


def find_missing_dates(df: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Return the dates with no rows between each key's first and last date."""
    return (
        fill_missing_dates(get_available_dates(df, keys), keys)
        .filter("is_missing")
        .drop("is_missing")
    )
