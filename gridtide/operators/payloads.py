"""Build chart payloads by collecting each day's scored rows into aligned arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from gridtide.functions.numbers import zero_if_null
from gridtide.functions.times import clock_label
from gridtide.operators.cleaning import REGION_KEY, with_date

# Maps each dashboard series name to its source column.
DASHBOARD_SERIES = {
    "wind": "wind",
    "solar": "solar",
    "co2": "co2emission",
    "renewable": "renewable_percentage",
    "interconnection": "interconnection",
    "sustainability": "sustainability",
}
SCORE_SERIES = {"sustainability": "sustainability"}


def build_daily_series(
    scored_df: DataFrame,
    series: Mapping[str, str] = DASHBOARD_SERIES,
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Build one row per key and day with ``time`` labels, an array per series and ``latest_sustainability``.

    Elements are ordered by time, then ``row_id``, and nulls are replaced with 0. The latest score is the
    last non-null one. Row size is bounded by the single day of data that a dashboard displays.
    """
    # Collect rows as structs and sort once, because separately collected lists would lose their alignment.
    row_struct = struct(
        col("time").alias("_time"),
        "row_id",
        col("sustainability").alias("_score"),
        clock_label(col("time")).alias("time"),
        *(zero_if_null(column).alias(name) for name, column in series.items()),
    )
    daily_df = (
        with_date(scored_df)
        .groupBy(*keys, "date")
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )
    latest_score = try_element_at(array_compact("rows._score"), lit(-1))
    return daily_df.select(
        *keys,
        "date",
        *(col("rows")[name].alias(name) for name in ("time", *series)),
        zero_if_null(latest_score).alias("latest_sustainability"),
    )


def fill_missing_series(series_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Left-join ``days_df`` to :func:`build_daily_series` output. Unmatched days get empty arrays and a score of 0."""
    filled_arrays = {
        name: coalesce(name, array())
        for name, dtype in series_df.dtypes
        if dtype.startswith("array")
    }
    return (
        days_df.join(series_df, days_df.columns, "left")
        .withColumns(filled_arrays)
        .fillna(0.0, ["latest_sustainability"])
    )
