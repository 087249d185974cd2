"""Compute dashboard gauges: the latest score of a day or a full history, ordered by time and then ``row_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    last,
    least,
    lit,
    row_number,
    struct,
    when,
)

from gridtide.functions.numbers import zero_if_null
from gridtide.functions.scores import (
    DEFAULT_SCORE_CONFIG,
    ScoreConfig,
    gauge_colour,
    gauge_label,
)
from gridtide.operators.calendar import fill_missing_dates
from gridtide.operators.cleaning import REGION_DAY_KEY, with_date
from gridtide.operators.extremes import (
    compute_cumulative_extremes,
    compute_convex_hull,
    compute_raw_extremes,
    to_score_points,
)
from gridtide.operators.scoring import with_raw_scores
from gridtide.workspace import materialize

POINT_SCHEMA = "struct<time: timestamp_ntz, row_id: bigint, base: double, co2: double>"


def _gauge_score(
    last_time: Column, last_raw: Column, scale: Column, config: ScoreConfig
) -> Column:
    """Build a struct of ``score`` and ``score_time`` from the latest row's time and the latest row with a raw score.

    When ``min_raw`` equals ``max_raw``, every row has a score, so the latest row is used. With no rows,
    ``score`` is 0 and ``score_time`` is null.
    """
    score = when(
        last_time.isNotNull(),
        config.rescale(last_raw["raw"], scale["min_raw"], scale["max_raw"]),
    )
    score_time = when(scale["min_raw"] == scale["max_raw"], last_time).when(
        score.isNotNull(), last_raw["time"]
    )
    return struct(zero_if_null(score).alias("score"), score_time.alias("score_time"))


def compute_daily_gauges(
    history_df: DataFrame, config: ScoreConfig = DEFAULT_SCORE_CONFIG
) -> DataFrame:
    """Compute each region's gauge for every day in its date range. Days without a score default to 0."""
    raw_score = col("sustainability_raw")
    grouped_by_day = with_date(with_raw_scores(history_df, rule=config)).groupBy(
        *REGION_DAY_KEY
    )
    extremes_df = grouped_by_day.agg(
        F.min(raw_score).alias("min_raw"),
        F.max(raw_score).alias("max_raw"),
        F.max("time").alias("last_time"),
        F.max(
            when(
                raw_score.isNotNull(), struct("time", "row_id", raw_score.alias("raw"))
            )
        ).alias("last_raw"),
    )
    region_window = Window.partitionBy("region")
    scale = struct(
        F.min("min_raw").over(region_window).alias("min_raw"),
        F.max("max_raw").over(region_window).alias("max_raw"),
    )
    gauge = _gauge_score(col("last_time"), col("last_raw"), col("scale"), config)
    score = col("gauge.score")
    return (
        fill_missing_dates(extremes_df)
        .withColumn("scale", scale)
        .withColumn("gauge", gauge)
        .select(
            *REGION_DAY_KEY,
            "gauge.*",
            gauge_colour(score).alias("colour"),
            (100 - score).alias("remainder"),
            gauge_label(score).alias("label"),
        )
    )


def summarise_points(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`to_score_points` output into the per-key statistics a gauge needs besides the convex hull."""
    point = struct("time", "row_id", "base", "co2")
    has_base = col("base").isNotNull()
    row_summary = {
        "n_rows": lit(1),
        "max_co2": col("co2"),
        "min_base": col("base"),
        "max_base": col("base"),
        "last_time": col("time"),
        "last_with_base": when(has_base, point),
        "last_with_co2": when(has_base & col("co2").isNotNull(), point),
    }
    return merge_summaries(points_df.withColumns(row_summary), keys)


def merge_summaries(
    summaries_df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge partial summaries of disjoint rows into one summary per key, along with any ``extra_aggregates``."""
    max_columns = (
        "max_co2",
        "max_base",
        "last_time",
        "last_with_base",
        "last_with_co2",
    )
    return summaries_df.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("min_base").alias("min_base"),
        *(F.max(name).alias(name) for name in max_columns),
        *extra_aggregates,
    )


def _summary_scale() -> Column:
    """Build a struct of ``max_co2``, ``min_raw`` and ``max_raw`` for a summary joined to :func:`compute_raw_extremes`.

    When the maximum CO2 is 0, there is no penalty and rows with null CO2 are included too.
    """
    no_penalty = col("max_co2") == 0
    return struct(
        "max_co2",
        when(no_penalty, col("min_base")).otherwise(col("min_raw")).alias("min_raw"),
        when(no_penalty, col("max_base")).otherwise(col("max_raw")).alias("max_raw"),
    )


def _summary_gauge(scale: Column, config: ScoreConfig = DEFAULT_SCORE_CONFIG) -> Column:
    """Build a struct of ``score`` and ``score_time`` for a summary on the given scale."""
    last_point = when(scale["max_co2"] == 0, col("last_with_base")).otherwise(
        col("last_with_co2")
    )
    raw_score = config.raw(last_point["base"], last_point["co2"], scale["max_co2"])
    # Clamp the score because rounding can put a point on a hull edge just outside the range of its two vertices.
    clamped_score = when(
        raw_score.isNotNull(),
        least(greatest(raw_score, scale["min_raw"]), scale["max_raw"]),
    )
    return _gauge_score(
        col("last_time"), last_point.withField("raw", clamped_score), scale, config
    )


def compute_current_gauges(
    summaries_df: DataFrame,
    hulls_df: DataFrame,
    config: ScoreConfig = DEFAULT_SCORE_CONFIG,
) -> DataFrame:
    """Add the raw score extremes, ``latest_sustainability``, ``score_time`` and ``colour`` to each region's summary."""
    points_df = hulls_df.join(summaries_df.select("region", "max_co2"), "region")
    joined_df = summaries_df.join(
        compute_raw_extremes(points_df, ["region"], config), "region", "left"
    )
    gauges_df = joined_df.withColumn("scale", _summary_scale()).withColumn(
        "gauge", _summary_gauge(col("scale"), config)
    )
    return gauges_df.select(
        *summaries_df.columns,
        "scale.min_raw",
        "scale.max_raw",
        "gauge.score_time",
        col("gauge.score").alias("latest_sustainability"),
        gauge_colour(col("gauge.score")).alias("colour"),
    )


def compute_restated_gauges(
    history_df: DataFrame, config: ScoreConfig = DEFAULT_SCORE_CONFIG
) -> DataFrame:
    """Compute each day's gauge on both the point-in-time scale as of that day and the full-history scale."""
    points_df = to_score_points(history_df, config)
    cumulative_window = Window.partitionBy("region").orderBy("date")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "day": row_number().over(cumulative_window),
        "n_days": count("*").over(full_window),
        "max_co2": F.max("max_co2").over(cumulative_window),
        "min_base": F.min("min_base").over(cumulative_window),
        "max_base": F.max("max_base").over(cumulative_window),
    }
    days_df = materialize(
        summarise_points(points_df, REGION_DAY_KEY).withColumns(window_columns)
    )
    extremes_df = compute_cumulative_extremes(
        compute_convex_hull(points_df, REGION_DAY_KEY), days_df, config
    )
    scores_df = (
        days_df.join(extremes_df, list(REGION_DAY_KEY), "left")
        .withColumn("then", _summary_scale())
        .withColumn("now", last("then").over(full_window))
        .withColumns(
            {
                f"score_{as_of}": _summary_gauge(col(as_of), config)["score"]
                for as_of in ("then", "now")
            }
        )
    )
    colours = [
        gauge_colour(col(f"score_{as_of}")).alias(f"colour_{as_of}")
        for as_of in ("then", "now")
    ]
    return scores_df.select(*REGION_DAY_KEY, "score_then", "score_now", *colours)
