"""Sustainability scores, min-max normalised over the full history.

A new minimum or maximum changes every past score, so scores are computed on read and never stored with the rows.
``keys`` sets the normalisation scope: per region by default, or the whole table if empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, max_by, struct, when

from gridtide.functions.measures import import_pct
from gridtide.functions.numbers import zero_if_null
from gridtide.functions.scores import DEFAULT_SCORE_CONFIG, ScoreConfig, co2_norm
from gridtide.operators.calendar import filter_day
from gridtide.operators.cleaning import REGION_KEY, with_date
from gridtide.operators.distribution import join_summary
from gridtide.operators.ordering import sort_by_time, with_position, with_rank
from gridtide.workspace import materialize

SCORE_COLUMNS = ("import_pct", "co2_norm", "sustainability_raw", "sustainability")
# Reloading a day produces duplicate timestamps, so row_id breaks ties.
ROW_ORDER = ("time", "row_id")


def _raw_score(rule: ScoreConfig) -> Column:
    return rule.raw(rule.base(), col("co2emission"), col("max_co2"))


def with_raw_scores(
    history: DataFrame,
    keys: Sequence[str] = REGION_KEY,
    rule: ScoreConfig = DEFAULT_SCORE_CONFIG,
) -> DataFrame:
    """Add each key's ``max_co2`` and the ``sustainability_raw`` derived from it."""
    max_co2 = history.groupBy(*keys).agg(F.max("co2emission").alias("max_co2"))
    return join_summary(history, max_co2, keys).withColumn(
        "sustainability_raw", _raw_score(rule)
    )


def score_scale(
    history: DataFrame,
    keys: Sequence[str] = REGION_KEY,
    rule: ScoreConfig = DEFAULT_SCORE_CONFIG,
) -> DataFrame:
    """Compute ``max_co2``, ``min_raw`` and ``max_raw`` per key, using two aggregations that shuffle no input rows."""
    by_key = with_raw_scores(history, keys, rule).groupBy(*keys)
    return by_key.agg(
        F.max("max_co2").alias("max_co2"),
        F.min("sustainability_raw").alias("min_raw"),
        F.max("sustainability_raw").alias("max_raw"),
    )


def with_scores(
    df: DataFrame,
    history: DataFrame | None = None,
    keys: Sequence[str] = REGION_KEY,
    rule: ScoreConfig = DEFAULT_SCORE_CONFIG,
) -> DataFrame:
    """Add ``import_pct``, ``co2_norm``, ``sustainability_raw`` and ``sustainability`` (0 to 100).

    To score a subset of a table, pass the subset as ``df`` and the full table as ``history``.
    """
    return with_scores_from_scale(
        df, score_scale(df if history is None else history, keys, rule), keys, rule
    )


def with_scores_from_scale(
    df: DataFrame,
    scale: DataFrame,
    keys: Sequence[str] = REGION_KEY,
    rule: ScoreConfig = DEFAULT_SCORE_CONFIG,
) -> DataFrame:
    """Add the same columns as :func:`with_scores`, using a precomputed :func:`score_scale`."""
    components = {
        "import_pct": import_pct(),
        "co2_norm": co2_norm(col("co2emission"), col("max_co2")),
        "sustainability_raw": _raw_score(rule),
    }
    score = rule.rescale(col("sustainability_raw"), col("min_raw"), col("max_raw"))
    with_components = join_summary(df, scale, keys).withColumns(components)
    return with_components.select(
        *df.columns, *components, score.alias("sustainability")
    )


def score_day(
    history: DataFrame, day: str | None, rule: ScoreConfig = DEFAULT_SCORE_CONFIG
) -> DataFrame:
    """Score the rows of ``day``, or all rows if no day is given, sorted by region and ``position`` within it."""
    scored = with_scores(filter_day(history, day), history, rule=rule)
    return sort_by_time(with_position(scored, REGION_KEY, ROW_ORDER), ties=["row_id"])


def get_latest_scores(scored: DataFrame, keys: Sequence[str] = REGION_KEY) -> DataFrame:
    """Return each key's latest non-null score as ``latest_sustainability``, defaulting to 0."""
    score = col("sustainability")
    latest = max_by(score, when(score.isNotNull(), struct(*ROW_ORDER)))
    return scored.groupBy(*keys).agg(
        zero_if_null(latest).alias("latest_sustainability")
    )


def rank_regions(scored: DataFrame) -> DataFrame:
    """Rank each day's regions by mean score rounded to six decimals, highest first. Ties share a rank."""
    by_region_day = with_date(scored).groupBy("date", "region")
    means = by_region_day.agg(
        count("sustainability").alias("n_scored"),
        avg("sustainability").alias("avg_score"),
    )
    # Materialize because ranking scans the means several times, and floating-point sums can differ on recomputation.
    means = materialize(means.filter(col("n_scored") > 0))

    # A day has one row per region, so split its ranking into 10,000 buckets of 10,000 possible scores each.
    negated_score = -F.round("avg_score", 6)
    ranked = with_rank(
        means, "day_rank", ["date"], [floor(negated_score * 100), negated_score]
    )
    region_counts = means.groupBy("date").agg(count("*").alias("n_regions"))
    return join_summary(ranked, region_counts, ["date"], salt="region")
