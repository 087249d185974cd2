"""Compute the minimum and maximum raw score as the maximum CO2 changes, without rescoring the full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    col,
    collect_set,
    explode,
    expr,
    get,
    inline_outer,
    length,
    lit,
    reverse,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from gridtide.functions.scores import DEFAULT_SCORE_CONFIG, ScoreConfig
from gridtide.operators.cleaning import REGION_DAY_KEY, with_date
from gridtide.operators.distribution import evaluate_once


def to_score_points(
    history_df: DataFrame, config: ScoreConfig = DEFAULT_SCORE_CONFIG
) -> DataFrame:
    """Project each row to ``base`` and ``co2``, which determine its raw score for any maximum CO2."""
    components = struct(config.base().alias("base"), col("co2emission").alias("co2"))
    return evaluate_once(with_date(history_df), "parts", components).select(
        *REGION_DAY_KEY, "time", "row_id", "parts.*"
    )


def compute_convex_hull(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the convex hull vertices of each key's ``base`` and ``co2`` pairs.

    For any maximum CO2, the raw score is linear in these two columns, so its extremes lie at hull vertices.
    The hull is computed per partition first and then over the resulting vertices, so no task collects more
    points for a hot key than one partition holds.
    """
    point = struct("co2", "base")
    candidates_df = points_df.dropna(subset=["base", "co2"]).withColumn(
        "_split", spark_partition_id()
    )
    for group_keys in ([*keys, "_split"], keys):
        sorted_points_df = candidates_df.groupBy(*group_keys).agg(
            sort_array(collect_set(point)).alias("points")
        )
        vertices = array_union(_half_hull(col("points")), _half_hull(reverse("points")))
        candidates_df = sorted_points_df.select(*keys, inline_outer(vertices))
    return candidates_df.select(*keys, "base", "co2")


def _half_hull(points: Column) -> Column:
    """Build a half hull from sorted points with Andrew's monotone chain, dropping vertices that do not turn left."""

    def extend_chain(chain: Column, point: Column) -> Column:
        def turns_left(vertex: Column, index: Column) -> Column:
            previous = get(chain, index - 1)
            cross_lhs = (vertex["co2"] - previous["co2"]) * (
                point["base"] - previous["base"]
            )
            cross_rhs = (vertex["base"] - previous["base"]) * (
                point["co2"] - previous["co2"]
            )
            # Overflow in the cross product gives NaN, which Spark treats as positive, so the vertex is kept.
            return (index == 0) | (cross_lhs - cross_rhs > 0)

        return array_append(F.filter(chain, turns_left), point)

    return aggregate(
        points, array().cast("array<struct<co2: double, base: double>>"), extend_chain
    )


def compute_raw_extremes(
    points_df: DataFrame,
    keys: Sequence[str],
    config: ScoreConfig = DEFAULT_SCORE_CONFIG,
) -> DataFrame:
    """Compute ``min_raw`` and ``max_raw`` per key, scoring each point with its ``max_co2`` column."""
    raw_score = config.raw(col("base"), col("co2"), col("max_co2"))
    return points_df.groupBy(*keys).agg(
        F.min(raw_score).alias("min_raw"), F.max(raw_score).alias("max_raw")
    )


def compute_cumulative_extremes(
    daily_points_df: DataFrame, days_df: DataFrame, config: ScoreConfig
) -> DataFrame:
    """Compute the raw score extremes of all points up to and including each day, using that day's ``max_co2``.

    ``days_df`` numbers each region's dates as ``day``, from 1 to ``n_days``. Joining each day to every
    earlier one would be quadratic. As in a Fenwick tree, days are instead grouped into aligned blocks of
    1, 2, 4, ... days, each with its own convex hull. For example, days 1 to 13 decompose into the blocks
    1-8, 9-12 and 13: one for each set bit of 13.
    """
    levels = sequence(lit(0), length(F.bin("n_days")) - 1)
    block_index = expr("shiftright(day - 1, level)")
    n_complete_blocks = expr("shiftright(day, level)")
    block_keys = ["region", "level", "block"]

    block_points_df = daily_points_df.join(
        days_df.select(*REGION_DAY_KEY, "day", "n_days"), list(REGION_DAY_KEY)
    )
    block_points_df = block_points_df.withColumn("level", explode(levels)).withColumn(
        "block", block_index
    )
    block_hulls_df = compute_convex_hull(
        block_points_df.filter(col("block") % 2 == 0), block_keys
    )

    prefix_blocks_df = days_df.withColumn("level", explode(levels)).filter(
        n_complete_blocks % 2 == 1
    )
    prefix_blocks_df = prefix_blocks_df.select(
        *REGION_DAY_KEY, "max_co2", "level", (n_complete_blocks - 1).alias("block")
    )
    return compute_raw_extremes(
        prefix_blocks_df.join(block_hulls_df, block_keys), REGION_DAY_KEY, config
    )
