"""Exact medians and approximate quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    floor,
    grouping,
    inline,
    lit,
    percentile_approx,
    raise_error,
    struct,
    when,
)

from gridtide.functions.numbers import small_group_median
from gridtide.operators.distribution import join_summary, split_hot_keys
from gridtide.workspace import materialize


def summarise_with_median(
    df: DataFrame, keys: Sequence[str], column: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and the exact ``median`` of ``column`` per key. The median is null if there are no values.

    Each small group is sorted in a single task. Hot keys use :func:`median_by_bracket`.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    regular_df, hot_df = split_hot_keys(df, keys, salt=column)
    summary_df = regular_df.groupBy(*keys).agg(
        *agg_exprs, small_group_median(col(column)).alias("median")
    )
    if hot_df is None:
        return summary_df
    hot_df = materialize(hot_df)
    medians_df = median_by_bracket(hot_df, keys, column)
    return summary_df.unionByName(
        hot_df.groupBy(*keys).agg(*agg_exprs).join(medians_df, list(keys), "left")
    )


def median_by_bracket(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the exact ``median`` of each key with non-null values, without collecting them in a single task.

    A quantile sketch first gives lower and upper bounds for the median. A second pass counts the values below
    the lower bound and sorts only the distinct values within the bounds, about ``8 / accuracy`` of the total.
    """
    value = col(column)
    margin = min(4 / accuracy, 0.5)
    bounds = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = df.groupBy(*keys).agg(
        count(value).alias("_n"), bounds[0].alias("_low"), bounds[1].alias("_high")
    )
    joined_df = join_summary(df, bounds_df, keys, salt=column)

    # Values below the lower bound are grouped under null, which sorts first.
    counts_df = (
        joined_df.filter(value <= col("_high"))
        .groupBy(*keys, "_n", when(value >= col("_low"), value).alias("_value"))
        .agg(count("*").alias("_count"))
    )
    ranked_df = counts_df.withColumn(
        "_rank", F.sum("_count").over(Window.partitionBy(*keys).orderBy("_value"))
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (col("_rank") - col("_count") < rank) & (rank <= col("_rank"))
        return F.max(when(contains_rank, col("_value")))

    median_rank = (col("_n") + 1) / 2
    median = (
        get_value_at_rank(floor(median_rank)) / 2
        + get_value_at_rank(ceil(median_rank)) / 2
    )
    validated_median = coalesce(
        median, raise_error("the quantile sketch broke its error bound")
    )
    return ranked_df.groupBy(*keys).agg(validated_median.alias("median"))


def estimate_quantiles(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of each measure, per ``key`` and overall, in a single pass using mergeable sketches.

    ``scope`` is the key column's name, or ``all`` for the overall rows, whose key is an empty string. The
    relative rank error of an estimate is at most ``1 / accuracy``, and ``n_values`` is exact.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n_values"),
            percentile_approx(name, probabilities, accuracy).alias("estimates"),
        )
        for name in measures
    ]
    scope = when(grouping(key) == 0, key).otherwise("all")
    rollup_df = (
        df.withColumns(dict(measures))
        .rollup(key)
        .agg(scope.alias("scope"), array(*measure_structs).alias("curves"))
    )
    percentile_estimates = arrays_zip(
        lit(list(percentiles)).alias("percent"), col("estimates").alias("estimate")
    )
    return (
        rollup_df.select("scope", coalesce(key, lit("")).alias(key), inline("curves"))
        .select("*", inline(percentile_estimates))
        .select("scope", key, "measure", "percent", "n_values", "estimate")
    )
