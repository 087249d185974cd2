"""Sigma clipping: iteratively remove outliers far from the mean until convergence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnan,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from gridtide.operators.distribution import join_summary
from gridtide.workspace import materialize, materialized

# One value in ten can lie exactly three standard deviations out; floating-point error must not get it clipped.
_TOLERANCE_FACTOR = 1 + 1e-10


def clip_outliers(df: DataFrame, keys: Sequence[str], sigmas: float = 3.0) -> DataFrame:
    """Return per-key statistics of ``value`` after iteratively clipping at ``sigmas`` standard deviations.

    ``n_rounds`` counts the iterations that removed values; there is no iteration limit. The retained values
    always form a contiguous range, so each iteration is a single aggregation within the previous bounds,
    regardless of the key's size. Values are centred on their approximate median for numerical stability,
    which keeps tiny differences exact and gives constant values a standard deviation of exactly zero.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping at less than one deviation could discard every value"
        )
    df = df.select(*keys, "value").dropna(subset="value")
    medians_df = df.groupBy(*keys).agg(
        percentile_approx("value", 0.5, 100).alias("anchor")
    )
    offset = col("value") - col("anchor")
    max_deviation = sigmas * _TOLERANCE_FACTOR * col("stddev")
    low = greatest("least", col("shift") - max_deviation)
    high = least("most", col("shift") + max_deviation)
    is_converged = isnan(max_deviation) | (
        (low == col("least")) & (high == col("most"))
    )

    def compute_stats(
        inliers_df: DataFrame, n_values: Column, n_rounds: int
    ) -> DataFrame:
        is_constant = F.min(offset) == F.max(offset)
        mean_offset = when(is_constant, F.min(offset)).otherwise(avg(offset))
        return inliers_df.groupBy(*keys).agg(
            n_values.alias("n_values"),
            lit(n_rounds).alias("n_rounds"),
            (n_values - count("*")).alias("n_discarded"),
            (F.max("anchor") + mean_offset).alias("mean"),
            when(is_constant, 0.0).otherwise(stddev_pop(offset)).alias("stddev"),
            F.min("value").alias("min_kept"),
            F.max("value").alias("max_kept"),
            mean_offset.alias("shift"),
            F.min(offset).alias("least"),
            F.max(offset).alias("most"),
        )

    with materialized(
        join_summary(df, medians_df, keys, salt="value")
    ) as with_median_df:
        n_rounds = 0
        stats_df = materialize(compute_stats(with_median_df, count("*"), n_rounds))
        while not stats_df.filter(~is_converged).isEmpty():
            n_rounds += 1
            bounds_df = stats_df.filter(~is_converged).select(
                *keys, "n_values", low.alias("low"), high.alias("high")
            )
            active_df = join_summary(with_median_df, bounds_df, keys, salt="value")
            updated_df = compute_stats(
                active_df.filter(offset.between(col("low"), col("high"))),
                F.max("n_values"),
                n_rounds,
            )
            stats_df = materialize(
                updated_df.unionByName(stats_df.filter(is_converged)).hint("rebalance")
            )
    return stats_df.drop("shift", "least", "most")
