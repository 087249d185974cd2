"""Clustering of region-days by demand shape, normalised to be independent of grid size."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from gridtide.functions.numbers import small_group_median
from gridtide.operators.cleaning import REGION_DAY_KEY, with_date
from gridtide.sources.inputs import read_table
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialize

log = logging.getLogger(__name__)

HOURS_PER_DAY = 24
N_CLUSTERS = 4
MAX_ITERATIONS = 200


def daily_shapes(series_df: DataFrame) -> DataFrame:
    """Return the ``shape`` (hourly medians divided by their mean) of each region-day with demand in all 24 hours."""
    hourly_df = (
        with_date(series_df.filter(col("actual_demand") > 0))
        .groupBy(*REGION_DAY_KEY, F.hour("time").alias("hour"))
        .agg(small_group_median(col("actual_demand")).alias("demand"))
    )
    hourly_demands = sort_array(collect_list(struct("hour", "demand")))["demand"]
    daily_df = hourly_df.groupBy(*REGION_DAY_KEY).agg(
        hourly_demands.alias("demands"), avg("demand").alias("mean")
    )
    shape = transform("demands", lambda demand: demand / col("mean"))
    return daily_df.filter(size("demands") == HOURS_PER_DAY).select(
        *REGION_DAY_KEY, shape.alias("shape")
    )


def assign_clusters(
    shapes_df: DataFrame, k: int = N_CLUSTERS, n_init: int = 2
) -> DataFrame:
    """Add ``cluster`` using the best of ``n_init`` k-means runs, since one run may reach a poor local optimum."""
    if shapes_df.isEmpty():
        return shapes_df.withColumn("cluster", lit(0))
    features_df = shapes_df.withColumn("features", array_to_vector("shape"))
    # Unlike the default solver, the row solver handles fewer than k distinct shapes.
    k_means = KMeans(k=k, maxIter=MAX_ITERATIONS, solver="row", predictionCol="cluster")
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning("k-means had not settled after %d iterations", MAX_ITERATIONS)
    return best_model.transform(features_df).drop("features")


def compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Return the mean shape and number of days for each cluster."""
    centroid = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    return clustered_df.groupBy("cluster").agg(
        centroid.alias("centre"), count("*").alias("n_days")
    )


def demand_shape_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster region-days into four demand shapes and compute each day's Euclidean distance to its centroid.

    Writes the centroids and cluster sizes to ``demand_shape_centres``.
    """
    clustered_df = assign_clusters(
        materialize(daily_shapes(read_table(spark, data_dir, "grid_series")))
    )
    centroids_df = Warehouse.at(spark, output_dir).save(
        "demand_shape_centres", compute_centroids(clustered_df)
    )
    squared_diffs = zip_with("shape", "centre", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one centroid per cluster, so at most four rows.
    joined_df = clustered_df.join(broadcast(centroids_df), "cluster")
    return joined_df.select(
        *REGION_DAY_KEY, "shape", "cluster", distance.alias("distance")
    )
