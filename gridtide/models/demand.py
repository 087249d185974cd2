"""Day-ahead demand forecasting.

Demand has daily seasonality, apart from a level shift between weekdays and weekends whose size varies by
region. The model is a table of day-over-day log changes per region and day of the week. It is trained in a
single aggregation, regardless of the number of regions.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    lag,
    lit,
    log,
    sort_array,
    weekday,
    when,
)

from gridtide import defaults
from gridtide.functions.numbers import finite, zero_if_null
from gridtide.functions.times import MINUTES_PER_DAY, to_calendar_date, floor_time
from gridtide.models.holdout import build_error_report, is_training
from gridtide.operators.distribution import join_summary
from gridtide.sources.inputs import read_table
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialize

# A day-over-day change by more than this factor is treated as a faulty reading.
SPIKE_FACTOR = 1.75
# Pseudo-count for the pooled log change, so that regions with few examples shrink towards it.
POOLED_WEIGHT = 8


def _is_plausible(log_change: Column) -> Column:
    return F.abs(log_change) < math.log(SPIKE_FACTOR)


def demand_examples(series_df: DataFrame) -> DataFrame:
    """Return positive-demand rows that have a ``naive_demand``: the region's demand exactly 24 hours earlier.

    ``anchor`` equals ``naive_demand`` unless that is a spike relative to the two preceding readings at the
    same time of day, in which case it is the median of the three.
    """
    # Each window partition holds one row per day, regardless of how many readings the region has.
    time = col("time")
    time_of_day_window = Window.partitionBy(
        "region", time - floor_time(time, MINUTES_PER_DAY)
    ).orderBy("time")
    demand_lags = array(
        *(lag("actual_demand", days).over(time_of_day_window) for days in (1, 2, 3))
    )
    lagged_df = series_df.filter(col("actual_demand") > 0).select(
        "region",
        "time",
        "actual_demand",
        demand_lags.alias("earlier"),
        (time - lag("time").over(time_of_day_window)).alias("elapsed"),
    )
    naive = col("earlier")[0]
    median = when(col("earlier")[2].isNotNull(), sort_array("earlier")[1]).otherwise(
        naive
    )
    return lagged_df.filter(col("elapsed") == lit(timedelta(days=1))).select(
        "region",
        "time",
        "actual_demand",
        naive.alias("naive_demand"),
        when(_is_plausible(log(naive) - log(median)), naive)
        .otherwise(median)
        .alias("anchor"),
        weekday(to_calendar_date(time)).alias("weekday"),
    )


def fit_log_changes(df: DataFrame) -> DataFrame:
    """Return the sum and count of log changes from ``anchor`` to actual demand, per weekday and region.

    Output rows with a null region hold the totals pooled across all regions.
    """
    log_change = log("actual_demand") - log("anchor")
    groups = df.filter(_is_plausible(log_change)).groupingSets(
        [["weekday", "region"], ["weekday"]], "weekday", "region"
    )
    return groups.agg(F.sum(log_change).alias("step_sum"), count("*").alias("n_steps"))


def predict_demand(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_demand``. Unseen regions use the pooled log change, and unseen weekdays get no adjustment."""
    is_pooled = col("region").isNull()
    pooled_df = model_df.filter(is_pooled).select(
        "weekday", (col("step_sum") / col("n_steps")).alias("pooled")
    )
    joined_df = join_summary(examples_df, pooled_df, ["weekday"], "left")
    joined_df = join_summary(
        joined_df, model_df.filter(~is_pooled), ["region", "weekday"], "left"
    )
    log_change = (zero_if_null("step_sum") + POOLED_WEIGHT * zero_if_null("pooled")) / (
        zero_if_null("n_steps") + POOLED_WEIGHT
    )
    predicted = coalesce(finite(col("anchor") * exp(log_change)), "anchor")
    return joined_df.select(
        "region",
        "time",
        "actual_demand",
        "naive_demand",
        predicted.alias("predicted_demand"),
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = defaults.TEST_START_TIME,
) -> DataFrame:
    """Train a day-ahead demand model, then forecast from ``test_from`` onwards with the saved model.

    Writes the test error of the model and of the naive previous-day baseline to ``demand_errors``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    examples_df = materialize(
        demand_examples(read_table(spark, data_dir, "grid_series"))
    )
    model_df = warehouse.save(
        "demand_model", fit_log_changes(examples_df.filter(is_training(test_from)))
    )
    forecast_df = predict_demand(examples_df.filter(~is_training(test_from)), model_df)
    losses = [
        F.abs(col(name) - col("actual_demand"))
        for name in ("predicted_demand", "naive_demand")
    ]
    warehouse.save(
        "demand_errors", build_error_report(forecast_df, "mean absolute error", *losses)
    )
    return forecast_df
