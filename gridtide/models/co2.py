"""Imputation of missing CO2 readings, which would otherwise be scored as zero emissions.

CO2 tracks thermal generation: the residual demand after wind, solar and imports. Each region has its own
plant mix, so the model is one linear regression per region, stored as a table.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    regr_r2,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from gridtide import defaults
from gridtide.functions.measures import is_complete
from gridtide.functions.numbers import finite, zero_if_null
from gridtide.models.holdout import build_error_report, is_training
from gridtide.operators.distribution import join_summary
from gridtide.sources.inputs import read_table
from gridtide.sources.warehouse import Warehouse

# A region needs at least one day's worth of labelled rows to be fitted.
MIN_TRAINING_ROWS = 96
# Rows whose residual in the initial fit exceeds this many standard errors are excluded from the refit.
OUTLIER_ERROR_FACTOR = 2.5


def co2_examples(series_df: DataFrame, test_from: datetime) -> DataFrame:
    """Return the complete rows with ``thermal`` and a ``split``: ``train``, ``test``, or ``gap`` if CO2 is missing."""
    has_label = col("co2emission") > 0
    residual_demand = (
        col("actual_demand") - col("wind") - col("solar") - col("interconnection")
    )
    return series_df.filter(is_complete()).select(
        "region",
        "time",
        when(has_label & is_training(test_from), "train")
        .when(has_label, "test")
        .otherwise("gap")
        .alias("split"),
        when(has_label, col("co2emission")).alias("co2emission"),
        greatest(finite(residual_demand), lit(0.0)).alias("thermal"),
    )


def _linear_prediction() -> Column:
    return col("intercept") + col("slope") * col("thermal")


def _least_squares_aggregates(co2: Column) -> list[Column]:
    """Return slope and intercept aggregates over non-null ``co2``. The slope is 0 if ``thermal`` is constant."""
    thermal = when(co2.isNotNull(), col("thermal"))
    slope = zero_if_null(
        when(F.min(thermal) < F.max(thermal), finite(regr_slope(co2, thermal)))
    )
    return [slope.alias("slope"), (avg(co2) - slope * avg(thermal)).alias("intercept")]


def fit_co2_regressions(train_df: DataFrame) -> DataFrame:
    """Return ``slope``, ``intercept`` and ``mean_co2`` per region, refitting once to exclude outliers."""
    co2 = col("co2emission")
    residual_variance = var_pop(co2) * (
        1 - zero_if_null(finite(regr_r2(co2, "thermal")))
    )
    initial_fit_df = train_df.groupBy("region").agg(
        *_least_squares_aggregates(co2),
        sqrt(F.abs(residual_variance)).alias("error"),
        count("*").alias("n_rows")
    )
    df = join_summary(
        train_df, initial_fit_df.filter(col("n_rows") >= MIN_TRAINING_ROWS), ["region"]
    )
    # The relative tolerance keeps the rows of a perfect fit, whose error is zero up to floating-point noise.
    is_inlier = (
        F.abs(co2 - _linear_prediction())
        <= OUTLIER_ERROR_FACTOR * col("error") + 1e-6 * co2
    )
    return df.groupBy("region").agg(
        *_least_squares_aggregates(when(is_inlier, co2)), avg(co2).alias("mean_co2")
    )


def estimate_co2(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a non-negative ``estimated_co2`` and the baseline ``mean_co2``, dropping regions with no fitted model."""
    estimate = greatest(finite(_linear_prediction()), lit(0.0)).alias("estimated_co2")
    return join_summary(examples_df, model_df, ["region"]).select(
        *examples_df.columns, estimate, "mean_co2"
    )


def co2_gap_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = defaults.TEST_START_TIME,
) -> DataFrame:
    """Train a CO2 model on generation, demand and flow, then estimate CO2 for every row with the saved model.

    Writes the test error of the model and of the per-region mean baseline to ``co2_errors``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    examples_df = co2_examples(read_table(spark, data_dir, "grid_series"), test_from)
    model_df = warehouse.save(
        "co2_model", fit_co2_regressions(examples_df.filter(col("split") == "train"))
    )
    estimates_df = estimate_co2(examples_df, model_df)
    test_df = estimates_df.filter(col("split") == "test")
    losses = [
        F.abs(col(name) - col("co2emission")) for name in ("estimated_co2", "mean_co2")
    ]
    warehouse.save(
        "co2_errors", build_error_report(test_df, "mean absolute error", *losses)
    )
    return estimates_df.drop("thermal", "mean_co2")
