"""Two-hour-ahead forecasting of carbon risk: a region importing power while its renewable share is low.

The features are the renewable ratio and import dependency, each lagged by two hours and extrapolated along
its trend, then binned into a small 2D grid. The model is the observed risk rate in each cell. Both features
are independent of the power grid's size, so the model also applies to unseen regions.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from gridtide import defaults
from gridtide.functions import measures
from gridtide.functions.numbers import zero_if_null
from gridtide.models.holdout import build_error_report, is_training
from gridtide.operators.calendar import with_day_overlap
from gridtide.operators.cleaning import REGION_DAY_KEY
from gridtide.sources.inputs import read_table
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialize

LEAD_TIME = timedelta(hours=2)
TREND_SPAN = timedelta(hours=1)

# Bins are narrowest around the risk thresholds: a renewable ratio of 0.3 and zero net flow.
RATIO_BIN_EDGES = (0.15, 0.21, 0.25, 0.28, 0.3, 0.32, 0.35, 0.39, 0.45, 0.55)
DEPENDENCY_BIN_EDGES = (-0.1, -0.04, 0.0, 0.04, 0.1)

# Pseudo-count given to the coarser level's rate when smoothing a finer level.
PRIOR_WEIGHT = 10


def _bucketise(value: Column, edges: Sequence[float]) -> Column:
    return sum(when(value > edge, 1).otherwise(0) for edge in edges)


def risk_examples(series_df: DataFrame) -> DataFrame:
    """Return the ``is_risk`` label and features for complete rows that have a complete row two hours earlier."""
    status = measures.sustainability_status(
        measures.renewable_ratio(), col("interconnection")
    )
    measures_df = series_df.filter(measures.is_complete()).select(
        "region",
        "time",
        (status == measures.HIGH_CARBON_RISK).alias("is_risk"),
        measures.renewable_ratio().alias("ratio"),
        measures.import_dependency().alias("dependency"),
    )
    since_midnight = (col("time") - col("date").cast("timestamp_ntz")) * 1_000_000
    overlap_df = with_day_overlap(measures_df, LEAD_TIME + TREND_SPAN).withColumn(
        "micros", since_midnight.cast("long")
    )

    def lag_by_time(name: str, lag: timedelta) -> Column:
        offset = -(lag // timedelta(microseconds=1))
        return F.max(name).over(
            Window.partitionBy(*REGION_DAY_KEY)
            .orderBy("micros")
            .rangeBetween(offset, offset)
        )

    def extrapolate(name: str) -> Column:
        lagged = lag_by_time(name, LEAD_TIME)
        return (
            lagged + zero_if_null(lagged - lag_by_time(name, LEAD_TIME + TREND_SPAN))
        ).alias(name)

    features = [
        lag_by_time("is_risk", LEAD_TIME).alias("was_risk"),
        extrapolate("ratio"),
        extrapolate("dependency"),
    ]
    df = (
        overlap_df.select("region", "time", "is_risk", "is_own", *features)
        .filter("is_own")
        .dropna(subset="was_risk")
    )
    ratio_bin = _bucketise(col("ratio"), RATIO_BIN_EDGES)
    dependency_bin = _bucketise(col("dependency"), DEPENDENCY_BIN_EDGES)
    cell = ratio_bin * (len(DEPENDENCY_BIN_EDGES) + 1) + dependency_bin
    return df.select("region", "time", "is_risk", "was_risk", cell.alias("cell"))


def fit_risk_rates(df: DataFrame) -> DataFrame:
    """Count total and at-risk examples at three rollup levels: (``was_risk``, ``cell``), ``was_risk`` and overall.

    Each output row is keyed by ``group``. There are at most 135 groups.
    """
    counts_df = df.rollup("was_risk", "cell").agg(
        count("*").alias("n"), count_if("is_risk").alias("n_risk")
    )
    return counts_df.select(
        _group_key("was_risk", "cell").alias("group"), "n", "n_risk"
    )


def _group_key(*features: str) -> Column:
    return concat_ws(
        "/", lit("all"), *(col(feature).cast("string") for feature in features)
    )


def predict_risk(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``probability``, smoothed towards the coarser levels for sparse cells, and the overall ``base_rate``."""
    lookup = model_df.agg(
        map_from_entries(collect_list(struct("group", struct("n", "n_risk"))))
    ).scalar()

    def smooth_rate(prior: Column, *features: str) -> Column:
        counts = try_element_at("shares", _group_key(*features))
        return (zero_if_null(counts["n_risk"]) + PRIOR_WEIGHT * prior) / (
            zero_if_null(counts["n"]) + PRIOR_WEIGHT
        )

    overall_counts = try_element_at("shares", _group_key())
    base_rate = coalesce(overall_counts["n_risk"] / overall_counts["n"], lit(0.5))
    probability = smooth_rate(smooth_rate(base_rate, "was_risk"), "was_risk", "cell")
    return examples_df.withColumn("shares", lookup).select(
        "region",
        "time",
        "is_risk",
        probability.alias("probability"),
        base_rate.alias("base_rate"),
    )


def carbon_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: datetime = defaults.TEST_START_TIME,
) -> DataFrame:
    """Train a two-hour-ahead carbon risk model, then predict from ``test_from`` onwards with the saved model.

    Writes the test error of the model and of always predicting the training base rate to ``risk_errors``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    examples_df = materialize(risk_examples(read_table(spark, data_dir, "grid_series")))
    model_df = warehouse.save(
        "risk_model", fit_risk_rates(examples_df.filter(is_training(test_from)))
    )
    forecast_df = predict_risk(examples_df.filter(~is_training(test_from)), model_df)
    losses = [
        (col(name) - col("is_risk").cast("double")) ** 2
        for name in ("probability", "base_rate")
    ]
    warehouse.save(
        "risk_errors", build_error_report(forecast_df, "mean squared error", *losses)
    )
    return forecast_df.drop("base_rate")
