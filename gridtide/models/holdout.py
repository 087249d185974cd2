"""Model evaluation on a time-based holdout set."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from gridtide.functions.times import timestamp_ntz_literal


def is_training(test_from: datetime) -> Column:
    """Return whether a row's ``time`` precedes the holdout period."""
    return col("time") < timestamp_ntz_literal(test_from)


def build_error_report(
    test_df: DataFrame, metric: str, model_loss: Column, baseline_loss: Column
) -> DataFrame:
    """Return a single row with the mean model loss and mean baseline loss over ``test_df``."""
    return test_df.agg(
        lit(metric).alias("metric"),
        count("*").alias("n_rows"),
        avg(model_loss).alias("model_error"),
        avg(baseline_loss).alias("baseline_error"),
    )
