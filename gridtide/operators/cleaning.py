"""Column renaming, type coercion and default values for wide-format time series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import NumericType

from gridtide.feeds import EMISSIONS_METRICS, FIELD_METRICS, LINK_METRICS
from gridtide.functions.fields import FieldMetrics
from gridtide.functions.numbers import finite, parse_number
from gridtide.functions.times import to_calendar_date

REGION_KEY = ("region",)
REGION_DAY_KEY = ("region", "date")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column. Spark would sort NaN above all numbers."""
    return df.withColumns(
        {name: finite(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = EMISSIONS_METRICS
) -> DataFrame:
    """Cast string or numeric ``columns`` to double. Unparseable and non-finite values become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_number(col(name))
                if dtypes[name] == "string"
                else finite(col(name).cast("double"))
            )
            for name in columns
        }
    )


def select_numeric(
    df: DataFrame, keys: Sequence[str] = ("region", "time")
) -> DataFrame:
    """Select ``keys`` and all numeric columns."""
    value_schema = df.drop(*keys).schema
    return df.select(
        *keys,
        *(
            field.name
            for field in value_schema
            if isinstance(field.dataType, NumericType)
        )
    )


def rename_metrics(
    wide_df: DataFrame, field_metrics: FieldMetrics = FIELD_METRICS
) -> DataFrame:
    """Rename columns from the service's field names to metric names. Missing fields are ignored."""
    rename_map = {
        field: metric
        for fields in field_metrics.values()
        for field, metric in fields.items()
    }
    return wide_df.withColumnsRenamed(rename_map)


def drop_link_flows(wide_df: DataFrame) -> DataFrame:
    """Drop the per-link flow columns, if present, and keep the net flow."""
    return wide_df.drop(*LINK_METRICS)


def with_date(df: DataFrame) -> DataFrame:
    """Add ``date`` as the calendar date of ``time``, for data that has no request date."""
    return df.withColumn("date", to_calendar_date(col("time")))


def fill_absent_metrics(
    wide_df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = REGION_DAY_KEY
) -> DataFrame:
    """Default to 0 each metric that is null or missing for a whole day, and count them in ``n_defaulted``.

    A grid without solar panels never reports solar but still has a renewable share. Partially missing
    metrics keep their nulls, so that derived measures are null rather than incorrect.
    """
    day_window = Window.partitionBy(*keys)
    missing_cols = {
        metric: lit(None).cast("double")
        for metric in metrics
        if metric not in wide_df.columns
    }
    is_all_null = {metric: count(metric).over(day_window) == 0 for metric in metrics}
    filled_cols = {
        metric: when(is_all_null[metric], 0.0).otherwise(col(metric))
        for metric in metrics
    }
    n_defaulted = sum((flag.cast("int") for flag in is_all_null.values()), lit(0))
    return wide_df.withColumns(missing_cols).withColumns(
        {**filled_cols, "n_defaulted": n_defaulted}
    )


def fill_nulls(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace nulls with ``value`` in every double column."""
    return df.fillna(value, [name for name, dtype in df.dtypes if dtype == "double"])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
