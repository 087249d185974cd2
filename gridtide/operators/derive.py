"""Build the rows of the emissions, ratio and hourly tables. The order of the transformations affects the results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from gridtide.feeds import (
    EMISSIONS_METRICS,
    POWER_METRICS,
    RATIO_FEEDS,
    get_feed_metrics,
)
from gridtide.functions import measures
from gridtide.operators.cleaning import fill_absent_metrics, drop_link_flows, fill_nulls
from gridtide.operators.pivots import WIDE_KEY, pivot_first, pivot_mean
from gridtide.operators.resampling import densify_hours, resample_hourly_last


def with_emission_measures(wide_df: DataFrame) -> DataFrame:
    """Add the renewable contribution, renewable percentage and interconnection flow direction."""
    return wide_df.withColumns(
        {
            "renewable_contribution": measures.renewable_contribution(),
            "renewable_percentage": measures.renewable_percentage(),
            "interconnection_status": measures.interconnection_status(
                col("interconnection")
            ),
        }
    )


def with_ratio_measures(wide_df: DataFrame) -> DataFrame:
    """Add the hour of day, the renewable ratio, import dependency and the three status labels."""
    ratio = col("renewable_ratio")
    flow = col("interconnection")
    return wide_df.withColumns(
        {"hour": hour("time"), "renewable_ratio": measures.renewable_ratio()}
    ).withColumns(
        {
            "energy_status": measures.energy_status(ratio),
            "interconnection_status": measures.interconnection_status(flow),
            "import_dependency": measures.import_dependency(),
            "sustainability_status": measures.sustainability_status(ratio, flow),
        }
    )


def to_emissions_rows(wide_df: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Convert a wide series with a ``date`` column to emissions table rows.

    Nulls are replaced with ``fill`` in the final step, so a missing flow is stored as 0 but labelled
    unknown. Pass None to keep the nulls.
    """
    filled_df = fill_absent_metrics(drop_link_flows(wide_df), EMISSIONS_METRICS).drop(
        "n_defaulted"
    )
    emissions_df = with_emission_measures(filled_df)
    return emissions_df if fill is None else fill_nulls(emissions_df, fill)


def emissions_rows(readings: DataFrame) -> DataFrame:
    """Build quarter-hour rows with renewable share and CO2, keeping the first of any duplicates in a response."""
    return to_emissions_rows(pivot_first(readings, order=["seq"]))


def ratio_rows(readings: DataFrame) -> DataFrame:
    """Build quarter-hour rows with ratios and labels, averaging duplicate readings and leaving gaps null."""
    return with_ratio_measures(_pivot_ratio_metrics(readings))


def build_hourly_rows(readings: DataFrame) -> DataFrame:
    """Build hourly :func:`ratio_rows`, including empty hours. Measures are computed after resampling."""
    return with_ratio_measures(
        densify_hours(resample_hourly_last(_pivot_ratio_metrics(readings))).drop(
            "n_rows"
        )
    )


def _pivot_ratio_metrics(readings: DataFrame) -> DataFrame:
    wide_df = fill_absent_metrics(pivot_mean(readings), POWER_METRICS)
    return wide_df.select(*WIDE_KEY, *get_feed_metrics(RATIO_FEEDS))
