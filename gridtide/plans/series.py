"""Derived measures, views and data quality checks for the wide-format grid series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtide.feeds import POWER_METRICS
from gridtide.functions import measures
from gridtide.operators import energy, gaps
from gridtide.operators.cleaning import REGION_KEY, fill_absent_metrics, with_date
from gridtide.operators.clipping import clip_outliers
from gridtide.operators.derive import to_emissions_rows
from gridtide.operators.ordering import get_latest_rows
from gridtide.operators.quantiles import estimate_quantiles
from gridtide.operators.resampling import (
    densify_hours,
    downsample,
    resample_hourly_last,
)
from gridtide.sources.inputs import read_table

CHECKED_METRICS = (*POWER_METRICS, "co2emission")
LATEST_ROW_LIMIT = 50
DURATION_PERCENTILES = (5, 25, 50, 75, 95, 99)


def _load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_series")


def latest_readings(
    spark: SparkSession, data_dir: str, n: int = LATEST_ROW_LIMIT
) -> DataFrame:
    """Return each region's latest ``n`` readings, oldest first, with their renewable ratio."""
    latest_df = get_latest_rows(_load_series(spark, data_dir), n, REGION_KEY, ["time"])
    ratio = measures.renewable_ratio().alias("renewable_ratio")
    return latest_df.select("region", "time", "position", *POWER_METRICS, ratio)


def hourly_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the series to the last values per hour, adding rows for missing hours within each day."""
    return densify_hours(
        resample_hourly_last(with_date(_load_series(spark, data_dir)))
    ).drop("date")


def series_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all measures and status labels, as required after correcting a rule or field mapping."""
    return energy.with_all_measures(_load_series(spark, data_dir)).select(
        "region",
        "time",
        "n_defaulted",
        "hour",
        "renewable_contribution",
        "renewable_ratio",
        "renewable_percentage",
        "import_dependency",
        "energy_status",
        "interconnection_status",
        "sustainability_status",
    )


def defaulted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series used to compute measures, with power metrics that are missing all day set to 0."""
    return fill_absent_metrics(with_date(_load_series(spark, data_dir)), POWER_METRICS)


def zero_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the series to emissions table rows: drop per-interconnector flows, add measures and zero-fill gaps."""
    return to_emissions_rows(with_date(_load_series(spark, data_dir)))


def interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps for each region and metric, from a single 15-minute interval to several days."""
    return gaps.find_gaps(_load_series(spark, data_dir), CHECKED_METRICS)


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps whose surrounding readings are at most two hours apart, instead of zero-filling them."""
    return gaps.interpolate_gaps(_load_series(spark, data_dir), CHECKED_METRICS)


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filling gaps distorts each day's renewable share and CO2."""
    return gaps.compare_zero_fill(_load_series(spark, data_dir))


def link_flow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per day that net flow equals the sum of the two interconnector flows, before those columns are dropped."""
    return energy.check_link_flows(_load_series(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each region's wind and demand to four points per six hours, preserving minima and maxima."""
    return downsample(_load_series(spark, data_dir), ["wind", "actual_demand"])


def daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each region's daily demand, generation, imports and exports, with its renewable share and peak."""
    return energy.compute_energy_balance(_load_series(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each region's renewable share, import dependency and carbon risk frequency by hour of day."""
    return energy.compute_hourly_profile(
        energy.with_all_measures(_load_series(spark, data_dir))
    )


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods of carbon risk or green export, with their duration and the energy exchanged."""
    return energy.find_status_episodes(
        energy.with_all_measures(_load_series(spark, data_dir))
    )


def all_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all regions into one system-wide series and derive its status labels as for a single grid."""
    return energy.compute_system_totals(_load_series(spark, data_dir))


def renewable_co2_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress CO2 emissions on renewable share for each region."""
    return energy.regress_co2_on_renewables(_load_series(spark, data_dir))


def approx_duration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of demand, renewable ratio and import dependency, per region and overall."""
    demand = col("actual_demand")
    metric_exprs = {
        "actual_demand": demand,
        "renewable_ratio": measures.renewable_ratio(),
        "import_dependency": measures.import_dependency(),
    }
    return estimate_quantiles(
        _load_series(spark, data_dir).filter(demand > 0),
        "region",
        metric_exprs,
        DURATION_PERCENTILES,
    )


def clipped_metric_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's outlier bounds for demand and CO2, since a single spike rescales every score."""
    unpivoted_df = _load_series(spark, data_dir).unpivot(
        "region", ["actual_demand", "co2emission"], "metric", "value"
    )
    return clip_outliers(unpivoted_df, ["region", "metric"])
