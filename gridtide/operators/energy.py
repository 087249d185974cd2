"""Energy analyses of a wide series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lit,
    min_by,
    regr_intercept,
    regr_slope,
    signum,
    stddev_pop,
    struct,
    when,
)

from gridtide.feeds import LINK_METRICS, POWER_METRICS
from gridtide.functions import measures
from gridtide.functions.numbers import clip_upper, safe_divide
from gridtide.functions.times import on_quarter_hour
from gridtide.operators.cleaning import REGION_KEY, fill_absent_metrics, with_date
from gridtide.operators.derive import with_emission_measures, with_ratio_measures
from gridtide.operators.gaps import READING_INTERVAL
from gridtide.operators.quantiles import summarise_with_median
from gridtide.operators.runs import Total, summarise_runs


def with_all_measures(
    wide_df: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Apply defaults to metrics that are missing for a whole day, then add every measure and label."""
    filled_df = fill_absent_metrics(with_date(wide_df), POWER_METRICS, [*keys, "date"])
    return with_ratio_measures(with_emission_measures(filled_df))


def _filter_complete_intervals(wide_df: DataFrame) -> DataFrame:
    return wide_df.filter(measures.is_complete() & on_quarter_hour(col("time")))


def _sum_mwh(power: Column | str) -> Column:
    return measures.HOURS_PER_READING * F.sum(power)


def compute_energy_balance(
    wide_df: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Compute daily energy in MWh, demand-weighted renewable share and peak demand from complete quarter-hours."""
    flow = col("interconnection")
    demand = col("actual_demand")
    grouped_by_day = with_date(_filter_complete_intervals(wide_df)).groupBy(
        *keys, "date"
    )
    return grouped_by_day.agg(
        count("*").alias("n_intervals"),
        _sum_mwh(demand).alias("demand_mwh"),
        _sum_mwh("wind").alias("wind_mwh"),
        _sum_mwh("solar").alias("solar_mwh"),
        _sum_mwh(greatest(lit(0.0), flow)).alias("import_mwh"),
        _sum_mwh(greatest(lit(0.0), -flow)).alias("export_mwh"),
        safe_divide(_sum_mwh("wind") + _sum_mwh("solar"), _sum_mwh(demand)).alias(
            "renewable_share"
        ),
        F.max(demand).alias("peak_demand"),
        min_by("time", struct(-demand, "time")).alias("peak_time"),
    )


def compute_system_totals(wide_df: DataFrame) -> DataFrame:
    """Sum the regions with complete data at each quarter-hour, then add system-wide ratios and status labels."""
    metric_sums = [F.sum(metric).alias(metric) for metric in POWER_METRICS]
    totals_df = (
        _filter_complete_intervals(wide_df)
        .groupBy("time")
        .agg(count("*").alias("n_regions"), *metric_sums)
    )
    return with_ratio_measures(totals_df).select(
        *totals_df.columns,
        "renewable_ratio",
        "import_dependency",
        "energy_status",
        "interconnection_status",
        "sustainability_status",
    )


def compute_hourly_profile(
    measures_df: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Aggregate ratios and status counts from :func:`with_all_measures` by hour of day, across all days."""
    status = col("sustainability_status")
    return summarise_with_median(
        measures_df.select(
            *keys,
            "hour",
            "renewable_ratio",
            "import_dependency",
            "sustainability_status",
        ),
        [*keys, "hour"],
        "renewable_ratio",
        n_rows=count("*"),
        avg_ratio=avg("renewable_ratio"),
        avg_import_dependency=avg("import_dependency"),
        n_unknown=count_if(col("renewable_ratio").isNull()),
        n_carbon_risk=count_if(status == measures.HIGH_CARBON_RISK),
        n_green_export=count_if(status == measures.GREEN_EXPORT),
        n_balanced=count_if(status == measures.BALANCED),
    ).select(
        *keys,
        "hour",
        "n_rows",
        "avg_ratio",
        col("median").alias("median_ratio"),
        "avg_import_dependency",
        "n_unknown",
        "n_carbon_risk",
        "n_green_export",
        "n_balanced",
    )


def find_status_episodes(
    measures_df: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Find contiguous runs of carbon risk or green export in :func:`with_all_measures` output. Runs can span days."""
    runs_df = summarise_runs(
        measures_df,
        keys,
        order=["time"],
        label="sustainability_status",
        block=col("date"),
        max_step=READING_INTERVAL,
        totals={
            "n_intervals": Total(count("*")),
            "ratio_sum": Total(F.sum("renewable_ratio")),
            "net_import_mwh": Total(_sum_mwh("interconnection")),
        },
    )
    return runs_df.filter(col("sustainability_status") != measures.BALANCED).select(
        *keys,
        col("first.time").alias("start_time"),
        col("last.time").alias("end_time"),
        "sustainability_status",
        "n_intervals",
        (col("ratio_sum") / col("n_intervals")).alias("avg_ratio"),
        "net_import_mwh",
    )


def check_link_flows(
    wide_df: DataFrame, tolerance: float = 1.0, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Count daily mismatches above ``tolerance`` MW between net flow and summed link flows, and report the largest."""
    difference = F.abs(col("interconnection") - sum(map(col, LINK_METRICS)))
    is_mismatch = difference > tolerance
    grouped_by_day = with_date(wide_df).groupBy(*keys, "date")
    return grouped_by_day.agg(
        count(difference).alias("n_checked"),
        count_if(difference.isNull()).alias("n_unchecked"),
        count_if(is_mismatch).alias("n_mismatched"),
        F.max(difference).alias("max_difference"),
        min_by("time", when(is_mismatch, struct(-difference, "time"))).alias(
            "worst_time"
        ),
    )


def regress_co2_on_renewables(
    wide_df: DataFrame, keys: Sequence[str] = REGION_KEY
) -> DataFrame:
    """Fit a least-squares regression of CO2 on the renewable percentage and compute their Pearson correlation."""
    share, co2 = col("share"), col("co2emission")
    points_df = wide_df.withColumn("share", measures.renewable_percentage()).filter(
        share.isNotNull() & (col("actual_demand") > 0) & (co2 > 0)
    )
    # Compare min and max because floating-point error can give a constant column a slightly positive variance.
    share_varies = F.min(share) < F.max(share)
    co2_varies = F.min(co2) < F.max(co2)
    pearson = safe_divide(covar_pop(share, co2), stddev_pop(share) * stddev_pop(co2))
    return points_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        when(share_varies, regr_slope(co2, share)).alias("slope"),
        when(share_varies, regr_intercept(co2, share)).alias("intercept"),
        when(
            share_varies & co2_varies, signum(pearson) * clip_upper(F.abs(pearson), 1.0)
        ).alias("correlation"),
    )
