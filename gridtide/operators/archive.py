"""Parsing of archived CSV files with varying schemas, and data quality checks on the legacy store."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from gridtide.feeds import EMISSIONS_METRICS
from gridtide.functions.numbers import parse_number
from gridtide.functions.times import parse_csv_time
from gridtide.operators.cleaning import (
    REGION_KEY,
    REGION_DAY_KEY,
    union_batches,
    with_date,
)
from gridtide.operators.distribution import evaluate_once

# Accepted header names for each column, in priority order. Ratio files have an incorrect zero in
# "interconnection" and the actual flow under the service's field name.
HEADER_ALIASES = {
    "time": ("time",),
    "wind": ("wind",),
    "solar": ("solar",),
    "actual_demand": ("actual_demand",),
    "inter_ewic": ("INTER_EWIC",),
    "inter_grnlk": ("INTER_GRNLK",),
    "interconnection": ("INTER_NET_ROI", "interconnection"),
    "co2emission": ("co2emission",),
}
LOAD_ORDER = ("loaded_at", "row_id")


def parse_exports(exports_df: DataFrame) -> DataFrame:
    """Parse each file into one row per non-empty line after the header, with typed columns and ``line_no``.

    ``reason`` is null for valid lines, otherwise ``wrong_cell_count`` or ``bad_time``. Spark's CSV reader
    maps columns by position across files, so headers are resolved here instead, once per file.
    """

    def find_position(aliases: Sequence[str]) -> Column:
        positions = [nullifzero(array_position("_header", name)) for name in aliases]
        return coalesce(*positions).cast("int")

    def get_cell(column: str) -> Column:
        return try_element_at("_cells", col("_layout")[column])

    layout = struct(
        size("_header").alias("width"),
        *(find_position(HEADER_ALIASES[name]).alias(name) for name in HEADER_ALIASES),
    )
    files_df = exports_df.withColumn("_lines", split("content", r"\r?\n"))
    files_df = files_df.withColumn("_header", split(get("_lines", 0), ",")).withColumn(
        "_layout", layout
    )

    metadata_cols = exports_df.drop("content").columns
    lines_df = files_df.select(
        *metadata_cols, "_layout", posexplode_outer("_lines").alias("_index", "line")
    )
    lines_df = lines_df.filter((col("_index") > 0) & (col("line") != ""))
    lines_df = evaluate_once(lines_df, "_cells", split("line", ","))
    lines_df = evaluate_once(lines_df, "time", parse_csv_time(get_cell("time")))
    reason = when(size("_cells") != col("_layout.width"), "wrong_cell_count")
    return with_date(lines_df).select(
        *metadata_cols,
        (col("_index") + 1).cast("long").alias("line_no"),
        "line",
        reason.when(col("time").isNull(), "bad_time").alias("reason"),
        "date",
        "time",
        *(
            parse_number(get_cell(name)).alias(name)
            for name in HEADER_ALIASES
            if name != "time"
        ),
    )


def reconcile_exports(
    exported_df: DataFrame, stored_df: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare the latest exported and stored records per timestamp, and count the outcomes per region and day.

    A single aggregation over the union deduplicates and matches both sides, which avoids a join.
    """
    metrics = struct(*EMISSIONS_METRICS).alias("metrics")
    combined_df = union_batches(
        exported_df.select(
            "region",
            "time",
            struct("written_at", "export_id", "line_no", metrics).alias("file"),
        ),
        stored_df.select("region", "time", struct(*LOAD_ORDER, metrics).alias("store")),
    )
    latest_df = combined_df.groupBy("region", "time").agg(
        F.max("file")["metrics"].alias("file"), F.max("store")["metrics"].alias("store")
    )
    file_metrics = col("file")
    store_metrics = col("store")

    def metric_matches(metric: str) -> Column:
        both_null = file_metrics[metric].isNull() & store_metrics[metric].isNull()
        return coalesce(
            F.abs(file_metrics[metric] - store_metrics[metric]) < tolerance, both_null
        )

    in_both = file_metrics.isNotNull() & store_metrics.isNotNull()
    all_match = reduce(and_, map(metric_matches, EMISSIONS_METRICS))
    daily_groups = with_date(latest_df).groupBy(*REGION_DAY_KEY)
    return daily_groups.agg(
        count_if(in_both & all_match).alias("n_equal"),
        count_if(in_both & ~all_match).alias("n_different"),
        count_if(store_metrics.isNull()).alias("n_file_only"),
        count_if(file_metrics.isNull()).alias("n_store_only"),
    )


def profile_numeric_columns(
    history_df: DataFrame,
    metrics: Sequence[str] = EMISSIONS_METRICS,
    keys: Sequence[str] = REGION_KEY,
) -> DataFrame:
    """Return null, numeric, unparseable and zero counts, plus the min and max, per key and string column."""

    def profile_metric(metric: str) -> Column:
        parsed_value = col(f"{metric}_number")
        return struct(
            lit(metric).alias("metric"),
            (count("*") - count(metric)).alias("n_null"),
            count(parsed_value).alias("n_numeric"),
            (count(metric) - count(parsed_value)).alias("n_unreadable"),
            count_if(parsed_value == 0).alias("n_zero"),
            F.min(parsed_value).alias("min_value"),
            F.max(parsed_value).alias("max_value"),
        )

    parsed_df = history_df.withColumns(
        {f"{metric}_number": parse_number(col(metric)) for metric in metrics}
    )
    profiles_df = parsed_df.groupBy(*keys).agg(
        array(*map(profile_metric, metrics)).alias("audits")
    )
    return profiles_df.select(*keys, inline("audits"))
