"""Streaming job that updates gauges from rows appended to the emissions history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.operators import gauges
from gridtide.operators.cleaning import (
    REGION_KEY,
    REGION_DAY_KEY,
    coerce_numeric,
    union_batches,
)
from gridtide.operators.extremes import compute_convex_hull, to_score_points
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.job import StreamJob, filter_unapplied_totals

FRONTIER_SCHEMA = "region string, base double, co2 double, bucket int"
GAUGE_COLUMNS = (
    "region",
    "n_rows",
    "max_co2",
    "min_raw",
    "max_raw",
    "score_time",
    "latest_sustainability",
    "colour",
)
GAUGES_SCHEMA = f"""
    region string, n_rows bigint, max_co2 double, min_raw double, max_raw double, score_time timestamp_ntz,
    latest_sustainability double, colour string, min_base double, max_base double, last_time timestamp_ntz,
    last_with_base {gauges.POINT_SCHEMA}, last_with_co2 {gauges.POINT_SCHEMA}, batch_id bigint, bucket int"""


class GaugeStream(StreamJob):
    """Maintains each region's score scale and current gauge without rescanning its history.

    A new maximum CO2 changes every earlier raw score. Only points on a region's convex hull (its frontier)
    can be the minimum or maximum under the new scale, so only those are stored and rescored.
    """

    name = "gauges"
    source = "emissions_history"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.frontiers = warehouse.table(
            "score_frontiers", FRONTIER_SCHEMA, order=REGION_KEY, partition="bucket"
        )
        self.table = warehouse.table(
            self.name, GAUGES_SCHEMA, order=REGION_KEY, partition="bucket"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        points_df = to_score_points(coerce_numeric(batch_df))
        with_bucket = self.table.with_bucket
        self.frontiers.merge(
            with_bucket(compute_convex_hull(points_df, REGION_DAY_KEY)),
            lambda existing_df, daily_df: with_bucket(
                compute_convex_hull(union_batches(existing_df, daily_df), REGION_KEY)
            ),
        )

        def merge_gauges(existing_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
            combined_df = union_batches(
                existing_df,
                filter_unapplied_totals(
                    summaries_df, existing_df, REGION_KEY, batch_id
                ),
            )
            merged_df = gauges.merge_summaries(
                combined_df, REGION_KEY, F.max("batch_id").alias("batch_id")
            )
            # A row can change a region's gauge without adding a point to its convex hull.
            hulls_df = self.frontiers.read(self.table.partitions_of(summaries_df))
            return with_bucket(gauges.compute_current_gauges(merged_df, hulls_df))

        self.table.merge(
            with_bucket(gauges.summarise_points(points_df, REGION_KEY)), merge_gauges
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*GAUGE_COLUMNS)


def stream_gauge_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the emissions history as a stream, keeping each region's score scale and gauge up to date."""
    return GaugeStream(Warehouse.at(spark, output_dir)).replay(data_dir)
