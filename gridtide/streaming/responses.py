"""Streaming jobs over raw feed responses."""

from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from gridtide.feeds import EMISSIONS_FEEDS, RATIO_FEEDS
from gridtide.operators.calendar import get_available_dates
from gridtide.operators.cleaning import REGION_DAY_KEY, union_batches
from gridtide.operators.distribution import join_summary
from gridtide.operators.ordering import keep_last
from gridtide.operators.requests import REQUEST_KEYS
from gridtide.operators.responses import (
    ARRIVAL_ORDER,
    RECORDS_TYPE,
    decode_responses,
    get_feed_arrivals,
    is_ok,
    judge_responses,
    missing_feeds,
)
from gridtide.plans.loads import EMISSIONS_LOAD, RATIOS_LOAD, DailyLoad, quarantine
from gridtide.sources.inputs import repartition_evenly
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.job import StreamJob, filter_unapplied_totals
from gridtide.workspace import materialized, run_concurrently

ACCEPTED_RESPONSES_SCHEMA = f"""
    response_id bigint, region string, date date, feed string, fetched_at timestamp_ntz, outcome string,
    records {RECORDS_TYPE}"""
READINESS_SCHEMA = f"""
    region string, date date, n_attempts bigint, ratio_ready_at timestamp_ntz,
    emissions_ready_at timestamp_ntz, waiting_for string, batch_id bigint,
    {", ".join(f"{feed} timestamp_ntz" for feed in EMISSIONS_FEEDS)}"""


class _LoadStream(StreamJob):
    """Incrementally updates a daily load's table and CSV export to match a batch load of all responses so far.

    The latest valid response to each request is stored in decoded form, so a late feed or a correction can be
    combined with the other feeds for that day without parsing them again.
    """

    source = "feed_responses"
    load: ClassVar[DailyLoad]

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        table_name = f"{self.name}_responses"
        self.accepted = warehouse.table(
            table_name,
            ACCEPTED_RESPONSES_SCHEMA,
            order=("region", "feed"),
            by_region=True,
            dependent=("records",),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.accepted.finish_stopped_updates()
        with materialized(
            decode_responses(
                repartition_evenly(batch_df, "response_id"), self.load.feeds
            )
        ) as decoded_df:
            valid_df = decoded_df.filter(
                is_ok() & col("feed").isin(*self.load.feeds)
            ).select(*self.accepted.columns)
            quarantine_invalid = partial(quarantine, decoded_df, self.warehouse)
            run_concurrently(
                self.warehouse.spark, quarantine_invalid, partial(self._load, valid_df)
            )

    def _load(self, valid_df: DataFrame) -> None:
        region_days_df = get_available_dates(valid_df)
        existing_df = self.accepted.read(self.accepted.partitions_of(region_days_df))
        matched_df = join_summary(
            existing_df, region_days_df, REGION_DAY_KEY, "left_semi", salt=None
        )
        with materialized(
            keep_last(union_batches(matched_df, valid_df), REQUEST_KEYS, ARRIVAL_ORDER)
        ) as latest_df:
            run_concurrently(
                self.warehouse.spark,
                partial(self.accepted.replace_groups, region_days_df, latest_df),
                partial(self.load.store, latest_df, self.warehouse),
            )

    def result(self) -> DataFrame:
        return self.load.table(self.warehouse).read()


class EmissionsStream(_LoadStream):
    """Incrementally updates the emissions table."""

    name = EMISSIONS_LOAD.name
    load = EMISSIONS_LOAD


class RatioStream(_LoadStream):
    """Incrementally updates the ratio table."""

    name = RATIOS_LOAD.name
    load = RATIOS_LOAD


class ReadinessStream(StreamJob):
    """Tracks the attempt count and each feed's first successful fetch time, per region and request date."""

    name = "readiness"
    source = "feed_responses"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(
            self.name, READINESS_SCHEMA, order=("region",), by_region=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_readiness(
            existing_df: DataFrame, arrivals_df: DataFrame
        ) -> DataFrame:
            combined_df = union_batches(
                existing_df,
                filter_unapplied_totals(
                    arrivals_df, existing_df, REGION_DAY_KEY, batch_id
                ),
            )
            daily_df = combined_df.groupBy(*REGION_DAY_KEY).agg(
                F.sum("n_attempts").alias("n_attempts"),
                F.max("batch_id").alias("batch_id"),
                *(F.min(feed).alias(feed) for feed in EMISSIONS_FEEDS),
            )
            return daily_df.select(
                "*",
                _ready_at(RATIO_FEEDS).alias("ratio_ready_at"),
                _ready_at(EMISSIONS_FEEDS).alias("emissions_ready_at"),
                missing_feeds(EMISSIONS_FEEDS).alias("waiting_for"),
            )

        classified_df = judge_responses(repartition_evenly(batch_df, "response_id"))
        self.table.merge(
            get_feed_arrivals(classified_df, EMISSIONS_FEEDS), merge_readiness
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("batch_id", *EMISSIONS_FEEDS)


def _ready_at(feeds: tuple[str, ...]) -> Column:
    return when(missing_feeds(feeds) == "", greatest(*feeds))


def stream_emissions_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the responses as a stream into the emissions table, handling late feeds and corrections."""
    return EmissionsStream(Warehouse.at(spark, output_dir)).replay(data_dir)


def stream_ratio_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the responses as a stream into the ratio table, handling late feeds and corrections."""
    return RatioStream(Warehouse.at(spark, output_dir)).replay(data_dir)


def stream_day_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the responses as a stream, tracking when each region-day became loadable or which feeds it lacks."""
    return ReadinessStream(Warehouse.at(spark, output_dir)).replay(data_dir)
