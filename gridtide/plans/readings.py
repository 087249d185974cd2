"""Jobs and reports on the long-format table of decoded readings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id

from gridtide import defaults
from gridtide.feeds import EMISSIONS_FEEDS
from gridtide.functions.times import timestamp_ntz_literal
from gridtide.operators import readings
from gridtide.operators.cleaning import REGION_DAY_KEY, union_batches, with_date
from gridtide.operators.distribution import join_summary, aggregate_in_partitions
from gridtide.operators.pivots import WIDE_KEY, pivot_first, pivot_mean
from gridtide.schemas import INPUT_TABLES
from gridtide.sources.inputs import read_catalog, read_table, repartition_small_scan
from gridtide.sources.tables import StoredTable
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialize, run_concurrently

CURRENT_READINGS_SCHEMA = """
    region string, time timestamp_ntz, field string, value double, reading_id bigint,
    fetched_at timestamp_ntz, change string, first_value double, date date"""


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_readings")


def readings_pivot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the readings of all feeds into one wide series, keeping the first value in arrival order."""
    return aggregate_in_partitions(
        _load_readings(spark, data_dir),
        REGION_DAY_KEY,
        partial(pivot_first, order=readings.ARRIVAL_ORDER),
    )


def readings_pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings of all feeds and pivot them into one wide series of mean values."""
    readings_df = _load_readings(spark, data_dir).select(
        "reading_id", *WIDE_KEY, "feed", "field", "value"
    )
    return pivot_mean(repartition_small_scan(readings_df, *REGION_DAY_KEY).distinct())


def day_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings of region-days that have all four feeds, and report the missing feeds for the rest.

    Passing readings go to ``complete_readings``, the source of ``n_passed``. Incomplete days go to ``skipped_days``.
    """
    warehouse = Warehouse.at(spark, output_dir)
    readings_df = _load_readings(spark, data_dir)
    readiness_df = materialize(readings.check_day_readiness(readings_df))
    skipped_days_df = readiness_df.filter(~col("emissions_ready")).select(
        *REGION_DAY_KEY, "missing_feeds"
    )
    # Duplicate readings are identical in every column, so only the input partition ID can salt them across tasks.
    known_feeds_df = readings_df.filter(col("feed").isin(*EMISSIONS_FEEDS))
    flagged_df = join_summary(
        known_feeds_df.withColumn("split", spark_partition_id()),
        skipped_days_df,
        REGION_DAY_KEY,
        "left",
        salt="split",
    )
    is_complete = col("missing_feeds").isNull()
    complete_df = readings.deduplicate_readings(
        flagged_df.filter(is_complete).select(*readings_df.columns)
    )
    incomplete_df = readings.deduplicate_readings(
        flagged_df.filter(~is_complete).select(*REGION_DAY_KEY, "reading_id")
    )

    table = warehouse.table(
        "complete_readings", INPUT_TABLES["feed_readings"], order=("reading_id",)
    )
    run_concurrently(
        spark,
        partial(table.rebuild, complete_df),
        partial(warehouse.save, "skipped_days", skipped_days_df),
    )
    combined_df = union_batches(
        table.read().withColumn("passed", lit(True)), incomplete_df
    )
    counts_df = combined_df.groupBy(*REGION_DAY_KEY).agg(
        count("*").alias("n_readings"), count("passed").alias("n_passed")
    )
    return readiness_df.join(counts_df, list(REGION_DAY_KEY), "left").fillna(
        0, ["n_readings", "n_passed"]
    )


def field_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields that a feed starts or stops sending, which zero-filling would otherwise mask."""
    return readings.detect_field_drift(
        _load_readings(spark, data_dir), read_catalog(spark, data_dir)
    )


def feed_alignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which the feeds are misaligned, leaving gaps in the wide series."""
    return readings.find_alignment_gaps(_load_readings(spark, data_dir))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings that the service later revised, showing where a refetch changes stored data."""
    return readings.summarise_revisions(
        repartition_small_scan(_load_readings(spark, data_dir), "region", "time")
    )


def approx_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct region and data point counts per day and over a trailing 30-day window."""
    return readings.estimate_coverage(_load_readings(spark, data_dir))


def get_current_readings_table(warehouse: Warehouse) -> StoredTable:
    """Return the table holding the latest reading per key, partitioned by event date."""
    return warehouse.table(
        "current_readings",
        CURRENT_READINGS_SCHEMA,
        order=readings.READING_KEY,
        by_region=True,
    )


def upsert_readings(table: StoredTable, batch_df: DataFrame) -> None:
    """Upsert a batch into the current readings table, rewriting only the partitions that change."""
    table.merge(
        with_date(readings.get_latest_readings(batch_df)), readings.merge_readings
    )


def readings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_from: datetime = defaults.LATE_READINGS_FROM,
) -> DataFrame:
    """Build the current readings table from rows fetched before ``late_from``, then upsert the late-arriving rows."""
    table = get_current_readings_table(Warehouse.at(spark, output_dir))
    readings_df = repartition_small_scan(
        _load_readings(spark, data_dir), "region", "time"
    )
    is_late = col("fetched_at") >= timestamp_ntz_literal(late_from)
    initial_df = with_date(readings.get_latest_readings(readings_df.filter(~is_late)))
    initial_df = initial_df.withColumns(
        {"change": lit("unchanged"), "first_value": col("value")}
    )
    table.finish_stopped_updates()
    if table.stored_partitions():
        # On a rerun, use the initial readings as the merge base so stored rows are also compared with any new ones.
        table.merge(
            initial_df,
            lambda stored_df, base_df: readings.merge_readings(base_df, stored_df),
        )
    else:
        table.overwrite(initial_df)
    upsert_readings(table, readings_df.filter(is_late))
    return table.read().drop("first_value", "date")
