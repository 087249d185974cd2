"""Data quality checks, deduplication and upserts for the long-format table of decoded readings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    dense_rank,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    min_by,
    try_element_at,
    unix_date,
    when,
    xxhash64,
)

from gridtide.feeds import EMISSIONS_FEEDS, RATIO_FEEDS, Feed
from gridtide.functions.fields import list_matching_feeds, is_valid_reading
from gridtide.operators.cleaning import REGION_DAY_KEY, with_date
from gridtide.operators.distribution import (
    aggregate_in_partitions,
    split_hot_keys,
    with_range_blocks,
)
from gridtide.operators.ordering import keep_last

# The natural key of a data point (independent of feed and request), and the columns that order readings by arrival.
READING_KEY = ("region", "time", "field")
ARRIVAL_ORDER = ("fetched_at", "reading_id")

_DEFAULT_BLOCK = -1

# 2 ** 14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_LG_CONFIG_K = 14


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Drop exact duplicate rows caused by repeated delivery."""
    return aggregate_in_partitions(
        readings, REGION_DAY_KEY, lambda partitioned: partitioned.distinct()
    )


def check_day_readiness(readings: DataFrame) -> DataFrame:
    """Report which feeds have no rows and which tables are ready to load, per region and request date."""

    def list_missing(feeds: Sequence[str]) -> Column:
        return list_matching_feeds(feeds, lambda feed: ~col(feed))

    presence_flags = [
        bool_or(col("feed") == feed).alias(feed) for feed in EMISSIONS_FEEDS
    ]
    days = readings.groupBy(*REGION_DAY_KEY).agg(*presence_flags)
    return days.select(
        *REGION_DAY_KEY,
        list_missing(EMISSIONS_FEEDS).alias("missing_feeds"),
        (list_missing(EMISSIONS_FEEDS) == "").alias("emissions_ready"),
        (list_missing(RATIO_FEEDS) == "").alias("ratio_ready"),
    )


def detect_field_drift(readings: DataFrame, catalog: Sequence[Feed]) -> DataFrame:
    """Detect schema drift: fields that are ``unexpected`` or ``absent`` compared with the feed catalog."""
    fields_by_feed = create_map(
        *(lit(item) for feed in catalog for item in (feed.name, list(feed.field_names)))
    )
    expected = try_element_at(
        fields_by_feed.cast("map<string, array<string>>"), col("feed")
    )
    field_day_key = [*REGION_DAY_KEY, "feed", "field"]
    observed = readings.groupBy(*field_day_key).agg(
        bool_or(is_valid_reading()).alias("usable")
    )

    # Explode the expected fields alongside each observed field, so that fields never received also get a row.
    exploded = observed.filter(expected.isNotNull()).select(
        *REGION_DAY_KEY,
        "feed",
        when(col("usable"), col("field")).alias("delivered"),
        explode(array_append(expected, col("field"))).alias("field"),
    )
    is_delivered = bool_or(col("field").eqNullSafe(col("delivered")))
    fields = (
        exploded.filter(col("field").isNotNull())
        .groupBy(*field_day_key)
        .agg(is_delivered.alias("delivered"))
    )
    kind = when(~array_contains(expected, col("field")), "unexpected").when(
        ~col("delivered"), "absent"
    )
    return (
        fields.filter(kind.isNotNull())
        .groupBy("region", "feed", "field", kind.alias("kind"))
        .agg(
            count("*").alias("n_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def find_alignment_gaps(
    readings: DataFrame, feeds: Sequence[str] = EMISSIONS_FEEDS
) -> DataFrame:
    """Find timestamps reported by some, but not all, of a day's active feeds."""
    presence_by_time = (
        readings.filter(is_valid_reading() & col("feed").isin(*feeds))
        .groupBy(*REGION_DAY_KEY, "time")
        .agg(*(bool_or(col("feed") == feed).alias(feed) for feed in feeds))
    )
    day_window = Window.partitionBy(*REGION_DAY_KEY)
    return presence_by_time.select(
        *REGION_DAY_KEY,
        "time",
        list_matching_feeds(feeds, col).alias("present_feeds"),
        list_matching_feeds(
            feeds, lambda feed: bool_or(feed).over(day_window) & ~col(feed)
        ).alias("missing_feeds"),
    ).filter(col("missing_feeds") != "")


def summarise_revisions(readings: DataFrame) -> DataFrame:
    """Return the data points whose value changed between arrivals, with the change count and last change time.

    Changes are counted within each block from :func:`_add_arrival_blocks`, then across block boundaries.
    """
    value = col("value")
    block_window = Window.partitionBy(*READING_KEY, "block")
    arrivals = _add_arrival_blocks(
        readings.filter(is_valid_reading()).select(
            *READING_KEY, *ARRIVAL_ORDER, "value"
        )
    )
    # Nearly all data points have one block of identical values and are filtered out here after a single shuffle.
    may_change = (F.min(value).over(block_window) < F.max(value).over(block_window)) | (
        col("block") != _DEFAULT_BLOCK
    )
    candidates = arrivals.withColumn("may_change", may_change).filter("may_change")

    # Duplicates of a reading share a dense rank and always have the same value.
    change_columns = {
        "place": dense_rank().over(block_window.orderBy(*ARRIVAL_ORDER)),
        "changed_at": when(
            value != lag(value).over(block_window.orderBy(*ARRIVAL_ORDER)),
            col("fetched_at"),
        ),
    }
    ranked = candidates.withColumns(change_columns)
    blocks = ranked.groupBy(*READING_KEY, "block").agg(
        min_by(value, "place").alias("first_value"),
        max_by(value, "place").alias("last_value"),
        F.max("place").alias("n_readings"),
        count("changed_at").alias("n_changes"),
        F.max("changed_at").alias("changed_at"),
        F.min("fetched_at").alias("opened_at"),
    )

    is_changed = col("first_value") != lag("last_value").over(
        Window.partitionBy(*READING_KEY).orderBy("block")
    )
    by_point = blocks.withColumn(
        "edge_changed_at", when(is_changed, col("opened_at"))
    ).groupBy(*READING_KEY)
    return by_point.agg(
        min_by("first_value", "block").alias("first_value"),
        max_by("last_value", "block").alias("last_value"),
        F.sum("n_readings").alias("n_readings"),
        (F.sum("n_changes") + count("edge_changed_at")).alias("n_changes"),
        F.max(greatest("changed_at", "edge_changed_at")).alias("last_changed_at"),
    ).filter(col("n_changes") > 0)


def _add_arrival_blocks(readings: DataFrame) -> DataFrame:
    """Add ``block``. Skewed region-days are deduplicated and range-partitioned; the rest use the default block."""
    regular, skewed = split_hot_keys(
        with_date(readings), REGION_DAY_KEY, salt="reading_id"
    )
    regular = regular.withColumn("block", lit(_DEFAULT_BLOCK))
    if skewed is None:
        return regular
    return regular.unionByName(
        with_range_blocks(skewed.distinct(), [*READING_KEY, *ARRIVAL_ORDER])
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading per data point, so that a missing value never overwrites an earlier one."""
    return _get_latest_per_point(
        readings.filter(is_valid_reading()).select(
            *READING_KEY, "value", *ARRIVAL_ORDER
        )
    )


def merge_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored``, keeping the newer reading. Each must have at most one row per data point.

    ``change`` compares the result with ``first_value``, the value before any merge: ``inserted`` if that is null,
    otherwise ``updated`` or ``unchanged``. It is idempotent and independent of batch order.
    """
    combined = stored.withColumn("_stored", lit(True)).unionByName(
        incoming.withColumn("_stored", lit(False)), allowMissingColumns=True
    )
    first_value = coalesce(
        F.max(when(col("_stored"), col("first_value"))), F.max("first_value")
    )
    latest = _get_latest_per_point(combined, _first=first_value).withColumn(
        "first_value", col("_first")
    )
    change_type = (
        when(col("first_value").isNull(), "inserted")
        .when(col("first_value") != col("value"), "updated")
        .otherwise("unchanged")
    )
    return latest.withColumn("change", change_type).select(*stored.columns)


def _get_latest_per_point(readings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest row per data point with any ``aggregates``. Tasks sort region-day partitions, not input splits."""
    keep_latest = partial(
        keep_last, keys=[*READING_KEY, "date"], order=ARRIVAL_ORDER, **aggregates
    )
    return aggregate_in_partitions(
        with_date(readings), REGION_DAY_KEY, keep_latest
    ).select(*readings.columns, *aggregates)


def estimate_coverage(readings: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct regions and data points per feed and request date, plus data points over a trailing window.

    HyperLogLog sketches are built once per day and unioned for the trailing estimate, so raw readings are
    never shuffled.
    """

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K)

    daily = (
        readings.filter(is_valid_reading())
        .groupBy("feed", "date")
        .agg(
            count("*").alias("n_rows"),
            build_sketch("region").alias("regions"),
            build_sketch(*READING_KEY).alias("points"),
        )
    )
    trailing_window = (
        Window.partitionBy("feed").orderBy(unix_date("date")).rangeBetween(1 - days, 0)
    )
    return daily.select(
        "feed",
        "date",
        "n_rows",
        hll_sketch_estimate("regions").alias("approx_regions"),
        hll_sketch_estimate("points").alias("approx_points"),
        hll_sketch_estimate(hll_union_agg("points").over(trailing_window)).alias(
            f"approx_points_{days}d"
        ),
    )
