"""Streaming jobs over decoded readings, which may be late, out of order or duplicated."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit, struct, when

from gridtide.feeds import POWER_METRICS
from gridtide.functions import measures
from gridtide.functions.fields import (
    is_valid_reading,
    metric_name,
    build_metric_conditions,
)
from gridtide.functions.times import MINUTES_PER_HOUR, floor_time
from gridtide.operators.cleaning import REGION_DAY_KEY, union_batches, with_date
from gridtide.operators.distribution import join_summary, aggregate_in_partitions
from gridtide.operators.ordering import keep_last
from gridtide.operators.pivots import WIDE_KEY
from gridtide.operators.readings import ARRIVAL_ORDER, deduplicate_readings
from gridtide.schemas import INPUT_TABLES
from gridtide.sources.tables import StoredTable
from gridtide.sources.warehouse import Warehouse
from gridtide.streaming.job import StreamJob
from gridtide.workspace import run_concurrently

LATENESS_THRESHOLD = timedelta(hours=48)

_FETCH_KEYS = ("region", "fetched_at")

# Order readings of a metric by event time, breaking ties by arrival order.
_RECENCY_ORDER = ("time", *ARRIVAL_ORDER)
_SOURCE_TYPE = "struct<time: timestamp_ntz, fetched_at: timestamp_ntz, reading_id: bigint, value: double>"
_SOURCE_COLUMNS = {metric: f"{metric}_source" for metric in POWER_METRICS}

# Each value is stored with its source reading, so later batches can tell whether their readings are newer.
POWER_VALUES_SCHEMA = ", ".join(
    [
        "region string, date date, time timestamp_ntz",
        *(f"{metric} double" for metric in POWER_METRICS),
        "renewable_ratio double",
        *(f"{source} {_SOURCE_TYPE}" for source in _SOURCE_COLUMNS.values()),
    ]
)
ALERTS_SCHEMA = """
    region string, time timestamp_ntz, renewable_ratio double, import_dependency double,
    known_at timestamp_ntz, date date"""
BOARD_SCHEMA = """
    region string, field string, time timestamp_ntz, value double, fetched_at timestamp_ntz,
    lag_seconds bigint, reading_id bigint, bucket int"""


class IntakeStream(StreamJob):
    """Deduplicates readings, storing valid ones and quarantining invalid ones with a rejection reason.

    Duplicates of a reading come from the same fetch, so a batch is only checked against its own fetches.
    """

    name = "intake"
    source = "feed_readings"
    REASONS = {"no_time": "time", "no_field": "field", "no_value": "value"}

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        schema = INPUT_TABLES[self.source]
        self.stored = warehouse.table("stored_readings", schema, order=("reading_id",))
        self.rejected = warehouse.table(
            "rejected_readings", f"{schema}, reason string", order=("reading_id",)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_deduplicated(table: StoredTable, readings_df: DataFrame) -> None:
            table.append_absent(
                deduplicate_readings(readings_df), "reading_id", _FETCH_KEYS
            )

        reason = coalesce(
            *(when(col(column).isNull(), name) for name, column in self.REASONS.items())
        )
        run_concurrently(
            self.warehouse.spark,
            partial(
                append_deduplicated, self.stored, batch_df.filter(is_valid_reading())
            ),
            partial(
                append_deduplicated,
                self.rejected,
                batch_df.filter(~is_valid_reading()).withColumn("reason", reason),
            ),
        )

    def result(self) -> DataFrame:
        """Count stored, late and rejected readings per region, request date and feed."""
        is_stored = col("reason").isNull()
        is_late = col("fetched_at") - col("time") > lit(LATENESS_THRESHOLD)
        by_request = union_batches(self.stored.read(), self.rejected.read()).groupBy(
            "region", "date", "feed"
        )
        return by_request.agg(
            count_if(is_stored).alias("n_stored"),
            count_if(is_stored & is_late).alias("n_late"),
            *(
                count_if(col("reason") == name).alias(f"n_{name}")
                for name in self.REASONS
            ),
        )


def _to_power_sources(readings_df: DataFrame) -> DataFrame:
    """Map each valid wind, solar, demand or net flow reading to a struct in its metric's source column."""
    conditions = build_metric_conditions()
    reading = struct(*_RECENCY_ORDER, "value")
    source_cols = [
        when(conditions[metric], reading).alias(source)
        for metric, source in _SOURCE_COLUMNS.items()
    ]
    valid_df = with_date(
        readings_df.filter(is_valid_reading() & metric_name().isin(*POWER_METRICS))
    )
    return valid_df.select(*WIDE_KEY, *source_cols)


def _get_latest_values(*sources: DataFrame) -> DataFrame:
    """Return each metric's latest source reading and value, plus the renewable ratio, per region and time."""
    agg_exprs = [F.max(source).alias(source) for source in _SOURCE_COLUMNS.values()]
    latest_df = union_batches(*sources).groupBy(*WIDE_KEY).agg(*agg_exprs)
    values_df = latest_df.withColumns(
        {metric: col(source)["value"] for metric, source in _SOURCE_COLUMNS.items()}
    )
    return values_df.withColumn("renewable_ratio", measures.renewable_ratio())


class HourlyStream(StreamJob):
    """Maintains each hour's latest wind, solar, demand and flow values, and their renewable ratio."""

    name = "hourly_last"
    source = "feed_readings"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(self.name, POWER_VALUES_SCHEMA, by_region=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = _to_power_sources(batch_df).withColumn(
            "time", floor_time(col("time"), MINUTES_PER_HOUR)
        )
        self.table.merge(
            aggregate_in_partitions(hourly_df, REGION_DAY_KEY, _get_latest_values),
            _get_latest_values,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("date", *_SOURCE_COLUMNS.values())


class AlertStream(StreamJob):
    """Maintains a table of high carbon risk alerts, based on the latest reading of each metric.

    Alerts are recomputed for every affected partition, so an alert invalidated by a correction is retracted.
    """

    name = "carbon_risk_alerts"
    source = "feed_readings"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.values = warehouse.table(
            "current_power", POWER_VALUES_SCHEMA, by_region=True
        )
        self.alerts = warehouse.table(self.name, ALERTS_SCHEMA, by_region=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = aggregate_in_partitions(
            _to_power_sources(batch_df), REGION_DAY_KEY, _get_latest_values
        )
        affected_partitions = self.values.merge(latest_df, _get_latest_values)
        status = measures.sustainability_status(
            col("renewable_ratio"), col("interconnection")
        )
        alert_cols = {
            "import_dependency": measures.import_dependency(),
            "known_at": greatest(
                *(col(source)["fetched_at"] for source in _SOURCE_COLUMNS.values())
            ),
        }
        high_risk_df = self.values.read(affected_partitions).filter(
            status == measures.HIGH_CARBON_RISK
        )
        self.alerts.overwrite(high_risk_df.withColumns(alert_cols), affected_partitions)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("date")


def _get_latest_per_field(readings_df: DataFrame) -> DataFrame:
    """Return the latest reading per region and field, sorting only the readings at each field's latest time."""
    keys = ["region", "field"]
    last_times_df = readings_df.groupBy(*keys).agg(F.max("time").alias("last_time"))
    joined_df = join_summary(
        readings_df, last_times_df, keys, "left", salt="reading_id"
    )
    # Readings with a null region have no join match, so the coalesce keeps them as candidates.
    candidates_df = joined_df.filter(col("time") == coalesce("last_time", "time")).drop(
        "last_time"
    )
    return aggregate_in_partitions(
        candidates_df, keys, partial(keep_last, keys=keys, order=_RECENCY_ORDER)
    )


class BoardStream(StreamJob):
    """Maintains the latest value per region and field, and its lag behind the region's freshest field."""

    name = "latest_values"
    source = "feed_readings"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = warehouse.table(
            self.name, BOARD_SCHEMA, order=("region", "field"), partition="bucket"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            latest_df = keep_last(
                union_batches(existing_df, incoming_df),
                ["region", "field"],
                _RECENCY_ORDER,
            )
            lag = F.max("time").over(Window.partitionBy("region")) - col("time")
            return latest_df.withColumn("lag_seconds", lag.cast("long"))

        valid_df = batch_df.filter(is_valid_reading()).select(
            "region", "field", "value", *_RECENCY_ORDER
        )
        self.table.merge(
            self.table.with_bucket(_get_latest_per_field(valid_df)), upsert_latest
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("reading_id", "bucket")


def stream_reading_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the readings as a stream, ingesting each exactly once, and return stored and rejected counts."""
    return IntakeStream(Warehouse.at(spark, output_dir)).replay(data_dir)


def stream_hourly_last(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the readings as a stream into hourly values and their renewable ratio."""
    return HourlyStream(Warehouse.at(spark, output_dir)).replay(data_dir)


def stream_carbon_risk_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the readings as a stream into carbon risk alerts, which later corrections can retract."""
    return AlertStream(Warehouse.at(spark, output_dir)).replay(data_dir)


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the readings as a stream into a table of each field's latest value and lag."""
    return BoardStream(Warehouse.at(spark, output_dir)).replay(data_dir)
