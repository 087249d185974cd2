"""Base class and helpers for streaming jobs: running, resuming, and replaying an existing table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from gridtide.functions.times import timestamp_ntz_literal
from gridtide.operators.distribution import join_summary
from gridtide.sources import files
from gridtide.sources.inputs import (
    BATCH_BYTES,
    read_table,
    repartition_small_scan,
    stream_table,
    table_path,
)
from gridtide.sources.warehouse import Warehouse
from gridtide.workspace import materialize, session_setting

# The arrival time column and ID column of each input table.
_ARRIVAL_ORDER_BY_TABLE = {
    "feed_responses": ("fetched_at", "response_id"),
    "feed_readings": ("fetched_at", "reading_id"),
    "emissions_history": ("loaded_at", "row_id"),
}
_SAMPLE_ROWS = 300
# Small row groups keep reads parallel: each is read by a single task, and a delivery may have very few files.
_ROW_GROUP_BYTES = 4 << 20


class StreamJob(ABC):
    """Incrementally updates warehouse tables as files are added to the input table ``source``.

    The checkpoint is stored in the warehouse, alongside the output tables. Spark reprocesses a micro-batch
    if a run is interrupted partway through it, so :meth:`apply` must be idempotent.
    """

    name: ClassVar[str]
    source: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def run(self, data_dir: str, batch_bytes: int = BATCH_BYTES) -> None:
        """Process the files added since the last run in size-limited micro-batches, then stop."""
        stream_df = stream_table(
            self.warehouse.spark, data_dir, self.source, batch_bytes
        )
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(
            availableNow=True
        )
        writer.start(
            checkpointLocation=self.warehouse.path(f"progress/{self.name}")
        ).awaitTermination()

    def replay(self, data_dir: str, deliveries: int = 3) -> DataFrame:
        """Replay the source table in arrival order as several deliveries, running the job after each.

        A rerun first completes any interrupted work, then delivers the rows whose IDs are not yet delivered.
        """
        spark = self.warehouse.spark
        replay_dir = self.warehouse.path(f"replay/{self.name}")
        pending_dir = f"{replay_dir}/waiting"
        input_dir = table_path(replay_dir, self.source)
        arrival_col, id_col = _ARRIVAL_ORDER_BY_TABLE[self.source]

        def process_pending_deliveries() -> None:
            for name in files.list_directory(spark, pending_dir):
                if name.startswith("delivery="):
                    files.move_directory(
                        spark,
                        f"{pending_dir}/{name}",
                        f"{input_dir}/delivery={len(files.list_directory(spark, input_dir))}",
                    )
                    self.run(replay_dir)

        source_df = read_table(spark, data_dir, self.source)
        if files.list_directory(spark, input_dir):
            self.run(replay_dir)
            process_pending_deliveries()
            new_ids_df = source_df.select(id_col).subtract(
                read_table(spark, replay_dir, self.source).select(id_col)
            )
            source_df = materialize(
                join_summary(source_df, new_ids_df, [id_col], "left_semi", salt=None)
            )
        delivery_index = _assign_range_bucket(
            source_df, arrival_col, id_col, deliveries
        )
        deliveries_df = repartition_small_scan(source_df, arrival_col).withColumn(
            "delivery", delivery_index
        )
        writer = deliveries_df.write.option("partitionOverwriteMode", "static")
        # Allow more concurrent writers than deliveries; otherwise each task sorts its whole split by delivery.
        with session_setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(deliveries + 1)
        ):
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                pending_dir, "overwrite", "delivery"
            )
        process_pending_deliveries()
        return self.result()


def _assign_range_bucket(
    df: DataFrame, time_col: str, id_col: str, n_buckets: int
) -> Column:
    """Assign each row to one of up to ``n_buckets`` roughly equal ranges by time and ID, using sampled bounds."""
    sample = sorted(
        df.select(time_col, id_col).orderBy(xxhash64(id_col)).take(_SAMPLE_ROWS)
    )
    bounds = [
        sample[len(sample) * i // n_buckets] for i in range(1, n_buckets) if sample
    ]
    sort_key = struct(time_col, id_col)
    bound_checks = [
        sort_key >= struct(timestamp_ntz_literal(ts), lit(row_id).cast("long"))
        for ts, row_id in bounds
    ]
    return sum((check.cast("int") for check in bound_checks), lit(0))


def filter_unapplied_totals(
    totals_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Drop the totals whose existing row already includes this batch, and tag the rest with ``batch_id``.

    This prevents double counting on retries: minimums and maximums are idempotent, but counts are not.
    """
    applied_df = existing_df.filter(col("batch_id") >= batch_id)
    return totals_df.join(applied_df, list(keys), "left_anti").withColumn(
        "batch_id", lit(batch_id).cast("long")
    )
