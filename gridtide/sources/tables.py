"""Partitioned tables that support repeated, incremental writes.

A table is a plain directory of ``column=value`` partitions that any Spark reader can open. All writes
use Spark's built-in append and overwrite modes. Concurrent writers to one table are not supported.
"""

import secrets
import threading
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from gridtide.operators.distribution import join_summary
from gridtide.sources import files
from gridtide.workspace import materialize, materialized

# Partition values are collected to the driver, so their count is capped. This allows over 270 years of dates.
MAX_PARTITIONS = 100_000

REGION_BUCKETS_CONF_KEY = "spark.gridtide.regionBuckets"
# If that key is unset, the bucket count of a new table scales with the number of cores, up to a maximum.
_CORES_PER_BUCKET, _MOST_BUCKETS = 8, 64
_LAYOUT_LOCK = threading.Lock()


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path``, partitioned by a date or integer column, with files sorted by ``order``.

    A partition's name is its value as a string, such as ``2025-04-09``. With ``by_region``, each partition is
    split into region buckets, named like ``2025-04-09/bucket=3``, so that updating one region rewrites only
    the regions in the same bucket. A date on its own then refers to all of its buckets.

    ``dependent`` columns only change when another column does, so updates skip them during change detection.
    """

    spark: SparkSession
    path: str
    schema: str
    order: Sequence[str] = ("region", "time")
    partition: str = "date"
    by_region: bool = False
    dependent: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).fieldNames()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Returns an empty DataFrame if the table does not exist."""
        paths = [self._folder(name) for name in self.stored_partitions(partitions)]
        if not paths:
            return self._no_rows()
        return (
            self._reader()
            .load(paths, schema=self.schema, basePath=self.path)
            .select(*self.columns)
        )

    def stored_partitions(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the partitions that have a directory, optionally restricted to ``partitions``."""
        prefix = f"{self.partition}="
        dir_names = [
            name
            for name in files.list_directory(self.spark, self.path)
            if name.startswith(prefix)
        ]
        names = {name.removeprefix(prefix) for name in dir_names}
        if partitions is None:
            return sorted(names)
        for parent in names & {
            name.partition("/")[0] for name in partitions if "/" in name
        }:
            names.update(
                f"{parent}/{child}"
                for child in files.list_directory(self.spark, self._folder(parent))
            )
        return sorted(names.intersection(partitions))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        limit = MAX_PARTITIONS * (self.n_buckets if self.by_region else 1)
        partition_values_df = self._placed(rows).select(*self._levels).distinct()
        names = [
            name for (name,) in partition_values_df.select(self._name()).take(limit + 1)
        ]
        if len(names) > limit:
            raise ValueError(
                f"the rows span more than {MAX_PARTITIONS} values of {self.partition}"
            )
        return names

    @cached_property
    def n_buckets(self) -> int:
        """The number of region buckets, shared by all tables in a directory so that their partitions align.

        It is taken from ``spark.gridtide.regionBuckets`` on first use and persisted in ``_layout.json``.
        """
        layout_path = f"{self.path.rpartition('/')[0]}/_layout.json"
        with _LAYOUT_LOCK:
            layout = files.read_json_metadata(self.spark, layout_path)
            if layout is None:
                if self.stored_partitions():
                    raise ValueError(
                        f"{layout_path} is missing, so {self.path} can only be read"
                    )
                default = min(
                    max(
                        self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET,
                        1,
                    ),
                    _MOST_BUCKETS,
                )
                layout = {
                    "buckets": int(
                        self.spark.conf.get(REGION_BUCKETS_CONF_KEY, str(default))
                    )
                }
                files.write_json_metadata(self.spark, layout_path, layout)
        return layout["buckets"]

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by hashing each row's region."""
        return rows.withColumn(
            "bucket", pmod(xxhash64("region"), lit(self.n_buckets)).cast("int")
        )

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the entire table. Intended for derived tables, which a rerun can always recompute."""
        self._writer(self._clustered(rows)).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def create(self, rows: DataFrame) -> bool:
        """Create the table from ``rows`` unless a previous run finished creating it. Returns True if created."""
        if files.read_json_metadata(self.spark, f"{self.path}/_created"):
            self.finish_stopped_updates()
            return False
        self.rebuild(rows)
        files.write_json_metadata(
            self.spark, f"{self.path}/_created", {"complete": True}
        )
        return True

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, creating the table if needed."""
        self._append(self._clustered(rows))

    def append_groups(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append ``rows``, writing those with the same partition and ``keys`` to the same file.

        Each file is committed atomically, so an interrupted write cannot leave a partial group.
        """
        repartitioned_df = self._placed(rows.select(*self.columns)).repartitionByRange(
            *self._levels, *keys
        )
        self._append(
            repartitioned_df.sortWithinPartitions(*self._levels, *self.order),
            maxRecordsPerFile=0,
        )

    def append_absent(self, rows: DataFrame, key: str, source: Sequence[str]) -> None:
        """Append the rows whose ``key`` is not in the table yet. ``rows`` must be unique by ``key``.

        Existing data is never rewritten, and a retry after a failure appends only the missing rows. Rows with
        the same key must also share their partition and ``source`` columns (such as the fetch they came from),
        so only existing rows from the same sources are compared. Those columns are read first.
        """
        if not self.stored_partitions():
            self.append(rows)
            return
        join_keys = [self.partition, *source]
        sources_df = materialize(rows.select(*join_keys).distinct())
        existing_df = join_summary(
            self.read(self.partitions_of(sources_df)),
            sources_df,
            join_keys,
            "left_semi",
            salt=key,
        )
        self.append(
            join_summary(
                rows,
                existing_df.select(*join_keys, key),
                [*join_keys, key],
                "left_anti",
                salt=None,
            )
        )

    def overwrite(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        The old rows stay readable until the new ones are written. ``rows`` should be cheap to evaluate
        twice, and must not be read from this table; see :meth:`update` for that.
        """
        existing_partitions = self.stored_partitions(partitions)
        stale_partitions = (
            set(existing_partitions).difference(self.partitions_of(rows))
            if existing_partitions
            else ()
        )
        writer = self._writer(self._clustered(rows))
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions with no incoming rows, so truncate those explicitly.
        for name in stale_partitions:
            self._overwrite_with_nothing(self._folder(name))

    def update(
        self, partitions: Collection[str], change: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``change`` to the rows of ``partitions``. Unchanged partitions are not rewritten.

        Spark commits an overwrite one partition at a time, so a failure mid-commit could lose existing
        rows that a rerun cannot recompute. The result is therefore staged first, and the next writer
        completes any update that was staged but not applied.
        """
        self.finish_stopped_updates()
        existing_df = self.read(partitions)
        updated_df = change(existing_df)
        if not self.stored_partitions(partitions):
            self.overwrite(updated_df, partitions)
            return
        with files.working_folder(self.spark, f"{self.path}/_staged") as staging_dir:
            updated_df.select(*self.columns).write.parquet(f"{staging_dir}/rows")
            changed = self._differing(
                existing_df.drop(*self.dependent),
                self._staged(staging_dir).drop(*self.dependent),
            )
            if changed:
                files.write_json_metadata(
                    self.spark, f"{staging_dir}/ready", {"partitions": changed}
                )
                self._apply(staging_dir, changed)

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[str]:
        """Update the partitions that ``rows`` belong to with ``merge_fn(existing_df, rows)``. Returns their names."""
        self.finish_stopped_updates()
        if not self.stored_partitions():
            self.overwrite(merge_fn(self._no_rows(), rows))
            return self.stored_partitions()
        with materialized(rows) as incoming_df:
            affected_partitions = self.partitions_of(incoming_df)
            self.update(
                affected_partitions,
                lambda existing_df: merge_fn(existing_df, incoming_df),
            )
        return affected_partitions

    def replace_groups(self, group_keys_df: DataFrame, rows: DataFrame) -> list[str]:
        """Delete the existing rows that match ``group_keys_df`` on all of its columns, and insert ``rows``.

        Returns the affected partitions. A matched group with no new rows is removed; other groups are unchanged.
        """

        def delete_and_insert(existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
            retained_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
            return retained_df.unionByName(rows.select(*self.columns))

        return self.merge(group_keys_df, delete_and_insert)

    def finish_stopped_updates(self) -> None:
        """Apply changes staged by an interrupted :meth:`update`. Call this before any read-modify-write."""
        for name in files.list_directory(self.spark, f"{self.path}/_staged"):
            staging_dir = f"{self.path}/_staged/{name}"
            manifest = files.read_json_metadata(self.spark, f"{staging_dir}/ready")
            if manifest:
                self._apply(staging_dir, manifest["partitions"])

    def _append(self, rows: DataFrame, **options) -> None:
        self.finish_stopped_updates()
        append_files(self._writer(rows).options(**options), self.path)

    def _overwrite_with_nothing(self, partition_dir: str) -> None:
        has_data_files = any(
            not name.startswith(("_", "."))
            for name in files.list_directory(self.spark, partition_dir)
        )
        if has_data_files:
            self._writer(self._placed(self._no_rows())).save(
                partition_dir, mode="overwrite", partitionOverwriteMode="static"
            )

    def _differing(self, old_df: DataFrame, new_df: DataFrame) -> list[str]:
        """Return the partitions whose checksums (sums of row hashes) differ. Only partial sums are shuffled."""
        hash_cols = [
            col(name).cast("string") if "<" in dtype else col(name)
            for name, dtype in old_df.dtypes
        ]
        # Spark's hash skips nulls, so add null indicators to capture their positions.
        row_hash = xxhash64(*hash_cols, *map(isnull, old_df.columns)).cast(
            "decimal(20, 0)"
        )
        hashed_df = self._placed(
            new_df.withColumn("_mark", row_hash).unionByName(
                old_df.withColumn("_mark", -row_hash)
            )
        )
        checksum_diff_df = hashed_df.groupBy(*self._levels).agg(
            F.sum("_mark").alias("_mark")
        )
        return [
            name
            for (name,) in checksum_diff_df.filter("_mark <> 0")
            .select(self._name())
            .collect()
        ]

    def _staged(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")

    def _apply(self, staging_dir: str, partitions: Collection[str]) -> None:
        self.overwrite(
            self._placed(self._staged(staging_dir)).filter(
                self._name().isin(list(partitions))
            ),
            partitions,
        )
        files.write_json_metadata(self.spark, f"{staging_dir}/ready", {})

    @cached_property
    def _levels(self) -> list[str]:
        return (
            [self.partition, "bucket"]
            if self.by_region and self.n_buckets > 1
            else [self.partition]
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self.with_bucket(rows) if len(self._levels) > 1 else rows

    def _name(self) -> Column:
        return concat_ws(
            "/bucket=", *(col(column).cast("string") for column in self._levels)
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/{self.partition}={name}"

    def _no_rows(self) -> DataFrame:
        null_struct = lit(None).cast(f"struct<{self.schema}>")
        return (
            self.spark.range(0)
            .select(null_struct.alias("row"))
            .select("row.*")
            .limit(0)
        )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort for writing: a small partition gets one file, a large one is split across tasks."""
        rebalanced_df = self._placed(rows.select(*self.columns)).hint(
            "rebalance", *self._levels
        )
        return rebalanced_df.sortWithinPartitions(*self._levels, *self.order)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").partitionBy(*self._levels)


def append_files(writer: DataFrameWriter, path: str) -> None:
    """Append to ``path``, committing only the files produced by this write."""
    # Hadoop commits every finished task of an attempt, and all jobs default to attempt 0. Without a
    # random attempt ID, this job would also commit files left behind by a killed job.
    writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31)).save(
        path, mode="append"
    )


def get_partition_dates(partitions: Collection[str]) -> list[str]:
    """Return the distinct dates of the given partitions, without their bucket suffixes."""
    return sorted({name.partition("/")[0] for name in partitions})
