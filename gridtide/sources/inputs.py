"""Readers that load the input tables with their declared schemas."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gridtide.feeds import Feed
from gridtide.operators.cleaning import coerce_numeric, nullify_non_finite
from gridtide.schemas import INPUT_TABLES
from gridtide.sources import files

# The catalog is inlined as a literal in query plans, so it must stay small.
MAX_CATALOG_FEEDS = 1000

# Maximum input size of a streaming micro-batch.
BATCH_BYTES = 64 << 30

_MIN_SCAN_PARTITIONS = 4
_TASKS_PER_CORE = 2


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table: a Parquet file or directory, optionally partitioned by date."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, converting NaN and infinite values to null so downstream code never sees them."""
    return nullify_non_finite(
        spark.read.schema(INPUT_TABLES[table]).parquet(table_path(data_dir, table))
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream, processing each file once as it arrives in the directory."""
    path = table_path(data_dir, table)
    schema = StructType.fromDDL(INPUT_TABLES[table])
    if not files.is_directory(spark, path):
        raise ValueError(f"{path} has to be a folder to be read as a stream")
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return nullify_non_finite(reader.parquet(path).select(*schema.fieldNames()))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a plain scan by ``keys`` if Spark would run it in three tasks or fewer and leave cores idle.

    Readings compress so well that one small file takes seconds to process, and a hot key gets no more work
    than one of the original tasks would. A larger table is already parallelised by its input splits and is
    returned unchanged, so that it is aggregated before any shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(_MIN_SCAN_PARTITIONS, num_cores):
        return df
    return df.repartition(num_cores, *keys)


def repartition_evenly(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores by a unique ``key``, for work that costs far more than a shuffle.

    The number of input splits is a poor measure of that work: splits vary in size, and those that start inside
    a Parquet row group are empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(_TASKS_PER_CORE * num_cores, df.rdd.getNumPartitions()), key
    )


def read_responses(
    spark: SparkSession, data_dir: str, dates: Collection[date] | None = None
) -> DataFrame:
    """Read the landed responses, optionally filtered by request date, partitioned for parallel parsing."""
    responses_df = read_table(spark, data_dir, "feed_responses")
    if dates is not None:
        responses_df = responses_df.filter(col("date").isin(list(dates)))
    return repartition_small_scan(responses_df, "response_id")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the emissions history with its string metrics cast to numbers."""
    return coerce_numeric(read_table(spark, data_dir, "emissions_history"))


def read_catalog(spark: SparkSession, data_dir: str) -> list[Feed]:
    """Return the feeds listed in the catalog table."""
    rows = read_table(spark, data_dir, "feed_catalog").take(MAX_CATALOG_FEEDS + 1)
    if len(rows) > MAX_CATALOG_FEEDS:
        raise ValueError(f"the feed catalog lists more than {MAX_CATALOG_FEEDS} feeds")
    return [
        Feed(
            row.feed,
            row.chart_type,
            row.areas,
            tuple(sorted(set(row.field_names) - {None})),
        )
        for row in rows
    ]
