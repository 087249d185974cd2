"""Partitioning, aggregation and join helpers for skewed data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from gridtide.workspace import materialize

BROADCAST_BYTES_KEY = "spark.gridtide.broadcastBytes"
GROUP_ROWS_KEY = "spark.gridtide.groupRows"
_CONF_DEFAULTS = {BROADCAST_BYTES_KEY: 64 << 20, GROUP_ROWS_KEY: 250_000}

# Cap the salted keys because the list is broadcast. A key beyond the cap has under 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 10_000
_BYTES_PER_CELL = 16

# Spark buffers shuffle input above this partition count, so pack several groups per partition before exceeding it.
_MAX_UNBUFFERED_PARTITIONS = 200
_MAX_GROUPS_PER_PARTITION = 16


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(_CONF_DEFAULTS[name])))


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference.
    Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], *, salt: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of keys within ``spark.gridtide.groupRows``, and the rows of hot keys (None if there are none)."""
    hot_keys_df = _find_hot_keys(df, keys)
    if hot_keys_df.isEmpty():
        return df, None
    return _split(df, hot_keys_df, keys, salt)


def aggregate_in_partitions(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_func``, which groups by ``keys`` and further columns, to partitions of bounded row count.

    Aggregating a scan directly would sort or hash each input split in full, and a well-compressed split holds
    tens of millions of rows. Instead, ``df`` is counted and repartitioned first. Hot keys are split into chunks
    of ``spark.gridtide.groupRows`` rows, and only their partial aggregates need a second shuffle.
    """
    group_rows = _get_int_conf(df, GROUP_ROWS_KEY)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    key_counts_df = _count_rows_per_key(df, keys)
    n_rows, max_key_rows = (
        key_counts_df.agg(F.sum("_size"), F.max("_size")).fillna(0).first()
    )
    n_groups = math.ceil(n_rows / group_rows)
    n_partitions = max(
        parallelism,
        min(n_groups, _MAX_UNBUFFERED_PARTITIONS),
        math.ceil(n_groups / _MAX_GROUPS_PER_PARTITION),
    )
    if max_key_rows <= group_rows:
        return agg_func(df.repartition(n_partitions, *keys))
    chunked_df = df.withColumn(
        "_run", floor(monotonically_increasing_id() / group_rows)
    )
    regular_df, hot_df = _split(
        chunked_df, key_counts_df.filter(col("_size") > group_rows), keys, "_run"
    )
    regular_df = regular_df.repartition(n_partitions, *keys)
    hot_df = hot_df.repartition(n_partitions, *keys, "_run")
    return agg_func(regular_df.drop("_run")).unionByName(agg_func(hot_df.drop("_run")))


def _split(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], salt: str
) -> tuple[DataFrame, DataFrame]:
    joined_df = join_summary(df, hot_keys_df, keys, "left", salt=salt)
    is_hot = col("_size").isNotNull()
    return joined_df.filter(~is_hot).select(*df.columns), joined_df.filter(
        is_hot
    ).select(*df.columns)


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` into evenly sized blocks, regardless of skew, and add the partition ID as ``block``.

    The range boundaries are sampled from ``df``, so the result is checkpointed to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt: str | None = "time",
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which has one row of scalar values per key, handling skewed keys.

    The summary is materialized and its size estimated. If it fits in ``spark.gridtide.broadcastBytes``,
    it is broadcast and ``df`` is not shuffled. Otherwise, hot keys are salted using the ``salt`` column;
    pass None if keys are unique. Without keys, the summary must be a single row, which is added to every row.
    """
    summary_df = materialize(summary_df)
    if not keys:
        summary_struct = summary_df.select(struct(*summary_df.columns)).scalar()
        return df.withColumn("_summary", summary_struct).select(
            *df.columns, "_summary.*"
        )
    if _estimate_size_bytes(summary_df) <= _get_int_conf(df, BROADCAST_BYTES_KEY):
        return df.join(broadcast(summary_df), list(keys), how)
    if salt is None:
        return df.join(summary_df.hint("merge"), list(keys), how)
    return _salted_join(df, summary_df, keys, how, salt)


def _salted_join(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str, salt: str
) -> DataFrame:
    """Join with hot keys salted in proportion to their row counts, replicating only their summary rows."""
    n_buckets = ceil(col("_size") / _get_int_conf(df, GROUP_ROWS_KEY)).alias("_parts")
    top_keys_df = (
        _find_hot_keys(df, keys).orderBy(desc("_size")).limit(_MAX_SALTED_KEYS)
    )
    hot_keys_df = broadcast(materialize(top_keys_df.select(*keys, n_buckets)))

    def with_salt(input_df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            input_df.join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt_expr)
            .drop("_parts")
        )

    buckets_per_key = coalesce("_parts", lit(1))
    salted_df = with_salt(df, pmod(xxhash64(salt), buckets_per_key))
    replicated_df = with_salt(
        summary_df, explode(sequence(lit(0), buckets_per_key - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("_size"))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        _count_rows_per_key(df, keys).filter(
            col("_size") > _get_int_conf(df, GROUP_ROWS_KEY)
        )
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    string_sizes = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_size = sum(string_sizes, lit(_BYTES_PER_CELL * len(df.columns)))
    return df.agg(F.sum(row_size)).first()[0] or 0
