"""Sort, deduplicate and rank rows without sorting all rows of a key in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
)

from gridtide.operators.cleaning import REGION_KEY
from gridtide.operators.distribution import with_range_blocks


def sort_by_time(
    rows: DataFrame, keys: Sequence[str] = REGION_KEY, ties: Sequence[str] = ()
) -> DataFrame:
    """Sort by key, time and ``ties``. Range partitioning on all sort columns spreads a hot key across tasks."""
    return rows.orderBy(*keys, "time", *ties)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order`` and adding any ``totals`` over all the key's rows.

    This uses an aggregation, so duplicates of a hot key are combined map-side before the shuffle.
    """
    return _select_row_per_key(min_by, rows, keys, order, totals)


def keep_last(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but keep the last row."""
    return _select_row_per_key(max_by, rows, keys, order, totals)


def _select_row_per_key(
    agg_func: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in rows.columns if name not in keys))
    deduplicated_df = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, struct(*order)).alias("_kept"),
        *(expr.alias(name) for name, expr in totals.items()),
    )
    return deduplicated_df.select(*keys, "_kept.*", *totals).select(
        *rows.columns, *totals
    )


def get_earliest_rows(
    rows: DataFrame, n: int, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each key with a 1-based ``position``.

    For ``n`` up to 1000, Spark applies the limit on both sides of the shuffle, so a hot key shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= n)


def get_latest_rows(
    rows: DataFrame, n: int, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last ``n`` rows of each key, with ``position`` starting at 1 for the earliest of them."""
    key_window = Window.partitionBy(*keys)
    reverse_position = row_number().over(key_window.orderBy(*map(desc, order)))
    latest_df = rows.withColumn("position", reverse_position).filter(
        col("position") <= n
    )
    return latest_df.withColumn(
        "position", row_number().over(key_window.orderBy(*order))
    )


def with_position(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``position`` by ``order``, within each key or globally if ``keys`` is empty.

    Rows are range-partitioned into one evenly sized block per shuffle partition, regardless of skew.
    """
    partitioned_df = with_range_blocks(rows.withColumn("_all", lit(0)), [*keys, *order])
    return with_rank(
        partitioned_df, "position", keys or ["_all"], [col("block")], order
    ).drop("_all", "block")


def with_rank(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    blocks: Sequence[Column],
    order: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based rank within its key as the column ``name``.

    Rows are ordered by ``blocks``, which must be non-null and listed from coarsest to finest, and then by
    ``order``. Ties share a rank. Only row counts are accumulated across blocks, and rows are sorted only
    within the finest blocks, or not at all if ``order`` is empty. ``rows`` is scanned more than once.
    """
    block_columns = [f"_block{depth}" for depth in range(len(blocks))]
    blocks_df = rows.withColumns(dict(zip(block_columns, blocks, strict=True)))
    sizes_df = blocks_df.groupBy(*keys, *block_columns).agg(count("*").alias("_size"))
    local_rank = (
        rank().over(Window.partitionBy(*keys, *block_columns).orderBy(*order))
        if order
        else lit(1)
    )
    joined_df = blocks_df.join(
        _compute_block_offsets(sizes_df, keys, block_columns), [*keys, *block_columns]
    )
    return joined_df.select(*rows.columns, (col("_before") + local_rank).alias(name))


def _compute_block_offsets(
    sizes_df: DataFrame, keys: Sequence[str], block_columns: Sequence[str]
) -> DataFrame:
    """Compute each block's offset: the row count of its preceding siblings plus its parent's offset."""
    *outer_columns, inner_column = block_columns
    parent_keys = [*keys, *outer_columns]
    running_total = F.sum("_size").over(
        Window.partitionBy(*parent_keys).orderBy(inner_column)
    )
    offsets_df = sizes_df.select(
        *parent_keys, inner_column, (running_total - col("_size")).alias("_before")
    )
    if not outer_columns:
        return offsets_df
    parent_offsets_df = _compute_block_offsets(
        sizes_df.groupBy(*parent_keys).agg(F.sum("_size").alias("_size")),
        keys,
        outer_columns,
    )
    joined_df = offsets_df.join(
        parent_offsets_df.withColumnRenamed("_before", "_before_parent"), parent_keys
    )
    return joined_df.select(
        *parent_keys,
        inner_column,
        (col("_before") + col("_before_parent")).alias("_before"),
    )
