"""Helpers for building row keys and joining results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, xxhash64

from gridtide.llm.texts import text_or_empty


def row_key(id_column: str, text_column: str) -> Column:
    """Build a join key struct from a row's ``id`` and text hash (``version``). It matches even if the id is null."""
    return F.struct(
        col(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("version"),
    )


def smallest_key(key: str) -> Column:
    """Aggregate to the row key with the smallest id. A null id is chosen only if all ids are null."""
    return F.min(F.struct(col(key)["id"].isNull(), col(key).alias("key")))["key"]


def largest_key(key: str) -> Column:
    """Aggregate to the row key with the largest id. A null id is chosen only if all ids are null."""
    return F.max(key)


def get_unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a top-level column."""
    temp_column = get_unique_column_name(df, "fields")
    # Unlike a projection, a generator is not inlined into downstream filters, which avoids recomputing the struct.
    df = df.withColumn(temp_column, explode(array(struct)))
    return df.withColumns(
        {
            field: col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to rows with skewed keys.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join itself. The
    rebalance hint stops the join from reusing the aggregate's partitioning.
    """
    return summary.hint("rebalance")


def select_rows_by_key(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``key`` in ``kept``. Duplicates are combined map-side, before the shuffle."""
    key_column = get_unique_column_name(docs, "key")
    deduped = docs.withColumn(key_column, key).dropDuplicates([key_column])
    return deduped.join(
        kept.select(col("key").alias(key_column)), key_column, "left_semi"
    ).drop(key_column)
