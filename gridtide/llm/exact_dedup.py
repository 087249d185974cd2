"""Exact deduplication using a tree merge of sorted digest runs, implemented in pure Spark SQL."""

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    spark_partition_id,
    translate,
    unhex,
    when,
    xxhash64,
)

from gridtide.llm.rows import (
    select_rows_by_key,
    largest_key,
    row_key,
    smallest_key,
    prepare_for_skew_join,
)
from gridtide.llm.scratch import scratch_space, get_shuffle_partitions
from gridtide.llm.texts import text_or_empty
from gridtide.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]
_KEEP_AGGREGATES = {"smallest": smallest_key, "largest": largest_key}


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate`` and gives the same result on ASCII text.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 4,
) -> DataFrame:
    """Return one row per document with its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are duplicates if their texts are equal after ``normalise``. Each group retains its smallest or
    largest id, depending on ``keep``. Each partition is reduced to a sorted run of digests, and the runs are
    merged ``fan_in`` at a time. Finally, each duplicate is verified against the retained text.

    Null text is treated as empty. A null id is retained only if its group has no other id. Identical rows each
    count towards ``group_size`` and get the same result; :func:`drop_exact_duplicates` returns only one of them.
    Empty input produces empty output.
    """
    groups = _assign_duplicate_groups(
        docs, keep, normalise, id_column, text_column, fan_in
    )
    return groups.select(
        col("key.id").alias(id_column),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("key") == col("winner")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 4,
) -> DataFrame:
    """Return exactly one unmodified row from each group found by :func:`find_exact_duplicates`."""
    groups = _assign_duplicate_groups(
        docs, keep, normalise, id_column, text_column, fan_in
    )
    return select_rows_by_key(
        docs, row_key(id_column, text_column), groups.filter("key = winner")
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    keep: KeepStrategy,
    normalise: Callable[[Column], Column],
    id_column: str,
    text_column: str,
    fan_in: int,
) -> DataFrame:
    """Return each row's ``key`` and ``sha256``, with its group's retained key (``winner``) and ``group_size``."""
    if keep not in _KEEP_AGGREGATES or fan_in < 2:
        raise ValueError("keep is 'smallest' or 'largest', and fan_in at least 2")
    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        text_or_empty(text_column).alias("text"),
    )
    digests = texts.select("key", normalise(col("text")).alias("text")).select(
        "key",
        xxhash64("text").alias("digest"),
        octet_length("text").alias("length"),
        unhex(sha2("text", 256)).alias("sha256"),
        spark_partition_id().alias("run"),
    )
    with scratch_space(docs.sparkSession) as scratch:
        digests = scratch.save(digests)
        survivors = merge_runs(digests, _KEEP_AGGREGATES[keep], fan_in)
        groups = digests.join(survivors, ["digest", "length", "sha256"])
        groups = materialize(groups.select("key", "sha256", "winner", "group_size"))
        _check_hash_collisions(texts, groups, normalise)
    return groups


def merge_runs(
    digests: DataFrame, keep_aggregate: Callable[[str], Column], fan_in: int
) -> DataFrame:
    """Reduce rows (key, digest, length, sha256, run) to one per distinct text, with ``winner`` and ``group_size``.

    In each round, groups of ``fan_in`` partitions whose ids differ in one digit exchange their runs. Each merges
    one shard of the digests, so runs grow while partition sizes do not, and the root of the tree is distributed
    across all partitions. Even for a hot key, a merge receives at most one entry from each run.
    At every level, entries with the same digest are merged only if their length and SHA-256 also match.
    """

    def aggregate_entries(entries: DataFrame) -> DataFrame:
        group_columns = ["run", "share", "digest", "length", "sha256"]
        survivor = keep_aggregate("winner").alias("winner")
        group_size = F.sum("group_size").alias("group_size")
        return (
            entries.sortWithinPartitions(*group_columns)
            .groupBy(*group_columns)
            .agg(survivor, group_size)
        )

    n_runs = get_shuffle_partitions(digests)
    initial_columns = {
        "run": col("run") % n_runs,
        "share": lit(0),
        "winner": col("key"),
        "group_size": lit(1),
    }
    runs = aggregate_entries(digests.withColumns(initial_columns))
    n_shards = 1
    while n_shards < n_runs:
        n_shards *= fan_in
        runs = runs.withColumns(
            {"run": floor(col("run") / fan_in), "share": pmod("digest", lit(n_shards))}
        )
        runs = aggregate_entries(runs.repartition("run", "share"))
    return runs.drop("run", "share")


def _check_hash_collisions(
    texts: DataFrame, groups: DataFrame, normalise: Callable[[Column], Column]
) -> None:
    """Raise if any duplicate differs from the retained text, which would require a SHA-256 collision."""
    duplicates = texts.join(
        prepare_for_skew_join(
            groups.filter("group_size > 1").select("key", "winner").distinct()
        ),
        "key",
    )
    distinct_texts = duplicates.select(
        "winner", normalise(col("text")).alias("text")
    ).distinct()
    if not distinct_texts.groupBy("winner").count().filter("count > 1").isEmpty():
        raise RuntimeError("different texts have the same digests")
