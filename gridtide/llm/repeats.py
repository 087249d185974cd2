"""Shared steps for substring deduplication: prefiltering the corpus and removing the duplicate spans found.

Texts are split into pieces (see :mod:`gridtide.llm.pieces`). Two optimizations keep most pieces out of the index
without missing any duplicate: pieces with a unique anchor are filtered out, and identical pieces are deduplicated.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    length,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gridtide.llm.pieces import WindowConfig
from gridtide.llm.rows import get_unique_column_name, row_key, with_struct_fields
from gridtide.llm.scratch import ScratchSpace, scratch_space
from gridtide.llm.shared_keys import find_shared_keys
from gridtide.llm.texts import map_slices, apply_sliced_udf, text_bytes
from gridtide.workspace import materialize

# Maps texts (key, start, text), each at offset ``start`` in row ``key``, to duplicate spans (key, start, end).
SpanSearchFn = Callable[[DataFrame, ScratchSpace], DataFrame]


def remove_repeated_spans(
    docs: DataFrame,
    windows: WindowConfig,
    search_fn: SpanSearchFn,
    id_column: str,
    text_column: str,
    *,
    size: str,
    kept: str,
) -> DataFrame:
    """Remove the duplicate spans found by ``search_fn``.

    Adds the original symbol count as ``size``, n_removed, removed_spans, and the remaining text as ``kept``.
    """
    if windows.length < 1:
        raise ValueError("a window holds at least one symbol")
    key = row_key(id_column, text_column)
    text = text_bytes(text_column)
    texts = docs.select(
        key.alias("key"), lit(0).cast("long").alias("start"), text.alias("text")
    )
    key_column = get_unique_column_name(docs, "key")
    spans_column = get_unique_column_name(docs, "spans")
    with scratch_space(docs.sparkSession) as scratch:
        spans = search_fn(texts, scratch).groupBy(col("key").alias(key_column))
        spans = materialize(
            spans.agg(collect_set(struct("start", "end")).alias(spans_column))
        )

    return_type = f"{size} long, n_removed long, removed_spans array<struct<start: long, end: long>>, {kept} binary"
    result = apply_sliced_udf(
        partial(windows.remove, size=size, kept=kept),
        return_type,
        text,
        col(spans_column),
    )
    return with_struct_fields(
        docs.join(spans, key == col(key_column), "left"), result
    ).drop(key_column, spans_column)


def deduplicate_pieces(
    texts: DataFrame, windows: WindowConfig, gram: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pieces that may contain a duplicate, and the spans (key, start, end) of duplicate pieces.

    Each distinct piece (key, start, end, anchor, text) is reported at its first occurrence, with its occurrence
    count in ``copies``.
    """
    pieces = scratch.save(_find_candidate_pieces(texts, windows, gram, scratch))
    first_occurrence = F.min(struct("key.id", "start", "key", "end")).alias("first")
    distinct = pieces.groupBy("anchor", "text").agg(
        first_occurrence, count("*").alias("copies")
    )
    distinct = scratch.save(
        distinct.select(
            "first.key", "first.start", "first.end", "anchor", "text", "copies"
        )
    )
    retained = distinct if windows.keep_first else distinct.filter("copies = 1")
    duplicate_spans = pieces.join(retained, ["start", "key"], "left_anti").select(
        "key", "start", "end"
    )
    return distinct, scratch.replace(pieces, duplicate_spans)


def _find_candidate_pieces(
    texts: DataFrame, windows: WindowConfig, gram: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once."""
    texts = texts.withColumn("owner", xxhash64("key", "start"))
    n_bytes = texts.agg(zeroifnull(F.sum(length("text")))).first()[0]
    shared_anchors = find_shared_keys(
        texts,
        partial(windows.anchors, gram=gram),
        2 * n_bytes // (windows.length - gram + 2),
    )
    slots = scratch.save(
        shared_anchors.groupBy("owner").agg(collect_set("slot").alias("slots"))
    )
    schema = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL("start long, end long, anchor long, text binary"),
        ]
    )
    return map_slices(
        texts.join(slots.hint("merge"), "owner"),
        partial(windows.cut, gram=gram),
        schema,
    )
