"""Byte-level substring deduplication that removes all occurrences, using a distributed suffix sort.

The sort uses the difference cover algorithm of Kärkkäinen, Sanders and Burkhardt (2006), with a cluster-wide
shuffle for each step, as in the parallel version by Kulla and Sanders (2007).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
    zeroifnull,
)

from gridtide.llm.arrays import (
    sizes_to_offsets,
    pack_lists,
    pack_struct,
    concat_ranges,
    find_run_offsets,
    unpack_bytes,
)
from gridtide.llm.difference_cover import Level, MergeOrder, PrefixOrder, TripleOrder
from gridtide.llm.pieces import WindowConfig
from gridtide.llm.repeats import deduplicate_pieces, remove_repeated_spans
from gridtide.llm.sample_sort import RecordOrder, with_ranks, with_tie_flags
from gridtide.llm.scratch import ScratchSpace, scratch_space
from gridtide.llm.texts import ByteSequences

# Cap the blocks per sort: there is about one splitter per block, and every task receives all splitters.
MAX_BLOCKS = 500_000

# Stop recursing once this many symbols are enough to order the suffixes.
_MAX_DIRECT_SORT_SYMBOLS = 7
# Triples of up to this many bytes are used directly, since replacing them with ranks would save no space.
_SHORT_RANK_WIDTH = 3


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 1 << 18,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or fall within the same document, but never
    cross document boundaries. Text that provably contains no duplicates is pruned, and exact copies are
    deduplicated (see :mod:`gridtide.llm.repeats`). The remaining suffixes are sorted globally, and those sharing a
    prefix of ``min_bytes`` with a neighbor are duplicates. Each task holds about ``block_size`` suffixes at a time.

    Adds the columns ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, end-exclusive UTF-8 byte ranges),
    ``kept_bytes`` and ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    Nothing is removed from null, empty or short texts. Each row is a separate document regardless of its ID, so
    identical rows count as duplicates of each other. Empty input returns an empty DataFrame.
    """
    windows = WindowConfig(ByteSequences, min_bytes, keep_first=False)
    find_spans = partial(_find_duplicate_spans, windows=windows, block_size=block_size)
    deduped_df = remove_repeated_spans(
        docs,
        windows,
        find_spans,
        id_column,
        text_column,
        size="n_bytes",
        kept="kept_bytes",
    )
    return deduped_df.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_duplicate_spans(
    texts: DataFrame, scratch: ScratchSpace, windows: WindowConfig, block_size: int
) -> DataFrame:
    """Return the (key, start, end) spans covered by duplicate substrings."""
    length = windows.length
    pieces, spans = deduplicate_pieces(texts, windows, max(length // 2, 1), scratch)
    anchors = scratch.save(_find_unresolved_anchors(pieces, length))
    total_load = anchors.agg(zeroifnull(F.sum("load"))).first()[0]
    # Suffixes with different anchors never match, so a corpus too large for one sort is partitioned by anchor.
    n_sorts = total_load // (block_size * MAX_BLOCKS) + 1
    for sort_idx in range(n_sorts):
        current_pieces = pieces.join(
            anchors.filter(pmod("anchor", lit(n_sorts)) == sort_idx),
            "anchor",
            "left_semi",
        )
        blocks = _in_blocks(
            current_pieces, length, total_load // (block_size * n_sorts) + 1, block_size
        )
        blocks = (
            scratch.save(blocks)
            if sort_idx + 1 < n_sorts
            else scratch.replace(pieces, blocks)
        )
        ranked_df, merge_order = sort_suffixes(
            blocks.drop("places"), Level(length), block_size, scratch
        )
        flagged_df = with_tie_flags(
            ranked_df,
            merge_order,
            "repeated",
            block_size,
            drop=["text", "wanted", "ranks"],
        )
        joined_df = scratch.replace(ranked_df, flagged_df).join(
            blocks.select("block", "places").hint("merge"), "block"
        )
        spans = spans.union(
            joined_df.mapInArrow(
                partial(_iter_repeated_spans, length=length), spans.schema
            )
        )
    return spans


def _find_unresolved_anchors(pieces: DataFrame, length: int) -> DataFrame:
    """Return the anchors whose pieces still need sorting, with the estimated ``load`` each adds to the blocks."""
    # A piece with exact copies is already a full duplicate. It only needs sorting if other pieces share its anchor.
    needs_sort = (count("*") > 1) | (F.min("copies") == 1)
    # Add a per-piece overhead, since even a piece with few suffixes carries ``length`` bytes of text.
    load = F.sum(col("end") - col("start") - length + 1 + length // 8)
    return (
        pieces.groupBy("anchor")
        .agg(needs_sort.alias("is_open"), load.alias("load"))
        .filter("is_open")
    )


def _in_blocks(
    pieces: DataFrame, length: int, n_blocks: int, block_size: int
) -> DataFrame:
    """Partition pieces into blocks, co-locating adjacent pieces since they overlap. Long documents span several."""
    block_id = pmod(
        xxhash64("key", floor(col("start") * 4 / block_size)), lit(n_blocks)
    )
    assigned_df = pieces.select(
        block_id.alias("block"), "key", "key.*", "start", "text"
    )
    location_type = f"struct<key: {pieces.schema['key'].dataType.simpleString()}, start: long, offset: long>"
    schema = f"block long, places array<{location_type}>, text binary, wanted binary"
    return assigned_df.groupBy("block").applyInArrow(
        lambda group: _build_block(group, length), schema
    )


def sort_suffixes(
    blocks: DataFrame, level: Level, bucket_size: int, scratch: ScratchSpace
) -> tuple[DataFrame, RecordOrder]:
    """Sort the sampled triples and recurse on their ranks. Return the blocks and the ordering for the final merge.

    Only the reduced sequence is passed to the recursive call. This level's symbols stay in ``blocks``, and the
    resulting ranks are added to them afterwards.
    """
    if level.depth <= _MAX_DIRECT_SORT_SYMBOLS:
        return blocks, PrefixOrder(level)
    triple_order = TripleOrder(level)
    reduced_df = blocks
    reduced_level = level.reduced(triple_order.width)
    with scratch_space(blocks.sparkSession) as nested_scratch:
        if triple_order.width > _SHORT_RANK_WIDTH:
            triple_ranks_df, width = with_ranks(
                blocks,
                triple_order,
                reduced_level.column,
                bucket_size,
                drop=["text", level.column],
            )
            reduced_df, reduced_level = nested_scratch.save(
                triple_ranks_df
            ), level.reduced(width)
        reduced_df, order = sort_suffixes(
            reduced_df, reduced_level, bucket_size, nested_scratch
        )
        ranked_df, width = with_ranks(
            reduced_df, order, "ranks", bucket_size, drop=[], onto=blocks
        )
        return scratch.save(ranked_df), MergeOrder(level, width)


def _build_block(pieces: pa.Table, length: int) -> pa.Table:
    """Build a block row: the pieces' text with overlaps merged, a mask of suffixes to sort, and piece locations."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("id", "version", "start")]
    )
    data, byte_offsets = unpack_bytes(pieces["text"].combine_chunks())
    sizes = np.diff(byte_offsets)
    starts = pieces["start"].to_numpy()
    versions = pieces["version"].to_numpy()
    follows_previous = (versions[1:] == versions[:-1]) & (starts[1:] > starts[:-1])
    overlaps = np.append(
        0, np.maximum(starts[:-1] + sizes[:-1] - starts[1:], 0) * follows_previous
    )
    text = data[concat_ranges(byte_offsets[:-1] + overlaps, sizes - overlaps)]
    offsets = sizes_to_offsets(sizes - overlaps)[:-1] - overlaps
    suffix_mask = np.zeros(len(text), bool)
    suffix_mask[concat_ranges(offsets, sizes - length + 1)] = True
    locations = pack_lists(
        pack_struct(key=pieces["key"].combine_chunks(), start=starts, offset=offsets),
        [0, len(pieces)],
    )
    columns = {
        "places": locations,
        "text": [text.tobytes()],
        "wanted": [suffix_mask.tobytes()],
    }
    return pa.table({"block": pieces["block"][:1], **columns})


def _iter_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Convert the suffixes flagged as ``repeated`` in each block to spans in their source documents."""
    for batch in batches:
        for repeated_mask, locations in zip(
            batch["repeated"], batch["places"], strict=True
        ):
            keys, starts, offsets = locations.values.flatten()
            positions = np.flatnonzero(np.frombuffer(repeated_mask.as_buffer(), bool))
            piece_idx = np.searchsorted(offsets.to_numpy(), positions, side="right") - 1
            run_offsets = find_run_offsets(
                piece_idx, positions - np.arange(len(positions))
            )
            positions = positions[run_offsets[:-1]]
            piece_idx = piece_idx[run_offsets[:-1]]
            span_starts = (
                positions + (starts.to_numpy() - offsets.to_numpy())[piece_idx]
            )
            yield pa.record_batch(
                {
                    "key": keys.take(piece_idx),
                    "start": span_starts,
                    "end": span_starts + np.diff(run_offsets) + length - 1,
                }
            )
