"""Word-level substring deduplication that keeps the first occurrence, using one FM-index per shard."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, zeroifnull

from gridtide.llm.arrays import concat_ranges, find_run_offsets
from gridtide.llm.fm_index import FmIndex
from gridtide.llm.pieces import WindowConfig
from gridtide.llm.repeats import deduplicate_pieces, remove_repeated_spans
from gridtide.llm.scratch import ScratchSpace, get_shuffle_partitions
from gridtide.llm.texts import WordSequences

# An anchor is treated as a hot key when its pieces would fill more than this many shards.
_HOT_ANCHOR_SHARDS = 4
_SEARCH_BATCH_SIZE = 1 << 13


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ID and then by start position, and the first is kept. Words are split on ASCII
    whitespace and compared exactly. The corpus is shuffled into shards of about ``shard_bytes`` so that equal
    sequences are co-located (see :mod:`gridtide.llm.pieces`). Each shard builds a compressed FM-index, queries
    it with its own texts using backward search, and reports the intervals whose matching statistic reaches
    ``min_words``.

    Adds the columns ``n_words``, ``n_removed``, ``removed_spans`` (maximal, end-exclusive word ranges) and
    ``kept_text`` (the remaining words joined by single spaces).

    Nothing is removed from null, empty or short texts. Null IDs sort first. Duplicate rows do not precede one
    another, so they all get the same result; ties between different texts are broken by hash. Empty input
    returns an empty DataFrame.
    """
    windows = WindowConfig(WordSequences, min_words, keep_first=True)
    grams = sorted({max(min_words // 3, 1), max(min_words * 4 // 5, 1), min_words})
    find_spans = partial(
        _find_duplicate_spans, windows=windows, grams=grams, shard_bytes=shard_bytes
    )
    deduped_df = remove_repeated_spans(
        docs,
        windows,
        find_spans,
        id_column,
        text_column,
        size="n_words",
        kept="kept_text",
    )
    return deduped_df.withColumn("kept_text", col("kept_text").cast("string"))


def _find_duplicate_spans(
    texts: DataFrame,
    scratch: ScratchSpace,
    windows: WindowConfig,
    grams: list[int],
    shard_bytes: int,
) -> DataFrame:
    """Return the (key, start, end) spans covered by duplicate sequences, excluding first occurrences.

    Pieces are partitioned by anchor, so shards can be searched independently. To handle skew, the pieces of hot
    anchors are repartitioned using the longer k-gram sizes in ``grams``, up to the full sequence length.
    """
    pieces, spans = deduplicate_pieces(texts, windows, grams[0], scratch)
    anchor_loads = pieces.groupBy("anchor").agg(F.sum(F.length("text")).alias("load"))
    total_bytes, max_anchor_bytes = anchor_loads.agg(
        zeroifnull(F.sum("load")), zeroifnull(F.max("load"))
    ).first()
    if grams[1:] and max_anchor_bytes > _HOT_ANCHOR_SHARDS * shard_bytes:
        hot_anchors = scratch.save(
            anchor_loads.filter(col("load") > _HOT_ANCHOR_SHARDS * shard_bytes)
        )
        hot_pieces = scratch.save(
            pieces.join(hot_anchors, "anchor", "left_semi").select(
                "key", "start", "text"
            )
        )
        spans = spans.union(
            _find_duplicate_spans(hot_pieces, scratch, windows, grams[1:], shard_bytes)
        )
        pieces = pieces.join(hot_anchors, "anchor", "left_anti")
    return spans.union(
        _search_shards(pieces, windows.length, total_bytes // shard_bytes + 1)
    )


def _search_shards(pieces: DataFrame, length: int, n_shards: int) -> DataFrame:
    sharded_df = pieces.select(
        "key", "key.*", "start", "text", pmod("anchor", lit(n_shards)).alias("shard")
    )
    # Repartition explicitly: indexing costs far more per byte than Spark assumes when coalescing small partitions.
    shards = sharded_df.repartition(get_shuffle_partitions(pieces), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(
        lambda shard: _find_shard_spans(shard, length),
        pieces.select("key", "start", "end").schema,
    )


def _find_shard_spans(shard: pa.Table, length: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("id", "start", "version")],
        null_placement="at_start",
    )
    words = WordSequences(shard["text"].combine_chunks())
    starts = _find_repeat_starts(words, length)
    piece_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    run_offsets = find_run_offsets(piece_idx, starts - np.arange(len(starts)))
    starts = starts[run_offsets[:-1]]
    piece_idx = piece_idx[run_offsets[:-1]]
    starts = starts - words.bounds[piece_idx] + shard["start"].to_numpy()[piece_idx]
    return pa.table(
        {
            "key": shard["key"].take(piece_idx),
            "start": starts,
            "end": starts + np.diff(run_offsets) + length - 1,
        }
    )


def _find_repeat_starts(shard: WordSequences, length: int) -> np.ndarray:
    """Return the start positions of ``length``-word sequences that also occur earlier in the shard."""
    symbols = shard.words.dictionary_encode().indices.to_numpy().astype(np.int64)
    index = FmIndex(symbols, shard.bounds)
    all_starts = concat_ranges(shard.bounds[:-1], np.diff(shard.bounds) - length + 1)
    matches = []
    for starts in np.array_split(all_starts, len(all_starts) // _SEARCH_BATCH_SIZE + 1):
        # The index contains the query text itself, so require two occurrences to exclude self-matches.
        match_lengths, index_rows = index.matching_statistics(
            symbols, starts + length, length, min_count=2
        )
        matches.append(
            (starts[match_lengths == length], index_rows[match_lengths == length])
        )
    starts, index_rows = map(np.concatenate, zip(*matches, strict=True))
    return np.delete(starts, np.unique(index_rows, return_index=True)[1])
