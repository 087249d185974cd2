"""Test byte- and word-level substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridtide.llm import substring_dedup, suffix_dedup
from gridtide.llm.substring_dedup import remove_repeated_words
from gridtide.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    prose,
    generate_repetitive_texts,
    with_colliding_columns,
)


def outcome(symbols, starts, length) -> tuple[list, list]:
    """Return the merged spans covered by the windows at ``starts``, and the symbols outside those spans."""
    covered = [False] * len(symbols)
    for start in starts:
        covered[start : start + length] = [True] * length
    runs = [
        list(run)
        for is_covered, run in groupby(range(len(symbols)), covered.__getitem__)
        if is_covered
    ]
    return [(run[0], run[-1] + 1) for run in runs], [
        symbols[index] for index, is_covered in enumerate(covered) if not is_covered
    ]


def sliding_windows(symbols, length) -> list:
    return [
        symbols[start : start + length] for start in range(len(symbols) - length + 1)
    ]


@pytest.mark.parametrize(
    ("length", "block_size"),
    [(200, 1 << 18), (200, 500), (31, 2000), (9, 800), (1, 1 << 18)],
)
def test_byte_dedup_removes_all_occurrences_of_repeated_substrings(
    spark, length, block_size
):
    texts = generate_repetitive_texts(seed=length + block_size)
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        window for data in encoded for window in sliding_windows(data, length)
    )
    rows = remove_repeated_bytes(
        documents(spark, enumerate(texts)), length, block_size=block_size
    ).collect()
    for row, data in zip(sorted(rows), encoded, strict=True):
        duplicate_starts = [
            start
            for start, window in enumerate(sliding_windows(data, length))
            if window_counts[window] > 1
        ]
        spans, kept_bytes = outcome(data, duplicate_starts, length)
        assert (row.n_bytes, row.n_removed, row.removed_spans) == (
            len(data),
            len(data) - len(kept_bytes),
            spans,
        )
        assert row.kept_bytes == bytes(kept_bytes)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(20, 1 << 19), (20, 300), (3, 100), (1, 1 << 19)]
)
def test_word_dedup_removes_only_later_occurrences(spark, length, shard_bytes):
    texts = generate_repetitive_texts(seed=length + shard_bytes)
    rows = remove_repeated_words(
        documents(spark, enumerate(texts)), length, shard_bytes=shard_bytes
    ).collect()
    first_seen = {}
    for row, text in zip(sorted(rows), texts, strict=True):
        words = tuple((text or "").encode().split())
        occurrences = [
            ((row.doc_id, start), window)
            for start, window in enumerate(sliding_windows(words, length))
        ]
        duplicate_starts = [
            location[1]
            for location, window in occurrences
            if first_seen.setdefault(window, location) != location
        ]
        spans, kept_words = outcome(words, duplicate_starts, length)
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(words),
            len(words) - len(kept_words),
            spans,
        )
        assert row.kept_text == b" ".join(kept_words).decode()


def test_multi_pass_sort_matches_single_pass(spark, monkeypatch):
    docs_df = documents(spark, enumerate(generate_repetitive_texts(seed=7)))
    block_counts = []
    original_in_blocks = suffix_dedup._in_blocks
    monkeypatch.setattr(
        suffix_dedup,
        "_in_blocks",
        lambda *args: block_counts.append(args[2]) or original_in_blocks(*args),
    )
    single_pass_rows = sorted(
        remove_repeated_bytes(docs_df, 20, block_size=2000).collect()
    )
    monkeypatch.setattr(suffix_dedup, "MAX_BLOCKS", block_counts.pop() // 2 + 1)
    assert (
        sorted(remove_repeated_bytes(docs_df, 20, block_size=2000).collect())
        == single_pass_rows
    )
    assert len(block_counts) == 2 and max(block_counts) <= suffix_dedup.MAX_BLOCKS


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    rng = random.Random(1)
    passage = prose(rng, 40)
    texts = [" ".join(prose(rng, 40) + passage + prose(rng, 40)) for _ in range(400)]
    shard_sizes = []
    original_search_shards = substring_dedup._search_shards

    def spy_search_shards(segments_df, *args):
        shard_sizes.extend(
            row[1]
            for row in segments_df.groupBy("anchor")
            .agg(F.sum(F.length("text")))
            .collect()
        )
        return original_search_shards(segments_df, *args)

    monkeypatch.setattr(substring_dedup, "_search_shards", spy_search_shards)
    rows = sorted(
        remove_repeated_words(
            documents(spark, enumerate(texts)), shard_bytes=2000
        ).collect()
    )
    assert max(shard_sizes) <= 8000
    assert rows[0].n_removed == 0
    assert min(row.n_removed for row in rows[1:]) == len(passage)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "z a b c"),
        (None, "p q r"),
        (0, "p q r"),
        (None, None),
    ]
    docs_df = with_colliding_columns(documents(spark, rows)).withColumn(
        "n_removed", lit("replaced")
    )
    byte_dedup_rows = remove_repeated_bytes(docs_df, 5).collect()
    word_dedup_rows = remove_repeated_words(docs_df, 3).collect()
    assert Counter((row.doc_id, row.kept_text) for row in byte_dedup_rows) == Counter(
        [(1, ""), (1, ""), (1, "z "), (None, ""), (0, ""), (None, "")]
    )
    assert Counter(
        (row.doc_id, row.kept_text, row.n_removed) for row in word_dedup_rows
    ) == Counter(
        [
            (1, "a b c d", 0),
            (1, "a b c d", 0),
            (1, "z", 3),
            (None, "p q r", 0),
            (0, "", 3),
            (None, "", 0),
        ]
    )
    assert_colliding_columns_preserved(byte_dedup_rows + word_dedup_rows)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    rows = sorted(
        remove_repeated_bytes(documents(spark, [(1, "abcé"), (2, "abcè")]), 4).collect()
    )
    assert [(row.kept_bytes, row.kept_text) for row in rows] == [
        (b"\xa9", "�"),
        (b"\xa8", "�"),
    ]


def test_detects_duplicate_at_end_of_long_document(spark):
    words = [f"w{index}" for index in range(400_000)]
    tail = " ".join(words[-40:])
    docs_df = documents(spark, [(2, " ".join(words)), (1, tail), (3, "x" * 2_000_000)])
    assert [
        row.n_removed for row in sorted(remove_repeated_bytes(docs_df).collect())
    ] == [len(tail), len(tail), 2_000_000]
    assert [
        row.n_removed for row in sorted(remove_repeated_words(docs_df).collect())
    ] == [0, 40, 0]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_null_text(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    assert [
        (row.n_removed, row.kept_text)
        for row in remove(documents(spark, [(1, None)])).collect()
    ] == [(0, "")]


def test_supports_custom_id_and_text_columns(spark):
    docs_df = spark.createDataFrame(
        [("b", "x y z"), ("a", "w x y")], "name string, body string"
    )
    rows = remove_repeated_words(
        docs_df, 2, id_column="name", text_column="body"
    ).collect()
    assert sorted((row.name, row.kept_text) for row in rows) == [
        ("a", "w x y"),
        ("b", "z"),
    ]
