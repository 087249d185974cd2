"""Test document fingerprinting with the winnowing algorithm."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gridtide.llm.hashing import POSITION_BITS, hash_kgrams, winnow
from gridtide.llm.winnowing import fingerprint, fingerprint_similarity
from tests.llm.corpora import (
    documents,
    prose,
    generate_repetitive_texts,
    with_colliding_columns,
)


def brute_force_winnow(symbols, gram: int, window_size: int) -> list[tuple[int, int]]:
    hashes = (
        hash_kgrams(np.array(symbols, np.uint64), gram) >> np.uint64(POSITION_BITS)
    ).tolist()
    starts = range(len(hashes) - window_size + 1)
    min_positions = {
        min(reversed(range(start, start + window_size)), key=hashes.__getitem__)
        for start in starts
    }
    return [(position, hashes[position]) for position in sorted(min_positions)]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1),
    st.integers(1, 4),
    st.integers(1, 7),
)
def test_winnow_selects_rightmost_minimum_per_window(texts, gram, window_size):
    offsets = np.cumsum([0, *map(len, texts)])
    minima = winnow(
        np.array(sum(texts, []), np.uint8), offsets, gram, gram + window_size - 1
    )
    for index, text in enumerate(texts):
        positions = minima.position[minima.text == index] - offsets[index]
        assert positions.tolist() == [
            position for position, _ in brute_force_winnow(text, gram, window_size)
        ]


def test_rolling_hash_matches_standalone_kgram_hash():
    symbols = np.random.default_rng(1).integers(0, 256, 70_000, np.uint8)
    rolling_hashes = hash_kgrams(symbols, 16)
    assert all(
        rolling_hashes[start] == hash_kgrams(symbols[start : start + 16], 16)[0]
        for start in range(32_700, 32_800)
    )


def test_fingerprints_match_brute_force_reference(spark):
    texts = [
        *generate_repetitive_texts(seed=2),
        " ".join(prose(random.Random(1), 20_000)),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*enumerate(texts), (None, texts[-1]), (0, texts[0])])
    )
    for text, (hashes, positions) in docs_df.select(
        "text", fingerprint("text")
    ).collect():
        if len(text or "") >= 40:
            assert list(zip(positions, hashes, strict=True)) == brute_force_winnow(
                [*map(ord, text)], 16, 25
            )
        else:
            assert positions == ([0] if text else [])


def test_locates_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(4)

    def random_text(size: int) -> str:
        return "".join(rng.choices("abcdé語😀 ", k=size))

    passages = [random_text(40) for _ in range(100)]
    prefix_sizes = [rng.randint(0, 300) for _ in passages[1:]] + [1_500_000]
    pairs = [
        (random_text(size) + passage, random_text(7) + passage + random_text(9))
        for size, passage in zip(prefix_sizes, passages, strict=True)
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    for left_text, right_text, left_fp, right_fp in pairs_df.select(
        "*", fingerprint("one"), fingerprint("other")
    ).collect():
        shared_hash = min(set(left_fp.hashes) & set(right_fp.hashes))
        left_start, right_start = (
            fp.positions[fp.hashes.index(shared_hash)] for fp in (left_fp, right_fp)
        )
        assert (
            left_text[left_start : left_start + 16]
            == right_text[right_start : right_start + 16]
        )


def test_similarity_approximates_fraction_of_shared_text(spark):
    first, second, third = (
        " ".join(prose(random.Random(seed), 2000)) for seed in range(3)
    )
    pairs = [
        (first, first),
        (first + second, first + third),
        (second, third),
        (None, ""),
        ("", "x"),
        ("x", "y"),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *[fingerprint(name).alias(name) for name in pairs_df.columns]
    )
    similarities = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(col("one"), col("other"))
        ).collect()
    ]
    assert np.allclose(similarities, [1, 1 / 3, 0, 1, 0, 0], atol=0.03)


def test_empty_input_returns_no_fingerprints(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
