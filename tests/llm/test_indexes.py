"""Tests that check the suffix array and FM-index against naive reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm.fm_index import FmIndex, WaveletTree
from gridtide.llm.suffix_array import build_suffix_array

sequences = st.integers(0, 6).flatmap(
    lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=90)
)


@settings(max_examples=400, deadline=None)
@given(sequences, st.sampled_from([1, 1 << 24]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_suffix_array_recursion_handles_periodic_sequences():
    for size in range(1, 100):
        assert build_suffix_array(np.full(size, 255, np.uint8)).tolist() == list(
            reversed(range(size))
        )


@settings(deadline=None)
@given(sequences.filter(len))
def test_wavelet_tree_rank_matches_linear_scan(symbols):
    queries = [
        (symbol, end)
        for symbol in range(max(symbols) + 1)
        for end in range(len(symbols) + 1)
    ]
    ranks = WaveletTree(np.array(symbols)).rank(*np.array(queries).T)
    assert ranks.tolist() == [symbols[:end].count(symbol) for symbol, end in queries]


def test_wavelet_tree_size_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(1).zipf(1.3, 50_000), return_inverse=True
    )[1]
    probabilities = np.bincount(symbols) / len(symbols)
    bits_per_symbol = WaveletTree(symbols).n_bits / len(symbols)
    assert (
        bits_per_symbol
        < 2 - (probabilities * np.log2(probabilities)).sum()
        < np.log2(len(probabilities))
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1), min_size=1),
    st.text("abcd", min_size=6),
    st.integers(1, 3),
)
def test_matching_statistics_return_longest_match_lengths(texts, query, min_count):
    def count_occurrences(pattern: str) -> int:
        return sum(
            text.startswith(pattern, start)
            for text in texts
            for start in range(len(text))
        )

    def encode(text: str) -> np.ndarray:
        return np.array([ord(char) - ord("a") for char in text])

    index = FmIndex(encode("".join(texts)), np.cumsum([0, *map(len, texts)]))
    ends = np.arange(6, len(query) + 1)
    lengths, _ = index.matching_statistics(encode(query), ends, 6, min_count)
    expected = [
        sum(
            count_occurrences(query[end - size : end]) >= min_count
            for size in range(1, 7)
        )
        for end in ends
    ]
    assert lengths.tolist() == expected
