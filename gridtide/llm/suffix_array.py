"""Suffix array construction with the DC3 (difference cover) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from gridtide.llm.arrays import find_run_offsets


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions, in lexicographic order, for a sequence of small non-negative integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1

    sample = _sort_sample_suffixes(text, size)
    rank = np.zeros(size + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    return _merge_non_sample_suffixes(text, rank, sample, size)


def _sort_sample_suffixes(text: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 or 2 mod 3 by their leading triples, recursing on the ranks to break ties."""
    # Where needed, a sentinel triple terminates the first half so that comparisons never run into the second.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, triple_ranks = _name(
        _encode_triples(text[sample], text[sample + 1], text[sample + 2])
    )
    if triple_ranks[order[-1]] + 1 < len(triple_ranks):
        order = build_suffix_array(triple_ranks)
    sample = sample[order]
    return sample[sample < size]


def _merge_non_sample_suffixes(
    text: np.ndarray, rank: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at positions 0 mod 3 and merge them with the sorted sample.

    Advancing any two suffixes by one or two symbols puts both in the sample, so sample ranks break any tie.
    """
    mod0 = np.arange(0, size, 3)
    pair_keys = text[mod0] * (size + 1) + rank[mod0 + 1]
    order = _fast_argsort(pair_keys)
    mod0, pair_keys = mod0[order], pair_keys[order]

    is_mod1 = sample % 3 == 1
    mod1 = sample[is_mod1]
    mod02 = np.concatenate([mod0, sample[~is_mod1]])
    triple_keys = _encode_triples(text[mod02], text[mod02 + 1], rank[mod02 + 2])
    positions = np.arange(len(mod0))
    positions += np.searchsorted(text[mod1] * (size + 1) + rank[mod1 + 1], pair_keys)
    positions += np.searchsorted(triple_keys[len(mod0) :], triple_keys[: len(mod0)])

    merged = np.empty(size, np.int64)
    is_sample = np.ones(size, bool)
    is_sample[positions] = False
    merged[positions], merged[is_sample] = mod0, sample
    return merged


def _encode_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Encode each triple as a single integer, preserving lexicographic order."""
    pairs = first * (second.max() + 1) + second
    if (int(pairs.max()) + 1) * (int(third.max()) + 1) >= 1 << 63:
        pairs = _name(pairs)[1]
    return pairs * (third.max() + 1) + third


def _name(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the keys and their zero-based dense ranks (lexicographic names in DC3)."""
    order = _fast_argsort(keys)
    is_new = np.zeros(len(keys), np.int64)
    is_new[find_run_offsets(keys[order])[1:-1]] = 1
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_new)
    return order, ranks


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``keys``.

    When a key and its index fit in 63 bits, pack them and use a plain sort, which is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
