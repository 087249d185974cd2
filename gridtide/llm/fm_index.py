"""An FM-index (Ferragina and Manzini, 2000) with vectorized backward search."""

import numpy as np

from gridtide.llm.arrays import sizes_to_offsets
from gridtide.llm.suffix_array import build_suffix_array

_LEAF = -1
_END, _SEPARATOR, _FIRST_SYMBOL = 0, 1, 2


class WaveletTree:
    """A sequence stored as a tree of bit vectors to support rank queries.

    Each node splits its symbols into halves by frequency, so frequent symbols are near the root and the size in
    bits is close to the sequence's entropy. ``absent`` is a sentinel for any symbol above the sequence's maximum.
    """

    def __init__(self, sequence: np.ndarray):
        self.absent = sequence.max() + 1
        self.smaller = cumulative_counts = sizes_to_offsets(
            np.bincount(sequence, minlength=self.absent + 1)
        )
        low = np.array([0])
        high = np.array([len(cumulative_counts) - 1])
        levels, n_nodes = [], 1
        while len(low):
            sizes = cumulative_counts[high] - cumulative_counts[low]
            pivots = np.clip(
                np.searchsorted(cumulative_counts, cumulative_counts[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            bits = sequence >= np.repeat(pivots, sizes)
            low = np.concatenate([low, pivots])
            high = np.concatenate([pivots, high])
            is_internal = high - low > 1
            children = (
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T.ravel()
            )
            levels.append((bits, sizes, pivots, children))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
            sequence = sequence[
                np.repeat(is_internal, cumulative_counts[high] - cumulative_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()

        bits, sizes, self._pivots, self._children = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self.n_bits = len(bits)
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self._words))
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._ones_before_node = self._ones_before(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = np.empty(len(symbols), np.int64)
        queries = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(queries):
            n_ones = (
                self._ones_before(self._starts[nodes] + positions)
                - self._ones_before_node[nodes]
            )
            is_right = symbols >= self._pivots[nodes]
            ranks[queries] = positions = np.where(is_right, n_ones, positions - n_ones)
            nodes = self._children[2 * nodes + is_right]
            active = np.flatnonzero(nodes != _LEAF)
            queries = queries[active]
            nodes = nodes[active]
            symbols = symbols[active]
            positions = positions[active]
        return ranks

    def _ones_before(self, bit_positions: np.ndarray) -> np.ndarray:
        word_indices = bit_positions >> 6
        low_mask = ~(-1 << (bit_positions & 63))
        return self._ones_before_word[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask.view(np.uint64)
        )


class FmIndex:
    """The Burrows-Wheeler transform of a batch of texts in a wavelet tree. Texts and suffix array are discarded."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.append(
            np.insert(symbols + _FIRST_SYMBOL, offsets[1:], _SEPARATOR), _END
        )
        self._size = len(text)
        self._tree = WaveletTree(text[build_suffix_array(text) - 1])

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, max_length: int, min_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each end, find the longest suffix of ``symbols[:end]`` indexed at least ``min_count`` times.

        Return each match's length, capped at ``max_length``, and its first row in the index. Matches of equal
        length are identical if and only if their first rows are equal. Every end must be at least ``max_length``.
        """
        lengths = np.zeros(len(ends), np.int64)
        rows = np.zeros(len(ends), np.int64)
        queries = np.arange(len(ends))
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        for length in range(1, max_length + 1):
            prev_symbols = np.tile(
                np.minimum(
                    symbols[ends[queries] - length] + _FIRST_SYMBOL, self._tree.absent
                ),
                2,
            )
            low, high = np.split(
                self._tree.smaller[prev_symbols]
                + self._tree.rank(prev_symbols, np.append(low, high)),
                2,
            )
            matched = np.flatnonzero(high - low >= min_count)
            queries = queries[matched]
            low = low[matched]
            high = high[matched]
            lengths[queries], rows[queries] = length, low
        return lengths, rows
