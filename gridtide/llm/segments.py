"""Shingle sets and their partitioning into segments for the pigeonhole filter (Deng, Li, Wen and Feng, 2015)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridtide.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    pack_bytes,
    concat_ranges,
    find_run_offsets,
    unpack_bytes,
)
from gridtide.llm.hashing import hash_kgrams, mix_hash64
from gridtide.llm.texts import WordSequences, extract_substrings, hash_strings

_SMALLEST_BAND, _LARGEST_SET = 8, 1 << 31


class Sets(NamedTuple):
    """Sorted integer sets, stored as a flat ``tokens`` array with offsets in ``bounds``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def head(self, count: int) -> "Sets":
        return Sets(self.tokens[: self.bounds[count]], self.bounds[: count + 1])


class Shingles:
    """Shingles of ``length`` words for a batch of texts, with ASCII letters lowercased.

    A non-empty text with fewer than ``length`` words forms a single shingle.
    """

    def __init__(self, texts: pa.Array, length: int):
        data, offsets = unpack_bytes(texts)
        self._words = WordSequences(
            pack_bytes(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
        )
        n_words = np.diff(self._words.bounds)
        self._length = length
        self._counts = np.where(n_words > 0, np.maximum(n_words - length + 1, 1), 0)
        self._starts = concat_ranges(self._words.bounds[:-1], self._counts)
        self._sizes = np.repeat(np.minimum(n_words, length), self._counts)

    def normal_texts(self) -> pa.Array:
        """Return the normalized texts, with words joined by single spaces."""
        return extract_substrings(
            self._words, self._words.bounds[:-1], np.diff(self._words.bounds)
        )

    def hashed(self) -> Sets:
        """Return each text's shingle set as 64-bit hashes that are consistent across tasks."""
        is_full = self._sizes == self._length
        tokens = np.empty(len(is_full), np.uint64)
        tokens[is_full] = hash_kgrams(self._words.symbols, self._length)[
            self._starts[is_full]
        ]
        tokens[~is_full] = hash_strings(
            extract_substrings(
                self._words, self._starts[~is_full], self._sizes[~is_full]
            )
        )
        return self._distinct(tokens)

    def numbered(self) -> Sets:
        """Return each text's shingle set as collision-free, dictionary-encoded IDs."""
        encoded = extract_substrings(
            self._words, self._starts, self._sizes
        ).dictionary_encode()
        return self._distinct(encoded.indices.to_numpy().astype(np.int64))

    def _distinct(self, tokens: np.ndarray) -> Sets:
        offsets = sizes_to_offsets(self._counts)
        for text_tokens in np.split(tokens, offsets[1:-1]):
            text_tokens.sort()
        unique_indices = find_run_offsets(get_parent_indices(self._counts), tokens)[:-1]
        return Sets(tokens[unique_indices], np.searchsorted(unique_indices, offsets))


class Signatures(NamedTuple):
    """Hashes of segments or their one-token deletions, each with its set index (``owner``), band and segment."""

    owner: np.ndarray
    band: np.ndarray
    segment: np.ndarray
    value: np.ndarray


class SizeBands:
    """Groups sets into size bands, each with its own partitioning of the token space into segments.

    Two sets with at least ``percent`` similarity are compared in the larger set's primary band (``home``).
    Bands are wide enough that the smaller set's primary band is either the same or one below, in which
    case that set is indexed in both.
    """

    def __init__(self, percent: int):
        if not 1 <= percent <= 100:
            raise ValueError("the similarity has to be between 1 and 100 percent")
        self.percent = percent
        upper_bounds = [_SMALLEST_BAND]
        while upper_bounds[-1] < 100 * _LARGEST_SET:
            upper_bounds.append(upper_bounds[-1] * 130 // percent + 1)
        self.tops = np.array(upper_bounds)
        # Use slightly more segments than a matching pair can differ in, so a set can skip its most expensive ones.
        self.n_segments = self.tops * (100 - percent) // percent + 2

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two sets that meet the similarity threshold."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def home(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)

    def stays(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign non-empty sets to bands, with one entry per (set, band) pair.

        Returns the set index, the band and the minimum number of equal segments required for a match.
        """
        max_match_size = sizes * 100 // self.percent
        primary_band = self.home(sizes)
        band_counts = np.where(
            sizes > 0, 1 + (max_match_size > self.tops[primary_band]), 0
        )
        set_idx = get_parent_indices(band_counts)
        band = concat_ranges(primary_band, band_counts)
        max_mismatches = self.max_distance(
            sizes[set_idx], np.minimum(max_match_size[set_idx], self.tops[band])
        )
        return set_idx, band, self.n_segments[band] - max_mismatches

    def signatures(
        self, sets: Sets, *, deletions: bool = True
    ) -> tuple[Signatures, Signatures | None]:
        """Compute signatures for all segments, including empty ones, and optionally their one-deletion neighborhoods.

        A segment's hash is based on the sum of its tokens, so deleting a token only takes a subtraction.
        """
        set_idx, band, _ = self.stays(sets.sizes)
        sizes = sets.sizes[set_idx]
        n_segments = self.n_segments[band]
        tokens = sets.tokens[concat_ranges(sets.bounds[set_idx], sizes)]
        # Segments are hash ranges, so each one is contiguous within a sorted set.
        segment = (tokens >> np.uint64(33)).view(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 31
        flat_idx = np.repeat(sizes_to_offsets(n_segments)[:-1], sizes) + segment
        prefix_sums = np.append(np.uint64(0), np.cumsum(tokens))
        sums = np.diff(
            prefix_sums[
                sizes_to_offsets(np.bincount(flat_idx, minlength=n_segments.sum()))
            ]
        )

        set_idx = np.repeat(set_idx, n_segments)
        band = np.repeat(band, n_segments)
        segment = concat_ranges(0, n_segments)
        sums += mix_hash64(band << 40 | segment + 1)
        segment_sigs = Signatures(set_idx, band, segment, sums.view(np.int64))
        if not deletions:
            return segment_sigs, None
        return segment_sigs, Signatures(
            set_idx[flat_idx],
            band[flat_idx],
            segment[flat_idx],
            (sums[flat_idx] - tokens).view(np.int64),
        )
