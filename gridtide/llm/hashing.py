"""Rolling k-gram hashes and winnowing (selecting the minimum hash in each sliding window)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gridtide.llm.arrays import find_run_offsets

# Hashes in a window are compared by their upper bits. The lower bits store a position as a tiebreaker.
POSITION_BITS = 20

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_CHUNK_SIZE = 1 << 15


class WinnowedGrams(NamedTuple):
    """The k-grams selected by winnowing, in order. Positions are offsets into the concatenated symbols."""

    text: np.ndarray
    position: np.ndarray
    hash: np.ndarray
    first_window: np.ndarray
    n_windows: np.ndarray


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that similar inputs produce unrelated outputs."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values *= np.uint64(_HASH_MULTIPLIER)
        values ^= values >> np.uint64(32)
    return values


def hash_kgrams(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Return the hash of every k-gram of ``gram`` consecutive symbols."""
    return np.concatenate(
        [
            np.empty(0, np.uint64),
            *(hashes for _, hashes in _iter_hash_chunks(symbols, gram, 0)),
        ]
    )


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, gram: int, window_size: int
) -> WinnowedGrams:
    """Select the minimum-hash k-gram, rightmost on ties, in each window of ``window_size`` symbols within a text.

    Identical windows select the same k-gram. Texts shorter than ``window_size`` have no windows.
    """
    if not 1 <= gram <= window_size <= _CHUNK_SIZE:
        raise ValueError(f"need 1 <= k-gram <= window <= {_CHUNK_SIZE} symbols")
    grams_per_window = window_size - gram + 1
    chunk_minima = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for start, hashes in _iter_hash_chunks(symbols, gram, grams_per_window - 1):
        windows, positions = _find_window_minima(hashes, grams_per_window)
        chunk_minima.append((start + windows, start + positions, hashes[positions]))
    first_window, position, min_hash = map(
        np.concatenate, zip(*chunk_minima, strict=True)
    )
    run_starts = find_run_offsets(position)[:-1]
    first_window = first_window[run_starts]
    position = position[run_starts]
    min_hash = min_hash[run_starts]

    # The texts were hashed as one concatenated sequence, so drop windows that cross a text boundary.
    text_index = np.searchsorted(offsets, position, side="right") - 1
    stop_window = np.minimum(
        np.append(first_window, len(symbols))[1:],
        offsets[text_index + 1] - window_size + 1,
    )
    first_window = np.maximum(first_window, offsets[text_index])
    valid = stop_window > first_window
    return WinnowedGrams(
        text_index[valid],
        position[valid],
        min_hash[valid],
        first_window[valid],
        (stop_window - first_window)[valid],
    )


def _iter_hash_chunks(
    symbols: np.ndarray, gram: int, overlap: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield polynomial hashes, computed as differences of prefix sums, in chunks that fit the CPU cache."""
    chunk_length = min(_CHUNK_SIZE + overlap + gram - 1, len(symbols))
    powers = np.cumprod(np.full(chunk_length, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(chunk_length, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    for start in range(0, len(symbols) - gram - overlap + 1, _CHUNK_SIZE):
        chunk = symbols[start : start + chunk_length]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        yield start, mix_hash64(
            (prefix_sums[gram:] - prefix_sums[:-gram])
            * inverse_powers[: len(prefix_sums) - gram]
        )


def _find_window_minima(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sliding windows of ``width`` hashes where the minimum changes, and each minimum's position."""
    position_mask = np.uint64((1 << POSITION_BITS) - 1)
    minima = (hashes | position_mask) - np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    windows = find_run_offsets(minima)[:-1]
    return windows, (~minima[windows] & position_mask).astype(np.int64)
