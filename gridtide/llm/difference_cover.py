"""Steps of DC3 (difference cover modulo 3) suffix sorting for a text distributed across blocks.

Suffixes are sorted by their first ``depth`` symbols, and equal prefixes get equal ranks. A block is a row
holding its ``text``, a ``wanted`` mask of the suffixes to rank, and the columns added by earlier steps.
No such suffix starts within ``depth`` of the end of its block, so blocks only interact during the sorts.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

Block = dict[str, np.ndarray]

# The two shifts that move a suffix at 0, 1 or 2 modulo 3 into the sample. Any two residues share a shift.
_SHIFTS = ((1, 2), (0, 1), (0, 2))


@dataclass(frozen=True)
class Level:
    """The text at one recursion level. Each symbol is ``width`` bytes and encodes a triple of the ``parent``."""

    depth: int
    width: int = 1
    parent: Self | None = None

    @property
    def column(self) -> str:
        """The block column that stores this level's symbols. Absent if they are just the parent's raw triples."""
        return "text" if self.parent is None else f"names{self.depth}"

    def reduced(self, width: int) -> "Level":
        """Return the next level: the lexicographic names of the triples at 1 modulo 3, followed by those at 2."""
        return Level((self.depth - 2) // 3, width, self)

    def symbols(self, block: Block) -> np.ndarray:
        return (
            block[self.column]
            if self.column in block
            else TripleOrder(self.parent).records(block)[0][1].ravel()
        )

    def wanted(self, block: Block) -> np.ndarray:
        """Return a mask of the suffixes to rank: those reachable by shifting a suffix in the parent's mask."""
        if self.parent is None:
            return block["wanted"].view(bool)
        parent_mask = np.pad(self.parent.wanted(block), (2, 0))
        return (parent_mask[2:] | parent_mask[1:-1] | parent_mask[:-2])[
            _get_sample_positions(len(parent_mask) - 2)
        ]


@dataclass(frozen=True)
class TripleOrder:
    """Sort order for the sampled triples, whose ranks become the symbols of the next level."""

    level: Level
    n_kinds = 1

    @property
    def width(self) -> int:
        return 3 * self.level.width

    def records(self, block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        symbols = self.level.symbols(block)
        sample_positions = _get_sample_positions(len(symbols) // self.level.width)
        return [
            (
                np.arange(len(sample_positions)),
                _gather_windows(symbols, self.level.width, sample_positions, 3),
            )
        ]

    def keys(self, records: np.ndarray, kind: int, other_kind: int) -> np.ndarray:
        return records


@dataclass(frozen=True)
class PrefixOrder:
    """Sort order for the base case, where only a few symbols matter and suffixes are compared directly."""

    level: Level
    n_kinds = 1

    @property
    def width(self) -> int:
        return self.level.depth * self.level.width

    def records(self, block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(self.level.wanted(block))
        return [
            (
                starts,
                _gather_windows(
                    self.level.symbols(block),
                    self.level.width,
                    starts,
                    self.level.depth,
                ),
            )
        ]

    def keys(self, records: np.ndarray, kind: int, other_kind: int) -> np.ndarray:
        return records


@dataclass(frozen=True)
class MergeOrder:
    """Sort order for merging sample and non-sample suffixes, given sample ``ranks`` of ``rank_width`` bytes.

    A suffix's kind is its start position modulo 3. Its record holds its first two symbols, the ranks at its two
    shifts, and the last few symbols before ``depth``, which those ranks may not cover.
    """

    level: Level
    rank_width: int
    n_kinds = 3

    @property
    def width(self) -> int:
        return (2 + self._n_last) * self.level.width + 2 * self.rank_width

    def records(self, block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        symbols = self.level.symbols(block)
        suffix_mask = self.level.wanted(block)
        width = self.level.width
        records_by_kind = []
        for kind, shifts in enumerate(_SHIFTS):
            starts = kind + 3 * np.flatnonzero(suffix_mask[kind::3])
            sample_indices = [
                _get_sample_index(starts + shift, len(suffix_mask)) for shift in shifts
            ]
            ranks = [
                _gather_windows(block["ranks"], self.rank_width, indices, 1)
                for indices in sample_indices
            ]
            tail = _gather_windows(
                symbols, width, starts + self.level.depth - self._n_last, self._n_last
            )
            records_by_kind.append(
                (
                    starts,
                    _hstack_bytes(
                        [_gather_windows(symbols, width, starts, 2), *ranks, tail]
                    ),
                )
            )
        return records_by_kind

    def keys(self, records: np.ndarray, kind: int, other_kind: int) -> np.ndarray:
        """Build sort keys from the symbols before the kinds' common shift, the rank there, and the last symbols."""
        shift = min(set(_SHIFTS[kind]) & set(_SHIFTS[other_kind]))
        head, *ranks, tail = np.hsplit(
            records, 2 * self.level.width + self.rank_width * np.arange(3)
        )
        return _hstack_bytes(
            [
                head[:, : shift * self.level.width],
                ranks[_SHIFTS[kind].index(shift)],
                tail,
            ]
        )

    @property
    def _n_last(self) -> int:
        return 2 + (self.level.depth - 2) % 3


def _get_sample_positions(size: int) -> np.ndarray:
    return np.concatenate([np.arange(1, size - 2, 3), np.arange(2, size - 2, 3)])


def _get_sample_index(starts: np.ndarray, size: int) -> np.ndarray:
    return starts // 3 + (starts % 3 - 1) * len(range(1, size - 2, 3))


def _gather_windows(
    data: np.ndarray, width: int, starts: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Return one row of bytes per start position, holding the ``n_symbols`` symbols that begin there."""
    size = n_symbols * width
    windows = np.ndarray(
        (max((len(data) - size) // width + 1, 0),), f"V{size}", data, strides=(width,)
    )
    return windows[starts].view(np.uint8).reshape(-1, size)


def _hstack_bytes(arrays: list[np.ndarray]) -> np.ndarray:
    """Stack narrow byte arrays horizontally, avoiding the byte-by-byte copy that ``hstack`` would make."""
    arrays = [
        array.view(f"V{array.shape[1]}")[:, 0] for array in arrays if array.shape[1]
    ]
    rows = np.empty(len(arrays[0]), [("", array.dtype) for array in arrays])
    for name, array in zip(rows.dtype.names, arrays, strict=True):
        rows[name] = array
    return rows.view(np.uint8).reshape(-1, rows.itemsize)
