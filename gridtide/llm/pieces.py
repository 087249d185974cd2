"""Split texts into pieces that can be searched for duplicates independently, and remove duplicate spans.

Winnowing assigns each window an *anchor*, its minimum k-gram hash. Consecutive windows with the same anchor form
a *piece*. Every window belongs to exactly one piece, and identical windows belong to pieces with the same anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridtide.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    pack_lists,
    pack_struct,
    find_run_offsets,
    unpack_lists,
)
from gridtide.llm.hashing import winnow
from gridtide.llm.texts import (
    SLICE_BYTES,
    ByteSequences,
    WordSequences,
    extract_substrings,
)

# Periodic text keeps the same anchor throughout, so its pieces are split at intervals of this many window lengths.
_MAX_PIECE_WINDOWS = 4


class _Pieces(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``length`` symbols, which are bytes or words depending on ``unit``.

    With ``keep_first``, the first occurrence of a window does not count as a duplicate.
    """

    unit: type[ByteSequences] | type[WordSequences]
    length: int
    keep_first: bool

    def anchors(
        self, texts: pa.Array, gram: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's text index, start and anchor. A piece is listed twice if its anchor recurs within it."""
        sequences = self.unit(texts)
        pieces = self._pieces(sequences, gram)
        indices = get_parent_indices(1 + pieces.periodic)
        return (
            pieces.text[indices],
            (pieces.start - sequences.bounds[pieces.text])[indices],
            pieces.anchor[indices],
        )

    def cut(self, batch: pa.RecordBatch, gram: int) -> Iterator[pa.RecordBatch]:
        """Yield the pieces that start at each text's ``slots``. Pieces overlap, so they are copied in small chunks."""
        sequences = self.unit(batch["text"])
        slots, slot_offsets = unpack_lists(batch["slots"])
        pieces = self._pieces(sequences, gram)
        starts = (
            np.repeat(sequences.bounds[:-1], np.diff(slot_offsets)) + slots.to_numpy()
        )
        selected = np.flatnonzero(np.isin(pieces.start, starts))
        for chunk in np.array_split(
            selected, pieces.size[selected].sum() // SLICE_BYTES + 1
        ):
            text_idx, start, size, anchor, _ = (column[chunk] for column in pieces)
            start_in_row = (
                batch["start"].to_numpy()[text_idx] + start - sequences.bounds[text_idx]
            )
            location = {
                "key": batch["key"].take(text_idx),
                "start": start_in_row,
                "end": start_in_row + size,
            }
            yield pa.record_batch(
                location
                | {
                    "anchor": anchor.view(np.int64),
                    "text": extract_substrings(sequences, start, size),
                }
            )

    def remove(
        self, texts: pa.Array, span_lists: pa.Array, *, size: str, kept: str
    ) -> pa.Array:
        """Remove the given spans from each text.

        Returns a struct per text: the original length as ``size``, n_removed, removed_spans, and the remaining
        text as ``kept``.
        """
        sequences = self.unit(texts)
        text_idx, starts, ends = _merge_spans(span_lists, sequences.bounds)
        span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        removed_offsets = sizes_to_offsets(ends - starts)[span_offsets]
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(),
            prepend=0,
            append=sequences.bounds[-1],
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        spans = pack_lists(
            pack_struct(
                start=starts - sequences.bounds[text_idx],
                end=ends - sequences.bounds[text_idx],
            ),
            span_offsets,
        )
        fields = {
            size: np.diff(sequences.bounds),
            "n_removed": np.diff(removed_offsets),
            "removed_spans": spans,
        }
        return pack_struct(
            **fields,
            **{kept: sequences.join(keep_mask, sequences.bounds - removed_offsets)}
        )

    def _pieces(self, sequences: ByteSequences | WordSequences, gram: int) -> _Pieces:
        minima = winnow(sequences.symbols, sequences.bounds, gram, self.length)
        segment_idx = (minima.first_window - sequences.bounds[minima.text]) // (
            _MAX_PIECE_WINDOWS * self.length
        )
        run_offsets = find_run_offsets(minima.text, minima.hash, segment_idx)
        first = run_offsets[:-1]
        sizes = (
            np.diff(sizes_to_offsets(minima.n_windows)[run_offsets]) + self.length - 1
        )
        return _Pieces(
            minima.text[first],
            minima.first_window[first],
            sizes,
            minima.hash[first],
            np.diff(run_offsets) > 1,
        )


def _merge_spans(
    span_lists: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's overlapping or adjacent spans. Return text indices and batch-wide start and end offsets."""
    spans, span_offsets = unpack_lists(span_lists)
    text_idx = get_parent_indices(np.diff(span_offsets))
    starts, ends = (
        field.to_numpy() + text_offsets[text_idx] for field in spans.flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    run_offsets = find_run_offsets(text_idx, np.cumsum(starts > np.roll(ends, 1)))
    return (
        text_idx[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        ends[run_offsets[1:] - 1],
    )
