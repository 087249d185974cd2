"""Helpers for processing text in size-bounded Arrow slices and tokenizing it into bytes or words."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.types import StructType

from gridtide.llm.arrays import (
    sizes_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    find_run_offsets,
    unpack_bytes,
)

# Bounds memory use: intermediate arrays need tens of bytes per byte of text.
# A text larger than this is not split; it becomes the last row of its slice.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64


def text_or_empty(text: Column | str) -> Column:
    """Return the text, replacing null with an empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a binary or list array into row slices of about ``SLICE_BYTES`` bytes or list elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    row_offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy() + _BYTES_PER_ROW)[:-1]
    boundaries = find_run_offsets(row_offsets // SLICE_BYTES).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])


def apply_sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    streamed: bool = True,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in slices sized by the first column.

    If ``streamed`` is true, each slice's result is yielded immediately, but Spark starts a Python worker for each
    such column in a query. Otherwise results are buffered per batch, and the columns share one worker.
    """

    def stream_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field(0)):
                yield func(*batch[row_slice].flatten())

    def concat_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(stream_slices([batch])))

    arguments = struct(
        *[column.alias(f"argument{i}") for i, column in enumerate(columns)]
    )
    return arrow_udf(stream_slices if streamed else concat_slices, return_type)(
        arguments
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to ``df`` with ``mapInArrow``, in slices sized by the ``text`` column."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield from func(batch[row_slice])

    return df.mapInArrow(process_batches, schema)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)), np.uint64
    )


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and their byte offsets."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


class ByteSequences:
    """Texts as byte sequences, stored as a flat ``symbols`` array with per-text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array):
        self.symbols, self.bounds = unpack_bytes(texts)

    def join(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Select bytes by index array or boolean mask and group them into new texts at ``offsets``."""
        return pack_bytes(self.symbols[selection], offsets)


class WordSequences:
    """Texts split on ASCII whitespace, stored as a flat ``words`` array with per-text offsets in ``bounds``."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = unpack_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = np.append(True, ~is_word_byte)
        is_word_start[byte_offsets] = True
        is_word_start = is_word_start[:-1] & is_word_byte
        self.words = pack_bytes(
            data[is_word_byte],
            np.flatnonzero(np.append(is_word_start[is_word_byte], True)),
        )
        self.bounds = np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)

    @property
    def symbols(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        encoded = self.words.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def join(self, selection: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Select words by index array or boolean mask and group them into space-separated texts at ``offsets``."""
        words = (
            self.words.filter(selection)
            if selection.dtype == bool
            else self.words.take(selection)
        )
        return pc.binary_join(pack_lists(words, offsets), b" ")


def extract_substrings(
    texts: ByteSequences | WordSequences, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Return the substring for each range of symbols defined by ``starts`` and ``sizes``."""
    return texts.join(concat_ranges(starts, sizes), sizes_to_offsets(sizes))
