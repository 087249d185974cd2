"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    make_valid_utf8,
    size,
    try_divide,
)

from gridtide.llm.arrays import pack_lists, pack_struct, unpack_bytes
from gridtide.llm.hashing import POSITION_BITS, winnow
from gridtide.llm.texts import (
    decode_code_points,
    apply_sliced_udf,
    hash_strings,
    text_bytes,
)


def fingerprint(text: Column | str, gram: int = 16, window: int = 25) -> Column:
    """Return a struct of two parallel arrays: the ``hashes`` selected by winnowing and their ``positions``.

    Computes a rolling hash over each n-gram of ``gram`` code points, then selects the minimum in each sliding
    window of ``window`` hashes, taking the rightmost on ties. Two texts with a common substring of
    ``gram + window - 1`` code points are guaranteed to share a hash from that substring, which its positions
    locate. Positions are zero-based code point offsets.

    Null or empty text yields no hashes. Text shorter than one window yields a single hash of the whole text.
    The fingerprint depends only on the text and requires no shuffle.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window have to be positive")
    span = gram + window - 1

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        data, byte_offsets = unpack_bytes(texts)
        code_points, code_point_offsets = decode_code_points(data)
        text_offsets = np.searchsorted(code_point_offsets, byte_offsets)
        minima = winnow(code_points, text_offsets, gram, span)

        short_ids = np.flatnonzero(
            (np.diff(text_offsets) > 0) & (np.diff(text_offsets) < span)
        )
        insert_at = np.searchsorted(minima.text, short_ids)
        text_ids = np.insert(minima.text, insert_at, short_ids)
        hashes = np.insert(
            minima.hash, insert_at, hash_strings(texts.take(short_ids))
        ) >> np.uint64(POSITION_BITS)
        positions = np.insert(
            minima.position - text_offsets[minima.text], insert_at, 0
        ).astype(np.int32)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        return pack_struct(
            hashes=pack_lists(hashes.view(np.int64), offsets),
            positions=pack_lists(positions, offsets),
        )

    return_schema = "hashes array<long>, positions array<int>"
    return apply_sliced_udf(
        fingerprint_batch,
        return_schema,
        text_bytes(make_valid_utf8(text)),
        streamed=False,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    n_shared = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(n_shared, size(array_union(left["hashes"], right["hashes"]))),
        lit(1.0),
    )
