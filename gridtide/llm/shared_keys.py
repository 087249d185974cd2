"""Detection of hash keys that occur more than once in a corpus, where each text has many keys."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtide.llm.arrays import (
    pack_bytes,
    concat_ranges,
    find_run_offsets,
    unpack_bytes,
)
from gridtide.llm.hashing import mix_hash64
from gridtide.llm.scratch import get_shuffle_partitions
from gridtide.llm.texts import iter_slices

# Number of entries a task buffers at once, on either side of the shuffle.
_MAX_BUFFERED_ENTRIES = 1 << 19

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return an (owner, slot) row for each occurrence of a key that appears more than once in the corpus.

    ``texts`` must have a ``text`` column and a 64-bit ``owner`` column. ``extract_keys`` maps a slice of texts
    to three arrays: the text index, a caller-defined ``slot`` and the key. About 1 in 10,000 unique keys is
    reported as a false positive, so use the result only to prune candidates.

    Most keys are unique, so to avoid per-row overhead they are shuffled packed by bucket, at 16 bytes each.
    """
    n_buckets = max(
        4 * get_shuffle_partitions(texts), expected_keys // _MAX_BUFFERED_ENTRIES
    )

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                text_indices, slots, keys = extract_keys(batch["text"][row_slice])
                buffer.append(
                    (
                        keys,
                        batch["owner"][row_slice].to_numpy()[text_indices],
                        slots.astype(np.int32),
                    )
                )
                if sum(len(keys) for keys, _, _ in buffer) >= _MAX_BUFFERED_ENTRIES:
                    yield _pack_buckets(buffer, n_buckets)
                    buffer = []
        if buffer:
            yield _pack_buckets(buffer, n_buckets)

    # A duplicate key's bucket depends on row order, so sort to keep task retries deterministic.
    sorted_df = texts.select("owner", "text").sortWithinPartitions("owner")
    packed_df = sorted_df.mapInArrow(
        bucket_keys, "bucket long, keys binary, owners binary, slots binary"
    )
    return packed_df.groupBy("bucket").applyInArrow(
        _filter_shared_keys, "owner long, slot int"
    )


def _pack_buckets(
    buffer: list[tuple[np.ndarray, ...]], n_buckets: int
) -> pa.RecordBatch:
    keys, owners, slots = map(np.concatenate, zip(*buffer, strict=True))
    keys = _salt_keys(keys)
    buckets = ((keys >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    offsets = find_run_offsets(buckets[order])
    columns = {"keys": keys.astype(np.uint32), "owners": owners, "slots": slots}
    packed_columns = {
        name: pack_bytes(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **packed_columns}
    )


def _salt_keys(keys: np.ndarray) -> np.ndarray:
    """Salt equal keys in groups of two or three, spreading hot keys without making any occurrence unique."""
    order = np.argsort(keys)
    counts = np.diff(find_run_offsets(keys[order]))
    hot_indices = np.sort(order[np.repeat(counts > 3, counts)])
    hot_indices = hot_indices[np.argsort(keys[hot_indices], kind="stable")]
    counts = counts[counts > 3]
    salts = np.zeros(len(keys), np.uint64)
    salts[hot_indices] = np.minimum(
        concat_ranges(0, counts) // 2, np.repeat(counts // 2 - 1, counts)
    )
    return mix_hash64(keys + salts)


def _filter_shared_keys(bucket: pa.Table) -> pa.Table:
    keys, owners, slots = (
        unpack_bytes(bucket[name].combine_chunks())[0].view(dtype)
        for name, dtype in (
            ("keys", np.uint32),
            ("owners", np.int64),
            ("slots", np.int32),
        )
    )
    order = np.argsort(keys)
    counts = np.diff(find_run_offsets(keys[order]))
    shared_indices = np.sort(order[np.repeat(counts > 1, counts)])
    return pa.table({"owner": owners[shared_indices], "slot": slots[shared_indices]})
