"""A distributed sample sort that computes the global ranks of the records in each block of a text.

Records are only a few bytes each and too numerous for one row per record, so they are packed by bucket for the
shuffles. Slot indices are not shuffled with them: results preserve record order, so a block only needs a routing
table that maps each slot to its bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridtide.llm.arrays import pack_bytes, find_run_offsets, unpack_bytes
from gridtide.llm.difference_cover import Block
from gridtide.llm.scratch import get_shuffle_partitions

# Records collected per bucket, one of which is sent to all tasks as a splitter. Callers must bound the bucket count.
_OVERSAMPLING_FACTOR = 8
# Each bucket's rank range holds this multiple of the mean bucket size. Fewer than one bucket in 10^15 is larger.
_HEADROOM_FACTOR = 10
# Sentinel bucket id for a block's routing table, so that it sorts before the results of all real buckets.
_ROUTE_KIND = -1


class RecordOrder(Protocol):
    """Sort order for records of ``width`` bytes, with up to ``n_kinds`` kinds that each have their own comparison."""

    n_kinds: int
    width: int

    def records(self, block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per kind, the ascending output slots and a row of bytes for each. Kind is slot modulo ``n_kinds``."""

    def keys(self, records: np.ndarray, kind: int, other_kind: int) -> np.ndarray:
        """Return the sort keys used to compare records of ``kind`` with records of ``other_kind``."""


def with_ranks(
    blocks: DataFrame,
    order: RecordOrder,
    name: str,
    bucket_size: int,
    drop: list[str],
    onto: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Add column ``name`` with a big-endian rank per slot, and remove the ``drop`` columns.

    Returns the DataFrame and the rank width in bytes. Ranks follow the record order and are equal if and only if
    the records are. Pass ``onto`` to add the ranks to another table with the same blocks.
    """
    buckets = _Buckets(
        order,
        _splitters(blocks, order, bucket_size),
        bucket_size * _HEADROOM_FACTOR,
        ties_only=False,
    )
    return (
        _run_sample_sort(
            blocks, buckets, name, (blocks if onto is None else onto).drop(*drop)
        ),
        buckets.rank_width,
    )


def with_tie_flags(
    blocks: DataFrame, order: RecordOrder, name: str, bucket_size: int, drop: list[str]
) -> DataFrame:
    """Like :func:`with_ranks`, but store a one-byte flag per slot: whether its record equals a neighbour in sort order."""
    buckets = _Buckets(
        order,
        _splitters(blocks, order, bucket_size),
        bucket_size * _HEADROOM_FACTOR,
        ties_only=True,
    )
    return _run_sample_sort(blocks, buckets, name, blocks.drop(*drop))


def _splitters(blocks: DataFrame, order: RecordOrder, bucket_size: int) -> np.ndarray:
    """Sample splitters from records of kind 0, so that each bucket holds about ``bucket_size`` records of all kinds."""
    rate = _OVERSAMPLING_FACTOR * order.n_kinds / bucket_size
    rows = blocks.mapInArrow(
        partial(_sample_records, order, rate), "record binary"
    ).collect()
    records = np.frombuffer(b"".join(row.record for row in rows), np.uint8).reshape(
        -1, order.width
    )
    return records[
        np.argsort(_to_byte_strings(order.keys(records, 0, 0)))[
            _OVERSAMPLING_FACTOR - 1 :: _OVERSAMPLING_FACTOR
        ]
    ]


def _run_sample_sort(
    blocks: DataFrame, buckets: "_Buckets", name: str, kept: DataFrame
) -> DataFrame:
    packed = blocks.mapInArrow(
        buckets.deal, "bucket long, salt long, home long, kinds binary, data binary"
    )
    grouped = packed.repartition(
        get_shuffle_partitions(blocks), "bucket", "salt"
    ).groupBy("bucket", "salt")
    results = grouped.applyInArrow(
        lambda bucket: buckets.answer(bucket), "home long, bucket long, data binary"
    )
    routes = blocks.mapInArrow(buckets.routes, results.schema)
    cogrouped = kept.groupBy("block").cogroup(routes.union(results).groupBy("home"))
    schema = kept.withColumn(name, lit(None).cast("binary")).schema
    fill_slots = partial(
        _fill_block_slots,
        name=name,
        n_kinds=buckets.order.n_kinds,
        route_type=buckets.route_type,
    )
    return cogrouped.applyInArrow(
        lambda block, block_results: fill_slots(block, block_results), schema
    )


@dataclass(frozen=True)
class _Buckets:
    """Range partitions bounded by ``splitters``.

    A hot record appears twice among the splitters and gets the bucket between its two copies to itself.
    """

    order: RecordOrder
    splitters: np.ndarray
    capacity: int
    ties_only: bool

    @property
    def rank_width(self) -> int:
        return -(-((len(self.splitters) + 1) * self.capacity).bit_length() // 8)

    @property
    def route_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.splitters) + 1)

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each block's records by bucket. Hot buckets hold only equal records, so they can be salted by block."""
        is_hot = self._is_hot()
        for block_id, slots, records, buckets in self._assigned(batches):
            sort_idx = np.argsort(buckets, kind="stable")
            offsets = find_run_offsets(buckets[sort_idx])
            bucket_ids = buckets[sort_idx[offsets[:-1]]].astype(np.int64)
            routing = {
                "bucket": bucket_ids,
                "salt": block_id * is_hot[bucket_ids],
                "home": np.full(len(bucket_ids), block_id),
            }
            kinds = pack_bytes(
                (slots % self.order.n_kinds).astype(np.uint8)[sort_idx], offsets
            )
            data = pack_bytes(
                records.take(sort_idx, axis=0).ravel(), offsets * self.order.width
            )
            yield pa.record_batch(routing | {"kinds": kinds, "data": data})

    def routes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's routing table: the 1-based bucket of each slot, or 0 for slots without a record."""
        for block_id, slots, _, buckets in self._assigned(batches):
            route = np.zeros(slots.max() + 1, self.route_type)
            route[slots] = buckets + 1
            yield pa.record_batch(
                {"home": [block_id], "bucket": [_ROUTE_KIND], "data": [route.tobytes()]}
            )

    def answer(self, packed: pa.Table) -> pa.Table:
        """Sort one bucket and return each packed row with its records replaced by ranks or tie flags."""
        record_kinds, offsets = unpack_bytes(packed["kinds"].combine_chunks())
        records = _concat_binary_column(packed["data"]).reshape(-1, self.order.width)
        indices_by_kind = [
            np.flatnonzero(record_kinds == kind) for kind in range(self.order.n_kinds)
        ]
        ranks = np.empty(len(records), np.int64)
        ranks[np.concatenate(indices_by_kind)] = self._merged_ranks(
            [records.take(idx, axis=0) for idx in indices_by_kind]
        )
        bucket = packed["bucket"][0].as_py()
        if self.ties_only:
            boundaries = self.splitters[max(bucket - 1, 0) : bucket + 1]
            results = (
                _flag_ties(ranks)
                | (len(boundaries) == 2 and np.array_equal(*boundaries))
            )[:, None]
        elif ranks.max() < self.capacity:
            results = (
                (bucket * self.capacity + ranks)
                .astype(">u8")[:, None]
                .view(np.uint8)[:, -self.rank_width :]
            )
        else:
            raise OverflowError("a bucket has outgrown its ranks")
        data = pack_bytes(results.ravel(), offsets * results.shape[1])
        return pa.table(
            {"home": packed["home"], "bucket": packed["bucket"], "data": data}
        )

    def _is_hot(self) -> np.ndarray:
        is_hot = np.zeros(len(self.splitters) + 1, bool)
        is_hot[1:-1] = (self.splitters[1:] == self.splitters[:-1]).all(axis=1)
        return is_hot

    def _assigned(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's id, slots, records and bucket assignments, with the arrays ordered by kind."""
        boundaries_by_kind = [
            _to_byte_strings(self.order.keys(self.splitters, 0, kind))
            for kind in range(self.order.n_kinds)
        ]
        is_hot = self._is_hot()

        def assign_buckets(records: np.ndarray, kind: int) -> np.ndarray:
            keys = _to_byte_strings(self.order.keys(records, kind, 0))
            boundaries = boundaries_by_kind[kind]
            buckets = np.searchsorted(boundaries, keys, side="right")
            after_hot = np.flatnonzero(is_hot[buckets - 1])
            buckets[after_hot] -= boundaries[buckets[after_hot] - 1] == keys[after_hot]
            return buckets.astype(self.route_type)

        for block_id, block in _iter_blocks(batches):
            assignments = [
                (*group, assign_buckets(group[1], kind))
                for kind, group in enumerate(self.order.records(block))
            ]
            yield block_id, *map(np.concatenate, zip(*assignments, strict=True))

    def _merged_ranks(self, kinds: list[np.ndarray]) -> np.ndarray:
        """Rank each record across all kinds by summing the number of smaller distinct records of each kind."""
        factorized = [
            _distinct(self.order.keys(records, kind, kind))
            for kind, records in enumerate(kinds)
        ]
        distinct = [
            records.take(unique_idx, axis=0)
            for records, (unique_idx, _) in zip(kinds, factorized, strict=True)
        ]
        ranks = []
        for kind, (unique_idx, dense_ranks) in enumerate(factorized):
            n_smaller = np.arange(len(unique_idx))
            for other_kind in set(range(len(kinds))) - {kind}:
                other_keys = _to_byte_strings(
                    self.order.keys(distinct[other_kind], other_kind, kind)
                )
                n_smaller += np.searchsorted(
                    other_keys,
                    _to_byte_strings(self.order.keys(distinct[kind], kind, other_kind)),
                )
            ranks.append(n_smaller[dense_ranks])
        return np.concatenate(ranks)


def _sample_records(
    order: RecordOrder, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, block in _iter_blocks(batches):
        _, records = order.records(block)[0]
        sampled = records[np.random.default_rng(block_id).random(len(records)) < rate]
        yield pa.record_batch(
            {
                "record": pack_bytes(
                    sampled.ravel(), np.arange(len(sampled) + 1) * order.width
                )
            }
        )


def _fill_block_slots(
    block: pa.Table, answers: pa.Table, name: str, n_kinds: int, route_type: np.dtype
) -> pa.Table:
    """Scatter results into the block's slots in the order the records were packed: by bucket, kind and slot."""
    parts = answers.sort_by("bucket")["data"]
    route = _concat_binary_column(parts[:1]).view(route_type)
    data = _concat_binary_column(parts[1:])
    slots = np.concatenate(
        [
            kind + n_kinds * np.flatnonzero(route[kind::n_kinds])
            for kind in range(n_kinds)
        ]
    )
    slots = slots[np.argsort(route[slots], kind="stable")]
    slot_dtype = np.dtype((np.void, len(data) // len(slots)))
    column = np.zeros(len(route), slot_dtype)
    column[slots] = data.view(slot_dtype)
    return block.append_column(name, pa.array([column.tobytes()]))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for row in range(len(batch)):
            columns = {name: batch[name][row] for name in batch.column_names}
            block_id = columns.pop("block").as_py()
            yield block_id, {
                name: np.frombuffer(value.as_buffer(), np.uint8)
                for name, value in columns.items()
            }


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct key, in ascending key order, and the dense rank of every row."""
    # Presort by the first 8 bytes: integers sort much faster than strings, and leave the stable sort little to do.
    prefix_order = np.argsort(
        _to_byte_strings(keys).astype("S8").view(">u8").astype(np.uint64)
    )
    strings = _to_byte_strings(keys)[prefix_order]
    refined_order = np.argsort(strings, kind="stable")
    order = prefix_order[refined_order]
    offsets = find_run_offsets(strings[refined_order])
    dense_ranks = np.empty(len(keys), np.int64)
    dense_ranks[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return order[offsets[:-1]], dense_ranks


def _flag_ties(ranks: np.ndarray) -> np.ndarray:
    order = np.argsort(ranks)
    tie_idx = np.flatnonzero(ranks[order[1:]] == ranks[order[:-1]])
    is_tied = np.zeros(len(ranks), bool)
    is_tied[order[tie_idx]] = is_tied[order[tie_idx + 1]] = True
    return is_tied


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def _concat_binary_column(column: pa.ChunkedArray) -> np.ndarray:
    return unpack_bytes(column.combine_chunks())[0]
