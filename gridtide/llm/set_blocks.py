"""Executor-side steps of the Jaccard similarity join: set summaries, signatures and candidate verification."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridtide.llm.arrays import (
    sizes_to_offsets,
    pack_lists,
    pack_struct,
    concat_ranges,
    unpack_lists,
)
from gridtide.llm.segments import SizeBands, Shingles


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings: the shingle length in words and the size bands, which hold the threshold."""

    shingle_words: int
    bands: SizeBands

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return each text's digest, set size, minimum token and required equal segments per band (``needs``)."""
        shingles = Shingles(texts, self.shingle_words)
        sets = shingles.hashed()
        set_idx, band, min_equal = self.bands.stays(sets.sizes)
        requirements = pack_lists(
            pack_struct(slot=band, equal=min_equal),
            np.searchsorted(set_idx, np.arange(len(texts) + 1)),
        )
        digests = [
            hashlib.sha256(text).digest()
            for text in shingles.normal_texts().to_pylist()
        ]
        min_tokens = np.append(sets.tokens.view(np.int64), 0)[sets.bounds[:-1]]
        return pack_struct(
            digest=pa.array(digests, pa.binary()),
            n_shingles=sets.sizes,
            least=min_tokens,
            needs=requirements,
        )

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, band and signature of every segment."""
        segment_sigs, _ = self.bands.signatures(
            Shingles(texts, self.shingle_words).hashed(), deletions=False
        )
        return segment_sigs.owner, segment_sigs.band, segment_sigs.value.view(np.uint64)

    def entries(self, batch: pa.RecordBatch, deleted: bool) -> Iterator[pa.RecordBatch]:
        """Yield index entries for the segments, or for their one-token deletions if ``deleted`` is set.

        ``spare`` is the number of filter units a set can skip. It is null outside the set's primary band.
        """
        sets = Shingles(batch["text"], self.shingle_words).hashed()
        segment_sigs, deletion_sigs = self.bands.signatures(sets, deletions=deleted)
        set_idx, band, segment, signature = deletion_sigs if deleted else segment_sigs
        primary_band = self.bands.home(sets.sizes)
        slack = 2 * self.bands.n_segments[primary_band] - (
            self.bands.max_distance(sets.sizes, sets.sizes) + 1
        )
        slack = pa.array(slack[set_idx], mask=band != primary_band[set_idx])
        id_columns = {name: batch[name].take(set_idx) for name in ("node", "block")}
        yield pa.record_batch(
            id_columns | {"segment": segment, "spare": slack, "signature": signature}
        )

    def near_hub(self, group: pa.Table, percent: float) -> pa.Table:
        """Return a group's non-hub rows, with ``in_core`` marking those at least ``percent`` similar to the hub."""
        is_hub = group["is_hub"].to_numpy()
        sets = Shingles(group["text"].combine_chunks(), self.shingle_words).numbered()
        hub_idx = is_hub.argmax()
        is_shared = np.isin(
            sets.tokens,
            sets.tokens[sets.bounds[hub_idx] : sets.bounds[hub_idx + 1]],
            kind="table",
        )
        n_shared = np.add.reduceat(is_shared, sets.bounds[:-1], dtype=np.int64)
        in_core = pa.array(
            100 * n_shared >= percent * (sets.sizes + sets.sizes[hub_idx] - n_shared)
        )
        return (
            group.select(["node", "hub", "copies", "weight"])
            .append_column("in_core", in_core)
            .filter(~is_hub)
        )

    def verify(self, block: pa.Table) -> pa.Table:
        """Verify a block's candidate pairs and return one row per node that has a match.

        ``n_links`` counts the matching documents, and ``root`` is the smallest node in the connected component
        within this block.
        """
        is_indexed = block["lists"].is_null().to_numpy()
        block = block.take(np.argsort(~is_indexed, kind="stable"))
        nodes, node_indices = np.unique(block["node"].to_numpy(), return_inverse=True)
        copies = block["copies"].to_numpy()
        roots = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for probe, matches in self._links(block, node_indices, is_indexed.sum()):
            n_links[node_indices[probe]] += copies[matches].sum()
            n_links[node_indices[matches]] += copies[probe]
            roots_to_merge = np.unique(roots[node_indices[np.append(matches, probe)]])
            roots[np.isin(roots, roots_to_merge[1:])] = roots_to_merge[0]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    def _links(
        self, block: pa.Table, node_indices: np.ndarray, n_indexed: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row with the indexed rows it matches.

        Only rows that precede the probe in (size, node) order are considered, so no pair is reported twice.
        """
        shingles = Shingles(block["text"].combine_chunks(), self.shingle_words)
        segment_sigs, deletion_sigs = self.bands.signatures(
            shingles.hashed().head(n_indexed)
        )
        keys = np.append(segment_sigs.value, ~deletion_sigs.value)
        order = np.argsort(keys)
        keys, postings = (
            keys[order],
            np.append(segment_sigs.owner, deletion_sigs.owner)[order],
        )
        probe_keys, offsets = unpack_lists(block["lists"].combine_chunks())
        starts, ends = (
            np.searchsorted(keys, probe_keys.to_numpy(), side)
            for side in ("left", "right")
        )

        sets = shingles.numbered()
        percent = self.bands.percent
        sizes = sets.sizes
        rank = sizes * len(block) + node_indices
        in_probe = np.zeros(len(sets.tokens), bool)
        for probe in range(n_indexed, len(block)):
            key_slice = slice(offsets[probe], offsets[probe + 1])
            candidates = np.flatnonzero(
                np.bincount(
                    postings[
                        concat_ranges(
                            starts[key_slice], ends[key_slice] - starts[key_slice]
                        )
                    ]
                )
            )
            candidates = candidates[
                (rank[candidates] < rank[probe])
                & (100 * sizes[candidates] >= percent * sizes[probe])
            ]
            if not len(candidates):
                continue
            tokens = sets.tokens[sets.bounds[probe] : sets.bounds[probe + 1]]
            in_probe[tokens] = True
            is_shared = in_probe[
                sets.tokens[concat_ranges(sets.bounds[candidates], sizes[candidates])]
            ]
            in_probe[tokens] = False
            n_shared = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            yield probe, candidates[
                100 * n_shared
                >= percent * (sizes[candidates] + sizes[probe] - n_shared)
            ]
