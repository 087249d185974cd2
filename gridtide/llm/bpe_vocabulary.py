"""A byte-level BPE vocabulary that encodes words speculatively and then verifies the result.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is (Berglund and van der
Merwe, 2023). A candidate encoding can therefore be checked pairwise, and only words that fail need full BPE.
"""

import heapq
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from gridtide.llm.arrays import get_parent_indices, concat_ranges, unpack_bytes

_NONE = -1
# Longer words are tokenized in chunks of this many bytes, so that one word cannot stall the whole batch.
_CHUNK_SIZE = 64


class Vocabulary:
    """The tokens and merge rules of a tokenizer file, with arrays indexed by token id."""

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added_tokens: dict[bytes, int],
    ):
        self.added = added_tokens
        id_to_token = {
            token_id: token for token, token_id in (tokens | added_tokens).items()
        }
        self.token_bytes = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        self._byte_ids = [tokens[bytes([byte])] for byte in range(256)]

        triples = [
            (tokens[left], tokens[right], tokens[left + right])
            for left, right in merges
        ]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        self._size = len(self.token_bytes)
        self._rank, self._left, self._right = np.full((3, self._size), _NONE)
        self._rank[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merged)),
            left,
            right,
        )
        if (
            len(set(merged)) < len(merged)
            or (
                np.maximum(self._rank[left], self._rank[right]) >= self._rank[merged]
            ).any()
        ):
            raise ValueError("each merge has to make a new token from earlier ones")
        self._merges = pd.Index(left * self._size + right)
        self._rank_of_pair = {
            pair: rank for rank, pair in enumerate(self._merges.tolist())
        }
        self._made = merged.tolist()
        self._build_trie([*self._byte_ids, *self._reachable(merged).tolist()])

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE from a ``tokenizers`` JSON file. Other tokenizer types are rejected."""
        spec = json.loads(Path(path).read_text("utf-8"))
        _validate_tokenizer_spec(spec)
        # The file stores printable bytes as is and maps the rest to consecutive code points from U+0100.
        escaped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        byte_decoder = {0x100 + i: byte for i, byte in enumerate(escaped_bytes)}

        def decode_token(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {
            decode_token(token): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in added_tokens
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        merges = [(decode_token(left), decode_token(right)) for left, right in pairs]
        return cls(
            tokens,
            merges,
            {token.encode(): token_id for token, token_id in added_tokens.items()},
        )

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize a batch of words by greedy longest match. Return the token ids and per-word offsets."""
        data, offsets = unpack_bytes(words)
        n_chunks = -(-np.diff(offsets) // _CHUNK_SIZE)
        word_indices = get_parent_indices(n_chunks)
        starts = offsets[word_indices] + _CHUNK_SIZE * concat_ranges(0, n_chunks)
        stops = np.minimum(starts + _CHUNK_SIZE, offsets[word_indices + 1])
        token_at = np.full(len(data), _NONE, np.int32)
        while len(starts):
            token_at[starts], starts = self._longest_tokens(data, starts, stops)
            starts, stops = starts[starts < stops], stops[starts < stops]
        token_starts = np.flatnonzero(token_at != _NONE)
        return token_at[token_starts], np.searchsorted(token_starts, offsets)

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return whether BPE preserves each token pair, optionally considering only merges below ``rank_limit``.

        The merges that produced the two tokens are undone in reverse order. A pair is incompatible if, at any
        step, the tokens at the boundary have a merge that takes priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = left.astype(np.int64)
        right = right.astype(np.int64)
        rank_limit = (
            np.full(len(left), len(self._merges)) if rank_limit is None else rank_limit
        )
        while len(pair_indices):
            boundary_rank = self._merges.get_indexer(left * self._size + right)
            has_conflict = (boundary_rank != _NONE) & (boundary_rank < rank_limit)
            is_compatible[pair_indices[has_conflict]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            left_is_later = left_rank > right_rank
            # Ties go to the leftmost merge, so a boundary merge precedes an equal-rank merge on its right.
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
            active = np.flatnonzero(~has_conflict & (right != _NONE))
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Encode a word with standard BPE: repeatedly merge the lowest-ranked pair, leftmost first on ties."""
        vocab_size = self._size
        get_rank = self._rank_of_pair.get
        tokens = [self._byte_ids[byte] for byte in word]
        length = len(tokens)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        ranks = (
            get_rank(tokens[pos] * vocab_size + tokens[pos + 1])
            for pos in range(length - 1)
        )
        heap = sorted(
            rank * length + pos for pos, rank in enumerate(ranks) if rank is not None
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), length)
            right_pos = next_pos[pos]
            if (
                right_pos == length
                or get_rank(tokens[pos] * vocab_size + tokens[right_pos]) != rank
            ):
                continue
            tokens[pos], tokens[right_pos] = self._made[rank], _NONE
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            if (
                before >= 0
                and (rank := get_rank(tokens[before] * vocab_size + tokens[pos]))
                is not None
            ):
                heapq.heappush(heap, rank * length + before)
            if (
                after < length
                and (rank := get_rank(tokens[pos] * vocab_size + tokens[after]))
                is not None
            ):
                heapq.heappush(heap, rank * length + pos)
        return [token for token in tokens if token != _NONE]

    def _reachable(self, merged: np.ndarray) -> np.ndarray:
        """Return the merged tokens that are the BPE encoding of their own bytes. Only these may be proposed."""
        is_reachable = np.ones(self._size, bool)
        is_reachable[merged] = self.compatible(
            self._left[merged], self._right[merged], self._rank[merged]
        )
        for token in merged:
            is_reachable[token] &= (
                is_reachable[self._left[token]] & is_reachable[self._right[token]]
            )
        return merged[is_reachable[merged]]

    def _build_trie(self, tokens: list[int]) -> None:
        """Build the token trie. Node 0 is the root, and edge i, keyed by parent and byte, leads to node i + 1."""
        edges, terminal_nodes = {}, []
        for token_bytes in self.token_bytes.take(tokens).to_pylist():
            node = 0
            for byte in token_bytes:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_of_node = np.full(len(edges) + 1, _NONE)
        self._token_of_node[terminal_nodes] = tokens

    def _longest_tokens(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        tokens = np.empty(len(starts), np.int32)
        ends = np.empty(len(starts), np.int64)
        queries = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        positions = starts
        while len(queries):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            positions = positions + 1
            node_tokens = self._token_of_node[nodes]
            matched = np.flatnonzero(node_tokens != _NONE)
            tokens[queries[matched]], ends[queries[matched]] = (
                node_tokens[matched],
                positions[matched],
            )
            active = np.flatnonzero((nodes > 0) & (positions < stops[queries]))
            queries = queries[active]
            nodes = nodes[active]
            positions = positions[active]
        return tokens, ends


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without a normaliser, prefix space or dropout"
        )
