"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

import re
from functools import lru_cache, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import pre_tokenizers

from gridtide.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    pack_bytes,
    pack_lists,
    pack_struct,
    concat_ranges,
    unpack_bytes,
    unpack_lists,
)
from gridtide.llm.bpe_vocabulary import Vocabulary
from gridtide.llm.texts import decode_code_points, apply_sliced_udf, text_bytes

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes, each of which forms one word with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Limits of the per-task merge cache: the maximum number of words and the maximum word length in bytes.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 200_000, 64


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """Encode text as an array of integer token ids.

    All words in a batch are first tokenized by greedy longest match, and every adjacent token pair is validated.
    Only words that fail validation fall back to step-by-step BPE merging. No special tokens are inserted, but
    those that appear in the text are mapped to their ids. There is no truncation or padding. Null or empty text
    yields no tokens.

    ``tokenizer_file`` is read on the driver, and the tokenizer is shipped to the executors with the tasks.
    """
    return apply_sliced_udf(
        _load_tokenizer(tokenizer_file).encode,
        "array<int>",
        text_bytes(make_valid_utf8(text)),
    )


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array is treated as empty.
    """
    return apply_sliced_udf(
        _load_tokenizer(tokenizer_file).decode,
        "string",
        col(ids) if isinstance(ids, str) else ids,
    )


def round_trip(
    text: Column | str, tokenizer_file: str, *, packed: bool = False
) -> Column:
    """Return a struct of the token ``ids`` and their ``decoded`` text. ``packed`` ids are little-endian uint32.

    Equivalent to :func:`encode` followed by :func:`decode`, but uses one Python worker per task instead of two.
    """
    return_type = f"ids {'binary' if packed else 'array<int>'}, decoded string"
    round_trip_fn = partial(_load_tokenizer(tokenizer_file).round_trip, packed=packed)
    return apply_sliced_udf(
        round_trip_fn, return_type, text_bytes(make_valid_utf8(text))
    )


class Tokenizer:
    """A byte-level BPE tokenizer that encodes and decodes Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._added = re.compile(
            b"|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True)))
            or b"(?!)"
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._merged: dict[bytes, list[int]] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. The input must be valid UTF-8."""
        data, text_offsets = unpack_bytes(texts)
        word_offsets = self._split(data, text_offsets)
        words = pack_bytes(data, word_offsets).dictionary_encode()
        tokens, starts, sizes = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        ids = tokens[concat_ranges(starts[word_indices], sizes[word_indices])]
        return pack_lists(
            ids,
            sizes_to_offsets(sizes[word_indices])[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, list_offsets = unpack_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        in_vocabulary = (ids >= 0) & (ids < len(self.vocabulary.token_bytes))
        data, token_offsets = unpack_bytes(
            self.vocabulary.token_bytes.take(ids[in_vocabulary])
        )
        text_offsets = token_offsets[
            sizes_to_offsets(in_vocabulary)[list_offsets]
        ].tolist()
        return pa.array(
            [
                str(data[start:stop], "utf-8", "replace")
                for start, stop in pairwise(text_offsets)
            ],
            pa.string(),
        )

    def round_trip(self, texts: pa.Array, packed: bool) -> pa.Array:
        """Return the token ids of each text together with their decoded text."""
        id_lists = self.encode(texts)
        ids, offsets = unpack_lists(id_lists)
        output_ids = (
            pack_bytes(ids.to_numpy().astype("<u4"), offsets) if packed else id_lists
        )
        return pack_struct(ids=output_ids, decoded=self.decode(id_lists))

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        tokens, offsets = self.vocabulary.propose(words)
        starts, sizes = offsets[:-1], np.diff(offsets)
        word_indices = get_parent_indices(sizes)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        invalid_indices = word_indices[
            pair_starts[
                ~self.vocabulary.compatible(
                    tokens[pair_starts], tokens[pair_starts + 1]
                )
            ]
        ]
        added_indices = np.array(
            [words.index(token).as_py() for token in self.vocabulary.added], np.int64
        )
        fallback_indices = np.union1d(
            invalid_indices, added_indices[added_indices >= 0]
        )

        exact_ids = [
            self._exact(word)
            for word in words.take(fallback_indices).to_numpy(zero_copy_only=False)
        ]
        sizes[fallback_indices] = [len(ids) for ids in exact_ids]
        starts[fallback_indices] = (
            len(tokens) + sizes_to_offsets(sizes[fallback_indices])[:-1]
        )
        return (
            np.append(tokens, np.fromiter(chain.from_iterable(exact_ids), np.int32)),
            starts,
            sizes,
        )

    def _exact(self, word: bytes) -> list[int]:
        ids = self._merged.get(word)
        if ids is None:
            ids = (
                [self.vocabulary.added[word]]
                if word in self.vocabulary.added
                else self.vocabulary.merge(word)
            )
            if len(self._merged) < _REMEMBERED_WORDS and len(word) <= _REMEMBERED_BYTES:
                self._merged[word] = ids
        return ids

    def _split(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Pre-tokenize the texts and return the byte offsets of the words.

        A word is an added token, a contraction, or a run of one character class with an optional leading space.
        """
        code_points, char_offsets = decode_code_points(data)
        added_spans = [
            match.span()
            for text_span in pairwise(text_offsets.tolist())
            for match in self._added.finditer(data, *text_span)
        ]
        added_spans = np.searchsorted(
            char_offsets, np.array(added_spans, np.int64).reshape(-1, 2)
        )
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[np.searchsorted(char_offsets, text_offsets)] = (
            is_hard_boundary[added_spans]
        ) = True

        char_classes = self._kinds_of(code_points)
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~(
            is_last_space & (code_points[:-1] == ord(" "))
        )
        is_word_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_word_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return char_offsets[np.flatnonzero(is_word_start)]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point as letter, number, space or other.

        Unicode versions disagree on these classes, so each new character is probed with the library's pre-tokenizer.
        """
        pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNSEEN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        return self._kinds.take(code_points)


@lru_cache(maxsize=4)
def _load_tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer(Vocabulary.load(tokenizer_file))
