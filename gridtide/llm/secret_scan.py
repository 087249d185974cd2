"""Secret detection in text, using a single combined automaton for all rules."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from gridtide.llm.arrays import pack_lists, pack_struct, unpack_bytes
from gridtide.llm.automata import IDLE_STATE, RESET_BYTE, compile_patterns
from gridtide.llm.texts import apply_sliced_udf, text_bytes


class SecretRule(NamedTuple):
    """A detection rule: the prefix pattern ``lead`` followed by a ``value`` of at least ``min_length`` bytes.

    Prefer ``min_length`` to a counted quantifier, which multiplies the states of the combined automaton.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.value})"


# Rules for common credential formats.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule(
        "private_key", "-----BEGIN (RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----"
    ),
    SecretRule(
        "service_token", "[A-Za-z0-9-]+", 20, lead="gh[opsru]_|xox[abprs]-|sk_live_"
    ),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 30),
)


def find_secrets(
    text: Column | str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> Column:
    """Return the secrets in a text as an array of (kind, start, end), sorted by start and then by rule order.

    Spans cover both prefix and value, and use zero-based, end-exclusive code point offsets. Each rule produces
    non-overlapping, leftmost-longest matches. A match whose value is too short is dropped, and its text is not
    searched again for that rule. Spans from different rules may overlap.

    The bytes are scanned once regardless of the number of rules; only the few bytes around a match are
    rescanned. Null or empty text returns an empty array. No shuffle is required.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return apply_sliced_udf(
        _get_scanner(tuple(rules)).scan, return_type, text_bytes(make_valid_utf8(text))
    )


class SecretScanner:
    """Compiles secret rules into automata and scans texts with them."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.combined = compile_patterns(
            [rule.pattern for rule in rules], anywhere=True
        )
        self._wholes = [
            compile_patterns([rule.pattern], anywhere=False) for rule in rules
        ]
        self._leads = [
            compile_patterns([rule.lead] if rule.lead else [], anywhere=False)
            for rule in rules
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of secret spans for each text."""
        data, offsets = unpack_bytes(texts)
        data = np.insert(data, offsets, RESET_BYTE)
        offsets = offsets + np.arange(1, len(offsets) + 1)
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )

        # Convert byte offsets to code point offsets by subtracting UTF-8 continuation bytes.
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
        text_start, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts, starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        spans = pack_struct(kind=kinds, start=start - text_start, end=end - text_start)
        return pack_lists(spans, np.searchsorted(starts, offsets))

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, rule index, end) for each match, using byte offsets.

        The combined automaton only reports where a match ends. Its start lies after the preceding idle state.
        """
        states = self.combined.run(data)
        hits = np.flatnonzero((self.combined.accepts != 0).take(states))
        if not len(hits):
            return
        idle_positions = np.flatnonzero(states == IDLE_STATE)
        starts = idle_positions[np.searchsorted(idle_positions, hits) - 1] + 1
        rule_masks = self.combined.accepts[states[hits]]
        for rule_idx in range(len(self.rules)):
            is_match = rule_masks >> rule_idx & 1 == 1
            for start, last_hit in dict(
                zip(starts[is_match].tolist(), hits[is_match].tolist(), strict=True)
            ).items():
                yield from self._resolve(rule_idx, data, start, last_hit + 1)

    def _resolve(
        self, rule_idx: int, data: np.ndarray, start: int, stop: int
    ) -> Iterator[tuple[int, int, int]]:
        while start < stop:
            end = self._wholes[rule_idx].longest_match(data, start, stop)
            if end is None:
                start += 1
                continue
            value_start = self._leads[rule_idx].longest_match(data, start, end) or start
            if end - value_start >= self.rules[rule_idx].min_length:
                yield start, rule_idx, end
            start = end


_get_scanner = lru_cache(maxsize=8)(SecretScanner)
