"""Compile byte-level regular expressions into minimal deterministic finite automata (DFAs) with transition tables."""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# The state in which no match is in progress.
IDLE_STATE = 0
# This byte never occurs in valid UTF-8. No pattern matches it, so it always transitions to IDLE_STATE.
RESET_BYTE = 0xFF

MAX_PATTERNS = 62
MAX_STATES = 50_000
_LANE_SIZE = 256


class Automaton(NamedTuple):
    """A DFA over byte equivalence classes.

    ``transitions[state, classes[byte]]`` is the next state. Bit i of ``accepts[state]`` is set if the state
    accepts pattern i.
    """

    classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that run speculatively from the start state in vectorised steps. If the
        previous lane ends in a different state, the leading states are recomputed until the two runs converge.
        """
        n_classes = self.transitions.shape[1]
        table = self.transitions.ravel()
        classes = self.classes.take(
            np.pad(data, (0, -len(data) % _LANE_SIZE), constant_values=RESET_BYTE)
        )
        classes_by_step = np.ascontiguousarray(classes.reshape(-1, _LANE_SIZE).T)
        states_by_step = np.empty(classes_by_step.shape, np.int32)
        lane_states = np.full(classes_by_step.shape[1], self.start, np.int32)
        for step, symbols in enumerate(classes_by_step):
            lane_states = states_by_step[step] = table.take(
                lane_states * n_classes + symbols
            )
        states = states_by_step.T.ravel()

        states_view = states.data
        symbols = classes.data
        table_view = table.data
        for position in (
            (np.flatnonzero(lane_states[:-1] != self.start) + 1) * _LANE_SIZE
        ).tolist():
            while position < len(states_view):
                state = table_view[
                    states_view[position - 1] * n_classes + symbols[position]
                ]
                if state == states_view[position]:
                    break
                states_view[position] = state
                position += 1
        return states[: len(data)]

    def longest_match(self, data: np.ndarray, start: int, stop: int) -> int | None:
        """Return the end offset of the longest match beginning at ``start``, or None if there is no match."""
        classes = self.classes.data
        transitions = self.transitions.data
        accepts = self.accepts.data
        state, match_end = self.start, None
        for position, byte in enumerate(data.data[start:stop], start + 1):
            state = transitions[state, classes[byte]]
            if state == IDLE_STATE:
                break
            if accepts[state]:
                match_end = position
        return match_end


def compile_patterns(patterns: Sequence[str], *, anywhere: bool) -> Automaton:
    """Compile all patterns into one minimal DFA. Matches are anchored at the first byte unless ``anywhere`` is set.

    Patterns use Python regex syntax and are matched as bytes. Anchors, lookarounds, backreferences and lazy
    quantifiers are rejected, as are patterns that match the empty string.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"an automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _GlushkovNfa()
    parse_trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    fragments = [nfa.sequence(tree, tree.state.flags) for tree in parse_trees]
    if any(fragment.optional for fragment in fragments):
        raise ValueError("a pattern matches the empty string")
    return _minimise(_determinise(nfa, fragments, anywhere))


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and the bitsets of its first and last positions."""

    optional: bool
    first: int
    last: int


class _GlushkovNfa:
    """A Glushkov NFA with one state per byte predicate in the patterns, and a follow set for each state."""

    def __init__(self):
        self.tests: list[list[bool]] = []
        self.follow: list[int] = []

    def add(self, byte_mask: list[bool]) -> int:
        self.tests.append(byte_mask)
        self.follow.append(0)
        return 1 << len(self.tests) - 1

    def link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follow[position] |= targets

    def sequence(self, tree: _parser.SubPattern, flags: int) -> _Fragment:
        return self._chain([self._fragment(node, flags) for node in tree])

    def _chain(self, parts: list[_Fragment]) -> _Fragment:
        combined = _Fragment(True, 0, 0)
        for part in parts:
            self.link(combined.last, part.first)
            first = combined.first | part.first * combined.optional
            last = part.last | combined.last * part.optional
            combined = _Fragment(combined.optional and part.optional, first, last)
        return combined

    def _fragment(self, node: tuple, flags: int) -> _Fragment:
        match str(node[0]), node[1]:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags & (re.I | re.S)
                )
                position = self.add(
                    [
                        byte != RESET_BYTE and bool(byte_regex.match(bytes([byte])))
                        for byte in range(256)
                    ]
                )
                return _Fragment(False, position, position)
            case "SUBPATTERN", (_, added_flags, removed_flags, body):
                return self.sequence(body, (flags | added_flags) & ~removed_flags)
            case "BRANCH", (_, alternatives):
                parts = [
                    self.sequence(alternative, flags) for alternative in alternatives
                ]
                return _Fragment(
                    *(
                        reduce(or_, field_values)
                        for field_values in zip(*parts, strict=True)
                    )
                )
            case "MAX_REPEAT", (min_repeats, max_repeats, body):
                is_unbounded = max_repeats == _parser.MAXREPEAT
                parts = [
                    self.sequence(body, flags)
                    for _ in range(max(min_repeats, 1) if is_unbounded else max_repeats)
                ]
                if is_unbounded:
                    self.link(parts[-1].last, parts[-1].first)
                return self._chain(
                    parts[:min_repeats]
                    + [part._replace(optional=True) for part in parts[min_repeats:]]
                )
        raise ValueError(f"a finite automaton cannot do {node[0]}")


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        highest_bit = bitset.bit_length() - 1
        yield highest_bit
        bitset ^= 1 << highest_bit


def _determinise(
    nfa: _GlushkovNfa, fragments: list[_Fragment], anywhere: bool
) -> Automaton:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    first = reduce(or_, (fragment.first for fragment in fragments), 0)
    nfa_start = nfa.add([False] * 256)
    nfa.link(nfa_start, first)
    class_signatures, classes = np.unique(
        np.array(nfa.tests).T, axis=0, return_inverse=True
    )
    class_masks = [
        sum(1 << position for position in np.flatnonzero(row).tolist())
        for row in class_signatures
    ]

    subsets = [0] if anywhere else [0, nfa_start]
    state_ids = {subset: state_id for state_id, subset in enumerate(subsets)}
    start, transitions = len(subsets) - 1, []
    for subset in subsets:
        reachable = reduce(
            or_,
            (nfa.follow[position] for position in _iter_set_bits(subset)),
            first * anywhere,
        )
        for target in dict.fromkeys(reachable & mask for mask in class_masks):
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
        transitions.append([state_ids[reachable & mask] for mask in class_masks])
    accepts = [
        sum(
            1 << bit for bit, fragment in enumerate(fragments) if subset & fragment.last
        )
        for subset in subsets
    ]
    return Automaton(
        classes.astype(np.uint8),
        np.array(transitions, np.int32),
        np.array(accepts, np.int64),
        start,
    )


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm: partition states by accepted patterns and transitions until stable."""
    classes, transitions, accepts, start = automaton
    # Keep IDLE_STATE alone in block 0, because scans rely on it meaning that no match is in progress.
    blocks, n_blocks = np.append(-1, accepts[1:]), 0
    while True:
        block_ids = {}
        signatures = np.column_stack([blocks, blocks[transitions]])
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == n_blocks:
            representatives = np.unique(blocks, return_index=True)[1]
            return Automaton(
                classes,
                blocks[transitions[representatives]],
                accepts[representatives],
                int(blocks[start]),
            )
        n_blocks = len(block_ids)
