"""Test the secret scanner against Python's regular expressions. All credentials here are fake."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.llm.automata import compile_patterns
from gridtide.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_utf8_array,
    with_colliding_columns,
)

FRAGMENTS = (
    "token",
    "PassWord",
    "passwd",
    "secret",
    "api_key",
    "APIKEY",
    "to\u212aen",
    "=",
    ":",
    " ",
    " = ",
    '"',
    "'",
    "\n",
    "abc",
    "abcdef",
    "0123456789ab",
    "AKIA",
    "ABCDEFGH",
    "é",
    "😀",
    ".",
    "ghp_",
    "xoxb-",
    "eyJ",
    ".eyJ",
    "-----",
    "-----BEGIN ",
    "RSA ",
    "PRIVATE KEY-----",
)


def find_spans_with_regex(text: str, rules=DEFAULT_RULES) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<value>{rule.value})", text, re.ASCII
        )
        if len(match["value"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def scan_texts(scanner: SecretScanner, texts: list[str]) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in scanner.scan(to_utf8_array(texts)).to_pylist()
    ]


def test_single_pass_scan_matches_regex_reference():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 300))) for _ in range(1500)
    ]
    expected = [find_spans_with_regex(text) for text in texts]
    assert {kind for spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert scan_texts(SecretScanner(DEFAULT_RULES), texts) == expected


def test_find_secrets_returns_expected_spans(spark):
    cases = {
        "é token = 'abcdef'": [("assign", 2, 17)],
        "token=abcde": [],
        "token=token: abcdefgh": [],
        "AKIA" + "A" * 15 + " AKIA" + "B" * 16: [("access", 20, 40)],
        "0" * 23 + "g" + "a" * 24: [("hex", 24, 48)],
        "a" * 24
        + "api_key:"
        + "f" * 24: [("hex", 0, 25), ("assign", 24, 56), ("hex", 32, 56)],
        "語 " * 600_000 + "SECRET=" + "x" * 100_000: [("assign", 1_200_000, 1_300_007)],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    docs_df = with_colliding_columns(
        documents(spark, [(None, text) for text in cases] * 2)
    )
    assert [row[0] for row in docs_df.select(find_secrets("text")).collect()] == list(
        cases.values()
    ) * 2
    assert documents(spark, []).select(find_secrets("text")).collect() == []


quantifiers = st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{2,}"])
patterns = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\w", "(?i:C)"]),
    lambda inner: st.one_of(
        st.tuples(inner, inner).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.tuples(inner, quantifiers).map(lambda pair: "({}){}".format(*pair)),
    ),
    max_leaves=4,
).filter(lambda pattern: not re.fullmatch(pattern, "") and len(pattern) < 30)


@settings(deadline=None, derandomize=True)
@given(st.lists(patterns, min_size=1, max_size=3), st.text("abc ", max_size=9))
def test_combined_automaton_accepts_at_every_match_end(regexes, text):
    automaton = compile_patterns(regexes, anywhere=True)
    accept_masks = automaton.accepts[
        automaton.run(np.frombuffer(text.encode(), np.uint8))
    ]
    for bit, regex in enumerate(regexes):
        is_match_end = [
            any(re.fullmatch(regex, text[start:end]) for start in range(end))
            for end in range(1, len(text) + 1)
        ]
        assert (accept_masks >> bit & 1).tolist() == is_match_end


def test_equivalent_states_are_merged():
    assert (
        len(compile_patterns(["(a|b)*abb|aabb|babb"], anywhere=False).transitions) == 5
    )


def test_supports_custom_rules():
    scanner = SecretScanner([SecretRule("pin", r"\d+", 4, lead="PIN ")])
    assert scan_texts(scanner, ["PIN 123 PIN 1234", "PIN ", "1234"]) == [
        [("pin", 8, 16)],
        [],
        [],
    ]


@pytest.mark.parametrize("pattern", ["a*", "^a", r"(a)\1", "a+?", "a(?=b)"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern], anywhere=True)
