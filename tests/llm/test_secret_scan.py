"""Tests for secret scanning. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from crestcast.llm.automata import infer_automaton, log_likelihood

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]
HEX = "0123456789abcdef"
CAPITALS = string.ascii_uppercase + string.digits


def compute_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(findings_df):
    return [
        (row.doc_id, [tuple(span)[:3] for span in row.spans])
        for row in findings_df.collect()
    ]


def generate_random_string(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    rng = random.Random(0)
    keys = [f"KEY-{generate_random_string(rng, HEX, 20)}" for _ in range(400)]
    prefix_tree = Counter(
        (key[:n], key[n : n + 1]) for key in keys[:300] for n in range(len(key) + 1)
    )
    automaton = infer_automaton((*edge, count) for edge, count in prefix_tree.items())

    assert 5 <= len(automaton) <= 8
    for state in automaton:
        assert sum(
            math.exp(log_prob) for _, log_prob in state.values()
        ) == pytest.approx(1)
    assert all(
        log_likelihood(automaton, key) > -20 * math.log(16) - 8 for key in keys[300:]
    )
    assert all(
        log_likelihood(automaton, invalid_key) == -math.inf
        for invalid_key in (keys[0][4:], "KEY-zz")
    )
