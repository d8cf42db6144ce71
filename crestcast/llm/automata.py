"""Infer a probabilistic automaton from sample strings by merging prefix-tree states.

Implements ALERGIA (Carrasco and Oncina, 1994). Two states are merged if their next-symbol
distributions, and those of their successors, are indistinguishable under the Hoeffding bound.
In the red-blue terminology used here, red states are part of the final automaton and blue states
are candidates for merging.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

END_SYMBOL = ""

# Characters in the same class share probability mass to generalise from sparse samples.
CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)

_CHAR_TO_CLASS = {
    char: char_class for char_class in CHARACTER_CLASSES for char in char_class
}

# One transition table per state: symbol -> (next state, log probability). State 0 is the start.
Automaton = list[dict[str, tuple[int, float]]]


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(
    edges: Iterable[tuple[str, str, int]], alpha: float = 0.05
) -> Automaton:
    """Infer an automaton from prefix-tree edges ``(prefix, next character or END_SYMBOL, count)``.

    ``alpha`` is the significance level: the probability of rejecting a merge due to sampling noise.
    The most frequent blue state is processed first and merged into the most similar compatible
    red state, or promoted to red if there is none.
    """
    tree: dict[str, _State] = {"": _State()}
    for prefix, symbol, count in sorted(edges):
        tree[prefix].counts[symbol] = count
        if symbol != END_SYMBOL:
            tree[prefix].children[symbol] = tree[prefix + symbol] = _State()

    red_states = {tree[""]: 0}
    while blue_edges := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in parent.children.items()
        if child not in red_states
    ]:
        parent, symbol, child = max(blue_edges, key=lambda edge: edge[2].counts.total())
        if matches := [
            state for state in red_states if _are_states_compatible(state, child, alpha)
        ]:
            parent.children[symbol] = max(
                matches, key=lambda state: _score_state_merge(state, child)
            )
            _merge_states(parent.children[symbol], child)
        else:
            red_states[child] = len(red_states)
    return [
        {
            s: (red_states.get(state.children.get(s), 0), math.log(p))
            for s, p in _smoothed_probabilities(state).items()
        }
        for state in red_states
    ]


def log_likelihood(automaton: Automaton, text: str) -> float:
    """Return the log probability that the automaton emits ``text`` and terminates."""
    state, log_prob = 0, 0.0
    for symbol in [*text, END_SYMBOL]:
        if (transition := automaton[state].get(symbol)) is None:
            return -math.inf
        state = transition[0]
        log_prob = log_prob + transition[1]
    return log_prob


def _count_by_char_class(counts: Mapping[str, int]) -> Counter:
    totals = Counter()
    for symbol, count in counts.items():
        totals[_CHAR_TO_CLASS.get(symbol, symbol)] += count
    return totals


def _smoothed_probabilities(state: _State) -> dict[str, float]:
    """Smooth symbol probabilities with one pseudocount per class, preserving each class's mass."""
    n_total, probabilities = state.counts.total(), {}
    for char_class, n in _count_by_char_class(state.counts).items():
        for symbol in char_class or [END_SYMBOL]:
            conditional_prob = (state.counts[symbol] + 1 / max(len(char_class), 1)) / (
                n + 1
            )
            probabilities[symbol] = conditional_prob * n / n_total
    return probabilities


def _are_states_compatible(red: _State, blue: _State, alpha: float) -> bool:
    """Run the Hoeffding test per character and per class, as character counts can be sparse."""
    stack = [(red, blue)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = math.sqrt(math.log(2 / alpha) / 2) * (n**-0.5 + m**-0.5)
        if bound >= 1:
            continue
        for a, b in (
            (left.counts, right.counts),
            (_count_by_char_class(left.counts), _count_by_char_class(right.counts)),
        ):
            if any(
                abs(a[symbol] / n - b[symbol] / m) > bound
                for symbol in a.keys() | b.keys()
            ):
                return False
        stack += [
            (left.children[s], right.children[s])
            for s in right.children
            if s in left.children
        ]
    return True


def _score_state_merge(red: _State, blue: _State, depth: int = 3) -> tuple[int, int]:
    """Score a merge by the count of ``blue`` transitions that also exist in ``red``.

    Looks ahead ``depth`` steps. The total count of ``red`` is returned as a tie-breaker.
    """
    n_shared = sum(
        count for symbol, count in blue.counts.items() if symbol in red.counts
    )
    for symbol in blue.children.keys() & red.children.keys() if depth > 1 else ():
        n_shared += _score_state_merge(
            red.children[symbol], blue.children[symbol], depth - 1
        )[0]
    return n_shared, red.counts.total()


def _merge_states(red: _State, blue: _State) -> None:
    stack = [(red, blue)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))
