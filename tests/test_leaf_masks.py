"""Test that bitmask batch scoring matches, without running, a traversal per day, hour and tree."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from crestcast.models.candidates import INPUT_SOURCES, build_candidate_inputs
from crestcast.models.classifier import HourClassifier
from crestcast.models.forest import Forest, ForestBuilder, Split, softmax
from crestcast.operators.features import FEATURES

HOURS = np.array([0, 3, 4, 9, 10, 23], np.int32)


def generate_random_case(n_days, depth=5, n_trees=12):
    """Return a model of unbalanced trees, features that often equal a threshold, and expected leaves."""
    rng = np.random.default_rng(depth)
    builder = ForestBuilder()
    for _ in range(n_trees + 2):
        tree, pending = builder.new_tree(), [[]]
        while pending:
            path = pending.pop()
            if len(path) == depth or rng.random() < 0.15:
                builder.add_leaf(tree, path, rng.normal())
            else:
                split = Split(
                    rng.integers(len(INPUT_SOURCES)), rng.integers(-10, 40) / 2
                )
                pending += [
                    [*path, (split, goes_right)] for goes_right in (False, True)
                ]
    features = rng.integers(0, 48, (n_days, len(FEATURES))) / 2
    features[rng.random(features.shape) < 0.05] = np.nan
    forest = builder.build()
    inputs = build_candidate_inputs(
        features.repeat(len(HOURS), axis=0), np.tile(HOURS, n_days)
    )
    leaves = np.hstack(
        [leaf_indices for _, leaf_indices in forest.leaves(inputs, np.arange(n_trees))]
    )
    return (
        HourClassifier(HOURS, True, forest, n_trees),
        features,
        leaves.reshape(n_trees, n_days, -1),
    )


def test_bitmask_leaves_match_tree_traversal(monkeypatch):
    model, features, leaves = generate_random_case(300)
    monkeypatch.delattr(Forest, "leaves")
    assert np.array_equal(model.leaves(features), leaves)


def test_large_batch_log_odds_are_exact(monkeypatch):
    model, features, leaves = generate_random_case(6000)
    monkeypatch.delattr(Forest, "leaves")
    assert np.array_equal(
        model.log_odds(features), model.forest.values[leaves].sum(axis=0)
    )


def test_staged_probabilities_do_not_drift_over_many_trees(monkeypatch):
    model, features, leaves = generate_random_case(100, n_trees=300)
    monkeypatch.delattr(Forest, "leaves")
    expected = [
        softmax(log_odds) for log_odds in model.forest.values[leaves].cumsum(axis=0)
    ]
    staged = dict(model.staged_probabilities(features))
    assert list(staged) == list(range(1, 301))
    np.testing.assert_allclose(list(staged.values()), expected, rtol=1e-11)


@pytest.mark.parametrize("depth", [0, 1, 4, 6, 7])
def test_scores_trees_of_any_tuned_depth(monkeypatch, depth):
    model, features, leaves = generate_random_case(200, depth)
    if depth <= 6:
        monkeypatch.delattr(Forest, "leaves")
    assert np.array_equal(model.leaves(features), leaves)


def test_scoring_memory_is_under_four_bytes_per_day_and_tree():
    model, features, _ = generate_random_case(1000, n_trees=400)
    small_model = replace(model, n_trees=200)

    def measure_peak_bytes(model):
        model.log_odds(features)
        tracemalloc.start()
        try:
            model.log_odds(features)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(model) - measure_peak_bytes(small_model) < 4 * len(
        features
    ) * (model.n_trees - small_model.n_trees)


@pytest.mark.parametrize("n_days", [1, 23, 24, 63, 64, 65, 1281])
def test_scores_batches_not_aligned_to_bitmask_word_size(n_days):
    model, features, leaves = generate_random_case(n_days)
    assert np.array_equal(model.leaves(features), leaves)
    assert np.array_equal(
        model.log_odds(features), model.forest.values[leaves].sum(axis=0)
    )
