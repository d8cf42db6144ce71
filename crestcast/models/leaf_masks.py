"""Vectorized leaf lookup for a batch of days and candidate hours, using bitmasks.

Each (hour, day) pair is one bit of a mask, which avoids per-row tree traversal. Each distinct split
is evaluated once for all trees that share it, and a node then routes 64 pairs to its children in a
single bitwise operation. The branches taken at each level form the bits of the leaf index.

Days are always the last axis, so every operation, including sums over hours, runs on contiguous
memory.
"""

from collections.abc import Iterator

import numpy as np

from crestcast.models.candidates import HOUR_FEATURES, INPUT_SOURCES, MISSING
from crestcast.models.forest import Forest
from crestcast.operators.features import FEATURES

# The cost of bitmask evaluation doubles with each level, while traversal cost grows linearly.
MAX_DEPTH = 6

# Approximate number of (tree, hour, day) cells per chunk, sized to fit in the CPU cache.
_CHUNK_CELLS = 1 << 17


class LeafMasks:
    """Bitmask evaluator for trees padded to a uniform depth with splits that always go left.

    ``nodes`` maps (tree, leaf index) to the corresponding node in the forest.
    """

    def __init__(self, forest: Forest, n_trees: int):
        is_split = forest.children != np.arange(len(forest.children))
        nodes, levels = forest.roots[None, :n_trees], []
        for _ in range(max(1, forest.depths[:n_trees].max())):
            levels.append(nodes)
            nodes = np.vstack(
                [forest.children[nodes], forest.children[nodes] + is_split[nodes]]
            )
        self.nodes = np.ascontiguousarray(nodes.T)

        used_nodes = np.unique(np.vstack(levels))
        used_nodes = used_nodes[is_split[used_nodes]]
        split_ids = np.zeros(len(is_split), np.intp)
        self._splits, self._n_splits = {}, 1
        for column in np.unique(forest.features[used_nodes]).tolist():
            column_nodes = used_nodes[forest.features[used_nodes] == column]
            thresholds, ranks = np.unique(
                forest.thresholds[column_nodes], return_inverse=True
            )
            split_ids[column_nodes] = self._n_splits + ranks
            start = self._n_splits
            self._n_splits = self._n_splits + len(thresholds)
            self._splits[column] = slice(start, self._n_splits), thresholds
        self._levels = [split_ids[level] for level in levels]

    def lookup(
        self, node_values: np.ndarray, features: np.ndarray, hours: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Look up ``node_values`` at the leaves reached, as one (hours, days) array per tree."""
        leaf_values = node_values[self.nodes]
        split_masks = self._decide(features, hours)
        chunk_size = max(1, _CHUNK_CELLS // max(1, len(features) * len(hours)))
        for trees in (
            slice(start, start + chunk_size)
            for start in range(0, len(leaf_values), chunk_size)
        ):
            leaf_indices = self._leaf_numbers(split_masks, trees)[..., : len(features)]
            for values, indices in zip(leaf_values[trees], leaf_indices):
                yield values.take(indices, mode="clip")

    def _decide(self, features: np.ndarray, hours: np.ndarray) -> np.ndarray:
        """Return (splits, hours, words) bitmasks marking the days that go right at each split."""
        split_masks = np.zeros(
            (self._n_splits, len(hours), _n_words(len(features))), np.uint64
        )
        filled_features = np.where(np.isnan(features.T), MISSING, features.T)
        for column in self._splits.keys() & range(len(FEATURES)):
            splits, thresholds = self._splits[column]
            split_masks[splits] = _pack_bits(
                filled_features[column] > thresholds[:, None]
            )[:, None]
        for column, values, day_masks in _hour_inputs(features, hours):
            if column in self._splits:
                splits, thresholds = self._splits[column]
                split_masks[splits] = _above_threshold_masks(
                    thresholds, values, day_masks
                )
        return split_masks

    def _leaf_numbers(self, split_masks: np.ndarray, trees: slice) -> np.ndarray:
        """Return (trees, hours, days) leaf indices. The root branch is the least significant bit."""
        last_level = self._levels[-1][:, trees]
        node_masks = np.empty((*last_level.shape, *split_masks.shape[1:]), np.uint64)
        branch_masks = []
        node_masks[0] = ~np.uint64(0)
        for level in self._levels:
            width = len(level)
            right_masks = split_masks.take(level[:, trees], axis=0)
            right_masks &= node_masks[:width]
            branch_masks.append(
                np.bitwise_or.reduce(right_masks, axis=0).view(np.uint8)
            )
            if width < len(last_level):
                node_masks[:width] ^= right_masks
                node_masks[width : 2 * width] = right_masks
        leaf_indices = np.unpackbits(branch_masks.pop())
        for branch_mask in reversed(branch_masks):
            leaf_indices += leaf_indices
            leaf_indices |= np.unpackbits(branch_mask)
        return leaf_indices.reshape(*node_masks.shape[1:3], -1)


def _hour_inputs(
    features: np.ndarray, hours: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the model inputs derived from the candidate hour and at most one feature.

    Each item contains the column index, the input values with shape (hours, distinct feature
    values), and a bitmask of the matching days for each distinct value.
    """
    for column, name in enumerate(HOUR_FEATURES, len(FEATURES)):
        unique_values, codes = np.unique(
            features[:, FEATURES.index(name)], return_inverse=True
        )
        unique_codes = np.arange(
            len(unique_values), dtype=np.min_scalar_type(len(unique_values))
        )
        day_masks = _pack_bits(
            codes.astype(unique_codes.dtype) == unique_codes[:, None]
        )
        differences = hours[:, None] - unique_values
        for offset, values in (
            (0, differences),
            (len(HOUR_FEATURES), np.abs(differences)),
        ):
            yield column + offset, np.where(
                np.isnan(values), MISSING, values
            ), day_masks
    yield INPUT_SOURCES.index(None), hours[:, None], _pack_bits(
        np.ones((1, len(features)), bool)
    )


def _above_threshold_masks(
    thresholds: np.ndarray, values: np.ndarray, day_masks: np.ndarray
) -> np.ndarray:
    """Return (thresholds, hours, words) bitmasks of the days whose value exceeds each threshold."""
    top_k_masks = np.zeros(
        (values.shape[1] + 1, len(values), day_masks.shape[1]), np.uint64
    )
    np.bitwise_or.accumulate(day_masks[np.argsort(-values).T], out=top_k_masks[1:])
    n_above = (values > thresholds[:, None, None]).sum(axis=2)
    return top_k_masks[n_above, np.arange(len(values))]


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack a (rows, days) boolean array into a (rows, words) uint64 array."""
    words = np.zeros((len(flags), _n_words(flags.shape[1])), np.uint64)
    packed = np.packbits(flags, axis=1)
    words.view(np.uint8)[:, : packed.shape[1]] = packed
    return words


def _n_words(n_days: int) -> int:
    return -(-n_days // 64)
