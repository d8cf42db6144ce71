"""Decision trees stored as flat arrays, used by both saved and newly trained models."""

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Approximate number of (tree, row) pairs per chunk, sized to fit in the CPU cache.
_CHUNK_CELLS = 1 << 15


class Split(NamedTuple):
    """A split that sends rows with ``feature`` above ``threshold`` to the right child.

    NaN values also go right if ``null_goes_up`` is set.
    """

    feature: int
    threshold: float
    null_goes_up: bool = False


@dataclass(frozen=True)
class Forest:
    """A tree ensemble storing each node's split, left child and value, and each tree's root and depth.

    The right child is stored directly after the left. A leaf is its own left child, so further
    traversal steps have no effect.
    """

    features: np.ndarray
    thresholds: np.ndarray
    null_goes_up: np.ndarray
    children: np.ndarray
    values: np.ndarray
    roots: np.ndarray
    depths: np.ndarray

    def leaves(
        self, rows: np.ndarray, trees: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and (trees, rows) leaf indices for each chunk of a feature matrix.

        Runs in O(rows * trees * depth), regardless of the number of leaves.
        """
        chunk_size = max(1, _CHUNK_CELLS // max(1, len(trees)))
        depth = self.depths[trees].max(initial=0)
        for start in range(0, len(rows), chunk_size):
            chunk = np.ascontiguousarray(rows[start : start + chunk_size])
            row_offsets = np.arange(len(chunk)) * rows.shape[1]
            has_nulls = np.isnan(chunk).any()
            nodes = np.repeat(self.roots[trees, None], len(chunk), axis=1)
            for _ in range(depth):
                values = chunk.take(self.features.take(nodes) + row_offsets)
                goes_right = values > self.thresholds.take(nodes)
                if has_nulls:
                    goes_right |= np.isnan(values) & self.null_goes_up.take(nodes)
                nodes = self.children.take(nodes) + goes_right
            yield slice(start, start + chunk_size), nodes

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the internal nodes and their tree indices level by level, starting at the roots."""
        nodes = self.roots
        trees = np.arange(len(self.roots))
        while (is_split := self.children[nodes] != nodes).any():
            nodes, trees = nodes[is_split], trees[is_split]
            yield nodes, trees
            left_children = self.children[nodes]
            nodes = np.append(left_children, left_children + 1)
            trees = np.tile(trees, 2)


class ForestBuilder:
    """Builds a forest from root-to-leaf paths of (split, branch direction) pairs."""

    def __init__(self):
        self._features = array("q")
        self._thresholds = array("d")
        self._null_goes_up = array("b")
        self._children = array("q")
        self._values = array("d")
        self._roots, self._depths = array("q"), array("q")

    def new_tree(self) -> int:
        """Add an empty tree and return its index. The tree predicts 0 until leaves are added."""
        self._roots.append(self._new_node())
        self._depths.append(0)
        return len(self._roots) - 1

    def add_leaf(
        self, tree: int, path: Sequence[tuple[Split, bool]], value: float
    ) -> bool:
        """Add ``value`` at the end of ``path``. Return False if an existing split conflicts."""
        node = self._roots[tree]
        for split, goes_right in path:
            if self._children[node] == node:
                (
                    self._features[node],
                    self._thresholds[node],
                    self._null_goes_up[node],
                ) = split
                self._children[node] = self._new_node()
                self._new_node()
            elif split != (
                self._features[node],
                self._thresholds[node],
                self._null_goes_up[node],
            ):
                return False
            node = self._children[node] + goes_right
        self._values[node] += value
        self._depths[tree] = max(self._depths[tree], len(path))
        return True

    def build(self) -> Forest:
        """Build the forest, propagating values on internal nodes down to their leaves."""
        forest = Forest(
            *map(np.array, (self._features, self._thresholds)),
            np.array(self._null_goes_up, bool),
            *map(np.array, (self._children, self._values, self._roots, self._depths)),
        )
        for nodes, _ in forest.levels():
            for child_offset in (0, 1):
                forest.values[forest.children[nodes] + child_offset] += forest.values[
                    nodes
                ]
        return forest

    def _new_node(self) -> int:
        self._features.append(0)
        self._thresholds.append(np.inf)
        self._null_goes_up.append(False)
        self._values.append(0.0)
        self._children.append(len(self._children))
        return self._children[-1]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert scores to probabilities with a row-wise softmax."""
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)
