"""A two-level pivot index that tasks use to assign points to Voronoi cells."""

from collections.abc import Iterator
from math import isqrt

import numpy as np

_CHUNK_ROWS = 1024


def compute_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


class PivotIndex:
    """An index over distinct, randomly ordered pivots, the first few of which act as group heads.

    Each pivot is grouped under its nearest head. A query point is compared with the heads first,
    then only with the pivots of groups that may fall within its search radius.
    """

    def __init__(self, pivots: np.ndarray):
        self._pivots = pivots
        self._heads = pivots[: isqrt(len(pivots))]
        chunks = np.split(pivots, range(_CHUNK_ROWS, len(pivots), _CHUNK_ROWS))
        head_ids = np.concatenate(
            [
                compute_squared_distances(chunk, self._heads).argmin(axis=1)
                for chunk in chunks
            ]
        )
        self._groups = [
            np.flatnonzero(head_ids == head_id) for head_id in range(len(self._heads))
        ]

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home cell, which is the index of its nearest pivot.

        The distance to the nearest group head is an upper bound for the search.
        """
        head_sq_dists = compute_squared_distances(points, self._heads)
        home_cells = head_sq_dists.argmin(axis=1)
        min_sq_dists = head_sq_dists.min(axis=1)
        for point_ids, pivot_ids in self._groups_within(
            points, np.sqrt(min_sq_dists.clip(min=0))
        ):
            group_sq_dists = compute_squared_distances(
                points[point_ids], self._pivots[pivot_ids]
            )
            is_closer = group_sq_dists.min(axis=1) < min_sq_dists[point_ids]
            home_cells[point_ids[is_closer]] = pivot_ids[
                group_sq_dists[is_closer].argmin(axis=1)
            ]
            min_sq_dists[point_ids[is_closer]] = group_sq_dists[is_closer].min(axis=1)
        return home_cells

    def radii_holding(self, points: np.ndarray, n_pivots: int) -> np.ndarray:
        """Return a radius per point that covers ``n_pivots`` pivots, or infinity if too few exist."""
        radii = np.full(len(points), np.inf)
        head_ids = compute_squared_distances(points, self._heads).argmin(axis=1)
        for head_id in np.unique(head_ids) if n_pivots <= len(self._pivots) else ():
            pivot_ids = (
                self._groups[head_id]
                if n_pivots <= len(self._groups[head_id])
                else slice(None)
            )
            sq_dists = compute_squared_distances(
                points[head_ids == head_id], self._pivots[pivot_ids]
            ).clip(min=0)
            radii[head_ids == head_id] = np.sqrt(
                np.partition(sq_dists, n_pivots - 1)[:, n_pivots - 1]
            )
        return radii

    def cells_in_reach(
        self, points: np.ndarray, home_cells: np.ndarray, radii: np.ndarray
    ) -> list:
        """List, per point, the other cells whose boundary with its home cell is within its radius."""
        bounds = np.linalg.norm(points - self._pivots[home_cells], axis=1) + 2 * radii
        candidate_cells = [[] for _ in points]
        for point_ids, pivot_ids in self._groups_within(points, bounds):
            boundary_dists = _compute_boundary_distances(
                points[point_ids],
                self._pivots[home_cells[point_ids]],
                self._pivots[pivot_ids],
            )
            is_candidate = (boundary_dists < radii[point_ids, None]) & (
                pivot_ids != home_cells[point_ids, None]
            )
            for row, column in zip(*np.nonzero(is_candidate)):
                candidate_cells[point_ids[row]].append(pivot_ids[column])
        return candidate_cells

    def _groups_within(
        self, points: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the point indices and pivot indices to compare for each candidate group.

        A point is included if one of the group's pivots may lie within its distance bound.
        """
        nearest_heads = self._heads[
            compute_squared_distances(points, self._heads).argmin(axis=1)
        ]
        is_candidate = (
            _compute_boundary_distances(points, nearest_heads, self._heads)
            <= bounds[:, None]
        )
        for pivot_ids, point_mask in zip(self._groups, is_candidate.T):
            if len(pivot_ids) and point_mask.any():
                yield np.flatnonzero(point_mask), pivot_ids


def _compute_boundary_distances(
    points: np.ndarray, home_pivots: np.ndarray, other_pivots: np.ndarray
) -> np.ndarray:
    """Compute each point's distance to the bisector between its home pivot and each other pivot."""
    sq_dist_diffs = (
        compute_squared_distances(points, other_pivots)
        - ((points - home_pivots) ** 2).sum(axis=1)[:, None]
    )
    return (
        sq_dist_diffs
        / (
            2
            * np.sqrt(
                compute_squared_distances(home_pivots, other_pivots).clip(min=1e-12)
            )
        )
        - 1e-9
    )
