"""Word shingling and exact Jaccard comparison for small groups of texts."""

from dataclasses import dataclass

import numpy as np

from crestcast.errors import InputError
from crestcast.llm.hashing import (
    hash_words,
    mark_duplicates_in_row,
    rolling_hashes,
    translate,
)
from crestcast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_LOWER_CASE = bytes(range(256)).lower()
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``min_percent`` percent.

    A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased. A shorter text
    forms a single shingle, and a text without words has no shingles and never matches.
    """

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise InputError(f"{self} is out of range")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts."""
        return 1 - self.min_percent / 100

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as 64-bit hashes."""
        words = hash_words(Ragged(translate(texts.values, _LOWER_CASE), texts.offsets))
        widths = np.minimum(words.lengths, self.shingle_words)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = rolling_hashes(words.values, starts, np.repeat(widths, counts))
        shingles = Ragged(hashes, lengths_to_offsets(counts))
        return shingles.where(~mark_duplicates_in_row(shingles))

    def first_linked(self, sets: Ragged) -> np.ndarray:
        """Return the lowest index in each set's connected component. Sets must be non-empty."""
        intersections = _pairwise_intersection_sizes(sets)
        sizes = sets.lengths
        adjacency = 100 * intersections >= self.min_percent * (
            sizes[:, None] + sizes - intersections
        )
        labels = np.arange(len(sets))
        while True:
            min_labels = np.where(adjacency, labels, labels[:, None]).min(
                axis=1, initial=len(sets)
            )
            if np.array_equal(min_labels, labels):
                return labels
            labels = min_labels[min_labels]


def _pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices in bounded chunks."""
    _, shingle_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_idx = np.flatnonzero(is_shared[shingle_ids])
    rows = sets.row_numbers()[shared_idx]
    columns = (is_shared.cumsum() - 1)[shingle_ids[shared_idx]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = is_shared.sum()
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((len(sets), min(chunk_size, n_columns - start)), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(intersections, sets.lengths)
    return intersections
