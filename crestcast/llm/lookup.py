"""Array-backed hash tables for vectorized lookups over a batch of texts."""

from collections.abc import Callable
from typing import Self

import numpy as np

from crestcast.llm.hashing import BASE, make_uint64_reader
from crestcast.llm.ragged import Ragged, Spans

MAX_KEY_BYTES = 23
MAX_CACHED_PIECES = 1 << 20


def pieces_to_keys(pieces: Spans) -> np.ndarray:
    """Pack each piece's bytes (at most ``MAX_KEY_BYTES``) and length into three uint64 values."""
    read = make_uint64_reader(pieces.data)
    lengths = pieces.lengths
    keys = np.zeros((len(pieces), 3), "<u8")
    keys[:, 0] = read(pieces.starts, lengths)
    keys[:, 2] = lengths << 56
    for limb in (1, 2):
        indices = np.flatnonzero(lengths > 8 * limb)
        keys[indices, limb] |= read(
            pieces.starts[indices] + 8 * limb, lengths[indices] - 8 * limb
        )
    return keys


def keys_to_pieces(keys: np.ndarray) -> Spans:
    """Unpack keys produced by :func:`pieces_to_keys`."""
    starts = np.arange(len(keys)) * (MAX_KEY_BYTES + 1)
    return Spans(
        keys.ravel().view(np.uint8), starts, starts + (keys[:, 2] >> 56).view(np.int64)
    )


class KeyTable:
    """An open-addressing hash table that maps distinct keys to consecutive indices from 0.

    Each key is a row of 64-bit integers. Keys are compared in full, so hash collisions affect
    performance but never correctness.
    """

    def __init__(self, capacity: int, width: int = 3):
        self.keys = np.zeros((max(capacity, 1), width), "<u8")
        self.size = 0
        self._bits = (4 * len(self.keys) - 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)

    @classmethod
    def of(
        cls, keys: np.ndarray, values: np.ndarray, absent: int
    ) -> tuple[Self, np.ndarray]:
        """Build a table from distinct keys, plus a value array indexed by :meth:`find` results."""
        table = cls(*keys.shape)
        values_by_index = np.full(len(keys) + 1, absent, values.dtype)
        values_by_index[table.find(keys, add=True)] = values
        return table, values_by_index

    def has_room(self, n_keys: int) -> bool:
        return self.size + n_keys <= len(self.keys)

    def clear(self) -> None:
        self.size = 0
        self._slots.fill(-1)

    def find(self, keys: np.ndarray, add: bool = False) -> np.ndarray:
        """Return each key's index, or -1 if missing. With ``add``, insert missing keys instead."""
        hashes = np.zeros(len(keys), np.uint64)
        for limb in keys.T:
            hashes = (hashes ^ hashes >> 32 ^ limb) * BASE
        slots = (hashes >> 64 - self._bits).view(np.int64)
        indices = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            found = self._slots.take(slots)
            if add and len(free := np.flatnonzero(found < 0)):
                claimed, first = np.unique(slots[free], return_index=True)
                self._slots[claimed] = np.arange(self.size, self.size + len(claimed))
                self.keys[self.size : self.size + len(claimed)] = keys[free[first]]
                self.size += len(claimed)
                found[free] = self._slots[slots[free]]
            indices[pending] = found
            is_mismatch = np.zeros(len(keys), bool)
            for limb in (self.keys.take(found, axis=0) != keys).T:
                is_mismatch |= limb
            collided = np.flatnonzero(is_mismatch & (found >= 0))
            pending = pending[collided]
            keys = keys[collided]
            slots = (slots[collided] + 1) % len(self._slots)
        return indices


class PieceCache:
    """A cache of ``encode`` results for short pieces that is cleared when full."""

    def __init__(
        self, encode: Callable[[Spans], Ragged], capacity: int = MAX_CACHED_PIECES
    ):
        self._encode = encode
        self._table = KeyTable(capacity)
        self._known = Ragged(np.empty(0, np.int32), np.zeros(capacity + 1, np.int64))

    def encode(self, pieces: Spans) -> Ragged:
        """Return one row of encoded values per piece."""
        if len(pieces) > len(self._table.keys) // 2:
            return self.encode(pieces[: len(pieces) // 2]) + self.encode(
                pieces[len(pieces) // 2 :]
            )
        if not self._table.has_room(len(pieces)):
            self._table.clear()
        is_long = pieces.lengths > MAX_KEY_BYTES
        short_indices = np.flatnonzero(~is_long)
        long_indices = np.flatnonzero(is_long)
        n_cached = self._table.size
        rows = np.empty(len(pieces), np.int64)
        rows[short_indices] = self._table.find(
            pieces_to_keys(pieces[short_indices]), add=True
        )
        self._store(
            n_cached, keys_to_pieces(self._table.keys[n_cached : self._table.size])
        )
        # Long pieces are stored after the cached entries and are only valid until the next call.
        rows[long_indices] = self._table.size + np.arange(len(long_indices))
        self._store(self._table.size, pieces[long_indices])
        return self._known.take(rows)

    def _store(self, first_row: int, pieces: Spans) -> None:
        encoded = self._encode(pieces)
        values = self._known.values
        offsets = self._known.offsets
        start, end = offsets[first_row] + encoded.offsets[[0, -1]]
        if end > len(values):
            values = np.concatenate(
                [values[:start], np.empty(end * 3 // 2 - start, np.int32)]
            )
        values[start:end] = encoded.values
        offsets[first_row : first_row + len(encoded) + 1] = start + encoded.offsets
        self._known = Ragged(values, offsets)
