"""Length-limited canonical Huffman coding for rows of token ids."""

from dataclasses import dataclass

import numpy as np

from crestcast.errors import InputError
from crestcast.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# A code must fit in four bytes at any of the eight bit offsets.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``.

    Uses package-merge (Larmore and Hirschberg, 1990). When counts tie, a later symbol never gets
    a longer code.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise InputError(
            f"{len(counts)} ids cannot be coded in at most {max_bits} bits"
        )
    order = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], packages])
        weight_order = np.argsort(weights, kind="stable")
        levels.append(weight_order < len(counts))
        packages = (
            weights[weight_order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        )
    lengths = np.zeros(len(counts), np.int64)
    n_items = max(2 * len(counts) - 2, 1)
    for is_symbol in reversed(levels):
        n_symbols = is_symbol[:n_items].sum()
        lengths[order[:n_symbols]] += 1
        n_items = 2 * (n_items - n_symbols)
    return lengths


@dataclass(frozen=True)
class EncodedRows:
    """Each row's bitstream, padded to a byte boundary, and the bit offset of each of its blocks."""

    payloads: Ragged
    checkpoints: Ragged


class CanonicalCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length, then id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_ids: int):
        order = np.lexsort([ids, lengths])
        ids = ids[order].astype(np.uint32)
        lengths = lengths[order].astype(np.int64)
        self._block_ids = block_ids
        self._max_bits = int(lengths.max(initial=1))
        n_slots = 1 << self._max_bits - lengths
        offsets = lengths_to_offsets(n_slots)

        # Encoding table, indexed by id: the code in the high bits and its length in the low bits.
        self._codes = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self._codes[ids] = offsets[:-1].view(
            np.uint64
        ) << 64 - self._max_bits | lengths.view("u8")
        # Decoding table, indexed by the next ``max_bits`` bits: the next id and its code length.
        self._table = np.zeros(1 << self._max_bits, np.uint32)
        self._table[: offsets[-1]] = np.repeat(
            ids << 5 | lengths.astype(np.uint32), n_slots
        )

    def encode(self, rows: Ragged) -> EncodedRows:
        """Encode rows of ids, most significant bit first. Every id must have a code length."""
        codes = self._codes.take(rows.values)
        bit_offsets = lengths_to_offsets((codes & 31).view(np.int64))
        row_bits = bit_offsets[rows.offsets]
        row_bytes = lengths_to_offsets((np.diff(row_bits) + 7) // 8)
        n_blocks, block_indices = self._blocks(rows.lengths)
        block_starts = (
            np.repeat(rows.offsets[:-1], n_blocks) + self._block_ids * block_indices
        )
        checkpoints = bit_offsets[block_starts] - np.repeat(row_bits[:-1], n_blocks)
        bit_offsets = bit_offsets[:-1] + np.repeat(
            8 * row_bytes[:-1] - row_bits[:-1], rows.lengths
        )

        # Add each code to the 32-bit word where it starts. Any overflow goes into the next word.
        word_pairs = np.zeros(row_bytes[-1] // 4 + 2, np.uint64)
        np.add.at(
            word_pairs,
            bit_offsets >> 5,
            codes >> 5 << 5 >> (bit_offsets & 31).view(np.uint64),
        )
        words = (word_pairs >> 32 | np.roll(word_pairs, 1)).astype(">u4")
        return EncodedRows(
            Ragged(words.view(np.uint8)[: row_bytes[-1]], row_bytes),
            Ragged(checkpoints, lengths_to_offsets(n_blocks)),
        )

    def decode(self, encoded: EncodedRows, n_ids: np.ndarray) -> Ragged:
        """Decode all blocks in lockstep from their checkpoints, using one table lookup per id."""
        n_blocks, block_indices = self._blocks(n_ids)
        sizes = np.repeat(n_ids, n_blocks) - self._block_ids * block_indices
        n_steps = min(self._block_ids, sizes.max(initial=0))
        data = np.concatenate(
            [encoded.payloads.values, np.zeros(4 * n_steps + 4, np.uint8)]
        )
        lookahead = np.ndarray(len(data) - 3, ">u4", data, strides=1).astype(np.uint32)
        bit_offsets = (
            np.repeat(8 * encoded.payloads.offsets[:-1], n_blocks)
            + encoded.checkpoints.values
        )
        entries = np.empty((n_steps, len(bit_offsets)), np.uint32)
        for entry in entries:
            bits = lookahead.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            entry[:] = self._table.take(bits >> 32 - self._max_bits)
            bit_offsets += entry & 31
        return Ragged(
            entries.T[np.arange(n_steps) < sizes[:, None]] >> 5,
            lengths_to_offsets(n_ids),
        )

    def _blocks(self, n_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_blocks = -(-n_ids // self._block_ids)
        return n_blocks, concat_ranges(0, n_blocks)
