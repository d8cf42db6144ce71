"""Split UTF-8 texts into words, and compute 64-bit hashes of words and word sequences."""

from collections.abc import Callable

import numpy as np
import pandas as pd

from crestcast.llm.ragged import Ragged, Spans, lengths_to_offsets, concat_ranges

# Odd multipliers for polynomial hashes. Each defines a different hash function.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | (data - 0x09 < 5)


def is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def find_word_spans(texts: Ragged) -> Spans:
    """Return the spans of words delimited by ASCII whitespace."""
    return texts.runs(~is_whitespace(texts.values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def make_uint64_reader(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that reads ``min(length, 8)`` bytes at each start offset as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    limbs = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    return lambda starts, lengths: limbs[starts] & _LOW_BYTES.take(lengths, mode="clip")


def hash_spans(spans: Spans) -> np.ndarray:
    """Hash the full contents of each span."""
    read = make_uint64_reader(spans.data)
    lengths = spans.lengths
    hashes = mix64(read(spans.starts, lengths)) + lengths.view(np.uint64) * BASE
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_limbs = (lengths[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(1, n_extra_limbs)
    span_ids = np.repeat(long_indices, n_extra_limbs)
    limbs = read(spans.starts[span_ids] + offsets, lengths[span_ids] - offsets)
    limbs += offsets.view(np.uint64) * OTHER_BASE
    hashes[long_indices] += Ragged(
        mix64(limbs), lengths_to_offsets(n_extra_limbs)
    ).sums()
    return mix64(hashes)


def hash_words(texts: Ragged) -> Ragged:
    """Return one row of word hashes per text."""
    words = find_word_spans(texts)
    return words.by_text(hash_spans(words), texts)


def window_starts(rows: Ragged, width: int) -> Ragged:
    """Return, per row, the start in ``rows.values`` of each sliding window of ``width`` values."""
    counts = np.maximum(rows.lengths - width + 1, 0)
    return Ragged(concat_ranges(rows.offsets[:-1], counts), lengths_to_offsets(counts))


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray | int, base: int = BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window as a polynomial in ``base``, modulo 2**64.

    Each hash uses a difference of prefix sums, so its cost is independent of the window width.
    """
    inverse_powers = np.full(len(values), pow(base, -1, 1 << 64), np.uint64).cumprod()
    sums = np.cumulative_sum(values * inverse_powers, include_initial=True)
    ends = starts + widths
    return (sums[ends] - sums[starts]) * np.full(
        len(values), base, np.uint64
    ).cumprod()[ends - 1]


def mark_duplicates_in_row(hashes: Ragged, first_too: bool = False) -> np.ndarray:
    """Flag duplicate hashes within each row. With ``first_too``, also flag the first occurrence."""
    keys = pd.Series(
        hashes.values + np.repeat(mix64(np.arange(len(hashes))), hashes.lengths)
    )
    return keys.duplicated(keep=False if first_too else "first").to_numpy()


def interval_coverage_mask(
    n_values: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of length ``n_values`` marking the positions covered by any interval."""
    deltas = np.bincount(starts, minlength=n_values + 1)
    deltas -= np.bincount(ends, minlength=n_values + 1)
    return deltas[:-1].cumsum() > 0
