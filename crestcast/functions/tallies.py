"""Cumulative histograms of up to 30 hour values, bit-packed into two 64-bit words.

Spark recomputes a percentile from scratch for every row of a sliding window. Histograms can be
added and subtracted, so a running sum advances the window in constant time and still gives the
exact median. Each word has twelve 5-bit counters, one per hour of half a day. Each counter stores
the number of values less than or equal to its hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, least, lit, when

MAX_HISTOGRAM_VALUES = 30

_BITS_PER_COUNTER = 5
_COUNTERS_PER_WORD = 12
_COUNTER_LSB_MASK = sum(
    1 << (_BITS_PER_COUNTER * counter) for counter in range(_COUNTERS_PER_WORD)
)
_COUNTER_MSB = 1 << (_BITS_PER_COUNTER - 1)


def encode_hour_histogram(hour: Column) -> list[Column]:
    """Encode one hour as the AM and PM words of a cumulative histogram; null encodes as zeros."""
    words = []
    for start_hour in (0, _COUNTERS_PER_WORD):
        n_below = when(hour < start_hour, 0).otherwise(
            least(hour - start_hour, lit(_COUNTERS_PER_WORD))
        )
        shifted = call_function(
            "shiftleft", lit(_COUNTER_LSB_MASK), n_below * _BITS_PER_COUNTER
        )
        words.append(shifted.bitwiseAND(_COUNTER_LSB_MASK))
    return words


def histogram_median(words: Sequence[Column], n_values: int) -> Column:
    """Return the interpolated median of a histogram containing exactly ``n_values`` hours."""
    if not 1 <= n_values <= MAX_HISTOGRAM_VALUES:
        raise ValueError(
            f"a tally holds 1 to {MAX_HISTOGRAM_VALUES} values, not {n_values}"
        )
    return (
        _kth_smallest_hour(words, (n_values + 1) // 2)
        + _kth_smallest_hour(words, n_values // 2 + 1)
    ) / 2


def _kth_smallest_hour(words: Sequence[Column], rank: int) -> Column:
    """Return the hour at the 1-based ``rank``, which equals the number of counters below ``rank``.

    Adding 16 - ``rank`` to a counter sets its high bit if and only if it is at least ``rank``.
    """
    biased_words = [word + (_COUNTER_MSB - rank) * _COUNTER_LSB_MASK for word in words]
    return sum(
        _COUNTERS_PER_WORD
        - bit_count(word.bitwiseAND(_COUNTER_MSB * _COUNTER_LSB_MASK))
        for word in biased_words
    )
