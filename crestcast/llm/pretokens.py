r"""Vectorized pre-tokenization of text batches, equivalent to the standard byte-level BPE regex.

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on a few adjacent characters. All boundaries
can therefore be found by comparing neighbours, about ten times faster than sequential matching.
"""

import sys
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from crestcast.llm.hashing import is_utf8_continuation, translate
from crestcast.llm.ragged import Ragged

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_filter = Replace(Regex(negated_pattern), "")
        for chunk in np.array_split(code_points, 64):
            classes[
                _code_points(
                    class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
                )
            ] = char_class
    return classes


def mark_pretoken_boundaries(texts: Ragged, class_lookup: np.ndarray) -> np.ndarray:
    """Return a mask that is True at each pre-token's first byte and one past the final byte."""
    data = texts.values
    classes = translate(data, class_lookup[:256].tobytes())
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = _code_points(data[non_ascii].tobytes().decode())
    classes[non_ascii] = np.repeat(
        class_lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )

    text_boundaries = np.zeros(len(data) + 1, bool)
    text_boundaries[texts.offsets] = True
    boundaries = text_boundaries.copy()
    boundaries[1:-1] |= classes[1:] != classes[:-1]

    # Split the last character off a whitespace run. A plain space joins the next pre-token.
    is_space = classes == _SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~text_boundaries[1:-1])
    boundaries[last_space + 1] = data[last_space] != 0x20
    while (is_continuation := is_utf8_continuation(data[last_space])).any():
        last_space -= is_continuation
    boundaries[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~text_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
