"""Vectorised pre-tokenization of UTF-8 text batches for byte-level BPE.

Splits follow the standard pattern: English contractions; runs of letters, numbers or other characters with one optional
leading space; and runs of whitespace, excluding their last character when more text follows.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# All letters, numbers and whitespace are in the first four Unicode planes.
_END_OF_SCRIPTS = 0x40000


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, derived from the tokenizers library to match its Unicode version."""
    all_chars = "".join(
        "?" if 0xD800 <= code <= 0xDFFF else chr(code)
        for code in range(_END_OF_SCRIPTS)
    )
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for _, (start, end) in Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(all_chars):
            class_table[start:end] = char_class
    return class_table


def find_word_bounds(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return the byte offset of each word start, plus the end offset. Words never cross ``text_offsets``."""
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
    classes = class_table.take(code_points)
    is_text_boundary = np.zeros(len(byte_offsets), bool)
    is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True

    is_word_boundary = is_text_boundary.copy()
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    is_word_boundary[1:-1] |= (classes[1:] != classes[:-1]) & ~(
        is_last_space & (code_points[:-1] == ord(" "))
    )
    is_word_boundary[:-2] |= is_last_space

    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == letter]
        is_word_boundary[starts + 1] = False
        is_word_boundary[starts + 1 + len(suffix)] = True
    return byte_offsets[is_word_boundary]
