"""The split pattern of byte-level BPE vocabularies, applied to many texts at once.

The pattern cuts a text into contractions ('s 't 're 've 'm 'll 'd), runs of
letters, of numbers or of other signs (each with one leading space if there is
one), and white space. Here the same cuts are found by array operations on the
character classes of a whole slice of texts.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE, _BLANK, _LETTER, _NUMBER, _SIGN = range(5)


@cache
def _classes() -> np.ndarray:
    """Per code point: space, other white space, letter, number or sign."""
    table = np.full(0x110000, _SIGN, dtype=np.uint8)
    points = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((_BLANK, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, points):
            at = np.frombuffer(run[0].encode("utf-32-le"), dtype=np.uint32)
            table[at] = kind
    table[0x20] = _SPACE
    return table


def split_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First byte of every pre-token of the UTF-8 texts data[bounds[k]:bounds[k + 1]]."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    byte_of = np.flatnonzero((data & 0xC0) != 0x80)
    kind = _classes()[chars]
    run = np.maximum(kind, _BLANK)
    new_text = np.zeros(len(chars) + 1, dtype=bool)
    new_text[np.searchsorted(byte_of, bounds)] = True
    start = new_text[:-1].copy()
    start[1:] |= run[1:] != run[:-1]
    # The last white-space character before a word stands alone, or joins the word if it is a space.
    last = np.flatnonzero((run[:-1] == _BLANK) & (run[1:] != _BLANK) & ~new_text[1:-1])
    start[last] = True
    start[last[kind[last] == _SPACE] + 1] = False
    quotes = np.flatnonzero((chars == ord("'")) & start)
    if len(quotes):
        padded = np.concatenate([chars, np.zeros(2, dtype=np.uint32)])
        ends = np.concatenate([new_text, np.ones(2, dtype=bool)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        inside = ~ends[quotes + 1]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        long = inside & ~ends[quotes + 2] & np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])
        start[quotes[short | long] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        start[after[after < len(chars)]] = True
    return byte_of[start]
