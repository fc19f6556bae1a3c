"""Whole-batch text scanning: words and their hashes for many documents at once.

A word is a run of bytes other than space and the control characters tab to
carriage return. Those are single bytes in UTF-8, so words are found on the raw
column buffer of an Arrow batch without decoding it, and every step is one
array operation over all documents of a slice. Hashes are 64 bits wide and the
same in every process, so they can be compared across tasks.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # text bytes scanned at once; one longer text is scanned alone
LONG_SPAN = 512        # bytes; longer spans are hashed one by one

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)  # keeps n of eight bytes


def bytes_except(separators: bytes) -> np.ndarray:
    """Per byte value: whether it belongs to words that the given bytes separate."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


_IS_WORD = bytes_except(b" \t\n\x0b\x0c\r")


class _Powers:
    """Powers of the multiplier and of its inverse, extended when a longer span needs them."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
                steps = np.full(size, np.uint64(base))
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span.

    Eight bytes at a time are stirred into the hashes of all spans that still have
    some. Each step can be undone, so spans that differ in one place never clash,
    and no pattern of letters makes longer ones clash.
    """
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64))
    long = np.flatnonzero(sizes > LONG_SPAN)
    for i in long.tolist():
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight_from = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    left = np.flatnonzero((sizes > 0) & (sizes <= LONG_SPAN))
    at, rest = starts[left], sizes[left]
    while len(left):
        out[left] = mix(out[left] ^ (eight_from[at] & _FIRST_BYTES[np.minimum(rest, 8)]))
        more = rest > 8
        left, at, rest = left[more], at[more] + 8, rest[more] - 8
    return out


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of `width` consecutive values, in order; empty when there are fewer."""
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    up, down = _Powers.of(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[width:] - sums[:n]) * down[:n])


@dataclass
class TextSlice:
    """Consecutive texts of a batch: their bytes, where each begins, and their words."""

    first: int            # row of the first text in the batch
    data: np.ndarray      # bytes of all texts, one after the other
    bounds: np.ndarray    # text k is data[bounds[k]:bounds[k + 1]]
    is_word: np.ndarray   # per byte: belongs to a word
    starts: np.ndarray    # per word: its first byte
    ends: np.ndarray      # per word: the byte after its last one
    word_bounds: np.ndarray  # words of text k are word_bounds[k]:word_bounds[k + 1]

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def word_text(self) -> np.ndarray:
        """Per word: the number of its text within the slice."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.word_bounds))

    def word_hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of `width` words that lies within one text."""
        found = hash_windows(hashes, width)
        text = self.word_text()
        first = np.flatnonzero(text[:len(found)] == text[width - 1:]) if len(found) else np.empty(0, dtype=np.int64)
        return first, found[first]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    kind = np.int64 if large else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return raw, bounds


def scan_texts(column: pa.Array, limit: int = SLICE_BYTES, word_bytes: np.ndarray = _IS_WORD) -> Iterator[TextSlice]:
    """Cut a text column into slices of whole texts of about `limit` bytes and find their words."""
    raw, bounds = text_buffers(column)
    row, n = 0, len(bounds) - 1
    while row < n:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        stop = min(stop, n)
        data, local = raw[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        is_word = word_bytes[data]
        begins, ends = is_word.copy(), is_word.copy()
        begins[1:] &= ~is_word[:-1]
        ends[:-1] &= ~is_word[1:]
        inner = local[:-1][np.diff(local) > 0]
        begins[inner] = is_word[inner]
        last = inner[inner > 0] - 1
        ends[last] = is_word[last]
        starts = np.flatnonzero(begins)
        yield TextSlice(row, data, local, is_word, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, local))
        row = stop
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: a worker may wait idle beside others that need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def count_within(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two neighbouring bounds."""
    at = np.flatnonzero(flags)
    return np.diff(np.searchsorted(at, bounds))
