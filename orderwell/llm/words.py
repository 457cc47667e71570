"""Words of whole Arrow text columns, found and hashed with numpy.

Texts stay in their Arrow buffer: words are byte ranges, never Python strings, so
a batch costs a few passes over its bytes.  Only A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to a word when words are parted by white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to a line.
NOT_LINE_BREAK = np.ones(256, bool)
NOT_LINE_BREAK[10] = False

#: Bytes of words made of digits, letters and everything beyond ASCII.
LETTER_OR_DIGIT = np.zeros(256, bool)
LETTER_OR_DIGIT[48:58] = LETTER_OR_DIGIT[97:123] = LETTER_OR_DIGIT[128:] = True

#: A slice of a batch holds about so many bytes, and one text at least.
SLICE_BYTES = 500_000

_BASE = np.uint64(0x100000001B3)
_INVERSE = np.uint64(pow(0x100000001B3, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts: ``doc`` is each word's text, ``first`` each text's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(self.data)), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _power(_INVERSE, len(self.data))[self.start])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each text begins (one more entry than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def find_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Find the runs of ``word_bytes`` in texts, lower-cased unless told otherwise; a null text has no words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    filled = offsets[:-1] < offsets[1:]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, start, end, doc, first)


def texts_of(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow string array over bytes that lie in a row, without going through Python strings."""
    offsets = np.ascontiguousarray(offsets, np.int64)
    array = pa.Array.from_buffers(pa.large_utf8(), len(offsets) - 1,
                                  [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    return array.cast(pa.string())
