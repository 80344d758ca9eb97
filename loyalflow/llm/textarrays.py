"""Whole batches of texts as NumPy arrays: bytes, segment hashes and character classes.

Tasks receive texts as Arrow string columns. The helpers here view a column as one byte
array plus offsets, so work on millions of words costs a few array operations, not a
Python object per word.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_KEYS = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the n+1 offsets of the texts in them. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def batches(columns: Iterator[pa.RecordBatch], text: int = 1, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into smaller ones by the bytes of one text column."""
    for batch in columns:
        _, offsets = text_bytes(batch.column(text))
        for a, b in chunks(offsets, size):
            yield batch.slice(a, b - a)


def _grow(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, CHUNK_BYTES + 1)
        both = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            both.append(np.cumprod(factors, dtype=np.uint64))
        _powers, _inverse_powers = both


class SegmentHash:
    """64-bit hashes of any segments of one byte array, each in constant time.

    Equal segments have equal hashes wherever they stand. Different segments share one
    with a chance of about 2**-64 a pair.
    """

    def __init__(self, data: np.ndarray):
        _grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[data] * _powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverse_powers[starts])


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space, cut at text ends, and each one's text."""
    inside = ~_SPACE[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begin[heads] = inside[heads]
    starts = np.flatnonzero(begin)
    finish = inside.copy()
    finish[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    finish[tails] = inside[tails]
    ends = np.flatnonzero(finish) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


LETTER, DIGIT, SPACE, OTHER = 0, 1, 2, 3


@lru_cache(maxsize=1)
def _point_classes() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(point))[0]
        if major == "L":
            kinds[point] = LETTER
        elif major == "N":
            kinds[point] = DIGIT
    for m in re.finditer(r"\s", "".join(map(chr, range(0x3001)))):
        kinds[m.start()] = SPACE
    kinds[0x1C:0x20] = OTHER  # Python counts these separators as white space, Unicode does not
    return kinds


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each UTF-8 byte belongs to: letter, digit, space or other."""
    table = _point_classes()
    kinds = table[:256][data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        b = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.int64)
        first = b[lead]
        two = (first & 0x1F) << 6 | b[lead + 1] & 0x3F
        three = (first & 0x0F) << 12 | (b[lead + 1] & 0x3F) << 6 | b[lead + 2] & 0x3F
        four = (first & 0x07) << 18 | (b[lead + 1] & 0x3F) << 12 | (b[lead + 2] & 0x3F) << 6 | b[lead + 3] & 0x3F
        kind = table[np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))]
        kinds[lead] = kind
        kinds[lead + 1] = kind
        long = first >= 0xE0
        kinds[lead[long] + 2] = kind[long]
        long = first >= 0xF0
        kinds[lead[long] + 3] = kind[long]
    return kinds


def gather(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices that concatenate the ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
