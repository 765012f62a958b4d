"""Words of whole texts as numpy arrays, straight from Arrow's string buffers.

Operators that look at every word of a corpus run inside ``mapInArrow``
tasks.  Splitting and hashing happen for a whole slice of texts at once, so
no Python object is made per word and memory is bounded by the slice (one
text at least, however long it is).

Hashes are 64 bits wide: a polynomial over the bytes (or over word hashes)
modulo 2**64, finished by a bit mixer.  Equal words or windows always get
equal hashes on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def _bytes_but(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


# Bytes that belong to words: everything but ASCII white space, or only digits,
# ASCII letters and the bytes of characters beyond ASCII.
SPACED = _bytes_but((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = _bytes_but((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; kept for the next slice."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        grown = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        grown[0] = 1
        have = _powers[name] = np.cumprod(grown)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers that spreads every bit (a new array)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row, before = 0, 0
        while row < len(ends):
            to = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, to - row)
            row, before = to, int(ends[to - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts one after another, and where each begins (and the end); null counts as empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """``data[start[i]:end[i]]`` is word i; text t has the words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Maximal runs of the bytes that ``table`` allows; no word spans two texts."""
    data, at = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = table[data]
    begins, ends = inside.copy(), inside.copy()
    joined = inside[1:] & inside[:-1]
    borders = at[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    joined[borders - 1] = False
    begins[1:] &= ~joined
    ends[:-1] &= ~joined
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * _power("byte", _BASE, n), out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * _power("byte inverse", _BASE_INVERSE, n + 1)[words.start])


def hash_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the number of its first word."""
    n = len(hashes)
    ends = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(size, n + size) <= ends) if n else np.empty(0, np.int64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _power("word", _BASE, n), out=sums[1:])
    return mix((sums[at + size] - sums[at]) * _power("word inverse", _BASE_INVERSE, n + 1)[at]), at


def hash_texts(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of each text's whole word sequence, its length included."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power("word", _BASE, len(hashes)), out=sums[1:])
    inverse = _power("word inverse", _BASE_INVERSE, len(hashes) + 1)
    return mix((sums[first[1:]] - sums[first[:-1]]) * inverse[first[:-1]] + np.diff(first).astype(np.uint64))
