"""Words of whole Arrow columns as 64-bit hashes, without a Python loop over words.

A word's hash is a polynomial over its bytes, read off one running sum per slice
of texts; upper- and lower-case A-Z count as the same byte. Hashes are equal in
every process, so they can be grouped and joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Texts are handled in slices of about this size; a longer text is a slice of its own
and needs some 50 times its size in memory."""

_BYTE = np.arange(256)
NOT_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
"""Word bytes when white space separates words."""
ALPHANUMERIC = (
    (_BYTE >= 0x80)
    | ((_BYTE >= 0x30) & (_BYTE <= 0x39))
    | ((_BYTE >= 0x41) & (_BYTE <= 0x5A))
    | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
)
"""Word bytes when everything but letters and digits separates words."""

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE)
_BYTE_VALUE = mix((_LOWER + 1).astype(np.uint64) * _STEP)


class Words(NamedTuple):
    """Words of consecutive texts; those of text i are first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(bounds[-1]) if len(bounds) else 0
    return (np.frombuffer(data, np.uint8)[:size] if size else np.zeros(0, np.uint8)), bounds


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes, at least one text each."""
    low, count = 0, len(bounds) - 1
    while low < count:
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        yield low, min(high, count)
        low = high


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hasher:
    """Finds and hashes the words of texts; keeps the tables it needs between slices."""

    def __init__(self, word_bytes: np.ndarray) -> None:
        self.word_bytes = word_bytes
        self.up = self.down = np.ones(1, np.uint64)

    def words(self, data: np.ndarray, bounds: np.ndarray, stem: int = 0) -> tuple[Words, np.ndarray]:
        """Words of the texts that ``bounds`` cuts ``data`` into; positions count from its first byte.

        Also returns the hashes of the words' first ``stem`` bytes, if asked for.
        """
        origin = int(bounds[0])
        data, bounds = data[origin : int(bounds[-1])], bounds - origin
        if len(data) + 1 > len(self.up):
            self.up, self.down = (_powers(b, len(data) + 1) for b in (_STEP, _STEP_INVERSE))
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = self.word_bytes[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        opens = inside & ~before
        closes = before & ~inside
        cuts = bounds[1:-1]
        cuts = cuts[inside[cuts] & before[cuts]]
        opens[cuts] = closes[cuts] = True
        start, end = np.flatnonzero(opens), np.flatnonzero(closes)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self.up[: len(data)], out=total[1:])
        hashes = mix((total[end] - total[start]) * self.down[start])
        stop = np.minimum(end, start + stem)
        stems = mix((total[stop] - total[start]) * self.down[start]) if stem else hashes
        return Words(hashes, np.searchsorted(start, bounds), start, end), stems

    def columns(self, texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
        """The words of a string column: ranges of rows and what they hold."""
        for low, high, words, _ in self.stemmed(texts, 0):
            yield low, high, words

    def stemmed(self, texts: pa.Array, stem: int) -> Iterator[tuple[int, int, Words, np.ndarray]]:
        """Like :meth:`columns`, with the hashes of the words' first ``stem`` bytes."""
        data, bounds = text_bytes(texts)
        for low, high in slices(bounds):
            yield low, high, *self.words(data, bounds[low : high + 1], stem)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive values."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total *= _STEP
        total += hashes[i : i + count]
    return mix(total)
