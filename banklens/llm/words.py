"""Vectorised word handling over Arrow text columns.

A block of texts is treated as one byte array: words, their 64-bit hashes and the hashes of
runs of consecutive words come from a few NumPy passes, without a Python object per word.
Bytes above 0x7F always belong to words, so whole UTF-8 characters stay together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: ASCII white space.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes that separate words of letters and digits, for text in lower case.
NOT_ALNUM = np.array([b < 0x30 or 0x3A <= b <= 0x60 or 0x7B <= b <= 0x7F for b in range(256)])
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

# Odd multipliers of the polynomial hashes (over bytes, over words) and their inverses mod 2^64.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next block."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _ranges(values: np.ndarray, base: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, from one running sum."""
    n = len(values) + 1
    total = np.zeros(n, dtype=np.uint64)
    np.cumsum(values * _power(base, n - 1), dtype=np.uint64, out=total[1:])
    return mix((total[end] - total[start]) * _power(pow(base, -1, 2**64), n)[start])


@dataclass
class Words:
    """Words of a block of documents: byte range and hash of each; document d owns the words
    first[d] to first[d + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def doc(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of n consecutive words within one document."""
        left = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= n)
        return at, _ranges(self.hashes, _WORD_BASE, at, at + n)

    def sequences(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words start to end, for each pair."""
        return _ranges(self.hashes, _WORD_BASE, start, end)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the byte offsets of its rows; nulls count as empty."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    size = at[-1] - at[0]
    return (np.frombuffer(data, np.uint8, size, at[0]) if size else np.zeros(0, np.uint8)), at - at[0]


def find_words(texts: pa.Array, breaks: np.ndarray, lower: bool = False) -> Words:
    data, offsets = buffers(texts)
    if lower:
        data = LOWER[data]
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets),
                 _ranges(_BYTE_VALUES[data], _BYTE_BASE, start, end))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           target: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of about ``target`` bytes of text, whole documents each, so that
    working arrays, many times the size of the text, stay small whatever the batch size."""
    for batch in batches:
        _, offsets = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + target, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def prefixes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The words longer than ``size`` bytes and the hash of their first ``size`` bytes."""
    long = np.flatnonzero(words.end - words.start > size)
    return long, _ranges(_BYTE_VALUES[words.data], _BYTE_BASE, words.start[long], words.start[long] + size)
