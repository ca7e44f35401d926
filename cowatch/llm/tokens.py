"""Word hashing over Arrow text columns, a block of documents at a time.

Words are runs of accepted bytes, found and hashed for a whole block of texts
with array arithmetic, so no Python code runs per word.  UTF-8 keeps every
byte of a non-ASCII character at or above 0x80, which makes byte classes
exact for rules that only single out ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

#: Byte classes: everything but ASCII white space; ASCII letters, digits and all non-ASCII characters.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    """``_BASE ** i`` modulo 2**64 for i below ``n``, grown when a longer text comes."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, BLOCK_BYTES + 1), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a block of texts, in order.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions in ``data`` (lower-cased), ``hash`` is 64-bit.
    """

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes`` (one text at least)."""
    for batch in batches:
        if not len(batch):
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of ``texts`` after lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[data]
    filled = offsets[1:] > offsets[:-1]
    left, right = inside[:-2].copy(), inside[2:].copy()
    left[offsets[:-1][filled]] = False
    right[offsets[1:][filled] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~left)
    end = np.flatnonzero(inside[1:-1] & ~right) + 1
    powers = _power_table(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[n:0:-1], out=sums[1:])
    # Times BASE ** (start - n), equal words get equal sums wherever they stand.
    shift = np.uint64(pow(int(_BASE), -n, 1 << 64))
    sums *= shift
    hashes = mix((sums[end] - sums[start]) * powers[start])
    return Words(data, offsets[:-1], np.searchsorted(start, offsets), start, end, hashes, sums)


def prefixes(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words longer than ``size`` bytes, and the hashes of their first ``size`` bytes."""
    at = np.flatnonzero(found.end - found.start > size)
    start = found.start[at]
    return at, mix((found.sums[start + size] - found.sums[start]) * _power_table(len(found.sums))[start] + np.uint64(size))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes; ``len(hashes) - size + 1`` values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i:i + n]
    return mix(out)
