"""Words, word hashes and shingles of a column of texts, as flat numpy arrays.

A batch of texts is looked at as one run of UTF-8 bytes. Words are maximal runs
of bytes other than ASCII white space. Every step is a handful of array
operations over the whole run, so no Python code runs per word or per byte.
Texts are taken in slices of about a megabyte, which bounds memory whatever the
batch size; one text longer than a slice makes a slice of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = (1 << 20) - 1
SHINGLE_WORDS = 5
#: Ranges of this many bytes are hashed by a cryptographic digest.
DIGEST_BYTES = 1024

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    up, down = np.full(size, _BASE), np.full(size, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(20, int(size - 1).bit_length()))


@dataclass
class Texts:
    """Some consecutive texts: their bytes and where each of them starts."""

    data: np.ndarray  # uint8
    bounds: np.ndarray  # int64, one more than there are texts
    first: int  # position of the first text in its batch

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of some texts in reading order; text i has words bounds[i] to bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about `limit` bytes; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + limit, side="right")) - 1)
        yield Texts(raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i], i)
        i = j


def words(texts: Texts) -> Words:
    """Words of the texts; none reaches over the end of a text."""
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    np.logical_not(_SPACE[texts.data], out=inside[:-1])
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    edge = texts.bounds[:-1][texts.bounds[:-1] < len(texts.data)]
    starts[edge] = inside[edge]
    ends = inside[:-1] & ~inside[1:]
    last = texts.bounds[1:][texts.bounds[1:] > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.bounds))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each byte range; equal ranges hash alike wherever they stand."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE)[data] * up[: len(data)], out=total[1:])
    out = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    # Polynomials modulo 2**64 have ranges of 1024 bytes and more that are known to collide, whatever the base.
    for i in np.flatnonzero(end - start >= DIGEST_BYTES).tolist():
        part = data[start[i] : end[i]]
        digest = hashlib.blake2b((_LOWER[part] if lower else part).tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def shingles(word_hash: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of `size` words, and where those of each text begin.

    A text with fewer words has one shingle, made of all its words; a text
    without words has none.
    """
    count = np.diff(bounds)
    padded = np.concatenate([word_hash, np.zeros(size, np.uint64)])
    short = (count > 0) & (count < size)
    made = np.where(short, 1, np.maximum(count - size + 1, 0))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], made)
    left = np.repeat(np.minimum(count, size), made)
    h = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word = np.where(k < left, word, np.uint64(0))
        h = h * _BASE + word
    return mix(h), out_bounds


def minhashes(values: np.ndarray, bounds: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """`size` minimum hashes of each group as a matrix of 32-bit values; empty groups give the largest value."""
    factors = np.random.default_rng(seed).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.full((len(bounds) - 1, size), 0xFFFFFFFF, dtype=np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        at = bounds[:-1][full]
        for k, factor in enumerate(factors):
            out[full, k] = np.minimum.reduceat(((values * factor) >> np.uint64(32)).astype(np.uint32), at)
    return out
