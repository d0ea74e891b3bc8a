"""Words, shingles and hashes of whole Arrow batches of texts, computed with numpy.

A word is a run of bytes other than ASCII white space; only A-Z are
lower-cased.  Texts are worked on in slices of a few megabytes, so memory
stays bounded however many rows an Arrow batch holds; a single longer text
forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# For work that holds many numbers for each byte: every running task has a Python process of its own.
SMALL_SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base modulo 2^64."""
    return _powers(1 << max(6, int(n).bit_length()))[:n]


@dataclass
class Words:
    """Words of a slice: text index, first byte, end byte and 64-bit hash of each.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


@dataclass
class TextSlice:
    """Some consecutive texts of a batch: rows ``first:last``, their bytes and byte offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def lowered(self) -> TextSlice:
        return TextSlice(self.first, self.last, LOWER[self.data], self.offsets)

    def rows(self, first: int, last: int) -> TextSlice:
        """Texts ``first:last`` of this slice."""
        part = self.offsets[first : last + 1]
        return TextSlice(self.first + first, self.first + last, self.data[part[0] : part[-1]], part - part[0])

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8", "replace")

    def strings(self, start: np.ndarray, end: np.ndarray) -> pa.Array:
        """The texts between some first and end bytes."""
        bounds = np.concatenate(([0], np.cumsum(end - start)))
        at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)
        return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(self.data[at])).cast(pa.string())

    def words(self, space: np.ndarray = SPACE) -> Words:
        """The words between bytes that ``space`` marks."""
        solid = ~space[self.data]
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        inner = self.offsets[:-1][self.offsets[:-1] < len(solid)]
        before[inner] = False
        start = np.flatnonzero(solid & ~before)
        if not len(start):
            none = np.zeros(0, np.int64)
            return Words(none, none, none.astype(np.uint64), np.zeros(len(self) + 1, np.int64))
        solid_before = np.concatenate(([0], np.cumsum(solid)))
        packed = solid_before[start]
        length = np.diff(np.append(packed, solid_before[-1]))
        place = np.arange(solid_before[-1]) - np.repeat(packed, length)
        values = _BYTE_VALUES[self.data[solid]] * powers(int(length.max()))[place]
        hashes = mix(np.add.reduceat(values, packed) + length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        return Words(start, start + length, hashes, np.searchsorted(start, self.offsets))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of at most ``slice_bytes`` bytes, one text at least; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield TextSlice(first, last, data[part[0] : part[-1]], part - part[0])
        first = last


def ngram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the text index of each."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    row = words.row
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(powers(size + 1)[1:]):
        total += words.hash[i : i + n] * factor
    inside = row[:n] == row[size - 1 :]
    return mix(total[inside]), row[:n][inside]


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles.

    A text of fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes, row = ngram_hashes(words, size)
    bounds = np.searchsorted(row, np.arange(len(words.bounds)))
    sets = []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if b > a:
            sets.append(np.unique(hashes[a:b]))
            continue
        own = words.hash[words.bounds[i] : words.bounds[i + 1]]
        whole = mix((own * powers(size + 1)[: len(own)]).sum(keepdims=True) + np.uint64(len(own)))
        sets.append(whole if len(own) else own)
    return sets
