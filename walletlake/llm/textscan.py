"""Words and hashes of many texts at once, on the bytes of an Arrow column.

Texts arrive as UTF-8 bytes. All work is done by a few numpy passes over slices of about a
megabyte, so memory stays small whatever the batch or the length of a text.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F)
_BYTE_CODES = np.random.default_rng(20240701).integers(0, 2**64, 256, dtype=U64)
SLICE_BYTES = 1 << 20
# What a Python worker keeps from task to task. Scanning texts for another operator drops it, so that it
# doesn't take memory from later stages.
worker_cache: dict = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, true for the bytes inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but ASCII white space (space and 0x09 to 0x0D).
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = U64(base), U64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, U64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
            self.up = np.cumprod(np.r_[U64(1), np.full(size - 1, self.base)], dtype=U64)
            self.down = np.cumprod(np.r_[U64(1), np.full(size - 1, self.inverse)], dtype=U64)
        return self.up[:n], self.down[:n]


_POWERS = tuple(_Powers(b) for b in _BASES)


def release_memory() -> None:
    """Give back what scanning texts for other operators has left in this worker."""
    worker_cache.clear()
    for powers in _POWERS:
        powers.up = powers.down = np.ones(1, U64)
    gc.collect()
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole word (the finaliser of SplitMix64)."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


class Prefix:
    """Polynomial prefix sums of a sequence, from which the hash of any stretch follows."""

    def __init__(self, codes: np.ndarray, base: int = 0):
        up, self.down = _POWERS[base](len(codes) + 1)
        self.sums = np.empty(len(codes) + 1, U64)
        self.sums[0] = 0
        np.cumsum(codes * up[:-1], dtype=U64, out=self.sums[1:])

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, n: int) -> np.ndarray:
        """Hash of every stretch of ``n`` elements, by its start."""
        if len(self.sums) <= n:
            return np.empty(0, U64)
        return mix((self.sums[n:] - self.sums[:-n]) * self.down[:len(self.sums) - n])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, bytes, offsets)`` for runs of rows of about ``limit`` bytes each; a
    longer text makes a slice of its own. Rows must not be null."""
    worker_cache.clear()
    first = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        wide = pa.types.is_large_binary(chunk.type) or pa.types.is_large_string(chunk.type)
        _, offsets, data = chunk.buffers()
        if len(chunk) == 0:
            continue
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[chunk.offset:chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        row = 0
        while row < len(chunk):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield first + row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end
        first += len(chunk)


@dataclass
class Words:
    """Words of a slice of texts: byte spans, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # of each text, and one more: words first[i] to first[i + 1] are text i's

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        counts = np.diff(self.first)
        return np.repeat(self.first[1:], counts) - np.arange(len(self.starts))

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes``; a run never crosses the border of two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    opened, closed = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opened[edges] = inside[1:-1][edges]
    closed[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(opened)
    return Words(starts, np.flatnonzero(closed) + 1, np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return Prefix(byte_codes(data)).span(words.starts, words.ends)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, by their first."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


LOWER = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), np.uint8)


def coded_words(data: np.ndarray, words: Words, word_bytes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for the spelling of each word, and the distinct spellings that the numbers stand for."""
    offsets = np.r_[0, np.cumsum(words.ends - words.starts)]
    spelled = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[word_bytes[data]])])
    coded = spelled.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
