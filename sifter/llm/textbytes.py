"""Texts of an Arrow column as one array of bytes, with hashes of any span in constant time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text that are looked at together; a longer text comes alone.
SLAB_BYTES = 1 << 20
#: Spans up to so many bytes are told by sums of powers alone; for longer ones, texts can be made whose sums are equal.
SHORT_WORD = 64
BASE = 0x9E3779B97F4A7C15 | 1
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
WHITE_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def slabs(column: pa.StringArray, limit: int = SLAB_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of stretches of non-null texts; text i is bytes[offsets[i]:offsets[i + 1]]."""
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with all bits depending on all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SpanHashes:
    """64-bit hashes of spans of bytes; equal spans have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(1 << max(20, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, also apart for long words made to have equal sums."""
    hashes = SpanHashes(data).of(starts, ends)
    for i in np.flatnonzero(ends - starts > SHORT_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:ends[i]])
    return hashes


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text) of the words of a slab: longest runs where ``inside`` holds, none across texts."""
    edges = np.zeros(len(inside) + 1, bool)
    edges[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edges[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
