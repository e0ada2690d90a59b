"""Arrow and numpy helpers shared by the operators that work on bytes and words.

Texts reach Python in Arrow batches.  They are processed in slices of a quarter
of a megabyte, so a task's memory follows the slice (or the longest single
text), never the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BATCH_BYTES = 1 << 23
U = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15
SHINGLE_WORDS = 5


class Slice(NamedTuple):
    """Consecutive rows of a batch: their bytes back to back and each row's bounds."""

    first: int
    stop: int
    data: np.ndarray
    bounds: np.ndarray


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of up to ``limit`` bytes; null counts as empty."""
    texts = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        stop = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        stop = min(n, max(stop, first + 1))
        yield Slice(first, stop, data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first])
        first = stop


def small_batches(batches: Iterator[pa.RecordBatch], column: int,
                  limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one ``column`` take up to ``limit`` bytes together."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = (np.cumsum(sizes) - sizes) // limit
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
        for first, stop in zip(cuts, [*cuts[1:], batch.num_rows]):
            yield batch.slice(first, stop - first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> U(33))
    x *= U(0xFF51AFD7ED558CCD)
    x ^= x >> U(33)
    x *= U(0xC4CEB9FE1A85EC53)
    x ^= x >> U(33)
    return x


@lru_cache(maxsize=4)
def _powers(size: int, multiplier: int) -> np.ndarray:
    steps = np.full(size, multiplier, dtype=U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _room(n: int) -> int:
    return max(SLICE_BYTES + 1, 1 << int(n).bit_length())


@lru_cache(maxsize=4)
def _byte_codes(seed: int, fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=U) * U(2 * seed + 0x51ED2701))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


class SubstringHasher:
    """64-bit hashes of any substrings of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray, seed: int = 1, fold_case: bool = False):
        size = _room(len(data))
        codes = _byte_codes(seed, fold_case)[data]
        codes *= _powers(size, _MULTIPLIER)[:len(data)]
        self.sums = np.empty(len(data) + 1, dtype=U)
        self.sums[0] = 0
        np.cumsum(codes, out=self.sums[1:])
        self.back = _powers(size, pow(_MULTIPLIER, -1, 1 << 64))

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        spread = self.sums[stops]
        spread -= self.sums[starts]
        spread *= self.back[starts]
        spread += (stops - starts).astype(U)
        return mix(spread)

    def every(self, length: int) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes at every start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.empty(0, dtype=U)
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n])


class Words(NamedTuple):
    """White-space separated words of a slice: byte bounds, hash, and each row's first word."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def words_of(piece: Slice) -> Words:
    """Words of a slice; ASCII case is ignored in their hashes."""
    inside = np.zeros(len(piece.data) + 2, dtype=bool)
    np.logical_not(_SPACE[piece.data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A row's end is a word's end even without white space behind it.
    cuts = piece.bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = True
    stops[cuts] = True
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops)
    hashes = SubstringHasher(piece.data, fold_case=True)(starts, stops)
    return Words(starts, stops, hashes, np.searchsorted(starts, piece.bounds))


def shingles_of(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, the row and the first word of each.

    A row of fewer words has one shingle made of all of them; a row without
    words has none.
    """
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    at = np.arange(len(rows))
    first, end = words.bounds[rows], words.bounds[rows + 1]
    keep = (at + size <= end) | (at == first)
    at, rows, end = at[keep], rows[keep], end[keep]
    total = np.zeros(len(at), dtype=U)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=U)])
    for j in range(size):
        part = padded[at + j] * U(_MULTIPLIER + 2 * j * 0x632BE5AB)
        total += np.where(at + j < end, part, U(0))
    return mix(total), rows, at
