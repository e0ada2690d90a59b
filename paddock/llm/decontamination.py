"""Finding benchmark items inside documents, by MinHash containment.

An item is far shorter than most documents, so their signatures have little in
common even if the document holds the item whole.  Items are therefore
partitioned by size, and for each partition every document is cut into
overlapping windows of about that size: a window that covers an item resembles
it.  Window minima of each hash function are compared with those of the items;
an agreement names a candidate, and the share of the item's shingles that the
document holds is then counted exactly.  Items of only a few shingles are too
small for windows and are looked up by the shingles themselves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrays import SHINGLE_WORDS, U, byte_slices, mix, shingles_of, words_of
from paddock.llm.tables import checkpoint

CONTAINMENT = 0.8
FUNCTIONS = 32
#: Items of up to this many shingles are looked up by each of them.
FEW = 8
#: Items per pass over the documents; bounds what is sent to every executor.
PASS_ITEMS = 100_000
_SEEDS = mix(np.arange(1, FUNCTIONS + 1, dtype=U)) | U(1)


class ItemIndex:
    """Signatures and shingles of a bounded number of items, partitioned by size."""

    def __init__(self, ids: list, texts: list):
        self.ids, self.shingles = [], []
        for piece in byte_slices(pa.array(texts, pa.string())):
            words = words_of(piece)
            found, rows, _ = shingles_of(words)
            long_enough = np.diff(words.bounds) >= SHINGLE_WORDS
            for row in np.flatnonzero(long_enough):
                self.ids.append(ids[piece.first + row])
                self.shingles.append(np.unique(found[rows == row]))
        self.width = defaultdict(list)  # block size -> items of at most that many shingles
        few = [i for i, shingles in enumerate(self.shingles) if len(shingles) <= FEW]
        single = np.concatenate([np.empty(0, dtype=U), *(self.shingles[i] for i in few)])
        order = np.argsort(single, kind="stable")
        self.single = single[order], np.repeat(np.array(few, np.int64), [len(self.shingles[i]) for i in few])[order]
        for item, shingles in enumerate(self.shingles):
            if len(shingles) <= FEW:
                continue
            self.width[max(8, 1 << (len(shingles) - 1).bit_length())].append(item)
        self.minima = {}
        for width, items in self.width.items():
            for f, seed in enumerate(_SEEDS):
                low = np.array([(self.shingles[i] * seed).min() for i in items])
                order = np.argsort(low, kind="stable")
                self.minima[width, f] = low[order], np.array(items)[order]

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (row, item) that share a shingle of a small item, or the minimum of a hash function."""
        found = _agreements(*self.single, shingles, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
        widths = sorted(self.width)
        blocks = {w: _blocks(bounds, w) for w in widths}
        for f, seed in enumerate(_SEEDS):
            hashed = shingles * seed
            for width in widths:
                starts, rows = blocks[width]
                low = np.minimum.reduceat(hashed, starts)
                # A window is two blocks, so it covers any passage as long as a block.
                paired = np.minimum(low[:-1], low[1:])
                window = np.where(rows[:-1] == rows[1:], paired, low[:-1]) if len(low) > 1 else low[:0]
                window = np.append(window, low[-1])
                found += _agreements(*self.minima[width, f], window, rows)
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)


def _agreements(keys: np.ndarray, items: np.ndarray, wanted: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Pairs (row, item) whose value and key are equal; keys are sorted."""
    found = []
    if not len(keys):
        return found
    at = np.searchsorted(keys, wanted)
    hit = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == wanted)
    while len(hit):  # items may share a key
        found.append(np.stack([rows[hit], items[at[hit]]], axis=1))
        at[hit] += 1
        hit = hit[at[hit] < len(keys)]
        hit = hit[keys[at[hit]] == wanted[hit]]
    return found


def _blocks(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``width`` shingles that never cross rows, and their rows."""
    n = -(-np.diff(bounds) // width)
    rows = np.repeat(np.arange(len(n)), n)
    return bounds[rows] + width * (np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)), rows


def _search(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in byte_slices(batch.column(1)):
                shingles, rows, _ = shingles_of(words_of(piece))
                if not len(shingles):
                    continue
                bounds = np.searchsorted(rows, np.arange(piece.stop - piece.first + 1))
                ids, items, shares = [], [], []
                for row, item in index.candidates(shingles, bounds):
                    wanted = index.shingles[item]
                    share = np.isin(wanted, shingles[bounds[row]:bounds[row + 1]]).mean()
                    if share >= CONTAINMENT:
                        ids.append(piece.first + row)
                        items.append(index.ids[item])
                        shares.append(share)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(items, pa.int64()),
                     pa.array(shares, pa.float64())], names=["id", "item_id", "containment"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold at least 0.8 of a benchmark item's five-word shingles.

    Whole texts are searched.  ASCII case and the amount of white space are
    ignored.  Items that are null or shorter than five words hold no shingle and
    are never found; null and empty documents hold nothing.  Benchmarks of any
    size are searched in passes of ``PASS_ITEMS`` items.  Repeated documents or
    items give repeated pairs, and items without an id pairs without one.  Other columns are ignored.
    Returns (id, item_id, containment).
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")) \
        .where("text is not null")
    passes = max(1, math.ceil(items.count() / PASS_ITEMS))
    kind = slim.schema["id"].dataType.simpleString()
    found = None
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == n).toArrow()
        index = ItemIndex(part["item"].to_pylist(), part["text"].to_pylist())
        hits = slim.mapInArrow(_search(index), f"id {kind}, item_id long, containment double")
        if passes > 1:
            hits = checkpoint(hits)  # so that no index outlives its pass
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("id", id_col)
