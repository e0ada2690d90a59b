"""Groups of near-duplicate documents from sparse weighted MinHash signatures.

A document is a weighted set of five-word shingles.  Darts are thrown at the
plane of shingles and weights: their places, times of arrival and coordinates
come from hashes, so they are the same for every document.  A document catches
the darts that land below the weight of one of its shingles, and its signature
keeps the earliest dart of every coordinate.  Two documents agree in a
coordinate with a probability equal to their weighted Jaccard similarity.  Only
as many darts are thrown as it takes to fill a signature, so the cost follows
the length of the text plus that of the signature, not their product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.arrays import U, byte_slices, mix, shingles_of, small_batches, words_of
from paddock.llm.components import connected
from paddock.llm.tables import checkpoint

BANDS, BAND_ROWS, COORDINATES = 20, 5, 128
SIMILARITY = 0.8
#: Signatures estimate a similarity; texts are compared from this many standard errors below the bound.
SLACK = 3
#: Bytes of text of one block of a bucket; two blocks meet in a task.
BLOCK_BYTES = 4 << 20
#: Bytes of text on one side of the pairs that are compared in one go.
PAIR_BYTES = 1 << 20
#: Bytes of text that a task compares in one go, from one or more buckets.
PLACE_BYTES = 8 << 20
#: Up to so many ids or pairs, of 16 bytes each, are sent to where the texts are; beyond it, the texts are shuffled.
SENT_ROWS = 1_000_000
#: Coordinates in which signatures agree at least if the similarity may reach the bound.
LEAST = math.ceil(COORDINATES * SIMILARITY - SLACK * math.sqrt(COORDINATES * SIMILARITY * (1 - SIMILARITY)))
_NEXT = U(0xD1342543DE82EF95)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> U(11)).astype(np.float64) + 0.5) / 2.0 ** 53


def _darts(cell: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts that reach unit cells before their time limits: the cell's index, the time, the dart's hash.

    The n-th dart of a cell is a hash of the cell and n; waits between darts are exponential.
    """
    # Cells with room for many darts draw them in one go, the others one by one.
    at = np.flatnonzero(limit > 16)
    n = np.ceil(limit[at] + 6 * np.sqrt(limit[at]) + 8).astype(np.int64)
    first = np.cumsum(n) - n
    turn = np.arange(n.sum()) - np.repeat(first, n) + 1
    owner = np.repeat(at, n)
    dart = mix(cell[owner] + turn.astype(U) * _NEXT)
    time = np.cumsum(-np.log(_uniform(dart)))
    time -= np.repeat(np.concatenate([[0.0], time])[first], n)
    keep = time < limit[owner]
    found = [(owner[keep], time[keep], dart[keep])]
    at, turn = np.flatnonzero(limit <= 16), 0
    now = np.zeros(len(at))
    while len(at):
        turn += 1
        dart = mix(cell[at] + np.full(1, turn, dtype=U) * _NEXT)
        now = now - np.log(_uniform(dart))
        keep = now < limit[at]
        at, now = at[keep], now[keep]
        found.append((at, now, dart[keep]))
    return tuple(np.concatenate(part) for part in zip(*found))


def dart_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int,
                    coordinates: int = COORDINATES) -> np.ndarray:
    """Signatures of ``texts`` weighted sets given as (row, element hash, weight > 0).

    A row without elements gets zeros.
    """
    # Weight w covers ceil(w) unit cells above its element, the last one in part.
    cells = np.ceil(weights).astype(np.int64)
    level = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    cell = mix(np.repeat(elements, cells) + level.astype(U) * U(0xA24BAED4963EE407))
    row, height = np.repeat(rows, cells), np.minimum(np.repeat(weights, cells) - level, 1.0)
    signature = np.zeros((texts, coordinates), dtype=np.uint32)
    total = np.bincount(rows, weights=weights, minlength=texts)
    time_limit = np.zeros(texts)
    open_rows = total > 0
    time_limit[open_rows] = coordinates * (math.log(coordinates) + 2) / total[open_rows]
    while open_rows.any():
        mine = np.flatnonzero(open_rows[row])
        at, time, dart = _darts(cell[mine], time_limit[row[mine]])
        inside = _uniform(mix(dart + U(7))) < height[mine[at]]
        at, time, dart = mine[at[inside]], time[inside], dart[inside]
        place = row[at] * coordinates + (dart % U(coordinates)).astype(np.int64)
        order = np.argsort(place + time / (time_limit[row[at]] * (1 + 1e-9)), kind="stable")
        place, dart = place[order], dart[order]
        first = np.ones(len(place), dtype=bool)
        first[1:] = place[1:] != place[:-1]
        signature.reshape(-1)[place[first]] = (dart[first] >> U(32)).astype(np.uint32) | np.uint32(1)
        # A coordinate without a dart is filled by throwing for twice as long.
        open_rows &= (signature == 0).any(axis=1)
        time_limit *= 2
    return signature


def _weighted_shingles(piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, number of occurrences) of a slice."""
    shingles, rows, _ = shingles_of(words_of(piece))
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    first = np.ones(len(rows), dtype=bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(first)
    return rows[at], shingles[at], np.diff(np.append(at, len(rows))).astype(np.float64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in byte_slices(batch.column(1)):
            texts = piece.stop - piece.first
            signature = dart_signatures(*_weighted_shingles(piece), texts)
            short = (signature >> 8).astype(np.uint16)
            banded = short[:, :BANDS * BAND_ROWS].reshape(texts, BANDS, BAND_ROWS).astype(U)
            band = np.full((texts, BANDS), 0, dtype=U) + np.arange(BANDS, dtype=U)
            for r in range(BAND_ROWS):
                band = mix(band * _NEXT + banded[:, :, r])
            worded = signature.any(axis=1)
            keep = np.flatnonzero(worded)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keep) + 1) * BANDS, pa.int32()),
                                             pa.array(band[keep].reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first, texts).take(pa.array(keep)), bands,
                 pa.array([s.tobytes() for s in short[keep]], pa.binary()), pa.array(np.diff(piece.bounds)[keep])],
                names=["id", "bands", "signature", "size"])


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree often enough."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, COORDINATES)
                       for i in (2, 3))
        keep = pa.array(np.count_nonzero(left == right, axis=1) >= LEAST)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)],
                                         names=["a", "b"])


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of texts with words, row by row."""
    keys, weights, total = [], [], np.zeros(len(left))
    for column in (left, right):
        parts = [(piece.first + rows, shingles, n) for piece in byte_slices(column)
                 for rows, shingles, n in [_weighted_shingles(piece)]]
        rows, shingles, n = (np.concatenate(part) for part in zip(*parts))
        total += np.bincount(rows, weights=n, minlength=len(left))
        keys.append(np.stack([rows.astype(U), shingles], axis=1))
        weights.append(n)
    keys, weights = np.concatenate(keys), np.concatenate(weights)
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    keys, weights = keys[order], weights[order]
    both = np.flatnonzero((keys[1:] == keys[:-1]).all(axis=1))
    shared = np.bincount(keys[both, 0].astype(np.int64), weights=np.minimum(weights[both], weights[both + 1]),
                         minlength=len(left))
    return shared / (total - shared)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts are similar enough."""
    for batch in small_batches(batches, 2, PAIR_BYTES):
        keep = pa.array(similarities(batch.column(2), batch.column(3)) >= SIMILARITY)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)],
                                         names=["a", "b"])


def _texts_of(few: DataFrame, slim: DataFrame) -> DataFrame:
    """Texts of the ids in a checkpointed table; if these are few enough to be sent, no other text moves."""
    ids = checkpoint(few.select("id").distinct())
    return slim.join(F.broadcast(ids) if ids.count() <= SENT_ROWS else ids, "id", "left_semi")


def _links(pairs: DataFrame, slim: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    pairs = checkpoint(pairs)
    sent = F.broadcast(pairs) if pairs.count() <= SENT_ROWS else pairs
    left = slim.toDF("a", "left").join(sent, "a")
    right = _texts_of(pairs.select(F.col("b").alias("id")), slim).toDF("b", "right")
    return left.join(right, "b").select("a", "b", "left", "right").mapInArrow(_alike, "a long, b long")


class Shingles:
    """Shingles of many texts, to compare one of them with several others at once."""

    def __init__(self, texts: pa.Array):
        parts = [(piece.first + rows, shingles, n) for piece in byte_slices(texts)
                 for rows, shingles, n in [_weighted_shingles(piece)]]
        rows, shingles, self.n = (np.concatenate(part) for part in zip(*parts))
        self.shingle = np.unique(shingles, return_inverse=True)[1]
        self.bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        self.total = np.bincount(rows, weights=self.n, minlength=len(texts))
        self.held = np.zeros(len(self.shingle))

    def similarity(self, one: int, others: np.ndarray) -> np.ndarray:
        """Weighted Jaccard similarity of a text with others; all have words."""
        own = slice(self.bounds[one], self.bounds[one + 1])
        self.held[self.shingle[own]] = self.n[own]
        sizes = self.bounds[others + 1] - self.bounds[others]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.bounds[others] - first, sizes)
        shared = np.add.reduceat(np.minimum(self.held[self.shingle[at]], self.n[at]), first)
        self.held[self.shingle[own]] = 0
        return shared / (self.total[one] + self.total[others] - shared)


def _meet(table: pa.Table) -> pa.Table:
    """Links (a, b) between different groups in pairs of blocks, no more than it takes to join the groups."""
    ids, component, turn, band, block, x, y = (
        np.asarray(table[c]) for c in ("id", "component", "turn", "band", "block", "x", "y"))
    signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
    order = np.lexsort((y, x, band))
    key = np.stack([band, x, y])[:, order]
    cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
    found = []
    for here in np.split(order, cuts):
        texts, groups, signatures = None, component[here], signature[here]
        first, last = block[here] == x[here[0]], block[here] == y[here[0]]
        within, bands = x[here[0]] == y[here[0]], turn[here[0]]
        for i in np.flatnonzero(first):
            # Within one block, every pair is looked at once; of two blocks, only pairs across are.
            others = np.flatnonzero(last & (groups != groups[i]))
            others = others[others > i] if within else others
            equal = signatures[others] == signatures[i]
            met = equal[:, :bands * BAND_ROWS].reshape(len(others), bands, BAND_ROWS).all(axis=2).any(axis=1)
            others = others[(np.count_nonzero(equal, axis=1) >= LEAST) & ~met]
            if not len(others):
                continue
            texts = texts or Shingles(table["text"].take(pa.array(here)).combine_chunks())
            for j in others[texts.similarity(i, others) >= SIMILARITY]:
                if groups[j] != groups[i]:
                    found.append(sorted((ids[here[i]], ids[here[j]])))
                    groups[groups == groups[j]] = groups[i]
    a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _links_between_groups(buckets: DataFrame, groups: DataFrame, slim: DataFrame) -> DataFrame:
    """Links between documents that share a bucket but no group yet.

    ``buckets`` holds (turn, band, id, signature, size).  The documents of a bucket
    are dealt to blocks of bounded size, and every block meets every other one,
    except that blocks of the largest group need not meet each other.  Pairs
    that share several buckets are compared in the first.
    """
    placed = buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = (placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).groupBy("band")
             .agg(F.count("*").alias("groups"), F.sum("bytes").alias("bytes"), F.max(F.struct("n", "component", "bytes")).alias("most"))
             .where("groups > 1")
             .select("band", F.col("most.component").alias("largest"),
                     F.ceil(F.col("most.bytes") / BLOCK_BYTES).alias("inside"),
                     F.ceil((F.col("bytes") - F.col("most.bytes")) / BLOCK_BYTES).alias("outside")))
    dealt = F.xxhash64("id")
    among = F.col("component") == F.col("largest")
    block = F.when(among, F.col("outside") + F.pmod(dealt, F.col("inside"))).otherwise(F.pmod(dealt, F.col("outside")))
    meets = F.sequence(F.lit(0).cast("long"), F.col("outside") + F.when(among, 0).otherwise(F.col("inside")) - 1)
    rows = checkpoint(placed.join(sizes, "band").withColumn("block", block).withColumn("with", F.explode(meets)).select(
        "id", "component", "signature", "size", "turn", "band", "block", F.least("block", "with").alias("x"),
        F.greatest("block", "with").alias("y")))
    places = 1 + (rows.agg(F.sum("size")).first()[0] or 0) // PLACE_BYTES
    return (rows.join(_texts_of(rows, slim), "id").withColumn("place", F.pmod(F.xxhash64("band", "x", "y"), F.lit(places)))
            .groupBy("place").applyInArrow(_meet, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group of near-duplicates of every document, named by its smallest id.

    Documents are linked if their weighted Jaccard similarity over five-word
    shingles is 0.8 or more; signatures name the pairs whose texts are compared,
    and groups are the connected ones.  Texts that are equal byte for byte are one node, and only
    the first of them is compared.  In every band's bucket, documents are first
    compared with the one that has most company over all its buckets and with
    the one of smallest id, and equal signatures with the first of them.  Then
    all documents of a bucket that are still in different groups meet.
    ASCII case and the amount of white space are ignored.  Null texts, and
    texts without words, stay alone.  Ids must be distinct integers; rows with a null id
    are left out.  Other columns are ignored.
    Returns (id, group_id, links): links counts the links found
    for the document's text; pairs that already share a group need not be compared.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    same = F.when(F.col("text").isNotNull(), F.sha2("text", 256)).otherwise(F.concat(F.lit("null "), "id"))
    members = checkpoint(slim.select("id", same.alias("content")))
    # Kept apart, so that the last join can split a text with very many copies.
    firsts = checkpoint(members.groupBy("content").agg(F.min("id").alias("first")))
    signed = checkpoint(slim.mapInArrow(_sign, "id long, bands array<long>, signature binary, size long")
                        .join(firsts.select(F.col("first").alias("id")), "id", "left_semi"))
    bands = signed.select("id", F.posexplode("bands").alias("turn", "band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = checkpoint(bands.join(sizes, "band"))
    company = crowded.groupBy("id").agg(F.sum("n").alias("company"))
    known = crowded.select("band", "id").join(company, "id")
    hub = known.groupBy("band").agg(F.max_by("id", F.struct("company", -F.col("id"))).alias("hub"),
                                    F.min("id").alias("low"))
    pairs = (known.join(hub, "band")
             .select("id", F.explode(F.array("hub", "low")).alias("other")).where("id != other")
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")))
    equal = (signed.join(signed.groupBy("signature").agg(F.min("id").alias("a")), "signature")
             .where("id != a").select("a", F.col("id").alias("b")))
    signatures = signed.select("id", "signature")
    near = (pairs.unionByName(equal).distinct()
            .join(signatures.toDF("a", "left"), "a").join(signatures.toDF("b", "right"), "b")
            .select("a", "b", "left", "right").mapInArrow(_agree, "a long, b long"))
    links = checkpoint(_links(near, slim))
    buckets = crowded.select("turn", "band", "id").join(signed.select("id", "signature", "size"), "id")
    links = checkpoint(links.unionByName(_links_between_groups(buckets, connected(links), slim)).distinct())
    degree = (links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first")
              .agg(F.count("*").alias("links")))
    groups = connected(links).withColumnRenamed("id", "first")
    return (members.join(firsts, "content").select("id", "first")
            .join(groups, "first", "left").join(degree, "first", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "first").alias("group_id"),
                    F.coalesce("links", F.lit(0)).alias("links")))
