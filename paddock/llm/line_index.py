"""Lines that many documents share, in an index that documents can join and leave.

An exact table counts the documents that hold each line.  Cuckoo filters, one per
shard of the lines, hold a fingerprint of every line that enough documents share;
unlike Bloom filters they also forget, so lines come back once documents leave.
The table names the few other lines that the filters take for shared ones, which
makes the answer exact for all indexed documents.  Documents are cleaned where
they lie: only filters travel, texts and lines don't.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.releases import Releases

BUCKETS = 1 << 14
SLOTS = 4
#: Shared lines a filter holds on average at most: three quarters of its room.
SHARD_LINES = BUCKETS * SLOTS * 3 // 4
#: Filters up to this size are sent to all tasks; beyond it, lines are joined with the table.
SENT_BYTES = 64 << 20
MOST_MOVES = 2000
_STRIPPED = " \t\n\x0b\x0c\r"
_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
_DIGEST = np.dtype([("bucket", "<u4"), ("shard", "<u4"), ("print", "<u4"), ("rest", "V20")])
COUNTS = "line binary, n long, before long"
FILTERS = "shard int, shards int, slots binary"


def line_id(line: str) -> bytes | None:
    """Digest of a line without case and surrounding white space; None if nothing is left."""
    key = line.strip(_STRIPPED)
    if not key:
        return None
    return hashlib.sha256((key.lower() if key.isascii() else key.translate(_ASCII_LOWER)).encode()).digest()


# Cuckoo filters ------------------------------------------------------------------

def places(lines: list[bytes], shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shard, fingerprint and the two buckets of every line."""
    digests = np.frombuffer(b"".join(lines), dtype=_DIGEST)
    prints = np.maximum(digests["print"], 1)
    first = digests["bucket"] % np.uint32(BUCKETS)
    return (digests["shard"] % np.uint32(shards)).astype(np.int64), prints, first, first ^ _step(prints)


def _step(prints):
    """What leads from either bucket of a fingerprint to the other."""
    return (prints * np.uint32(0x5BD1E995) >> np.uint32(16)) % np.uint32(BUCKETS)


def insert(slots: np.ndarray, print_: int, bucket: int, other: int) -> None:
    """Put a fingerprint into one of its buckets, moving others to their second bucket to make room."""
    for at in (bucket, other):
        free = np.flatnonzero(slots[at] == 0)
        if len(free):
            slots[at, free[0]] = print_
            return
    at, print_ = other, np.uint32(print_)
    for move in range(MOST_MOVES):
        slot = move % SLOTS
        slots[at, slot], print_ = print_, slots[at, slot]
        at ^= int(_step(np.full(1, print_))[0])
        free = np.flatnonzero(slots[at] == 0)
        if len(free):
            slots[at, free[0]] = print_
            return
    raise RuntimeError("a filter is full; use more shards")


def remove(slots: np.ndarray, print_: int, bucket: int, other: int) -> None:
    """Take one copy of an inserted fingerprint out."""
    for at in (bucket, other):
        held = np.flatnonzero(slots[at] == print_)
        if len(held):
            slots[at, held[0]] = 0
            return


def contains(filters: np.ndarray, lines: list[bytes]) -> np.ndarray:
    """Whether the filter of each line's shard has its fingerprint."""
    if not lines:
        return np.zeros(0, dtype=bool)
    shard, prints, first, second = places(lines, len(filters))
    found = filters[shard, first] == prints[:, None]
    found |= filters[shard, second] == prints[:, None]
    return found.any(axis=1)


def _update(shards: int):
    """The filter of one shard after lines became shared or ceased to be."""
    def run(stored: pa.Table, changes: pa.Table) -> pa.Table:
        slots = np.zeros((BUCKETS, SLOTS), dtype=np.uint32)
        if len(stored):
            slots = np.frombuffer(stored["slots"][0].as_py(), np.uint32).reshape(BUCKETS, SLOTS).copy()
        _, prints, first, second = places(changes["line"].to_pylist(), shards)
        joins = np.asarray(changes["joins"])
        # Lines that leave go first, to make room.
        for i in np.argsort(joins, kind="stable").tolist():
            (insert if joins[i] else remove)(slots, prints[i], int(first[i]), int(second[i]))
        shard = (stored if len(stored) else changes)["shard"][0]
        return pa.table({"shard": pa.array([shard.as_py()], pa.int32()), "shards": pa.array([shards], pa.int32()),
                         "slots": pa.array([slots.tobytes()], pa.binary())})
    return run


# Spark jobs ----------------------------------------------------------------------

def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts of a batch that hold each line."""
    for batch in batches:
        counts = Counter()
        for text in batch.column(0):
            counts.update({line_id(line) for line in (text.as_py() or "").split("\n")})
        counts.pop(None, None)
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                         names=["line", "n"])


def _with_shard(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = places(batch.column(0).to_pylist(), shards)[0].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], names=["line", "joins", "shard"])
    return run


def _found(filters: np.ndarray):
    """The given lines that the filters have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column(0)
            yield pa.RecordBatch.from_arrays([lines.filter(pa.array(contains(filters, lines.to_pylist())))], names=["line"])
    return run


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line of each text once, as (text_id, line)."""
    for batch in batches:
        for text_id, text in zip(batch.column(0), batch.column(1)):
            lines = {line_id(line) for line in text.as_py().split("\n")} - {None}
            yield pa.RecordBatch.from_arrays([pa.array([text_id.as_py()] * len(lines), pa.string()),
                                              pa.array(lines, pa.binary())], names=["text_id", "line"])


def _clean(filters: np.ndarray | None = None, unshared: frozenset = frozenset()):
    """Texts without shared lines: those that ``filters`` have, or else those listed in the third column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py() or "").split("\n") for text in batch.column(1)]
            lines = [[line_id(line) for line in text] for text in texts]
            if filters is None:
                drop = [set(listed.as_py() or ()) for listed in batch.column(2)]
            else:
                known = list({line for row in lines for line in row} - {None} - unshared)
                drop = [{known[i] for i in np.flatnonzero(contains(filters, known))}] * len(texts)
            kept = [[part for part, line in zip(text, ids) if line not in gone]
                    for text, ids, gone in zip(texts, lines, drop)]
            n_lines, n_kept = (np.fromiter(map(len, x), np.int64, len(x)) for x in (texts, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_lines), pa.array(n_lines - n_kept), pa.array(map("\n".join, kept), pa.string())],
                names=["id", "n_lines", "n_dropped", "text"])
    return run


class LineIndex:
    """Counts of the documents that hold each line, kept under ``folder`` for later sessions.

    A line counts without surrounding white space and without case (A to Z);
    blank lines never count.  A line that at least ``least`` documents hold is
    shared.  Every row is a document of its own, also where rows repeat; a null
    text is an empty one.  A change is published whole: one that stops half-way
    leaves the index as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = 10):
        self.spark, self.least, self.state = spark, least, Releases(spark, folder)

    def insert(self, docs: DataFrame, text_col: str = "text") -> None:
        """Add documents."""
        self._change(docs.select(text_col), 1)

    def delete(self, docs: DataFrame, text_col: str = "text") -> None:
        """Take documents out, given with the texts they were inserted with; raises if some never were."""
        self._change(docs.select(text_col), -1)

    def _read(self, name: str, columns: str) -> DataFrame:
        stored = self.state.tables()
        return self.state.load(stored[name]) if name in stored else self.spark.createDataFrame([], columns)

    def _change(self, texts: DataFrame, sign: int) -> None:
        delta = texts.mapInArrow(_count_lines, "line binary, n long").select(
            "line", (F.col("n") * sign).alias("n"), F.lit(0).cast("long").alias("before"))
        stored = self._read("counts", COUNTS).select("line", "n", F.col("n").alias("before")).where("n != 0")
        merged = stored.unionByName(delta).groupBy("line").agg(F.sum("n").alias("n"), F.sum("before").alias("before"))
        written = self.state.write("counts", merged)
        counts = self.state.load([written])
        now, then = F.col("n") >= self.least, F.col("before") >= self.least
        shared, fewest = counts.agg(F.count_if(now), F.min("n")).first()
        if (fewest or 0) < 0:
            raise ValueError("some of these documents are not in the index")

        filters = self._read("filters", FILTERS)
        shards = filters.agg(F.max("shards")).first()[0] or 0
        if shared > shards * SHARD_LINES:
            # Room for as many again; all shared lines move to new filters.
            shards, filters, then = math.ceil(2 * shared / SHARD_LINES), filters.limit(0), F.lit(False)
        changes = counts.where(now != then).select("line", now.alias("joins"))
        if shards:
            changes = changes.mapInArrow(_with_shard(shards), "line binary, joins boolean, shard int")
            filters = filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(_update(shards), FILTERS)
        self.state.publish({"counts": [written], "filters": [self.state.write("filters", filters)]})

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Indexed documents without their shared lines, the others joined as they were.

        The answer is exact for documents in the index; in others, about two in a
        billion lines may be taken for shared ones.  Ids may be null or repeat;
        other columns are left out.  Returns (id, n_lines, n_dropped, text);
        ``n_lines`` counts before dropping, and a null or empty text has one line.
        """
        slim = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
        columns = f"id {slim.schema['id'].dataType.simpleString()}, n_lines long, n_dropped long, text string"
        filters, counts = self._read("filters", FILTERS), self._read("counts", COUNTS)
        shards = filters.agg(F.max("shards")).first()[0] or 0
        if shards * BUCKETS * SLOTS * 4 <= SENT_BYTES:
            slots = np.zeros((max(shards, 1), BUCKETS, SLOTS), dtype=np.uint32)
            for row in filters.toLocalIterator():
                slots[row.shard] = np.frombuffer(row.slots, np.uint32).reshape(BUCKETS, SLOTS)
            few = counts.where(F.col("n") < self.least).select("line").mapInArrow(_found(slots), "line binary")
            cleaned = slim.mapInArrow(_clean(slots, frozenset(bytes(r.line) for r in few.collect())), columns)
        else:
            # Equal texts lose equal lines, so a text's digest names its rows.
            named = slim.withColumn("text_id", F.sha2("text", 256))
            lines = named.groupBy("text_id").agg(F.min("text")).mapInArrow(_lines, "text_id string, line binary")
            listed = (lines.join(counts.where(F.col("n") >= self.least).select("line"), "line")
                      .groupBy("text_id").agg(F.collect_list("line").alias("lines")))
            cleaned = named.join(listed, "text_id", "left").select("id", "text", "lines").mapInArrow(_clean(), columns)
        return cleaned.withColumnRenamed("id", id_col)
