"""Removing byte strings of a fixed length that occurred before anywhere in the corpus.

Whether the ``LENGTH`` bytes at a place occurred before is a question about
suffixes that share a prefix of that length.  Sorting all suffixes of a corpus
together would move every text many times over, so places are dealt to shards
by content: the smallest hash among the short grams inside a string is the same
wherever the string occurs.  Neighbouring places mostly share that gram and form
one passage.

1. Passages are counted by their gram.  A gram that occurs once holds nothing
   repeated.  What repeats is marked in bit maps of bounded size.
2. Among the rows of one batch, passages that repeat whole are settled on the
   spot: all but the first go.  Only the first travels on, so a passage that
   very many documents share sends one row per batch.
3. Passages with the same gram meet in one bucket.  Whole repeats are settled
   again; those that differ are cut into shards, each sorted as a suffix array
   by Larsson-Sadakane refinement, with common prefixes by Kasai's lemma, and
   the shards are merged by binary search.  Where very many passages differ
   around the same gram, every place travels by the hash of its own string
   instead, so no bucket has to hold them all.
4. Each document is cleaned of the bytes its repeated places cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.llm.arrays import U, SubstringHasher, byte_slices, small_batches
from paddock.llm.tables import checkpoint

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1
#: Bit maps have at most 2 ** this many bits (16 MB each); fuller maps let more passages through, never fewer.
MAP_BITS = 27
SHARD_BYTES = 1 << 20
#: Repeated passages per bucket, on average.
BUCKET_PASSAGES = 20_000
#: Different passages of one gram, from which on their places are dealt out one by one.
CROWD = 20_000
#: Rows of the same id are told apart by multiples of this in their places.
COPY = 1 << 40


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks."""
    n = len(x) - width + 1
    padded = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, dtype=x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).reshape(-1)
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of places whose strings share their smallest gram.

    Returns, per passage: the gram's hash, the hash of the passage's bytes, the
    row, the first place in the slice, and the number of places.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, dtype=t) for t in (U, U, np.int64, np.int64, np.int64))
    hashes = SubstringHasher(data)
    gram = hashes.every(GRAM)
    tagged = (gram & U(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=U)
    lowest = (sliding_minimum(tagged, WINDOW) & U(0xFFFFFFFF)).astype(np.int64)
    first = np.ones(len(lowest), dtype=bool)
    first[1:] = lowest[1:] != lowest[:-1]
    # Strings do not cross documents: places close to an end are taken out.
    inside = np.zeros(len(lowest) + 1, dtype=np.int64)
    begin = np.minimum(bounds[:-1], len(lowest))
    end = np.maximum(np.minimum(bounds[1:] - LENGTH + 1, len(lowest)), begin)
    np.add.at(inside, begin, 1)
    np.add.at(inside, end, -1)
    valid = np.cumsum(inside[:-1]) > 0
    first[1:] |= valid[1:] != valid[:-1]
    starts = np.flatnonzero(first)
    stops = np.append(starts[1:], len(lowest))
    starts, stops = starts[valid[starts]], stops[valid[starts]]
    rows = np.searchsorted(bounds, starts, side="right") - 1
    return gram[lowest[starts]], hashes(starts, stops + LENGTH - 1), rows, starts, stops - starts


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each gram with up to two different passages of a batch; a gram seen again in one passage comes twice.

    The first row of a gram also has the number of its different passages.
    """
    for batch in small_batches(batches, 0):
        found = [passages(piece.data, piece.bounds)[:2] for piece in byte_slices(batch.column(0))]
        if not found:
            continue
        gram, whole = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((whole, gram))
        gram, whole = gram[order], whole[order]
        first = np.ones(len(gram), dtype=bool)
        first[1:] = gram[1:] != gram[:-1]
        last = np.append(first[1:], True)[:len(gram)]
        keep = first | last  # the smallest and the largest passage hash of the gram
        other = first.copy()
        other[1:] |= whole[1:] != whole[:-1]
        at = np.flatnonzero(first)
        passages_of = np.zeros(len(gram), dtype=np.int32)
        passages_of[at] = np.add.reduceat(other, at, dtype=np.int32) if len(at) else 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(gram[keep].view(np.int64)), pa.array((whole[keep] >> U(32)).astype(np.uint32).view(np.int32)),
             pa.array(passages_of[keep])], names=["gram", "whole", "passages"])


def _bit_map(grams: DataFrame, bits: int) -> np.ndarray:
    """Bit map of the grams' upper bits; its words are aggregated in Spark."""
    place = F.shiftrightunsigned("gram", 64 - bits)
    found = (grams.select(F.shiftrightunsigned(place, 6).cast("int").alias("word"),
                          F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - bits}) & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("mask")).toArrow())
    words = np.zeros(1 << (bits - 6), dtype=U)
    words[found["word"].to_numpy()] = found["mask"].to_numpy().view(U)
    return words


def _marked(words: np.ndarray, gram: np.ndarray) -> np.ndarray:
    bits = len(words).bit_length() - 1 + 6
    place = gram >> U(64 - bits)
    return (words[(place >> U(6)).astype(np.int64)] >> (place & U(63))) & U(1) == 1


def _runs(row: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of places that follow each other in the same row."""
    order = np.lexsort((start, row))
    row, start, n = row[order], start[order], n[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (start[1:] != (start + n)[:-1])
    at = np.flatnonzero(new)
    total = np.cumsum(n)
    ends = np.append(at[1:], len(row)) - 1
    return row[at], start[at], total[ends] - total[at] + n[at] if len(at) else n[:0]


def _later(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by all keys, the last first, and whether each is not the first of its last two keys."""
    order = np.lexsort(keys)
    a, b = keys[-1][order], keys[-2][order]
    later = np.zeros(len(order), dtype=bool)
    later[1:] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    return order, later


def _single_places(piece, gram, whole, row, start, n, local, crowded):
    """Passages of crowded grams replaced by their single places, which go by the hash of their string."""
    many = np.isin(gram, crowded)
    size = n[many]
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    at = np.repeat(local[many], size) + step
    string = SubstringHasher(piece.data, seed=3)(at, at + LENGTH) if len(at) else np.empty(0, dtype=U)
    single = (string, string, np.repeat(row[many], size), np.repeat(start[many], size) + step, np.ones_like(at), at)
    columns = [np.concatenate([c[~many], s]) for c, s in zip((gram, whole, row, start, n, local), single)]
    return *columns, np.arange(len(columns[0])) >= np.count_nonzero(~many)


def _repeated(again: np.ndarray, varied: np.ndarray, crowded: np.ndarray):
    """Passages whose gram repeats, with their bytes where they vary; runs already known to repeat have no gram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found, pieces = [], list(byte_slices(batch.column(1)))
            for k, piece in enumerate(pieces):
                gram, whole, rows, starts, n = passages(piece.data, piece.bounds)
                keep = _marked(again, gram)
                found.append(_single_places(piece, gram[keep], whole[keep], piece.first + rows[keep],
                                            (starts - piece.bounds[rows])[keep], n[keep], starts[keep], crowded))
                found[-1] += (np.full(len(found[-1][0]), k),)
            if not found:
                continue
            gram, whole, row, start, n, local, single, k = (np.concatenate(part) for part in zip(*found))
            ids = np.asarray(batch.column(0))
            start = start + np.asarray(batch.column(2))[row] * COPY
            order, later = _later(start, ids[row], whole, gram)
            first, rest = order[~later], order[later]
            known_row, known_start, known_n = _runs(row[rest], start[rest], n[rest])
            text = [pieces[p].data[s:s + size].tobytes() if v else None for p, s, size, v in zip(
                k[first].tolist(), local[first].tolist(), (n[first] + LENGTH - 1).tolist(),
                (_marked(varied, gram[first]) & ~single[first]).tolist())]
            none = pa.nulls(len(known_row), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([pa.array(gram[first].view(np.int64)), none]),
                pa.concat_arrays([pa.array(whole[first].view(np.int64)), none]),
                pa.array(ids[np.concatenate([row[first], known_row])]),
                pa.array(np.concatenate([start[first], known_start])),
                pa.array(np.concatenate([n[first], known_n])),
                pa.concat_arrays([pa.array(text, pa.binary()), pa.nulls(len(known_row), pa.binary())])],
                names=["gram", "whole", "id", "start", "n", "text"])
    return run


def suffix_array(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Places of ``data`` in the order of the ``length`` bytes that follow them.

    Larsson-Sadakane refinement: places are ranked by eight bytes, then groups
    of equal rank are sorted by the rank of the place as far ahead as is already
    compared, which doubles the compared length.  Groups of one are left alone.
    """
    n = len(data)
    order = np.argsort(_eight_bytes(data), kind="stable")
    words = _eight_bytes(data)[order]
    rank = np.empty(n + length, dtype=np.int64)
    rank[n:] = -1
    new = np.ones(n, dtype=bool)
    new[1:] = words[1:] != words[:-1]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    compared = 8
    while compared < length:
        step = min(compared, length - compared)
        alone = new & np.append(new[1:], True)
        slots = np.flatnonzero(~alone)
        if not len(slots):
            break
        members = order[slots]
        key = rank[members] * (n + 1) + rank[members + step] + 1
        by = np.argsort(key, kind="stable")
        members, key = members[by], key[by]
        order[slots] = members
        split = np.ones(len(slots), dtype=bool)
        split[1:] = key[1:] != key[:-1]
        new[slots] = split
        rank[members] = np.maximum.accumulate(np.where(split, slots, 0))
        compared += step
    return order


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(U)
    word = np.zeros(len(data), dtype=U)
    for j in range(8):
        word = (word << U(8)) | padded[j:j + len(data)]
    return word


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Bytes that each place shares with its predecessor in the suffix array, up to ``length``.

    By Kasai's lemma the common prefix shrinks by at most one from a place to
    the next, so every eighth place is compared from its first byte and the
    others start from what their neighbour leaves them.  The lemma needs a true
    order, so nothing is carried on from places that are equal up to ``length``.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(length, dtype=np.uint8)])
    words = _eight_bytes(padded)
    shared = np.zeros(n, dtype=np.int64)

    def extend(at: np.ndarray) -> None:
        at = at[before[at] >= 0]
        while len(at):
            at = at[shared[at] < length]
            near, far = at + shared[at], before[at] + shared[at]
            differ = words[near] ^ words[far]
            same = differ == 0
            # Equal leading bytes of the first word that differs.
            rest = at[~same]
            shared[rest] += (8 - (np.frexp(differ[~same].astype(np.float64))[1] + 7) // 8).clip(0, 7)
            at = at[same]
            shared[at] += 8

    every = np.arange(0, n, 8)
    extend(every)
    carried = (np.arange(n) % 8 == 0) & (shared < length)
    left = np.maximum.accumulate(np.where(carried, shared + np.arange(n), 0))
    others = np.flatnonzero(np.arange(n) % 8)
    shared[others] = np.maximum(left[others] - others, 0)
    extend(others)
    return np.minimum(shared, length)[order]


def _shard(text: list[bytes], first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a shard in the order of their strings: passage, offset, and the number of the string."""
    data = np.frombuffer(b"".join(text), np.uint8)
    sizes = n + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data)
    string = np.cumsum(common_prefixes(data, order) < LENGTH)
    passage = np.searchsorted(begins, order, side="right") - 1
    offset = order - begins[passage]
    whole = offset < n[passage]
    return first + passage[whole], offset[whole], string[whole]


def _settle(table: pa.Table) -> pa.Table:
    """Places of a bucket whose string starts earlier elsewhere, in runs."""
    known = table.filter(pc.is_null(table["gram"]))
    table = table.filter(pc.is_valid(table["gram"]))
    gram, whole, ids, starts, n = (np.asarray(table[c]) for c in ("gram", "whole", "id", "start", "n"))
    order, later = _later(starts, ids, whole, gram)
    rest = order[later]
    found = [(np.asarray(known["id"]), np.asarray(known["start"]), np.asarray(known["n"])),
             (ids[rest], starts[rest], n[rest])]
    text = table["text"].take(pa.array(order[~later]))
    varied = np.asarray(pc.is_valid(text))
    if varied.any():
        first = order[~later][varied]
        found.append(_partial_repeats(ids[first], starts[first], n[first], text.drop_null().to_pylist()))
    ids, starts, n = _runs(*(np.concatenate(part) for part in zip(*found)))
    return pa.table({"id": ids, "start": starts, "n": n})


def _partial_repeats(ids: np.ndarray, starts: np.ndarray, n: np.ndarray, text: list[bytes]):
    """Single places in differing passages whose string starts earlier in one of them."""
    sizes = np.cumsum(n + LENGTH - 1)
    cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1], SHARD_BYTES)))
    runs = [_shard(text[a:b], a, n[a:b]) for a, b in zip(cuts, np.append(cuts[1:], len(n)))]
    found_passage, found_offset = [], []
    seen = np.empty(0, dtype=U), np.empty(0, np.int64), np.empty(0, np.int64)
    for passage, offset, string in runs:
        order = np.lexsort((starts[passage] + offset, ids[passage], string))
        passage, offset, string = passage[order], offset[order], string[order]
        first = np.ones(len(string), dtype=bool)
        first[1:] = string[1:] != string[:-1]
        found_passage.append(passage[~first])
        found_offset.append(offset[~first])
        if len(runs) > 1:
            seen = _merge(seen, passage[first], offset[first], ids, starts, text, found_passage, found_offset)
    passage, offset = np.concatenate(found_passage), np.concatenate(found_offset)
    return ids[passage], starts[passage] + offset, np.ones(len(passage), dtype=np.int64)


def _merge(seen, passage, offset, ids, starts, text, found_passage, found_offset):
    """Look up a shard's distinct strings among those of earlier shards; the later occurrence is a repeat."""
    data = np.frombuffer(b"".join(text[i] for i in np.unique(passage)), np.uint8)
    own, index = np.unique(passage, return_inverse=True)
    sizes = np.array([len(text[i]) for i in own])
    at = (np.cumsum(sizes) - sizes)[index] + offset
    key = SubstringHasher(data, seed=3)(at, at + LENGTH)
    keys, places, offsets = seen
    slot = np.searchsorted(keys, key)
    known = slot < len(keys)
    known[known] = keys[slot[known]] == key[known]
    old, new = slot[known], np.flatnonzero(known)
    was = np.stack([ids[places[old]], starts[places[old]] + offsets[old]])
    now = np.stack([ids[passage[new]], starts[passage[new]] + offset[new]])
    earlier = (now[0] < was[0]) | ((now[0] == was[0]) & (now[1] < was[1]))
    found_passage += [places[old[earlier]], passage[new[~earlier]]]
    found_offset += [offsets[old[earlier]], offset[new[~earlier]]]
    places[old[earlier]], offsets[old[earlier]] = passage[new[earlier]], offset[new[earlier]]
    fresh = np.flatnonzero(~known)
    fresh = fresh[np.argsort(key[fresh])]
    into = np.searchsorted(keys, key[fresh])
    return (np.insert(keys, into, key[fresh]), np.insert(places, into, passage[fresh]),
            np.insert(offsets, into, offset[fresh]))


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole text and spans of repeated places in, cleaned bytes out."""
    for batch in small_batches(batches, 1):
        removed, spans, kept = [], [], []
        for text, places in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            runs = []
            for place in sorted(places.as_py() or [], key=lambda p: p["start"]):
                begin, end = place["start"], place["start"] + place["n"] + LENGTH - 1
                if runs and begin <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([begin, end])
            at, parts = 0, []
            for begin, end in runs:
                parts.append(data[at:begin])
                at = end
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(len(runs))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r + len(k) for r, k in zip(removed, kept)], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary()), *batch.columns[3:]],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept", *batch.schema.names[3:]])


def repeated_places(docs: DataFrame) -> DataFrame:
    """Runs of places (id, start, n) whose ``LENGTH`` bytes start earlier too, for rows (id, text, copy).

    The places of a row start from ``copy`` times ``COPY``.
    """
    counted = checkpoint(
        docs.select("text").mapInArrow(_keys, "gram long, whole int, passages int").repartition("gram").groupBy("gram")
        .agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"),
             F.sum("passages").alias("passages"))
        .where("n > 1").select("gram", "n", (F.col("low") != F.col("high")).alias("varied"), "passages"))
    many = F.col("varied") & (F.col("passages") > CROWD)
    grams, rows = counted.agg(F.count("*"), F.coalesce(
        F.sum(F.when(many, F.col("passages") * WINDOW).otherwise(F.col("n"))), F.lit(0))).first()
    crowded = counted.where(many).select("gram").toArrow()["gram"].to_numpy().view(U)
    bits = min(MAP_BITS, max(12, (32 * grams).bit_length()))
    again, varied = _bit_map(counted, bits), _bit_map(counted.where("varied"), bits)
    found = docs.mapInArrow(_repeated(again, varied, crowded),
                            "gram long, whole long, id long, start long, n long, text binary")
    buckets = F.lit(1 + rows // BUCKET_PASSAGES)
    return (found.withColumn("bucket", F.pmod(F.coalesce("gram", F.xxhash64("id", "start")), buckets))
            .groupBy("bucket").applyInArrow(_settle, "id long, start long, n long"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows (id, text) with a number that tells rows of the same id apart."""
    twice = checkpoint(docs.where("id is not null").groupBy("id").count().where("count > 1").select("id"))
    if twice.isEmpty():
        return docs.withColumn("copy", F.lit(0).cast("long"))
    order = Window.partitionBy("id").orderBy("text")
    return (docs.join(twice, "id", "left_anti").withColumn("copy", F.lit(0).cast("long"))
            .unionByName(docs.join(twice, "id", "left_semi")
                         .withColumn("copy", (F.row_number().over(order) - 1).cast("long"))))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: bool = False) -> DataFrame:
    """Every document without the bytes covered by a 100-byte string that also starts earlier.

    Texts are read as UTF-8 bytes; null counts as empty.  Earlier means in a
    document of smaller id, or before in the same document.  Overlapping
    occurrences count, strings never cross documents, and all are judged on the
    texts as given.  Texts under 100 bytes stay whole.  Ids are integers; rows
    of the same id follow each other in the order of their texts, and a row with a null id neither loses bytes nor causes losses.
    ``kept`` may end or start inside a character.  Other columns are ignored, or, with
    ``carry``, come along in a struct ``carried``, which saves joining them again.
    Returns (id, n_bytes, n_removed, n_spans, kept).
    """
    others = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("carried")] if carry else []
    slim = _numbered(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *others))
    copy = F.floor(F.col("start") / COPY).cast("long")
    places = (repeated_places(slim.where("id is not null").select("id", "text", "copy")).groupBy("id", copy.alias("copy"))
              .agg(F.collect_list(F.struct(F.pmod("start", F.lit(COPY)).alias("start"), "n")).alias("places")))
    schema = StructType.fromDDL("id long, n_bytes long, n_removed long, n_spans long, kept binary")
    if carry:
        schema = schema.add(slim.schema["carried"])
    cleaned = slim.join(places, ["id", "copy"], "left").select(
        "id", "text", "places", *(["carried"] if carry else [])).mapInArrow(_clean, schema)
    return cleaned.withColumnRenamed("id", id_col)


def digest(cleaned: DataFrame) -> DataFrame:
    """The kept bytes replaced by their SHA-256."""
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")



def readable(kept: Column) -> Column:
    """Kept bytes as text, without the parts of characters that a removal cut through."""
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("\ufffd"), F.lit(""))
