"""Groups of spelling variants among the frequent words of a corpus.

Two words are near if one edit (a letter inserted, deleted or replaced) turns one
into the other.  An edit changes the word's letter counts by at most two in all,
so near words are close in the space of letter counts.  K-d trees over these
counts find them: one tree over a sample of the words splits every word length
into cells, words visit the cells that one edit can reach, and a tree inside
each cell leads them to the few words whose letter order is then compared.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import checkpoint

#: Letters are counted in this many coordinates, by code point; letters that share one only loosen the search.
COORDINATES = 32
LEAF_WORDS = 256
CELL_WORDS = 20_000
#: Words that the tree of cells is built from. They decide which task compares a word, never what is found.
SAMPLE_WORDS = 200_000
HELD_WORDS = 1 << 18
MAX_ROUNDS = 40
_ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _count_words(least_letters: int):
    """Occurrences of every word in a task's texts, handed on whenever many are held."""
    word = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % least_letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        words = [w.lower() if w.isascii() else w.translate(_ASCII_LOWER) for w in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(word.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)
    return run


def frequent_words(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Words of at least ``least_letters`` letters that occur ``least_count`` times or more, as (word, n)."""
    return (docs.select(text_col).mapInArrow(_count_words(least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


# K-d trees over letter counts ----------------------------------------------------

class Node(NamedTuple):
    """A box of letter counts; a leaf has the places of its words, or the number of its cell."""

    low: np.ndarray
    high: np.ndarray
    members: np.ndarray
    parts: tuple = ()


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    width = max(map(len, words), default=1)
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    rows, columns = np.nonzero(codes)
    counts = np.zeros((len(codes), COORDINATES), dtype=np.float32)
    np.add.at(counts, (rows, codes[rows, columns] % COORDINATES), 1)
    return counts


def build(counts: np.ndarray, size: int, tight: bool = True) -> Node:
    """Halve the words along the most varied coordinate until ``size`` or fewer, or equal ones, are left.

    Boxes are those of the words; if not ``tight`` they share out the whole
    space, so that words which the tree was not built from have a place too.
    """
    def split(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> Node:
        own = counts[members]
        if tight:
            low, high = own.min(axis=0, initial=np.inf), own.max(axis=0, initial=-np.inf)
        axis = int(own.var(axis=0).argmax()) if len(members) > size else 0
        values = own[:, axis]
        if len(members) <= size or values.min() == values.max():
            return Node(low, high, members)
        cut = min(np.median(values), values.max() - 1)
        cut = np.floor(cut)
        left_high, right_low = high.copy(), low.copy()
        left_high[axis], right_low[axis] = cut, cut + 1
        return Node(low, high, members[:0], (split(members[values <= cut], low, left_high),
                                             split(members[values > cut], right_low, high)))

    space = np.zeros(COORDINATES, np.float32), np.full(COORDINATES, np.inf, np.float32)
    return split(np.arange(len(counts)), *space)


def reach(node: Node, counts: np.ndarray, more: int, fewer: int,
          at: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves with the places of all ``counts`` that come into their box by up to ``more`` letters and ``fewer``."""
    at = np.arange(len(counts)) if at is None else at
    own = counts[at]
    at = at[(np.maximum(node.low - own, 0).sum(axis=1) <= more) & (np.maximum(own - node.high, 0).sum(axis=1) <= fewer)]
    if len(at) == 0:
        return
    if not node.parts:
        yield node, at
    for part in node.parts:
        yield from reach(part, counts, more, fewer, at)


def one_edit(codes: np.ndarray, others: np.ndarray, length: int, longer: bool) -> np.ndarray:
    """Whether each word of ``length`` letters becomes the other by replacing, or else inserting, one letter."""
    if not longer:
        return (codes[:, :length] != others[:, :length]).sum(axis=1) == 1
    head = np.logical_and.accumulate(codes[:, :length] == others[:, :length], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((codes[:, :length] == others[:, 1:length + 1])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= length


def near_pairs(codes: np.ndarray, queries: np.ndarray, points: np.ndarray, length: int,
               longer: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of queries of ``length`` letters and the points one edit away, which all have one letter more if ``longer``."""
    sought, held = letter_counts(codes[queries]), letter_counts(codes[points])
    for leaf, at in reach(build(held, LEAF_WORDS), sought, 1, 0 if longer else 1):
        members = held[leaf.members]
        for some in np.array_split(at, 1 + len(at) * len(members) // (1 << 22)):
            # For whole numbers whose sums differ by one letter or none, a squared distance up to 2 means one edit's change.
            squares = ((sought[some] ** 2).sum(axis=1)[:, None] + (members ** 2).sum(axis=1)
                       - 2 * sought[some] @ members.T)
            i, j = np.nonzero(squares <= 2)
            a, b = queries[some[i]], points[leaf.members[j]]
            near = one_edit(codes[a], codes[b], length, longer)
            yield a[near], b[near]


# Spark jobs ----------------------------------------------------------------------

def _visits(trees: dict[int, Node]):
    """Each word once as a member of its own cell, and once for every cell that an edit leads to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(pc.utf8_length(batch.column(0)))
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                counts = letter_counts(code_points(own.column(0).to_pylist()))
                for to, more, fewer, member in ((length, 0, 0, True), (length, 1, 1, False), (length + 1, 1, 0, False)):
                    for leaf, at in reach(trees[to], counts, more, fewer) if to in trees else ():
                        rows = own.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), to, np.int32)), pa.array(np.full(len(at), leaf.members[0], np.int32)),
                             pa.array(np.full(len(at), member)), *rows.columns],
                            names=["length", "cell", "member", "word", "n"])
    return run


def _meet(table: pa.Table) -> pa.Table:
    """Near words of one cell: how many each word has here, and the most frequent of them."""
    length = table["length"][0].as_py()
    words, n = table["word"].to_pylist(), np.asarray(table["n"])
    codes, member = code_points(words), np.asarray(table["member"])
    own = (codes != 0).sum(axis=1)
    rank = np.empty(len(words), dtype=np.int64)
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), dtype=np.int64)
    rank[order] = np.arange(len(words))
    found, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))
    points = np.flatnonzero(member)
    for longer in (False, True):
        queries = np.flatnonzero(~member & (own == length - longer))
        for a, b in near_pairs(codes, queries, points, length - longer, longer) if len(queries) and len(points) else ():
            # Words of one length visit each other's cells, a shorter word comes to the longer one only.
            for x, y in ((a, b), (b, a)) if longer else ((a, b),):
                np.add.at(found, x, 1)
                np.minimum.at(best, x, rank[y])
    some = np.flatnonzero(found)
    form = order[best[some]]
    return pa.table({"word": pa.array([words[i] for i in some], pa.string()), "n_near": found[some],
                     "form": pa.array([words[i] for i in form], pa.string()), "form_n": n[form]})


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones: their number and the most frequent of them, ties to the smallest.

    ``words`` holds distinct words as (word, n).  Returns (word, n_near, form, form_n).
    """
    step = max(1, words.count() // SAMPLE_WORDS)
    sample, trees = defaultdict(list), {}
    for word, in words.where(F.pmod(F.xxhash64("word"), F.lit(step)) == 0).select("word").toLocalIterator():
        sample[len(word)].append(word)
    for length, in words.select(F.length("word")).distinct().collect():
        tree = build(letter_counts(code_points(sample[length])), max(1, CELL_WORDS // step), tight=False)
        trees[length] = _numbered(tree, count())
    cells = (words.select("word", "n").mapInArrow(_visits(trees), "length int, cell int, member boolean, word string, n long")
             .groupBy("length", "cell").applyInArrow(_meet, "word string, n_near long, form string, form_n long"))
    best = F.struct((-F.col("form_n")).alias("less"), F.col("form"))
    return (cells.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def _numbered(node: Node, numbers: Iterator[int]) -> Node:
    """The tree with a number for each leaf in place of its words."""
    if node.parts:
        return node._replace(parts=tuple(_numbered(part, numbers) for part in node.parts))
    return node._replace(members=np.array([next(numbers)]))


def roots(forms: DataFrame) -> DataFrame:
    """The end of the way from every word over its form, the form's form and so on; ways must have no circles.

    Every round doubles the steps taken.  ``forms`` holds (word, form) without nulls.  Returns (word, root).
    """
    ways = checkpoint(forms.select("word", F.col("form").alias("root")))
    for _ in range(MAX_ROUNDS):
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("end"))
        ahead = checkpoint(ways.join(further, "root", "left").select(
            "word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")))
        ways = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return ways
    raise RuntimeError(f"forms did not end within {MAX_ROUNDS} rounds")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """The frequent words of all texts, with the common form that each may be a misspelling of.

    Words are the longest runs of Latin letters, with A to Z in lower case; those
    of fewer than ``least_letters`` letters or ``least_count`` occurrences are left
    out.  A word's form is its most frequent near word, ties to the smallest in
    code-point order, if that is at least ``times`` as frequent as the word.
    Following forms to the last gives the root, the word itself where it has none.
    Null and empty texts hold no words; rows that occur twice count twice; other
    columns are ignored.  An empty table gives an empty result.
    Returns (word, form, root, n, n_near, form_n).
    """
    words = checkpoint(frequent_words(docs, text_col, least_letters, least_count))
    near = words.join(near_words(words).withColumnRenamed("form_n", "near_n"), "word", "left")
    common = F.col("near_n") >= times * F.col("n")
    found = checkpoint(near.select("word", F.when(common, F.col("form")).alias("form"), "n",
                                   F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                   F.when(common, F.col("near_n")).alias("form_n")))
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
