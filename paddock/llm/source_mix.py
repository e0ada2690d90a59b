"""Mixing sources to target weights by entropy balancing.

Among all ways to weigh the documents so that every source supplies its target
number of words, the mix takes the one closest, in relative entropy per word,
to the corpus as it is.  That weight is an exponential tilt ``exp(tilt)`` with
one dual variable per source, found by Newton steps on the convex dual.  A
document's tilt depends on its source alone, so the sums per source are all an
iteration reads, and the iterations run on that table.  Rates are then rounded
into whole copies, longest documents first, each length passing its rounding
error on to the next shorter one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import checkpoint

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 40
CELL_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Words each source should supply; ``sizes`` holds (source, source_size), one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the total by weight.  A target stops at ``max_copies`` times its source's
    size and the excess is shared again by weight.  That fixed point is a common
    level per unit of weight, found from running sums over the sources in the
    order in which they reach their stop.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    given = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    stop = F.col("source_size") * float(max_copies)
    # Sources at or before a row in this order have reached their stop if the row has.
    by_stop = Window.orderBy(stop / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    total = F.sum(F.col("source_size").cast("double")).over(whole)
    free = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    spent = F.coalesce(F.sum(stop).over(before), F.lit(0.0))
    level = (given.withColumn("level", (total - spent) / free)
             .withColumn("open", F.col("level") * F.col("weight") <= stop)
             # The first source that does not reach its stop sets the level for all after it.
             .withColumn("shared", F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True)
                         .over(by_stop.rowsBetween(Window.unboundedPreceding, 0))))
    return level.select("source", "source_size",
                        F.coalesce(F.least(F.col("shared") * F.col("weight"), stop), stop).alias("target"))


def balanced_rate(size: Column, target: Column) -> Column:
    """Copies per document: ``exp(tilt)`` where the tilt solves the source's word constraint.

    The dual ``size * exp(tilt) - target * tilt`` is convex; its Newton step is
    ``target / (size * exp(tilt)) - 1``.
    """
    tilt = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                       lambda t, _: t + target / (size * F.exp(t)) - 1)
    return F.when((size > 0) & (target > 0), F.exp(tilt)).otherwise(0.0)


def _allot(max_copies: int):
    """Copies to hand out per document length of a source, longest first."""
    def run(key: tuple, lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size", ascending=False)
        rate = min(float(lengths["rate"].iloc[0]), float(max_copies))
        whole = int(np.floor(rate + 1e-9))
        owed, extra = 0.0, []
        for size, n in zip(lengths["size"], lengths["documents"]):
            owed += (rate - whole) * size * n
            room = n if size > 0 and whole < max_copies else 0
            take = int(np.clip(np.rint(owed / max(size, 1)), 0, room))
            owed -= take * size
            extra.append(take)
        return lengths[["source_key", "size", "documents"]].assign(
            whole=np.where(lengths["size"] > 0, whole, 0), extra=extra)
    return run


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_copies: int = 3,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many copies of every document a mix takes so that sources meet their targets.

    Size is the number of words; a null text has 0 words and is never taken, and
    so is an empty one.  Null is a source of its own.  ``target`` is the words
    the document's source should supply, ``taken`` the words the mix takes from
    the document: ``copies`` times its size, at most ``max_copies`` times.
    Which of several documents of equal length are taken depends on a hash of
    their ids alone, so reruns agree; repeated ids share one decision each.
    Other columns are ignored.  An empty table gives an empty result.
    Returns (id, size, source_size, target, taken, copies).
    """
    sized = checkpoint(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                   word_count(F.col(text_col)).alias("size")))
    # Null cannot be a join key; the key of a real source starts with a letter instead.
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("source_key")
    lengths = checkpoint(sized.groupBy(key, "source", "size").agg(F.count("*").alias("documents")))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = checkpoint(source_targets(totals, weights, max_copies)
                         .withColumn("rate", balanced_rate(F.col("source_size"), F.col("target")))
                         .select(key, "source_size", "target", "rate"))
    allotted = (lengths.join(targets, "source_key")
                .select("source_key", "size", "documents", "rate")
                .groupBy("source_key").applyInPandas(
                    _allot(max_copies), "source_key string, size long, documents long, whole int, extra long"))
    # Documents of one length are dealt to cells of bounded size; each cell takes its share of the extra copies.
    cells = F.ceil(F.col("documents") / CELL_DOCUMENTS)
    draw = F.xxhash64("id", F.lit(17))
    cell = Window.partitionBy("source_key", "size", "cell")
    share = F.col("extra") / F.col("documents")
    start = F.pmod(F.xxhash64("source_key", "size", "cell"), F.lit(1 << 20)) / float(1 << 20)
    start = F.when(F.col("documents") > CELL_DOCUMENTS, start).otherwise(0.5)
    place = F.row_number().over(cell.orderBy(draw, "id"))
    chosen = F.floor(place * share + start) - F.floor((place - 1) * share + start)
    copies = (sized.select("id", key, "size").join(allotted, ["source_key", "size"])
              .withColumn("cell", F.pmod(F.xxhash64("id", F.lit(5)), cells))
              .withColumn("copies", (F.col("whole") + chosen).cast("int")))
    return (copies.join(targets, "source_key")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken"), "copies"))
