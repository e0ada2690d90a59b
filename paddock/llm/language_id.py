"""Language identification by prediction with partial matching over bytes.

For every language a tree of byte contexts of up to ``ORDER`` bytes predicts
the next byte.  A byte that a context has not seen costs an escape and is
predicted by the next shorter context, down to a uniform guess.  After training
the statistics are frozen, so the exact code length of every byte in every
context is a constant: the trees of all languages are laid out as one tree of
contexts with a row of code lengths per language, and scoring a text is a walk
down that tree for all of its bytes at once.  The language that codes the whole
text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paddock.llm.arrays import byte_slices
from paddock.llm.tables import checkpoint

ORDER = 4
TRAINING_DOCUMENTS = 400  # about so many texts per language
LEAST_CONTEXT = 128  # a context seen less often than this is left to shorter ones
UNKNOWN = "und"
#: Separates texts; no UTF-8 text holds this byte, so no context reaches across it.
_GAP = 0xFF


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics: ``child`` leads from a context and the byte before it to the longer context."""

    languages: tuple[str, ...]
    symbols: np.ndarray  # byte -> column
    child: np.ndarray  # context x symbol -> context, or the context's dead end
    bits: np.ndarray  # context x symbol x language -> code length

    def code_lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits per language for each text of a slice."""
        n, texts = len(data), len(bounds) - 1
        spaced = np.full(n + texts, _GAP, dtype=np.uint8)
        row = np.repeat(np.arange(texts), np.diff(bounds))
        spaced[np.arange(n) + row] = data
        symbol = self.symbols[spaced]
        padded = np.concatenate([np.full(ORDER, self.symbols[_GAP], dtype=symbol.dtype), symbol])
        width = self.child.shape[1]
        context = np.zeros(len(symbol), dtype=np.int32)
        flat = self.child.reshape(-1)
        for back in range(1, ORDER + 1):
            context = flat[context * width + padded[ORDER - back:ORDER - back + len(symbol)]]
        live = len(self.bits)
        context -= live * (context >= live)
        cost = self.bits.reshape(-1, len(self.languages))[context * width + symbol]
        total = np.zeros((len(symbol) + 1, len(self.languages)))
        np.cumsum(cost, axis=0, dtype=np.float64, out=total[1:])
        ends = bounds[1:] + np.arange(texts)  # the gap after a text is not coded
        begins = bounds[:-1] + np.arange(texts)
        return total[ends] - total[begins]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of every byte after each of its contexts, per language; a gram is the context and the byte."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data = np.frombuffer(b"".join(t.encode() + b"\xff" for t in texts), np.uint8).astype(np.int64)
            gram = np.zeros_like(data)
            gap = data == _GAP
            reach = np.zeros_like(gap)
            for order in range(ORDER + 1):
                # The byte itself first, then ever earlier ones in higher places.
                gram[order:] |= data[:len(data) - order] << (8 * order)
                reach[order:] |= gap[:len(data) - order]
                reach[:order] = True
                found, n = np.unique(gram[~reach], return_counts=True)
                yield pd.DataFrame({"lang": lang, "width": order, "gram": found, "n": n})


def learn(sample: DataFrame) -> ContextTrees:
    """Train on rows of (lang, text); counting runs in Spark, the frozen trees come to the driver.

    Only counts of contexts seen often enough leave Spark.  Their number follows
    the sample, which the caller bounds.
    """
    counts = checkpoint(sample.mapInPandas(_count, "lang string, width int, gram long, n long")
                        .groupBy("lang", "width", "gram").agg(F.sum("n").alias("n"))
                        .withColumn("context", F.shiftright("gram", 8)))
    often = (counts.groupBy("width", "context").agg(F.sum("n").alias("total"))
             .where((F.col("total") >= LEAST_CONTEXT) | (F.col("width") == 0)).drop("total"))
    languages = tuple(sorted(r["lang"] for r in counts.select("lang").distinct().collect()))
    number = F.array_position(F.lit(list(languages)), F.col("lang")) - 1 if languages else F.lit(0)
    kept = counts.join(often, ["width", "context"]).select(
        number.cast("int").alias("lang"), F.col("width").cast("int"), "gram", F.col("n").cast("int"))
    return _freeze(kept.toArrow().to_pandas(self_destruct=True), languages)


def _freeze(counts: pd.DataFrame, languages: tuple[str, ...]) -> ContextTrees:
    seen = np.sort(counts.loc[counts["width"] == 0, "gram"].unique())
    symbols = np.zeros(256, dtype=np.int32)  # column 0: bytes never seen, and gaps
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    counts = counts.assign(context=counts["gram"].to_numpy() >> 8, symbol=symbols[counts["gram"].to_numpy() & 255])
    contexts = [np.zeros(1, dtype=np.int64)]
    for order in range(1, ORDER + 1):
        total = counts[counts["width"] == order].groupby("context")["n"].sum()
        often = np.sort(total.index[total >= LEAST_CONTEXT].to_numpy())
        # A context is kept only below a kept shorter one: the one without its earliest byte.
        shorter = often & ((1 << (8 * (order - 1))) - 1)
        contexts.append(often[np.isin(shorter, contexts[-1])])
    first = np.concatenate([[0], np.cumsum([len(c) for c in contexts])])
    live = int(first[-1])
    # Nodes beyond ``live`` are dead ends: the walk stays there once a longer context is missing.
    child = np.tile(np.arange(live, dtype=np.int32)[:, None] + live, (2, width))
    uniform = 1.0 / 256
    chance = np.full((live, width, len(languages)), uniform, dtype=np.float32)
    for order in range(ORDER + 1):
        grams, nodes = contexts[order], np.arange(first[order], first[order + 1])
        if order:
            parent = first[order - 1] + np.searchsorted(
                contexts[order - 1], grams & ((1 << (8 * (order - 1))) - 1))
            child[parent, symbols[grams >> (8 * (order - 1))]] = nodes
            chance[nodes] = chance[parent]
        rows = counts[counts["width"] == order]
        at = np.searchsorted(grams, rows["context"])
        known = (at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] == rows["context"]) if len(grams) else at < 0
        rows, at = rows[known], at[known]
        n = np.zeros((len(grams), width, len(languages)), dtype=np.float32)
        n[at, rows["symbol"], rows["lang"]] = rows["n"]
        total, kinds = n.sum(axis=1, keepdims=True), (n > 0).sum(axis=1, keepdims=True)
        # The escape is as likely as the number of different bytes seen here suggests.
        with np.errstate(invalid="ignore", divide="ignore"):
            mixed = (n + kinds * chance[nodes]) / (total + kinds)
        chance[nodes] = np.where(total > 0, mixed, chance[nodes])
    return ContextTrees(languages, symbols, child, -np.log2(chance))


def training_sample(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """About ``documents`` whole labelled texts of every language, chosen by a hash of the id."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    per = labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n"))
    shares = {r["lang"]: min(1.0, documents / r["n"]) for r in per.collect()}
    if not shares:
        return labelled.select(F.lit("").alias("lang"), F.col(text_col).alias("text")).limit(0)
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(29)), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.lit(False)
    for lang, share in shares.items():
        wanted = wanted | ((F.col(lang_col) == lang) & (draw < share))
    return labelled.where(wanted).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, trees: ContextTrees, text_col: str = "text", pred_col: str = "lang_pred",
             score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score for every whole text, in place of columns of these names.

    ``und`` and score 0 if the text is null, has no letter, or nothing was
    learned.  The score is the winner's share of the probability per byte: near
    1 if every other language would code the text much worse, 1 / languages if
    all code it alike.  Ties go to the first language in code-point order.
    """
    languages = np.array(trees.languages, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            best, score = [], []
            for piece in byte_slices(texts, 1 << 19):
                bits = trees.code_lengths(piece.data, piece.bounds)
                size = np.maximum(np.diff(piece.bounds), 1)[:, None]
                gap = np.minimum((bits - bits.min(axis=1, keepdims=True)) / np.sqrt(size), 1000)
                best.append(languages[bits.argmin(axis=1)])
                score.append(1 / np.exp2(-gap).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1],
                 pa.array(np.concatenate(best) if best else [], pa.string()),
                 pa.array(np.concatenate(score) if score else [], pa.float64())],
                names=[f"c{i}" for i in range(batch.num_columns + 1)])

    keep = [f for f in docs.schema if f.name not in (pred_col, score_col, "__read", "__letter")]
    wide = docs.select(*[F.col(f"`{f.name}`") for f in keep], has_letter(F.col(text_col)).alias("__letter"),
                       F.col(text_col).alias("__read"))
    if not trees.languages:
        return wide.drop("__letter", "__read").withColumns(
            {pred_col: F.lit(UNKNOWN), score_col: F.lit(0.0)})
    schema = wide.drop("__read").withColumns({pred_col: F.lit(""), score_col: F.lit(0.0)}).schema
    names = schema.names
    # Numbered on the way, since names may hold dots.
    schema = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(schema)])
    found = wide.toDF(*[f"c{i}" for i in range(len(wide.columns))]).mapInArrow(run, schema).toDF(*names)
    return found.withColumns({
        pred_col: F.when(F.col("__letter"), F.col(pred_col)).otherwise(UNKNOWN),
        score_col: F.when(F.col("__letter"), F.col(score_col)).otherwise(0.0)}).drop("__letter")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that is kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and predict the language of all.

    Predictions read the text alone.  A null id counts as not held out.
    Returns (doc_id, held_out, lang_pred, score).
    """
    fold = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    trees = learn(training_sample(docs.where(~fold)))
    slim = docs.select("doc_id", fold.alias("held_out"), "text")
    return identify(slim, trees).select("doc_id", "held_out", "lang_pred", "score")
