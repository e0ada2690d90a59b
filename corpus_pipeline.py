"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all that the one before it
kept.  ``run`` applies them in order, each on what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, exact_substrings, language_id, near_duplicates, source_mix
from paddock.llm.tables import every_column, read, unused_name
from paddock.session import scratch_path


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised; ``lang`` becomes the predicted one.

    Texts that are null, empty or without letters go.  Other columns stay as they are.
    """
    trees = language_id.learn(language_id.training_sample(docs))
    found, score = unused_name(docs, "lang_pred"), unused_name(docs, "lang_score")
    kept = language_id.identify(docs, trees, pred_col=found, score_col=score).where(F.col(found) != language_id.UNKNOWN)
    return kept.withColumn("lang", F.col(found)).select(*every_column(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document of smallest id of each group of near-duplicates; rows of one id count as one document.

    Of rows with one id, the one of the smallest text stays.  Rows without an id go.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.where("doc_id = group_id").select("doc_id")
    row = F.min_by(F.struct(*every_column(docs)), F.coalesce("text", F.lit("")))
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(row.alias("row"))
    return kept.select(*[F.col("row").getField(name).alias(name) for name in docs.columns])


def cut_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the 100-byte strings that occurred before; documents left without words go.

    ``n_chars`` becomes the length of what is left; null and empty texts go, other columns stay as they are.
    """
    cleaned = exact_substrings.remove_repeats(docs, carry=True)
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, exact_substrings.readable(F.col("kept"))).otherwise(whole)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return (cleaned.select("carried", text.alias("text")).where(source_mix.word_count(F.col("text")) > 0)
            .select(*[new.get(name, F.col("carried").getField(name)).alias(name) for name in docs.columns]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns; null and empty texts hold none and stay."""
    leaks = decontamination.find_leaks(docs, read(spark, root, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*every_column(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each.

    The number is in ``copies``, or ``copies_`` if documents have such a column.
    Null and empty texts hold no words, so the mix never takes them.
    """
    name = unused_name(docs, "copies")
    taken = source_mix.mix_sources(docs).where("copies > 0").select("doc_id", F.col("copies").alias(name))
    return docs.join(taken, "doc_id")


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", cut_repeated_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents of a folder, each written to shared storage and read again."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
