"""Jobs that apply the operators to the tables of a folder.

Each takes ``(spark, root)`` and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (decontamination, exact_substrings, language_id, near_duplicates,
                         page_text, source_mix, token_count, url_filter, vector_search)
from paddock.llm.line_index import LineIndex
from paddock.llm.tables import read
from paddock.session import scratch_path

#: Rules on hosts and path starts: (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, so that one of each group can be kept."""
    return near_duplicates.near_duplicate_groups(read(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 over the sources takes from every document."""
    return source_mix.mix_sources(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out quarter."""
    return language_id.predict_languages(read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten best inner products of every hundredth vector against all others."""
    return vector_search.exact_top_k(read(spark, root, "embeddings"), lambda vec_id: vec_id % 100 == 0)


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and whether it exceeds a context of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_count.count_tokens(read(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the host and path rules on every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, root, "pages"), rules.select(
        F.col("host"), F.col("path"), F.col("verdict")))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when 100-byte strings seen before are removed."""
    return exact_substrings.digest(exact_substrings.remove_repeats(read(spark, root, "documents")))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(read(spark, root, "pages"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when lines that ten or more documents hold are dropped."""
    docs = read(spark, root, "documents")
    index = LineIndex(spark, scratch_path(spark, "lines"), least=10)
    index.insert(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
