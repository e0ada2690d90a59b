"""Exact URL rules without joins, from a cascade of Bloom filters.

A rule names a host and the start of a path.  Every URL yields the keys under
which a rule could list it: each suffix of its host with each prefix of its
path that is as long as some rule's path.  The keys of all pages are the
universe.  The first filter holds the listed keys; the second holds the keys of
the universe that the first one wrongly accepts; the third those listed keys
that the second wrongly accepts; and so on until nothing is left.  For every
key of the universe the cascade then answers exactly.  Its size depends on the
list and on the logarithm of the universe, so it travels inside the plan as a
constant and pages are judged by expressions alone.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import checkpoint

MAX_LEVELS = 64


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every key under which a rule could list the URL, the longest first."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(
        suffixes, lambda s: F.transform(lengths, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))
    ordered = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))), asc=False)
    return F.transform(ordered, lambda s: s["key"])


@dataclass(frozen=True)
class BloomFilter:
    """Bits packed in 64-bit words, tested by Spark expressions."""

    seed: int
    bits: int
    hashes: int
    words: tuple[int, ...]

    @staticmethod
    def positions(key: Column, seed: int, bits: int, hashes: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(j)), F.lit(bits)) for j in range(hashes)]

    @classmethod
    def build(cls, keys: DataFrame, count: int, error: float, seed: int) -> BloomFilter:
        """Filter over the column ``key``; only its own words reach the driver."""
        hashes = max(1, round(-math.log2(error)))
        bits = max(64, math.ceil(count * hashes / math.log(2)))
        at = keys.select(F.explode(F.array(*cls.positions(F.col("key"), seed, bits, hashes))).alias("at"))
        found = (at.groupBy(F.expr("at div 64").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("mask")).collect())
        words = [0] * (bits // 64 + 1)
        for row in found:
            words[row["word"]] = row["mask"]
        return cls(seed, bits, hashes, tuple(words))

    def holds(self, key: Column) -> Column:
        # One string that Spark folds into a single constant array.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hit = F.lit(True)
        for at in self.positions(key, self.seed, self.bits, self.hashes):
            word = F.get(words, F.floor(at / 64).cast("int"))
            hit = hit & (F.shiftrightunsigned(word, 0).bitwiseAND(F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), (at % 64).cast("int"))) != 0)
        return hit


@dataclass(frozen=True)
class FilterCascade:
    """Alternating filters; exact for every key of the universe it was built over."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> FilterCascade:
        """``listed`` and ``universe`` hold a column ``key``; listed keys need not occur in the universe.

        The universe is read twice, to size the first filter and to find the
        keys that it wrongly accepts.  Later levels read only what is left.
        """
        listed = checkpoint(listed.select("key").distinct())
        inside = listed.count()
        if inside == 0:
            return cls(())
        outside = max(1, universe.agg(F.approx_count_distinct("key")).first()[0])
        error = min(0.5, max(inside / (math.sqrt(2) * outside), 1e-12))
        levels = [BloomFilter.build(listed, inside, error, 0)]
        wrong = checkpoint(universe.where(levels[0].holds(F.col("key"))).select("key").distinct()
                           .join(listed, "key", "left_anti"))
        encode, other = wrong, listed
        while (left := encode.count()) > 0:
            if len(levels) == MAX_LEVELS:
                raise RuntimeError(f"the filter cascade did not end within {MAX_LEVELS} levels")
            level = BloomFilter.build(encode, left, 0.5, len(levels))
            levels.append(level)
            encode, other = checkpoint(other.where(level.holds(F.col("key")))), encode
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Whether the key is listed: decided by the first filter that rejects it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for n, level in reversed(list(enumerate(self.levels))):
            answer = F.when(~level.holds(key), F.lit(n % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Rule and verdict of every page's URL.

    ``rules`` holds (host, path, verdict), verdict ``allow`` or ``block``.  A
    rule fits its host and all subdomains where the URL's path starts with the
    rule's; the longest fitting rule wins.  A URL without a fitting rule is on
    no list and is allowed; so are null URLs and URLs without ``://``, whose
    host and path are empty.  Repeated pages give repeated rows.  Other columns
    of ``pages`` are ignored.  Returns (id, host, path, rule, verdict).
    """
    host, path = url_parts(F.coalesce(F.col(url_col), F.lit("")))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict")
    lengths = sorted(r[0] for r in listed.select("n").distinct().collect())
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keys = rule_keys(F.col("host"), F.col("path"), lengths)
    universe = parts.select(F.explode(keys).alias("key"))
    any_rule = FilterCascade.build(listed, universe)
    blocked = FilterCascade.build(listed.where("verdict = 'block'"), listed)
    rule = F.get(F.filter(keys, any_rule.holds), 0)
    return (parts.withColumn("rule", rule)
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.holds(F.col("rule")), "block")
                        .otherwise("allow")))
