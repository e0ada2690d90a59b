"""Mending ids that differ from a dimension key only by case."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(c: str) -> Column:
    """The id with A-Z in lower case; other characters keep their case."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def _conform(rows: DataFrame, dimension: DataFrame, key: str, match: str) -> DataFrame:
    """``key`` mended by the dimension, with ``match``: exact, case or none."""
    spellings = dimension.groupBy(_folded(key).alias("folded")).agg(F.collect_set(key).alias("keys"))
    joined = rows.withColumn("folded", _folded(key)).join(spellings, "folded", "left")
    how = (F.when(F.array_contains("keys", F.col(key)), "exact").when(F.size("keys") == 1, "case").otherwise("none"))
    return (joined.withColumn(match, how)
            .withColumn(key, F.when(F.col(match) == "case", F.col("keys")[0]).otherwise(F.col(key)))
            .drop("folded", "keys"))


def conformed_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every result with its driver and constructor ids mended.

    If a race then lists a driver twice, the row stored with the exact id stays,
    else the one whose stored id is smallest.
    """
    mended = _conform(results.withColumn("stored_id", F.col("driver_id")), drivers, "driver_id", "driver_match")
    mended = _conform(mended, constructors, "constructor_id", "constructor_match")
    columns = [*results.columns, "driver_match", "constructor_match"]
    first = F.min_by(F.struct(*columns), F.struct(F.col("stored_id") != F.col("driver_id"), F.col("stored_id")))
    return mended.groupBy("race_id", "driver_id").agg(first.alias("r")).select("r.*")
