"""Idempotent micro-batch sinks: replace the touched partitions of a Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paddock.session import checkpoint


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``."""
    try:
        spark.read.parquet(path).schema  # resolves the path
        return True
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` if nothing was written yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str,
                       partitions: Sequence[str]) -> None:
    """Overwrite exactly the partitions present in ``rows``.

    ``rows`` may be derived from the table itself: the new files are staged and
    take the place of the old ones when all of them are written.
    """
    (rows.repartition(*partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def upsert_batch(spark: SparkSession, updates: DataFrame, path: str, schema: StructType,
                 keys: Sequence[str], partitions: Sequence[str],
                 finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge the current values of updated keys into their partitions.

    The new content of each touched partition is its stored rows minus the
    updated keys, plus the updates; ``finish`` may then recompute columns that
    depend on the whole partition (such as a rank within a season).  Keys may be
    those of a group of rows, which is then replaced as a whole.
    """
    updates = checkpoint(updates.select(*schema.fieldNames()))  # read three times
    touched = updates.select(*partitions).distinct()
    stored = read_or_empty(spark, path, schema).select(*schema.fieldNames())
    kept = (stored.join(touched, list(partitions), "left_semi")
            .join(updates.select(*keys), list(keys), "left_anti"))
    merged = kept.unionByName(updates)
    if finish is not None:
        merged = finish(merged).select(*schema.fieldNames())
    replace_partitions(spark, merged, path, partitions)
