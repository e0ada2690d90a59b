"""Data tests that return their offending rows; a test passes when none come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, column: str, table_name: str, key_column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, as (table_name, column_name, row_key)."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(key_column).cast("string").alias("row_key"))


def repeated_values(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count("*").cast("bigint").alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col("value").cast("string").alias("value"), "n_records"))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` of the parent (exact text)."""
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
