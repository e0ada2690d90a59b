"""Reading the text tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint
from paddock.sources.tables import table_path

__all__ = ["checkpoint", "every_column", "read", "unused_name"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder, a single file or a folder of part files."""
    return spark.read.parquet(table_path(root, name))


def every_column(df: DataFrame) -> list[Column]:
    """All columns of a table, also those with dots in their names."""
    return [F.col(f"`{name}`") for name in df.columns]


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if the table has such a column already."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
