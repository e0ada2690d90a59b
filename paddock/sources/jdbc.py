"""Relational database export and import over JDBC.

Connection details are arguments, never read from the environment, so the
same job can target any database that has a JDBC driver on the classpath.

Writes run one connection per partition (``num_partitions`` caps the number
of concurrent connections) with batched inserts; reads split a table into
parallel range or predicate scans instead of one single-connection scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                mode: str = "overwrite", num_partitions: int = 8, batch_size: int = 10_000,
                truncate: bool = True) -> None:
    """Replace (or append to) a database table with ``df``.

    With ``truncate`` an overwrite empties the existing table and keeps its
    definition (indexes, grants) instead of dropping and recreating it.
    """
    (df.write.mode(mode)
     .option("numPartitions", num_partitions)
     .option("batchsize", batch_size)
     .option("truncate", str(truncate).lower())
     .jdbc(url, table, properties=dict(properties)))


def export_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                  schema: str | None = None, **options) -> list[str]:
    """Write several built tables (for example the marts); returns the target names."""
    written = []
    for name, df in tables.items():
        target = f"{schema}.{name}" if schema else name
        write_table(df, url, target, properties, **options)
        written.append(target)
    return written


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int = 8,
               predicates: Sequence[str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table in parallel.

    Give a numeric ``partition_column`` with bounds for range-split scans, or a
    list of ``predicates`` (one scan each) for tables keyed by text, such as
    ``["MOD(ABS(HASHTEXT(driver_id)), 4) = 0", ...]`` in PostgreSQL.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def hash_predicates(column: str, parts: int, hash_function: str = "HASHTEXT") -> list[str]:
    """Predicates that split a text-keyed table into ``parts`` disjoint scans."""
    return [f"MOD(ABS({hash_function}({column})), {parts}) = {i}" for i in range(parts)]
