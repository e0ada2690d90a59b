"""Tables published in numbered releases, which readers switch to all at once.

A table's content is written to a new folder of its own and never changed.  A
release names the version of every table that belongs to it.  It exists from
the moment its single manifest file does, so a job that stops half-way leaves
readers with the release before, and earlier releases stay readable.

Layout under the root: ``tables/<name>/version=<v>/`` and ``releases/``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.streaming.sinks import read_or_empty

MANIFEST = "release int, label string, table_name string, version string, columns string, row_count long, made_from string"


class Part(NamedTuple):
    """Stored rows of a table; a table that rows were appended to has several parts."""

    table: str
    version: str
    columns: str
    row_count: int
    made_from: str | None = None    # names the content it was derived from


class Releases:
    """The releases under ``root``.  One job at a time may publish; any number may read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def manifest(self) -> DataFrame:
        """One row per release and stored part of a table."""
        return read_or_empty(self.spark, f"{self.root}/releases", MANIFEST)

    def latest(self) -> int:
        """Number of the newest release, 0 before the first."""
        return self.manifest().agg(F.max("release")).first()[0] or 0

    def tables(self, number: int | None = None) -> dict[str, list[Part]]:
        """The parts of every table of a release, by default the newest."""
        number = self.latest() if number is None else number
        found: dict[str, list[Part]] = {}
        for row in self.manifest().where(F.col("release") == number).drop("release", "label").collect():
            found.setdefault(row.table_name, []).append(Part(*row))
        if number and not found:
            raise LookupError(f"no release {number} under {self.root}")
        return found

    def read(self, name: str, number: int | None = None) -> DataFrame:
        """A table as the given release, by default the newest, has it."""
        tables = self.tables(number)
        if name not in tables:
            raise LookupError(f"no table {name} in this release under {self.root}")
        return self.load(tables[name])

    def load(self, parts: Sequence[Part]) -> DataFrame:
        """The rows of stored parts of one table; filters on partition columns read only their folders."""
        folder, columns = f"{self.root}/tables/{parts[0].table}", parts[0].columns
        table = (self.spark.read.schema(f"{columns}, version string").option("basePath", folder)
                 .parquet(*[f"{folder}/version={part.version}" for part in parts]))
        return table.select(*[f"`{name}`" for name in StructType.fromDDL(columns).names])

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), made_from: str | None = None) -> Part:
        """Store rows of a table, which no reader sees until they are published; they are counted on the way."""
        version = f"v{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        if partition_by:
            # About one file per partition value; large values get more.
            df = df.hint("rebalance", *partition_by)
        counted = Observation()
        df = df.observe(counted, F.count(F.lit(1)).alias("rows"))
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.root}/tables/{name}/version={version}")
        return Part(name, version, columns, counted.get["rows"], made_from)

    def publish(self, tables: dict[str, Sequence[Part]], label: str | None = None) -> int:
        """Make stored parts the next release and return its number; tables carried over keep their parts."""
        number = self.latest() + 1
        rows = [(number, label, *part) for name in sorted(tables) for part in tables[name]]
        # One file, so that the release appears whole or not at all.
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
        return number

    def attach(self, number: int | None = None) -> list[str]:
        """Temporary views of all tables of one release in this session; they stay with that release."""
        tables = self.tables(number)
        for name, parts in tables.items():
            self.load(parts).createOrReplaceTempView(name)
        return sorted(tables)

    def declare(self, database: str) -> list[str]:
        """Catalogue views of the newest release's tables, for all sessions that share the catalogue.

        A view looks up the parts of its table when it is queried.  So all views
        follow the next release the moment it exists, and need declaring again
        only when a table's columns change.  Folders of other releases are not read.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        tables, releases = self.tables(), f"parquet.`{self.root}/releases`"
        for name, parts in tables.items():
            fields = self.load(parts).schema.fields
            picked = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW `{database}`.`{name}` AS
                SELECT {picked} FROM parquet.`{self.root}/tables/{name}`
                WHERE array_contains((
                    SELECT max_by(versions, release) FROM (
                        SELECT release, collect_list(version) AS versions FROM {releases}
                        WHERE table_name = '{name}' GROUP BY release)), version)""")
        return sorted(tables)
