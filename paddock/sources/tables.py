"""Reading the warehouse tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from paddock import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a warehouse folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; filters and projections push down."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


@dataclass
class Warehouse:
    """Lazy handles on the five tables of a warehouse folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return self._get(name)

    @property
    def drivers(self) -> DataFrame:
        return self._get("drivers")

    @property
    def constructors(self) -> DataFrame:
        return self._get("constructors")

    @property
    def races(self) -> DataFrame:
        return self._get("races")

    @property
    def results(self) -> DataFrame:
        return self._get("race_results")

    @property
    def pages(self) -> DataFrame:
        return self._get("api_pages")
