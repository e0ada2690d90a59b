"""The incremental champions refresh rewrites only the series whose rows changed."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock import jobs, schemas
from paddock.plans import championships as champ
from paddock.plans import warehouse
from tests.compare import data_root, diff


def _files(root):
    out = {}
    for d in sorted(os.listdir(root)):
        if d.startswith("series_id="):
            out[d] = sorted(f for f in os.listdir(os.path.join(root, d)) if f.endswith(".parquet"))
    return out


def test_only_changed_series_are_rewritten(spark):
    # Made-up results: two series, one season each; a late row changes series s1's champion.
    rows = [("s1_2000_1", "s1", 2000, 1, "a", "x", 1, 9.0, "Finished"),
            ("s1_2000_1", "s1", 2000, 1, "b", "y", 2, 6.0, "Finished"),
            ("s2_2000_1", "s2", 2000, 1, "c", "z", 1, 9.0, "Finished"),
            ("s2_2000_1", "s2", 2000, 1, "d", "z", 2, 6.0, "Finished")]
    before = spark.createDataFrame(rows, schemas.RACE_RESULTS)
    late = spark.createDataFrame([("s1_2000_2", "s1", 2000, 2, "b", "y", 1, 25.0, "Finished")],
                                 schemas.RACE_RESULTS)
    root = os.path.join(tempfile.mkdtemp(prefix="titles-"), "fact_championships")
    champ.fact_championships(before).repartition("series_id").write.partitionBy(
        "series_id").parquet(root)
    files_before = _files(root)
    after = before.unionByName(late)
    got = warehouse.refresh_champions(spark, root, after, late)
    files_after = _files(root)
    assert files_after["series_id=s2"] == files_before["series_id=s2"]
    assert files_after["series_id=s1"] != files_before["series_id=s1"]
    assert diff(got.toPandas(), champ.fact_championships(after).toPandas()) is None
    assert got.where(F.col("series_id") == "s1").first().driver_id == "b"


def test_a_second_refresh_starts_from_the_stored_champions(spark):
    target = tempfile.mkdtemp(prefix="champions-")
    first = jobs.incremental_mart_refresh(spark, data_root("sf0.001"), target=target).toPandas()
    files = _files(os.path.join(target, "fact_championships"))
    second = jobs.incremental_mart_refresh(spark, data_root("sf0.001"), target=target).toPandas()
    assert diff(first, second) is None
    assert _files(os.path.join(target, "fact_championships")) == files
