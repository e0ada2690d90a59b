"""Streams give the batch answer whatever the batch split, order and restarts."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paddock import schemas
from paddock.plans import ingest
from paddock.sources.tables import Warehouse
from paddock.streaming import results_ingest
from tests.compare import data_root, diff


def _split(spark, df, n, folder):
    """Write ``df`` as ``n`` shuffled files in separate commits, like rows landing over time."""
    shuffled = df.withColumn("_k", F.rand(7)).orderBy("_k").drop("_k")
    parts = shuffled.randomSplit([1.0] * n, seed=11)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="paddock-stream-")


def test_results_ingest_stream_equals_batch_load(spark, scratch):
    root = data_root("sf0.01")
    w = Warehouse(spark, root)
    src = os.path.join(scratch, "pages")
    first, later = w.pages.randomSplit([0.6, 0.4], seed=5)
    _split(spark, first, 2, src)
    state = os.path.join(scratch, "ingest")
    results_ingest.run_results_ingest(spark, src, w.results, state, os.path.join(state, "_ck"),
                                      files_per_trigger=1)
    # The stream stops; the rest of the pages land; it restarts from its checkpoint.
    _split(spark, later, 2, src)
    results_ingest.run_results_ingest(spark, src, w.results, state, os.path.join(state, "_ck"),
                                      files_per_trigger=1)
    got = results_ingest.loaded_table(spark, w.results, state).toPandas()
    batch = ingest.load(w.pages, w.results, "results").new_rows
    want = w.results.unionByName(batch).toPandas()
    assert diff(got, want) is None


def test_landed_pages_have_as_many_files_with_more_series(spark, scratch):
    # Made-up pages without results, of forty series in one year.
    body = '{"MRData":{"total":"0","RaceTable":{"Races":[]}}}'
    rows = [("r1", f"/api/s{i}/2001/results.json", "results", f"s{i}", 2001, 1, 0, 100, datetime(2025, 1, 1), 200, body)
            for i in range(40)]
    src, state = os.path.join(scratch, "many_pages"), os.path.join(scratch, "many_landed")
    spark.createDataFrame(rows, schemas.API_PAGES).coalesce(1).write.parquet(src)
    start = spark.createDataFrame([], schemas.RACE_RESULTS)
    results_ingest.run_results_ingest(spark, src, start, state, os.path.join(state, "_ck"))
    landing = os.path.join(state, "landing")
    assert spark.read.parquet(landing).count() == 40
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(landing) for f in files) == 1
