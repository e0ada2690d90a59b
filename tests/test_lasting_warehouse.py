"""A warehouse that later runs go on from, and streams over tables stored in either way."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import ingest, quality, warehouse
from paddock.sources.releases import Releases
from paddock.sources.tables import Warehouse
from tests.compare import data_root, diff

TABLES = ["drivers", "constructors", "races", "race_results", "api_pages"]


@pytest.fixture(scope="module")
def folders(spark):
    """The smallest tables rewritten as folders of several part files."""
    root = tempfile.mkdtemp(prefix="paddock-folders-")
    for name in TABLES:
        spark.read.parquet(os.path.join(data_root("sf0.001"), f"{name}.parquet")).repartition(3) \
            .write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("job", ["stream_race_winners", "stream_live_standings", "stream_page_error_counts",
                                 "stream_results_ingest"])
def test_streams_read_single_files_and_folders(spark, folders, job):
    stream = getattr(jobs, job)
    single = stream(spark, data_root("sf0.001")).toPandas()
    assert len(single) > 0
    assert diff(stream(spark, folders).toPandas(), single) is None


def test_stream_equals_batch_load_where_a_page_never_arrives(spark):
    root = data_root("odd")
    assert diff(jobs.stream_results_ingest(spark, root).toPandas(),
                jobs.load_results(spark, root).toPandas()) is None


def test_second_run_inserts_nothing(spark):
    root, target = data_root("sf0.001"), tempfile.mkdtemp(prefix="paddock-home-")
    first = jobs.warehouse_run(spark, root, target).toPandas()
    assert diff(jobs.warehouse_run(spark, root, target).toPandas(), first) is None
    assert len(first) == 4 + 4 + 16
    home = Releases(spark, target)
    assert diff(home.read("race_results").toPandas(), jobs.load_results(spark, root).toPandas()) is None
    assert spark.table("fact_championships").count() == home.read("fact_championships").count()
    only = jobs.warehouse_run(spark, root, target, layers=("staging",)).toPandas()
    assert set(only["layer"]) == {"staging"}


def test_failed_tests_are_stored_and_can_raise(spark):
    w, target = Warehouse(spark, data_root("sf0.001")), tempfile.mkdtemp(prefix="paddock-home-")
    # A defect made up for the test: one driver is listed twice.
    twice = w.drivers.unionByName(w.drivers.limit(1))
    tables = (twice, w.constructors, w.races, w.results, target)
    with pytest.raises(quality.DataQualityError, match="stg_drivers.driver_id unique"):
        warehouse.refresh_warehouse(spark, *tables, fail_on_tests=True)
    stored = Releases(spark, target).read("data_tests")
    assert stored.count() == 16 and stored.where(~F.col("passed")).count() >= 1
    assert Releases(spark, target).read("fact_results").count() == w.results.count()


def test_points_must_be_plain_numbers(spark):
    texts = ["1", "1.5", ".5", "2.", "1e1", " 3 ", "NaN", "Infinity", "12d", "", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(ingest._decimal_ok(F.col("t"))).collect()]
    assert got == [True] * 6 + [False] * 5
