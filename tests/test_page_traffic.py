"""Loading landed pages keeps records in place and counts repeated pages once."""

from paddock.plans import ingest
from paddock.sources.tables import Warehouse
from tests.compare import data_root, diff


def _above_the_records(df):
    return df._jdf.queryExecution().executedPlan().toString().split("Generate")[0]


def test_records_are_not_shuffled_to_tell_repeated_pages_apart(spark):
    pages = Warehouse(spark, data_root("sf0.001")).pages
    assert "Exchange" not in _above_the_records(ingest.envelope_extract(pages))
    assert "Exchange" not in _above_the_records(ingest.validate(pages, "results").valid)


def test_pages_that_landed_twice_count_once(spark):
    w = Warehouse(spark, data_root("sf0.001"))
    once, twice = (ingest.load(p, w.results.limit(0), "results") for p in (w.pages, w.pages.unionByName(w.pages)))
    assert diff(once.fetches.toPandas(), twice.fetches.toPandas()) is None
    assert diff(once.quarantine.toPandas(), twice.quarantine.toPandas()) is None
