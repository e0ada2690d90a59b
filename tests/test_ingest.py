"""The Spark loads agree with a plain-Python statement of the loading rules."""

import pandas as pd
import pytest

from paddock import jobs
from paddock.plans import ingest
from paddock.sources.tables import Warehouse
from tests import python_load_rules as ref
from tests.compare import data_root, diff

ENDPOINTS = ["results", "races", "drivers", "constructors"]


def _pdf(spark, root, table):
    return Warehouse(spark, root).table(table).toPandas()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("endpoint", ENDPOINTS)
def test_load_matches_python_rules(spark, scale, endpoint):
    root = data_root(scale)
    table = ingest.ENDPOINT_TABLE[endpoint]
    w = Warehouse(spark, root)
    pages, stored = w.pages.toPandas(), w.table(table).toPandas()
    want_rows, want_metrics = ref.load(pages, stored, endpoint)
    result = ingest.load(w.pages, w.table(table), endpoint)
    got = result.new_rows.toPandas()
    cols = list(got.columns)
    want = pd.DataFrame(want_rows, columns=cols)
    assert diff(got, want) is None, diff(got, want)
    got_metrics = {(r.run_id, r.endpoint, r.series_id, r.season): (r.outcome, r.processed, r.inserted)
                   for r in result.fetches.collect()}
    assert got_metrics == want_metrics


def test_load_results_job_appends_and_is_idempotent(spark):
    root = data_root("sf0.01")
    w = Warehouse(spark, root)
    after = jobs.load_results(spark, root)
    keys = after.groupBy("race_id", "driver_id").count().where("count > 1").count()
    assert keys == 0
    # Reloading onto the loaded table inserts nothing.
    again = ingest.load(w.pages, after, "results").new_rows
    assert again.count() == 0
    # Stored rows are unchanged.
    stored = w.results
    assert stored.exceptAll(after).count() == 0


def test_fetch_outcomes_match_python_rules(spark):
    root = data_root("sf0.01")
    w = Warehouse(spark, root)
    pages = w.pages.toPandas()
    got = {(r.run_id, r.endpoint, r.series_id, r.season): (r.outcome, r.attempts)
           for r in jobs.season_fetch_outcomes(spark, root).collect()}
    want = {}
    for ep in ENDPOINTS:
        for f, attempts in ref.fetches(pages, ep).items():
            ok = ref.successful_attempt(attempts, ep) is not None
            want[f] = ("ok" if ok else "failed", len(attempts))
    assert got == want


def test_incremental_refresh_equals_full_rebuild(spark):
    from paddock.plans import championships as champ
    root = data_root("sf0.01")
    got = jobs.incremental_mart_refresh(spark, root)
    full = champ.fact_championships(jobs.load_results(spark, root))
    assert diff(got.toPandas(), full.toPandas()) is None


def _pages_df(spark, pages):
    import datetime
    t = datetime.datetime(2025, 10, 6, 12, 0, 0)
    rows = [("r1", f"/api/{s}/{y}/results.json?limit=100&offset={o}", "results", s, y, 1, o, 100, t,
             200, body) for s, y, o, body in pages]
    return spark.createDataFrame(rows, ingest.schemas.API_PAGES)


def test_invalid_records_void_their_fetch(spark):
    import json
    from paddock import schemas

    def body(results):
        # Made-up page: one race with the given result records.
        return json.dumps({"MRData": {"RaceTable": {"Races": [
            {"round": "1", "Results": results}]}}})
    empty = json.dumps({"MRData": {"RaceTable": {"Races": []}}})
    ok = {"position": "1", "points": "9", "Driver": {"driverId": "a"},
          "Constructor": {"constructorId": "x"}}
    retired = {**ok, "position": "R"}
    no_team = {k: v for k, v in ok.items() if k != "Constructor"}
    pages = _pages_df(spark, [
        ("good", 2000, 0, body([ok])), ("good", 2000, 100, empty),
        ("bad_pos", 2000, 0, body([ok, retired])), ("bad_pos", 2000, 100, empty),
        ("no_team", 2000, 0, body([no_team])), ("no_team", 2000, 100, empty),
        ("garbled", 2000, 0, "{not json"), ("garbled", 2000, 100, empty),
    ])
    stored = spark.createDataFrame([], schemas.RACE_RESULTS)
    result = ingest.load(pages, stored, "results")
    assert [(r.series_id, r.driver_id) for r in result.new_rows.collect()] == [("good", "a")]
    outcome = {r.series_id: (r.outcome, r.processed, r.inserted) for r in result.fetches.collect()}
    assert outcome == {"good": ("loaded", 1, 1), "bad_pos": ("invalid", 0, 0),
                       "no_team": ("invalid", 0, 0), "garbled": ("invalid", 0, 0)}
    reasons = {(r.series_id, r.result_index, r.reason)
               for r in ingest.quarantined_records(result).collect()}
    assert reasons == {("bad_pos", 1, "bad_number"), ("no_team", 0, "missing_field")}
