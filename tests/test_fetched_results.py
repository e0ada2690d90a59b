"""Details, history and reconciliation of fetched results, on small made-up pages and by plain Python."""

import datetime
import json

from paddock import jobs, schemas
from paddock.plans import conforming, oracles
from paddock.sources.tables import Warehouse
from tests.compare import data_root, diff, duckdb_result


def record(driver, position, points, **more):
    return {"position": str(position), "points": str(points), "status": "Finished", "Driver": {"driverId": driver},
            "Constructor": {"constructorId": "x"}, **more}


def landed(spark, runs, total="2"):
    """Made-up pages: one race of one series season per run, then the closing page."""
    rows = []
    for run, results in runs.items():
        races = [[{"round": "1", "Results": results}], []]
        for n, page in enumerate(races):
            body = json.dumps({"MRData": {"total": total, "RaceTable": {"Races": page}}})
            rows.append((run, f"/s/2000?offset={n * 100}", "results", "s", 2000, 1, n * 100, 100,
                         datetime.datetime(2025, 1, 1), 200, body))
    return spark.createDataFrame(rows, schemas.API_PAGES)


def test_conformed_ids(spark):
    rows = [("r", "s", 2000, 1, d, c, n, 0.0, None) for n, (d, c) in enumerate(
        [("Ann", "x"), ("ann", "X"), ("BOB", "y"), ("É", "z"), ("cat", "x")])]
    results = spark.createDataFrame(rows, schemas.RACE_RESULTS)
    drivers = spark.createDataFrame([("ann",), ("bob",), ("é",), ("Cat",), ("CAT",)], "driver_id string")
    teams = spark.createDataFrame([("x",), ("Y",)], "constructor_id string")
    got = {(r.driver_id, r.constructor_id, r.driver_match, r.constructor_match)
           for r in conforming.conformed_results(results, drivers, teams).collect()}
    assert got == {("ann", "x", "exact", "case"), ("bob", "Y", "case", "case"), ("É", "z", "none", "none"),
                   ("cat", "x", "none", "exact")}


def test_jobs_on_stored_tables(spark):
    root = data_root("odd")
    want = duckdb_result(root, oracles.sql("conformed_results"))
    assert diff(jobs.conformed_results(spark, root).toPandas(), want) is None
    history = jobs.results_history(spark, root)
    assert history.where("version = 1 and from_run is null").count() == Warehouse(spark, root).results.count()
    assert jobs.results_reconciliation(spark, root).where("received < 0 or not_received < 0").isEmpty()
    assert jobs.results_details(spark, root).groupBy("race_id", "driver_id").count().where("count > 1").isEmpty()
