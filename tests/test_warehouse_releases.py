"""Releases of the warehouse over the fetch runs: what they hold, what each changed, what is carried over."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock import jobs, schemas
from paddock.plans import ingest, warehouse
from paddock.session import scratch_path
from paddock.sources.releases import Releases
from paddock.sources.tables import Warehouse
from tests.compare import data_root

MARTS = warehouse.DIMENSIONS + warehouse.DEFAULT_MARTS


def rows(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_releases_follow_the_fetch_runs(spark):
    root, target = data_root("sf0.001"), scratch_path(spark, "home")
    got = {(r.release, r.table_name): r for r in jobs.warehouse_releases(spark, root, target, "releases_test").collect()}
    w, home = Warehouse(spark, root), Releases(spark, target)
    runs = [None, *sorted(r[0] for r in w.pages.select("run_id").distinct().collect())]
    assert set(got) == {(n + 1, t) for n in range(len(runs)) for t in MARTS}
    stored = {t: w.table(t) for t in ingest.ENDPOINT_TABLE.values()}
    gained = set()
    for number, run in enumerate(runs, 1):
        if run:
            loads = ingest.load_all(w.pages.where(F.col("run_id") == run), stored)
            new = {ld.table: ld.new_rows.toPandas() for ld in loads.values()}
            gained = {t for t, pdf in new.items() if len(pdf)}
            stored = {t: df.unionByName(spark.createDataFrame(new[t].astype(object).where(new[t].notna(), None), df.schema)
                                        if len(new[t]) else df.limit(0)) for t, df in stored.items()}
        titles = warehouse.model_builders(*[stored[t] for t in ("drivers", "constructors", "races", "race_results")], None)
        for name in ("dim_drivers", "fact_results", "fact_podium_diversity_index"):
            now, before = rows(titles[name]()), rows(home.read(name, number - 1)) if number > 1 else Counter()
            r = got[number, name]
            assert (r.run_id, r.row_count) == (run, sum(now.values()))
            assert (r.rows_added, r.rows_removed) == (sum((now - before).values()), sum((before - now).values()))
            assert rows(home.read(name, number)) == now
        for name in MARTS if run else ():
            assert got[number, name].rebuilt == bool(warehouse.lineage(name) & gained)
    assert spark.newSession().table("releases_test.fact_championships").count() == got[len(runs), "fact_championships"].row_count
    again = jobs.warehouse_releases(spark, root, target)
    assert home.latest() == len(runs) and again.count() == len(got)


@pytest.fixture
def small(spark):
    """A warehouse of one race, made up for the test, and a page with a driver it lacks."""
    values = {"drivers": [("a", None, "A", "B", None, None)], "constructors": [("x", "X", None, None)], "races": [],
              "race_results": [("s_2000_1", "s", 2000, 1, "a", "x", 1, 9.0, "Finished"),
                               ("s_2001_1", "s", 2001, 1, "a", "x", 1, 9.0, "Finished")]}
    given = {name: spark.createDataFrame(v, schemas.TABLES[name]) for name, v in values.items()}
    bodies = [{"DriverTable": {"Drivers": [{"driverId": "b"}]}}, {"DriverTable": {"Drivers": []}}]
    pages = [("r1", f"/api/s/drivers.json?offset={i}", "drivers", "s", None, 1, 100 * i, 100, None, 200,
              json.dumps({"MRData": body})) for i, body in enumerate(bodies)]
    return given, spark.createDataFrame(pages, schemas.API_PAGES)


def test_new_drivers_leave_marts_of_results_alone(spark, small):
    given, pages = small
    target = scratch_path(spark, "home")
    changes = {r.table_name: r for r in warehouse.warehouse_releases(spark, given, pages, target).where("release = 2").collect()}
    assert changes["dim_drivers"].rows_added == 1 and changes["dim_drivers"].rebuilt
    untouched = {name for name, r in changes.items() if not r.rebuilt}
    assert untouched == {"dim_constructors", "dim_races", "fact_results", "fact_championships", "fact_podium_diversity_index",
                         "fact_constructor_dynasty_enhanced", "fact_dynasty_stability_index"}


def test_a_refresh_killed_half_way_leaves_the_old_tables(spark, small, monkeypatch):
    given, pages = small
    target = scratch_path(spark, "home")
    warehouse.warehouse_run(spark, given, pages.limit(0), target)
    write = Releases.write

    def stops(self, name, *args, **kwargs):
        if name == "fact_driver_career_archetypes":
            raise RuntimeError("killed for the test")
        return write(self, name, *args, **kwargs)
    monkeypatch.setattr(Releases, "write", stops)
    with pytest.raises(RuntimeError, match="killed for the test"):
        warehouse.warehouse_run(spark, given, pages, target)
    home = Releases(spark, target)
    assert home.latest() == 1 and home.read("drivers").count() == home.read("dim_drivers").count() == 1
    monkeypatch.undo()
    warehouse.warehouse_run(spark, given, pages, target)
    assert home.latest() == 2 and home.read("dim_drivers").count() == 2
