"""Numbered releases: readers see whole releases only, by number, by view and by name."""

import pytest

from paddock.session import scratch_path
from paddock.sources.releases import Releases


def numbers(spark, *values):
    return spark.createDataFrame([(v, v % 3, str(v % 2)) for v in values], "n long, season int, series_id string")


def held(df):
    return sorted(r.n for r in df.collect())


@pytest.fixture
def home(spark):
    home = Releases(spark, scratch_path(spark, "releases"))
    parts = {name: [home.write(name, numbers(spark, 1, 2), ["season", "series_id"])] for name in ("a", "b")}
    assert home.publish(parts) == 1
    return home


def test_a_stop_half_way_leaves_the_last_release(spark, home):
    def broken(n):
        raise RuntimeError("stopped for the test")
    home.write("a", numbers(spark, 7))
    with pytest.raises(Exception, match="stopped for the test"):
        home.write("b", numbers(spark, 7).repartition(2).mapInPandas(lambda frames: map(broken, frames), "n long"))
    assert home.latest() == 1
    assert held(home.read("a")) == held(home.read("b")) == [1, 2]


def test_catalogue_views_switch_together_for_other_sessions(spark, home):
    home.declare("released_test")
    other = spark.newSession()
    assert held(other.table("released_test.a")) == [1, 2]
    tables = home.tables()
    added = home.write("a", numbers(spark, 3), ["season", "series_id"])
    replaced = home.write("b", numbers(spark), ["season", "series_id"])
    assert (added.row_count, replaced.row_count) == (1, 0)
    assert held(other.table("released_test.a")) == [1, 2]
    assert home.publish({"a": [*tables["a"], added], "b": [replaced]}) == 2
    assert held(other.table("released_test.a")) == [1, 2, 3]
    assert held(other.table("released_test.b")) == []
    assert other.table("released_test.a").dtypes == numbers(spark).dtypes


def test_earlier_releases_stay_readable(spark, home):
    home.publish({"a": [home.write("a", numbers(spark, 9))]})
    assert held(home.read("a", 1)) == [1, 2]
    assert home.read("a").dtypes == numbers(spark).dtypes
    home.attach(1)
    assert held(spark.table("a")) == [1, 2]
    with pytest.raises(LookupError):
        home.read("b")
    with pytest.raises(LookupError):
        home.read("a", 5)


def test_filters_read_only_their_partitions(spark, home):
    season = home.read("a").where("season = 2")
    assert len(season.inputFiles()) == 2  # listed before filters apply
    plan = season._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan
