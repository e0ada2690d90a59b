"""Hand-worked answers for the leaderboards and season reports, on rows made up for the test."""

import pytest

from paddock import schemas
from paddock.plans import insights

# d1 and d2 are namesakes with ids of their own; zz has results but no driver row.
DRIVERS = [("d1", "Ann", "Lee"), ("d2", "Ann", "Lee"), ("d3", None, "Solo")]
CONSTRUCTORS = [("x", "Vex"), ("x2", "Vex"), ("y", None)]
RESULTS = [
    ("s", 2000, 1, "d1", "x", 1, 10.0, "Finished"), ("s", 2000, 1, "d3", "y", 2, 6.5, "+1 Lap"),
    ("s", 2000, 2, "d2", "x2", 1, 10.0, "Finished"), ("s", 2000, 2, "d3", "y", 2, 6.0, None),
    ("s", 2001, 1, "d3", "y", 1, 9.0, "finished "), ("s", 2001, 1, "zz", "y", 2, 50.0, "Engine"),
]


def results_of(spark, rows):
    return spark.createDataFrame([(f"{s}_{y}_{r}", s, y, r, *rest) for s, y, r, *rest in rows], schemas.RACE_RESULTS)


def drivers_of(spark, rows):
    return spark.createDataFrame([(i, None, given, family, None, None) for i, given, family in rows], schemas.DRIVERS)


def races_of(spark, rows):
    return spark.createDataFrame(
        [(f"{s}_{y}_{r}", s, y, r, "race", None, None, "c", "circuit", None, country) for s, y, r, country in rows],
        schemas.RACES)


@pytest.fixture(scope="module")
def results(spark):
    return results_of(spark, RESULTS)


@pytest.fixture(scope="module")
def drivers(spark):
    return drivers_of(spark, DRIVERS)


@pytest.fixture(scope="module")
def constructors(spark):
    return spark.createDataFrame([(i, name, None, None) for i, name in CONSTRUCTORS], schemas.CONSTRUCTORS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_status_reports_compare_statuses_exactly(results):
    attrition = insights.season_attrition(results).select(
        "series_id", "season", "starts", "dnfs", "unknown_status", "dnf_rate")
    assert set(rows(attrition)) == {("s", 2000, 4, 1, 1, 0.25), ("s", 2001, 2, 2, 0, 1.0)}
    statuses = insights.status_breakdown(results).select("decade", "status", "results", "share")
    assert set(rows(statuses)) == {
        (2000, "Finished", 2, 0.3333), (2000, "+1 Lap", 1, 0.1667), (2000, None, 1, 0.1667),
        (2000, "finished ", 1, 0.1667), (2000, "Engine", 1, 0.1667)}


def test_win_concentration_and_namesakes(results, drivers):
    shares = insights.constructor_win_concentration(results).select(
        "series_id", "season", "total_wins", "hhi", "top_constructor_id", "top_share")
    assert set(rows(shares)) == {("s", 2000, 2, 0.5, "x", 0.5), ("s", 2001, 1, 1.0, "y", 1.0)}
    assert rows(insights.namesake_drivers(drivers)) == [("Ann", "Lee", 2, ["d1", "d2"])]
