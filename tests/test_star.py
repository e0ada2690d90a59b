"""Schemas of the star schema and worked examples of the championship rules."""

from pyspark.sql import Row

from paddock.plans import championships as champ
from paddock import schemas


def results_df(spark, rows):
    return spark.createDataFrame([Row(**r) for r in rows], schemas.RACE_RESULTS)


def _r(season, rnd, driver, constructor, position, points, status="Finished", series="s"):
    return dict(race_id=f"{series}_{season}_{rnd}", series_id=series, season=season, round=rnd,
                driver_id=driver, constructor_id=constructor, position=position,
                points=float(points), status=status)


def four_seasons(spark):
    # A small invented history: driver a drives for x, b and c for y.
    rows = []
    for season, races in {
        2000: [[("a", 9), ("b", 6), ("c", 4)], [("a", 9), ("b", 6), ("c", 4)]],
        2001: [[("a", 9), ("b", 6), ("c", 4)], [("b", 9), ("a", 6), ("c", 4)]],
        2002: [[("a", 9), ("b", 6), ("c", 4)], [("a", 9), ("c", 6), ("b", 4)]],
        2003: [[("c", 9), ("b", 6), ("a", 4)], [("c", 4.5), ("b", 3), ("a", 2)],
               [("b", 9), ("a", 6), ("c", 0)]],
    }.items():
        for rnd, order in enumerate(races, start=1):
            for pos, (d, pts) in enumerate(order, start=1):
                rows.append(_r(season, rnd, d, "x" if d == "a" else "y", pos, pts))
    return results_df(spark, rows)


def test_champions_are_picked_independently(spark):
    res = four_seasons(spark)
    titles = {r.season: (r.driver_id, r.constructor_id, r.decade)
              for r in champ.fact_championships(res).collect()}
    assert titles == {2000: ("a", "y", 2000), 2001: ("a", "y", 2000), 2002: ("a", "y", 2000),
                      2003: ("b", "y", 2000)}


def test_margin_ties(spark):
    res = four_seasons(spark)
    drivers = spark.createDataFrame([], schemas.DRIVERS)
    rows = champ.fact_championship_margin(res, drivers).collect()
    by_season = {}
    for r in rows:
        by_season.setdefault(r.season, []).append(
            (r.second_driver_id, r.raw_margin, r.normalized_margin))
    assert by_season[2000] == [("b", 6.0, 0.1579)]
    assert 2001 not in by_season
    assert sorted(by_season[2002]) == [("b", 8.0, 0.2105), ("c", 8.0, 0.2105)]
    assert by_season[2003] == [("c", 4.5, 0.1034)]


def test_win_share_and_rolling(spark):
    res = four_seasons(spark)
    drivers = spark.createDataFrame([], schemas.DRIVERS)
    got = {r.season: (r.driver_id, r.win_share, r.win_share_rolling_3yr)
           for r in champ.fact_champion_win_share(res, drivers).collect()}
    assert got == {2000: ("a", 1.0, 1.0), 2001: ("a", 0.5, 0.75), 2002: ("a", 1.0, 0.833),
                   2003: ("c", 0.667, 0.722)}


def test_progression_running_points(spark):
    res = four_seasons(spark)
    empty_d = spark.createDataFrame([], schemas.DRIVERS)
    empty_c = spark.createDataFrame([], schemas.CONSTRUCTORS)
    rows = champ.fact_championship_progression(res, empty_d, empty_c).where(
        "season = 2003 AND driver_id = 'c'").orderBy("race_round").collect()
    assert [r.cumulative_points for r in rows] == [9.0, 13.5, 13.5]
    assert {r.driver_rank for r in rows} == {2}


def test_repartitioning_changes_nothing(spark):
    res = four_seasons(spark)
    a = sorted(champ.fact_championships(res).collect())
    b = sorted(champ.fact_championships(res.repartition(7, "driver_id")).collect())
    assert a == b
