"""Hand-worked answers for reports whose rules are easy to misread."""

from paddock import schemas
from paddock.plans import insights


def _df(spark, rows):
    return spark.createDataFrame(
        [(f"{s}_{y}_{r}", s, y, r, d, c, p, float(pts), "Finished") for s, y, r, d, c, p, pts in rows],
        schemas.RACE_RESULTS)


def test_title_clinch_round(spark):
    # Made-up season of three rounds, largest single score 10.
    rows = [("s", 2000, 1, "a", "x", 1, 10), ("s", 2000, 1, "b", "y", 2, 5),
            ("s", 2000, 2, "a", "x", 1, 10), ("s", 2000, 2, "b", "y", 2, 5),
            ("s", 2000, 3, "b", "y", 1, 10), ("s", 2000, 3, "a", "x", 2, 5),
            # A season that ends level is never clinched.
            ("t", 2000, 1, "c", "x", 1, 10), ("t", 2000, 1, "d", "y", 2, 5),
            ("t", 2000, 2, "d", "y", 1, 10), ("t", 2000, 2, "c", "x", 2, 5)]
    got = {r.series_id: (r.leader_driver_id, r.clinch_round, r.rounds)
           for r in insights.title_clinch_round(_df(spark, rows)).collect()}
    # After round 2: a 20, b 10, lead 10 is not more than 1 round * 10; after round 3: 25 v 20.
    assert got == {"s": ("a", 3, 3), "t": (None, None, 2)}


def test_win_streaks_cross_seasons(spark):
    # a wins the last race of 2000 and the first two of 2001; b breaks nothing in between.
    rows = [("s", 2000, 1, "b", "x", 1, 9), ("s", 2000, 2, "a", "x", 1, 9),
            ("s", 2001, 1, "a", "x", 1, 9), ("s", 2001, 2, "a", "x", 1, 9),
            ("s", 2001, 3, "b", "x", 1, 9), ("s", 2001, 4, "b", "x", 1, 9)]
    got = sorted((r.driver_id, r.start_race_id, r.end_race_id, r.start_season, r.end_season, r.wins)
                 for r in insights.race_win_streaks(_df(spark, rows)).collect())
    assert got == [("a", "s_2000_2", "s_2001_2", 2000, 2001, 3),
                   ("b", "s_2001_3", "s_2001_4", 2001, 2001, 2)]


def _titles(spark):
    # Made-up title history, each id both driver and constructor champion:
    # p wins 1967-1969, 1975-1978 and 1990; q wins 1970-1971; r wins 1972.
    years = {"p": [1967, 1968, 1969, 1975, 1976, 1977, 1978, 1990], "q": [1970, 1971], "r": [1972]}
    rows = [("s", y, y - y % 10, k, k, len(v), len(v)) for k, v in years.items() for y in v]
    return spark.createDataFrame(rows, "series_id string, season int, decade int, driver_id string, "
                                       "constructor_id string, total_driver_titles bigint, "
                                       "total_constructor_titles bigint")
