"""Title chances against all possible endings, and driver and car effects against a dense solution."""

from itertools import product

import numpy as np
import pytest

from paddock import jobs, schemas
from paddock.plans import forecasts
from tests.compare import data_root


def season(spark, scores, coming, series="s"):
    """Results of one season, made up for the test, from a list of {driver: points}, and its calendar."""
    results = [(f"{series}_2025_{i}", series, 2025, i, d, "x", n + 1, p, None)
               for i, race in enumerate(scores, 1) for n, (d, p) in enumerate(race.items())]
    races = [(f"{series}_2025_{i}", series, 2025, i, *[None] * 7) for i in range(1, len(scores) + coming + 1)]
    return spark.createDataFrame(results, schemas.RACE_RESULTS), spark.createDataFrame(races, schemas.RACES)


def all_endings(scores, coming):
    drivers = sorted({d for race in scores for d in race})
    wins = dict.fromkeys(drivers, 0)
    for ending in product(scores, repeat=coming):
        sums = {d: sum(race.get(d, 0) for race in [*scores, *ending]) for d in drivers}
        wins[min(drivers, key=lambda d: (-sums[d], d))] += 1 / len(scores) ** coming
    return wins


SCORES = [{"a": 10.0, "b": 6.5, "c": 0.0}, {"b": 10.0, "a": 6.5}, {"B": 10.0, "b": 9.0, "a": 2.0}, {"a": 3.0, "z": 5.0}]


@pytest.mark.parametrize("ways, error", [(50_000, 1e-9), (1, 0.02)])
@pytest.mark.parametrize("coming", [1, 4])
def test_chances_match_all_endings(spark, monkeypatch, ways, error, coming):
    monkeypatch.setattr(forecasts, "WAYS", ways)
    results, races = season(spark, SCORES, coming)
    got = {r.driver_id: r for r in forecasts.title_odds(results, races).collect()}
    want = all_endings(SCORES, coming)
    assert {d: r.title_probability for d, r in got.items()} == pytest.approx(want, abs=error)
    assert all(got[d].title_probability == 0 for d, chance in want.items() if chance == 0)
    assert got["a"].points == 21.5 and got["a"].remaining_races == coming


def test_finished_seasons_and_certain_champions(spark):
    results, races = season(spark, SCORES, 0)
    assert forecasts.title_odds(results, races).collect() == []
    results, races = season(spark, [{"a": 9.0, "b": 1.0}] * 3, 30)
    assert {r.driver_id: r.title_probability for r in forecasts.title_odds(results, races).collect()} == {"a": 1.0, "b": 0.0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_effects_match_a_dense_solution(spark, scale):
    root = data_root(scale)
    rows = spark.read.parquet(f"{root}/race_results.parquet").toPandas()
    rows = rows[rows.groupby("race_id").race_id.transform("size") >= 2]
    places = {race: np.sort(group.to_numpy()) for race, group in rows.groupby("race_id").position}
    y = np.array([(len(p) - (np.searchsorted(p, x, "right") + np.searchsorted(p, x, "left") + 1) / 2) / (len(p) - 1) - 0.5
                  for p, x in ((places[r], x) for r, x in zip(rows.race_id, rows.position))])
    drivers, d = np.unique(rows.driver_id.to_numpy(str), return_inverse=True)
    cars, c = np.unique((rows.series_id + "/" + rows.season.astype(str) + "/" + rows.constructor_id).to_numpy(str),
                        return_inverse=True)
    design = np.zeros((len(rows), len(drivers) + len(cars)), dtype=np.float32)
    design[np.arange(len(rows)), d] = design[np.arange(len(rows)), len(drivers) + c] = 1
    equations = (design.T @ design).astype(float) + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(equations, design.T.astype(float) @ y)
    starts = np.bincount(d)
    car = np.bincount(d, effects[len(drivers) + c]) / starts
    got = jobs.driver_car_split(spark, root).toPandas().set_index("driver_id").loc[drivers]
    assert (got.starts.to_numpy() == starts).all() and len(got) == len(drivers)
    np.testing.assert_allclose(got.driver_score, 0.5 + effects[:len(drivers)], rtol=5e-4)
    np.testing.assert_allclose(got.car_score, 0.5 + car, rtol=5e-4)
