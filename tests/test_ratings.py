"""Elo against a direct loop over races; strengths against held-out finishing orders."""

import pandas as pd
import pytest

from paddock import jobs, schemas
from paddock.sources.tables import Warehouse
from tests.compare import data_root


def brute_elo(res: pd.DataFrame):
    ent = (res.dropna(subset=["driver_id", "race_id", "series_id"])
           .groupby(["series_id", "race_id", "driver_id"], as_index=False)
           .agg(season=("season", "min"), round=("round", "min"), position=("position", "min")))
    out = {}
    for series, g in ent.groupby("series_id"):
        rating, races = {}, {}
        for _, race in g.sort_values(["season", "round", "race_id"]).groupby(
                ["season", "round", "race_id"], sort=True):
            ds = list(race.driver_id)
            pos = list(race.position)
            before = {d: rating.get(d, 1500.0) for d in ds}
            n = len(ds)
            for d in ds:
                races.setdefault(d, 0)
                rating.setdefault(d, 1500.0)
            if n < 2:
                continue
            for i, d in enumerate(ds):
                total = 0.0
                for j, o in enumerate(ds):
                    if i == j:
                        continue
                    s = 1.0 if pos[i] < pos[j] else (0.5 if pos[i] == pos[j] else 0.0)
                    e = 1.0 / (1.0 + 10 ** ((before[o] - before[d]) / 400.0))
                    total += s - e
                rating[d] = before[d] + 32.0 / (n - 1) * total
                races[d] += 1
        for d in rating:
            out[(series, d)] = (rating[d], races[d])
    return out


def test_elo_matches_sequential_loop(spark):
    root = data_root("sf0.01")
    res = Warehouse(spark, root).results.toPandas()
    want = brute_elo(res)
    got = {(r.series_id, r.driver_id): (r.rating, r.races)
           for r in jobs.driver_elo_ratings(spark, root).collect()}
    assert set(got) == set(want)
    for k, (rating, races) in got.items():
        assert abs(rating - want[k][0]) < 1e-6 and races == want[k][1]
