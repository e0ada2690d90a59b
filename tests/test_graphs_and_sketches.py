"""Graph jobs against dense brute force; sketches against exact answers within their bounds."""

import numpy as np
import pandas as pd
import pytest

from paddock import jobs
from paddock.sources.tables import Warehouse
from tests.compare import data_root


@pytest.fixture(scope="module")
def results_pdf(spark):
    return Warehouse(spark, data_root("sf0.01")).results.toPandas()


def brute_pagerank(res: pd.DataFrame, d=0.85):
    ids = sorted(res.driver_id.dropna().unique())
    ix = {k: i for i, k in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    entries = res.dropna(subset=["driver_id", "race_id"]).groupby(["race_id", "driver_id"]).position.min()
    for race, grp in entries.groupby(level=0):
        pos = grp.droplevel(0).dropna()
        for a, pa in pos.items():
            for b, pb in pos.items():
                if pa > pb:  # a finished behind b: edge a -> b
                    w[ix[a], ix[b]] += 1
    out = w.sum(axis=1)
    p = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = p[out == 0].sum()
        flow = (p[out > 0] / out[out > 0]) @ w[out > 0]
        new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(new - p).sum() < 1e-13:
            p = new
            break
        p = new
    return dict(zip(ids, p))


def test_pagerank_matches_dense_power_iteration(spark, results_pdf):
    got = jobs.driver_beat_pagerank(spark, data_root("sf0.01")).toPandas()
    want = brute_pagerank(results_pdf)
    assert set(got.driver_id) == set(want)
    assert abs(got.score.sum() - 1.0) < 1e-6
    for r in got.itertuples():
        assert abs(r.score - want[r.driver_id]) < 1e-7
    order = got.sort_values("rank")
    assert list(order["rank"]) == list(range(1, len(got) + 1))
    assert (np.diff(order.score.values) <= 1e-15).all()


def test_teammate_components_match_union_find(spark, results_pdf):
    got = jobs.teammate_components(spark, data_root("sf0.01")).toPandas()
    parent = {d: d for d in results_pdf.driver_id.dropna().unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    teams = results_pdf.dropna(subset=["driver_id", "constructor_id", "race_id"])
    for _, grp in teams.groupby(["race_id", "constructor_id"]):
        ds = list(grp.driver_id)
        for other in ds[1:]:
            a, b = find(ds[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {d: find(d) for d in parent}
    members = {}
    for d, c in comp.items():
        members.setdefault(c, []).append(d)
    want = {d: (min(members[c]), len(members[c])) for d, c in comp.items()}
    assert {r.driver_id: (r.component_id, r.component_size) for r in got.itertuples()} == want


def test_sketches_within_bounds(spark, results_pdf):
    root = data_root("sf0.01")
    exact = results_pdf.groupby("season").driver_id.nunique()
    for r in jobs.approx_distinct_drivers(spark, root).collect():
        assert abs(r.approx_drivers - exact[r.season]) <= 0.05 * exact[r.season]
    totals = results_pdf.groupby(["series_id", "season", "driver_id"]).points.sum()
    for r in jobs.approx_points_quantiles(spark, root).collect():
        vals = np.sort(totals.loc[(r.series_id, r.season)].values)
        n = len(vals)
        assert r.drivers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    wins = results_pdf[results_pdf.position == 1].groupby("driver_id").size()
    w = wins.sum()
    got = {r.driver_id: r.approx_wins for r in jobs.approx_top_winners(spark, root).collect()}
    for d, c in wins.items():
        if c >= 0.001 * w:
            assert d in got
    for d, c in got.items():
        assert wins[d] >= 0.0005 * w and abs(c - wins[d]) <= 0.0005 * w
