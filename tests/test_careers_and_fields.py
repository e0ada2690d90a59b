"""Grid advantage against counting every pair, and field drift on pages made up for the test."""

import pytest

from paddock import jobs, schemas
from paddock.plans import page_fields
from tests.compare import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grid_advantage_counts_every_pair(spark, scale):
    root = data_root(scale)
    details = jobs.results_details(spark, root).toPandas()
    circuits = spark.read.parquet(f"{root}/races.parquet").toPandas().set_index("race_id").circuit_id
    want = {}
    for race, field in details[details.grid >= 1].groupby("race_id"):
        places = list(zip(field.grid, field.position))
        pairs = [(a, b) for i, a in enumerate(places) for b in places[i + 1:] if a[0] != b[0] and a[1] != b[1]]
        if pairs and race in circuits:
            total = want.setdefault(circuits[race], [0, 0, 0])
            total[0] += 1
            total[1] += len(pairs)
            total[2] += sum((a < b) == (x < y) for (a, x), (b, y) in pairs)
    got = {r.circuit_id: [r.races, r.pairs, r.held] for r in jobs.grid_advantage_by_circuit(spark, root).collect()}
    assert got == want and want


def test_field_drift(spark):
    def page(run, body, status=200, url="u"):
        return (run, url, "results", "s", 2000, 1, 0, 100, None, status, body)
    rows = [page("r1", '{"a": [{"b": 1}, {"b": 2.5}, {"b": "x"}], "c": null}'), page("r1", '{"a": []}', url="v"),
            page("r1", '{"a": []}', url="v"), page("r1", '{"no": ', url="w"), page("r1", '{"no": NaN}', url="w"),
            page("r2", '{"a": 1}', 500), page("r2", None), page("r3", '{"a": [true], "c": null}'), page("r4", "[]")]
    got = {tuple(r) for r in page_fields.page_field_drift(spark.createDataFrame(rows, schemas.API_PAGES)).collect()}
    assert got == {(run, "results", *field) for run, field in [
        ("r1", ("a", "array", 2, 2, None)), ("r1", ("a[]", "object", 3, 1, None)), ("r1", ("a[].b", "number", 2, 1, None)),
        ("r1", ("a[].b", "string", 1, 1, None)), ("r1", ("c", "null", 1, 1, None)),
        ("r3", ("a", "array", 1, 1, "same")), ("r3", ("a[]", "boolean", 1, 1, "new")), ("r3", ("c", "null", 1, 1, "same")),
        ("r3", ("a[]", "object", 0, 0, "gone")), ("r3", ("a[].b", "number", 0, 0, "gone")),
        ("r3", ("a[].b", "string", 0, 0, "gone")),
        ("r4", ("a", "array", 0, 0, "gone")), ("r4", ("a[]", "boolean", 0, 0, "gone")), ("r4", ("c", "null", 0, 0, "gone"))]}
