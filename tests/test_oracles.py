"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from paddock import jobs
from paddock.plans import oracles
from tests.compare import data_root, diff, duckdb_result

NAMES = oracles.available()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    got = getattr(jobs, name)(spark, root).toPandas()
    want = duckdb_result(root, oracles.sql(name))
    problem = diff(got, want)
    assert problem is None, f"{name} at {scale}: {problem}"
    if scale == "sf0.01" and not name.startswith("check_") and name not in ("namesake_drivers",):
        assert len(got) > 0, f"{name} returned no rows"
