"""Physical plans of the marts and reports stay in the JVM and never pair all rows."""

import contextlib
import io

import pytest

from paddock import jobs
from paddock.plans import oracles
from tests.compare import data_root

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", oracles.available())
def test_plan_has_no_pairing_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_root("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_are_pruned_and_filtered(spark):
    plan = _plan(jobs.top_drivers_by_wins(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(position), EqualTo(position,1)" in plan
    assert "ReadSchema: struct<driver_id:string,position:int>" in plan
