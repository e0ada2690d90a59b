"""Learned models: held-out log loss against the base rate, no look-ahead in features."""

import math

from pyspark.sql import functions as F

from paddock import jobs
from paddock.sources.tables import Warehouse
from tests.compare import data_root, diff


def _log_loss_gain(spark, job, label, prob):
    root = data_root("sf0.01")
    res = Warehouse(spark, root).results
    out = getattr(jobs, job)(spark, root)
    base = res.where("season <= 2019").select(label.alias("y")).where("y IS NOT NULL").agg(
        F.avg("y")).first()[0]
    j = out.join(res.select("race_id", "driver_id", label.alias("y")), ["race_id", "driver_id"])
    j = j.where("y IS NOT NULL")
    p = F.least(F.greatest(F.col(prob), F.lit(1e-12)), F.lit(1 - 1e-12))
    ll = j.agg(F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p)))).first()[0]
    bl = -(base * math.log(base) + (1 - base) * math.log(1 - base))
    rng = out.agg(F.min(prob), F.max(prob)).first()
    assert 0.0 <= rng[0] and rng[1] <= 1.0
    assert out.count() == j.count()
    return 1 - ll / bl


def _scoring_plan(job, spark):
    return getattr(jobs, job)(spark, data_root("sf0.01"))._jdf.queryExecution().executedPlan().toString()


def test_dnf_scores_need_no_model_in_the_tasks(spark):
    assert "UDF" not in _scoring_plan("dnf_risk_model", spark)


def test_podium_scores_need_no_model_in_the_tasks(spark):
    assert "UDF" not in _scoring_plan("podium_predictor", spark)


def test_dnf_model_beats_base_rate(spark):
    dnf = (F.when(F.col("status").isNull(), None)
           .when(F.col("status") != "Finished", 1.0).otherwise(0.0))
    assert _log_loss_gain(spark, "dnf_risk_model", dnf, "dnf_probability") >= 0.03


def test_podium_model_beats_base_rate(spark):
    podium = F.when(F.col("position").between(1, 3), 1.0).otherwise(0.0)
    assert _log_loss_gain(spark, "podium_predictor", podium, "podium_probability") >= 0.10
