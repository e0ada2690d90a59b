"""Splitting a measured value into the effects of two things that occur together.

``value = effect of left + effect of right``, fitted by least squares with a
penalty on large effects.  Rows are first summed per pair, then the effects of
the right side are eliminated, which leaves linear equations for the left side.
Conjugate gradients solve them: every round is two sums over the pairs, so no
matrix is ever built and no side has to fit anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from paddock.operators.graph import NotConverged
from paddock.session import checkpoint


def two_way_effects(rows: DataFrame, penalty: float, tolerance: float = 1e-5,
                    max_rounds: int = 500) -> tuple[DataFrame, DataFrame]:
    """Effects that minimise the squared errors plus ``penalty`` times the sum of all squared effects.

    ``rows`` holds (left, right, value) without nulls; ``penalty`` is above 0,
    which makes the minimum unique.  No left effect is further than ``tolerance``
    from its value at the minimum: the equations are diagonally dominant by the
    penalty, so the largest residual over the penalty bounds every error.
    Raises ``NotConverged`` if ``max_rounds`` don't get there.
    Returns (left, n, effect) and (right, n, effect), n being the number of rows.
    """
    of_right = Window.partitionBy("right")
    weight = F.sum("n").over(of_right) + F.lit(float(penalty))
    pairs = checkpoint(rows.groupBy("left", "right").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
                       .withColumn("weight", weight)
                       .withColumn("right_total", F.sum("total").over(of_right)))
    reduced = F.sum(F.col("total") - F.col("n") * F.col("right_total") / F.col("weight"))
    zero = F.lit(0.0)
    state = checkpoint(pairs.groupBy("left").agg(F.sum("n").alias("n"), reduced.alias("r"))
                       .select("left", "n", zero.alias("x"), "r", zero.alias("p"), zero.alias("s")))
    scaled = F.col("r") / (F.col("n") + F.lit(float(penalty)))
    before = step = None
    for _ in range(max_rounds):
        # The equations applied to the scaled residual; both sums that a round needs are taken on the way.
        carried = (pairs.select("left", "right", "n", "weight").join(state.select("left", scaled.alias("u")), "left")
                   .withColumn("shared", F.sum(F.col("n") * F.col("u")).over(of_right) / F.col("weight"))
                   .groupBy("left").agg(F.sum(F.col("n") * F.col("shared")).alias("shared")))
        sums = Observation()
        joined = (state.join(carried, "left").withColumn("u", scaled)
                  .withColumn("w", F.col("r") - F.col("shared"))
                  .observe(sums, F.sum(F.col("r") * F.col("u")).alias("ru"), F.sum(F.col("w") * F.col("u")).alias("wu"),
                           F.max(F.abs("r")).alias("worst")))
        joined = checkpoint(joined)
        found = sums.get
        if (found["worst"] or 0.0) <= tolerance * penalty:
            left = state.select("left", "n", F.col("x").alias("effect"))
            return left, _right_effects(pairs, left)
        turn = found["ru"] / before if before else 0.0
        step = found["ru"] / (found["wu"] - (turn * found["ru"] / step if before else 0.0))
        before = found["ru"]
        p, s = F.col("u") + turn * F.col("p"), F.col("w") + turn * F.col("s")
        state = joined.select("left", "n", (F.col("x") + step * p).alias("x"), (F.col("r") - step * s).alias("r"),
                              p.alias("p"), s.alias("s"))
    raise NotConverged(f"effects did not settle within {max_rounds} rounds")


def _right_effects(pairs: DataFrame, left: DataFrame) -> DataFrame:
    explained = F.sum(F.col("total") - F.col("n") * F.col("effect")) / F.first("weight")
    return (pairs.join(left.select("left", "effect"), "left").groupBy("right")
            .agg(F.sum("n").alias("n"), explained.alias("effect")))
