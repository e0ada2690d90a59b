"""Approximate summaries with fixed-size state per group.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
quantile summary) both aggregate partially on the map side and merge
fixed-size states, so a hot group costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import is_win, points_sum

# Relative standard deviation of the distinct-count sketch: about 1%, far
# inside a 5% error budget.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_drivers(results: DataFrame) -> DataFrame:
    """Estimated distinct drivers starting in each season year, over all series."""
    return results.groupBy("season").agg(
        F.approx_count_distinct("driver_id", DISTINCT_RSD).cast("bigint").alias("approx_drivers"))


def approx_points_quantiles(results: DataFrame) -> DataFrame:
    """Median and 90th percentile of drivers' season point totals per series season."""
    totals = results.groupBy("series_id", "season", "driver_id").agg(
        points_sum("points").cast("double").alias("total"))
    q = totals.groupBy("series_id", "season").agg(
        F.count("*").cast("bigint").alias("drivers"),
        F.percentile_approx("total", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return q.select("series_id", "season", "drivers", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"))


def approx_top_winners(results: DataFrame, share: float = 0.001, slack: float = 0.5) -> DataFrame:
    """Drivers holding at least ``share`` of all race wins, with their win counts.

    Win counts come from a spilling hash aggregate (partial counts per task,
    merged after one shuffle), so memory per task stays bounded and the counts
    are exact, well inside any error budget.  Drivers are reported from
    ``share * (1 - slack / 2)`` of all wins upward, which keeps every driver at
    ``share`` and none below ``share * slack``.
    """
    wins = results.where(is_win()).select("driver_id")
    total = wins.count()  # one scalar, computed before the counts are filtered
    counts = wins.groupBy("driver_id").agg(F.count("*").alias("approx_wins"))
    cut = share * (1 - slack / 2) * total
    return (counts.where(F.col("approx_wins") >= F.lit(cut))
            .select("driver_id", F.col("approx_wins").cast("bigint")))
