"""Championship marts: titles, margins, progression and win shares.

A championship season is a ``(series_id, season)`` pair.  All point totals
are exact decimal sums, so ties in the standings are real ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import (as_double, count_true, decade, exact_ratio, is_win,
                                       points_sum, ratio, rounded)
from paddock.operators.ranking import leader, standing, top_by
from paddock.plans.names import with_constructor_name, with_driver_name
from paddock.plans.star import fact_results

SEASON = ["series_id", "season"]


def season_totals(results: DataFrame, entity: str) -> DataFrame:
    """Exact points per (series_id, season, entity) as ``total`` (decimal)."""
    return results.groupBy(*SEASON, entity).agg(points_sum("points").alias("total"))


def fact_championships(results: DataFrame) -> DataFrame:
    """Driver and constructor champion of every series season.

    Both champions come from one scan: a grouping-sets aggregate yields the
    driver totals and the constructor totals side by side, then one more
    aggregate picks each season's leaders (largest total, ties to the smaller
    id).  The two are chosen independently.  Title counts are all-time counts
    over every series, attached with a window over the one-row-per-season
    result.
    """
    totals = (results
              .groupingSets([["series_id", "season", "driver_id"],
                             ["series_id", "season", "constructor_id"]],
                            "series_id", "season", "driver_id", "constructor_id")
              .agg(points_sum("points").alias("total"),
                   F.grouping("driver_id").alias("by_constructor")))
    champions = (totals.groupBy(*SEASON).agg(
        leader(F.when(F.col("by_constructor") == 0, F.col("driver_id")),
               F.col("total")).alias("driver_id"),
        leader(F.when(F.col("by_constructor") == 1, F.col("constructor_id")),
               F.col("total")).alias("constructor_id")))
    by_driver = Window.partitionBy("driver_id")
    by_constructor = Window.partitionBy("constructor_id")
    return champions.select(
        "series_id", "season", decade("season").alias("decade"), "driver_id", "constructor_id",
        F.when(F.col("driver_id").isNotNull(), F.count("*").over(by_driver))
        .cast("bigint").alias("total_driver_titles"),
        F.when(F.col("constructor_id").isNotNull(), F.count("*").over(by_constructor))
        .cast("bigint").alias("total_constructor_titles"))


def fact_championships_enriched(titles: DataFrame, drivers: DataFrame,
                                constructors: DataFrame) -> DataFrame:
    out = with_constructor_name(with_driver_name(titles, drivers), constructors)
    return out.select("series_id", "season", "decade", "driver_id", "constructor_id",
                      "driver_name", "constructor_name", "total_driver_titles",
                      "total_constructor_titles")


def fact_results_enriched(results: DataFrame, drivers: DataFrame,
                          constructors: DataFrame) -> DataFrame:
    """Every result row with the driver's full name and the constructor's name."""
    fact = results.select(
        "race_id", "series_id", "season", F.col("round").alias("race_round"), "driver_id",
        "constructor_id", F.col("position").alias("finish_position"), "points", "status")
    out = with_constructor_name(with_driver_name(fact, drivers), constructors)
    return out.select("race_id", "series_id", "season", "race_round", "driver_id", "driver_name",
                      "constructor_id", "constructor_name", "finish_position", "points", "status")


def driver_ranks(results: DataFrame) -> DataFrame:
    """Season points and competition rank of every driver of every series season."""
    totals = season_totals(results, "driver_id")
    return totals.withColumn("driver_rank", standing(SEASON, "total"))


def fact_championship_progression(results: DataFrame, drivers: DataFrame,
                                  constructors: DataFrame) -> DataFrame:
    """Running season points of each driver after every round, with the final rank.

    The running sum is a range frame over rounds within (series, season,
    driver), so it continues across team changes.  The end-of-season rank is
    computed on the aggregated totals and joined back on the same keys the
    running window is partitioned by.
    """
    w = (Window.partitionBy(*SEASON, "driver_id").orderBy("round")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = results.select(
        "series_id", "season", F.col("round").alias("race_round"), "driver_id", "constructor_id",
        points_sum("points").over(w).alias("cumulative"))
    ranks = driver_ranks(results).select(*SEASON, "driver_id", "driver_rank")
    out = running.join(ranks, [*SEASON, "driver_id"], "left")
    out = with_constructor_name(with_driver_name(out, drivers), constructors)
    return out.select("series_id", "season", "race_round", "driver_id", "driver_name",
                      "constructor_id", "constructor_name", "driver_rank",
                      as_double("cumulative").alias("cumulative_points"))


def fact_championship_margin(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Gap between each season's champion and runner-up(s).

    Seasons with a tie for first, or with no second place, give no row; a tie
    for second gives one row per runner-up.
    """
    ranked = driver_ranks(results)
    season_sum = results.groupBy(*SEASON).agg(points_sum("points").alias("season_points"))
    leaders = (ranked.where(F.col("driver_rank") == 1)
               .groupBy(*SEASON)
               .agg(F.count("*").alias("n_first"), F.min("driver_id").alias("champion_driver_id"),
                    F.max("total").alias("champion_total"))
               .where(F.col("n_first") == 1).drop("n_first"))
    seconds = ranked.where(F.col("driver_rank") == 2).select(
        *SEASON, F.col("driver_id").alias("second_driver_id"), F.col("total").alias("second_total"))
    pairs = leaders.join(seconds, SEASON).join(season_sum, SEASON)
    pairs = with_driver_name(pairs, drivers, "champion_driver_id", "champion_name")
    pairs = with_driver_name(pairs, drivers, "second_driver_id", "second_name")
    margin = F.col("champion_total") - F.col("second_total")
    return pairs.select(
        "series_id", "season", "champion_driver_id", "champion_name",
        as_double("champion_total").alias("champion_points"), "second_driver_id", "second_name",
        as_double("second_total").alias("second_points"), as_double(margin).alias("raw_margin"),
        ratio(margin, "season_points", 4).alias("normalized_margin"))


def fact_champion_win_share(results: DataFrame, drivers: DataFrame,
                            window: int = 3) -> DataFrame:
    """Most frequent race winner of each series season and its share of races.

    ``win_share_rolling_3yr`` averages the rounded shares of this and up to
    ``window - 1`` earlier seasons of the same series (rows, not years).  The
    rolling window is partitioned by series over one row per season.
    """
    per_driver = results.groupBy(*SEASON, "driver_id").agg(count_true(is_win()).alias("wins"))
    top = top_by(per_driver, SEASON, "driver_id", "wins", score_alias="top_driver_wins")
    races = results.groupBy(*SEASON).agg(F.count_distinct("race_id").alias("total_races"))
    share = top.join(races, SEASON).withColumn(
        "share", F.round(exact_ratio("top_driver_wins", "total_races"), 3))
    w = Window.partitionBy("series_id").orderBy("season").rowsBetween(-(window - 1), 0)
    out = share.withColumn("rolling", F.avg("share").over(w))
    out = with_driver_name(out, drivers)
    return out.select("series_id", "season", "driver_id", "driver_name",
                      F.col("top_driver_wins").cast("bigint"),
                      F.col("total_races").cast("bigint"),
                      as_double("share").alias("win_share"),
                      rounded("rolling", 3).alias("win_share_rolling_3yr"))


__all__ = [
    "fact_results", "fact_results_enriched", "fact_championships", "fact_championships_enriched",
    "fact_championship_progression", "fact_championship_margin", "fact_champion_win_share",
    "season_totals", "driver_ranks",
]
