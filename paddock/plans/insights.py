"""Further reports over the results: what-if scoring, win streaks, circuits,
attrition, status mix, ages, win concentration, calendar gaps, namesakes,
title clinches and nationality mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import (as_double, count_true, decade, exact_ratio, is_dnf, is_win,
                                       points_sum, ratio, rounded)
from paddock.operators.ranking import leader

SEASON = ["series_id", "season"]

# Modern points scale for positions 1 to 10; every other position scores 0.
MODERN_POINTS = [25, 18, 15, 12, 10, 8, 6, 4, 2, 1]


def modern_points(position: str = "position") -> F.Column:
    scale = F.array(*[F.lit(p) for p in MODERN_POINTS])
    pos = F.col(position)
    return F.when(pos.between(1, len(MODERN_POINTS)), F.element_at(scale, pos)).otherwise(0)


def rescored_championships(results: DataFrame) -> DataFrame:
    """Champions under one modern points scale beside the actual champions.

    Both sums come from one aggregate per driver season, and both leaders from
    one aggregate per season.
    """
    per_driver = results.groupBy(*SEASON, "driver_id").agg(
        points_sum("points").alias("actual"),
        F.sum(modern_points()).cast("bigint").alias("rescored"))
    per_season = per_driver.groupBy(*SEASON).agg(
        leader("driver_id", "actual").alias("actual_driver_id"),
        leader("driver_id", "rescored").alias("rescored_driver_id"),
        F.max("rescored").alias("rescored_points"))
    return per_season.select(
        *SEASON, "actual_driver_id", "rescored_driver_id",
        F.col("rescored_points").cast("double"),
        (~F.col("actual_driver_id").eqNullSafe(F.col("rescored_driver_id"))).alias("changed"))


def race_sequence(results: DataFrame) -> DataFrame:
    """Each series' races numbered 1.. in season, then round order.

    The number is built without a window over a whole series: races are
    numbered within their season, and each season is offset by the race count
    of the series' earlier seasons (a window over one row per season).
    """
    races = results.groupBy("series_id", "race_id").agg(
        F.min("season").alias("season"), F.min("round").alias("round"))
    in_season = races.withColumn(
        "n_in_season", F.row_number().over(Window.partitionBy(*SEASON).orderBy("round", "race_id")))
    counts = races.groupBy(*SEASON).agg(F.count("*").alias("season_races"))
    offsets = counts.withColumn(
        "offset", F.coalesce(F.sum("season_races").over(
            Window.partitionBy("series_id").orderBy("season")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (in_season.join(offsets.select(*SEASON, "offset"), SEASON)
            .select("series_id", "race_id", "season", "round",
                    (F.col("offset") + F.col("n_in_season")).alias("seq")))


def race_win_streaks(results: DataFrame, min_wins: int = 2) -> DataFrame:
    """Runs of consecutive race wins by one driver within a series, across seasons."""
    seq = race_sequence(results)
    winners = (results.where(is_win() & F.col("driver_id").isNotNull())
               .select("series_id", "race_id", "driver_id").dropDuplicates())
    wins = winners.join(seq, ["series_id", "race_id"])
    w = Window.partitionBy("series_id", "driver_id").orderBy("seq")
    islands = wins.withColumn("island", F.col("seq") - F.row_number().over(w))
    runs = islands.groupBy("series_id", "driver_id", "island").agg(
        F.min_by("race_id", "seq").alias("start_race_id"),
        F.max_by("race_id", "seq").alias("end_race_id"),
        F.min_by("season", "seq").cast("int").alias("start_season"),
        F.max_by("season", "seq").cast("int").alias("end_season"),
        F.count("*").cast("bigint").alias("wins"))
    return runs.where(F.col("wins") >= min_wins).drop("island")


def circuit_winners(results: DataFrame, races: DataFrame) -> DataFrame:
    """Races held with results per circuit, and the driver who won there most.

    Results are reduced to one row per race (and one per race winner) before
    they meet the calendar.
    """
    calendar = races.select("race_id", "circuit_id", "circuit_name").where(
        F.col("race_id").isNotNull())
    held = results.select("race_id").distinct().join(calendar, "race_id")
    per_circuit = held.groupBy("circuit_id").agg(F.count_distinct("race_id").alias("races"))
    name_counts = held.groupBy("circuit_id", "circuit_name").agg(
        F.count_distinct("race_id").alias("n"))
    names = name_counts.groupBy("circuit_id").agg(leader("circuit_name", "n").alias("circuit_name"))
    wins = (results.where(is_win()).select("race_id", "driver_id").join(calendar, "race_id")
            .groupBy("circuit_id", "driver_id").agg(F.count("*").alias("wins")))
    top = wins.groupBy("circuit_id").agg(leader("driver_id", "wins").alias("top_driver_id"),
                                         F.max("wins").alias("top_wins"))
    out = per_circuit.join(names, "circuit_id", "left").join(top, "circuit_id", "left")
    return out.select("circuit_id", "circuit_name", F.col("races").cast("bigint"),
                      "top_driver_id",
                      F.coalesce("top_wins", F.lit(0)).cast("bigint").alias("top_wins"))


def season_attrition(results: DataFrame) -> DataFrame:
    agg = results.groupBy(*SEASON).agg(
        F.count("*").cast("bigint").alias("starts"), count_true(is_dnf()).alias("dnfs"),
        count_true(F.col("status").isNull()).alias("unknown_status"))
    return agg.withColumn("dnf_rate", ratio("dnfs", "starts", 4))


def status_breakdown(results: DataFrame) -> DataFrame:
    agg = results.groupBy(decade("season").alias("decade"), "status").agg(
        F.count("*").cast("bigint").alias("results"))
    total = F.sum("results").over(Window.partitionBy("decade"))
    return agg.withColumn("share", ratio("results", total, 4))


def driver_age_at_first_win(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Age in days at the first dated win (earliest race date, ties to the smaller race id)."""
    dated = races.where(F.col("race_date").isNotNull()).select("race_id", "race_date")
    wins = results.where(is_win()).select("race_id", "driver_id").join(dated, "race_id")
    first = wins.groupBy("driver_id").agg(F.min(F.struct("race_date", "race_id")).alias("first"))
    born = drivers.where(F.col("dob").isNotNull() & F.col("driver_id").isNotNull()).select(
        "driver_id", "dob")
    out = first.join(born, "driver_id")
    return out.select("driver_id", F.col("first.race_id").alias("first_win_race_id"),
                      F.col("first.race_date").alias("first_win_date"), "dob",
                      F.datediff("first.race_date", "dob").cast("int").alias("age_days"))


def constructor_win_concentration(results: DataFrame) -> DataFrame:
    """Herfindahl index of race wins among constructors per series season."""
    per = (results.where(is_win()).groupBy(*SEASON, "constructor_id")
           .agg(F.count("*").alias("wins")))
    agg = per.groupBy(*SEASON).agg(
        F.sum("wins").cast("bigint").alias("total_wins"),
        F.sum(F.col("wins") * F.col("wins")).alias("sum_sq"),
        leader("constructor_id", "wins").alias("top_constructor_id"),
        F.max("wins").alias("top_wins"))
    hhi = F.round(exact_ratio("sum_sq", F.col("total_wins") * F.col("total_wins")), 4)
    return agg.select(*SEASON, "total_wins", hhi.cast("double").alias("hhi"), "top_constructor_id",
                      ratio("top_wins", "total_wins", 4).alias("top_share"))


def calendar_result_gaps(races: DataFrame, results: DataFrame) -> DataFrame:
    with_results = results.groupBy("race_id").agg(F.min("series_id").alias("series_id"),
                                                  F.min("season").alias("season"))
    calendar = races.select("race_id", "series_id", "season")
    no_results = (calendar.join(with_results.select("race_id"), "race_id", "left_anti")
                  .withColumn("gap", F.lit("no_results")))
    no_calendar = (with_results.join(calendar.select("race_id"), "race_id", "left_anti")
                   .withColumn("gap", F.lit("no_calendar")))
    return no_results.unionByName(no_calendar).select("race_id", "series_id", "season", "gap")


def namesake_drivers(drivers: DataFrame) -> DataFrame:
    named = drivers.where(F.col("given_name").isNotNull() & F.col("family_name").isNotNull()
                          & F.col("driver_id").isNotNull())
    groups = named.groupBy("given_name", "family_name").agg(
        F.count_distinct("driver_id").cast("bigint").alias("driver_count"),
        F.array_sort(F.collect_set("driver_id")).alias("driver_ids"))
    return groups.where(F.col("driver_count") >= 2)


def nationality_season_mix(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct drivers and starts per season year and nationality.

    Results are first reduced to one row per (season, driver), then joined to
    the drivers' nationalities.
    """
    per = results.groupBy("season", "driver_id").agg(F.count("*").alias("starts"))
    joined = per.join(drivers.select("driver_id", "nationality"), "driver_id")
    return joined.groupBy("season", "nationality").agg(
        F.count_distinct("driver_id").cast("bigint").alias("drivers"),
        F.sum("starts").cast("bigint").alias("starts"))


def title_clinch_round(results: DataFrame) -> DataFrame:
    """Round after which each season's leader could no longer be caught.

    Rounds are numbered within the season.  Each driver's running total holds
    from one of their rounds until their next, so the per-round totals of all
    drivers are laid out by exploding those bounded intervals (no join).  The
    top two totals per round come from a rank limited to two rows, and the
    season is clinched at the first round where the lead exceeds the points
    still available to a rival: remaining rounds times the season's largest
    single-row score.
    """
    rounds = results.select(*SEASON, "round").distinct().withColumn(
        "idx", F.row_number().over(Window.partitionBy(*SEASON).orderBy("round")))
    season_info = results.groupBy(*SEASON).agg(
        F.max(F.col("points").cast("decimal(18,2)")).alias("max_points"))
    n_rounds = rounds.groupBy(*SEASON).agg(F.count("*").alias("rounds"))
    per = (results.where(F.col("driver_id").isNotNull())
           .groupBy(*SEASON, "driver_id", "round").agg(points_sum("points").alias("pts"))
           .join(rounds, [*SEASON, "round"]).join(n_rounds, SEASON))
    w = Window.partitionBy(*SEASON, "driver_id").orderBy("idx")
    per = (per.withColumn("cum", F.sum("pts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("next_idx", F.coalesce(F.lead("idx").over(w), F.col("rounds") + 1))
           .withColumn("first_idx", F.min("idx").over(Window.partitionBy(*SEASON, "driver_id"))))
    held = per.select(*SEASON, "driver_id", "cum", "rounds",
                      F.explode(F.sequence("idx", F.col("next_idx") - 1)).alias("idx"))
    before = (per.where(F.col("idx") == F.col("first_idx")).where(F.col("first_idx") > 1)
              .select(*SEASON, "driver_id", F.lit(0).cast("decimal(28,2)").alias("cum"), "rounds",
                      F.explode(F.sequence(F.lit(1), F.col("first_idx") - 1)).alias("idx")))
    grid = held.unionByName(before)
    top = grid.withColumn("rn", F.row_number().over(
        Window.partitionBy(*SEASON, "idx").orderBy(F.col("cum").desc(), "driver_id"))).where(
        F.col("rn") <= 2)
    per_round = top.groupBy(*SEASON, "idx").agg(
        F.max(F.when(F.col("rn") == 1, F.col("driver_id"))).alias("leader_id"),
        F.max(F.when(F.col("rn") == 1, F.col("cum"))).alias("first"),
        F.max(F.when(F.col("rn") == 2, F.col("cum"))).alias("second"),
        F.max("rounds").alias("rounds"))
    per_round = per_round.join(season_info, SEASON)
    remaining = (F.col("rounds") - F.col("idx")) * F.col("max_points")
    clinched = F.col("second").isNull() | ((F.col("first") - F.col("second")) > remaining)
    first_clinch = (per_round.where(clinched).groupBy(*SEASON)
                    .agg(F.min(F.struct("idx", "leader_id")).alias("c"))
                    .select(*SEASON, F.col("c.idx").alias("idx"),
                            F.col("c.leader_id").alias("leader_driver_id")))
    first_clinch = first_clinch.join(
        rounds.select(*SEASON, "idx", F.col("round").alias("clinch_round")), [*SEASON, "idx"])
    out = n_rounds.join(first_clinch, SEASON, "left")
    return out.select(*SEASON, "leader_driver_id", F.col("clinch_round").cast("int"),
                      F.col("rounds").cast("bigint"))


def points_system_by_season(results: DataFrame) -> DataFrame:
    """The points scale each series used per season: for every classified position,
    how many results it had, its most common points value (ties to the larger
    value) and how many different values occurred (halved races and shared drives
    show up as extra values)."""
    per_value = results.where(F.col("position").isNotNull()).groupBy(
        *SEASON, "position", "points").agg(F.count("*").alias("n"))
    out = per_value.groupBy(*SEASON, "position").agg(
        F.sum("n").cast("bigint").alias("results"),
        F.max_by("points", F.struct("n", "points")).alias("typical_points"),
        F.count("points").cast("bigint").alias("distinct_values"))
    return out.select(*SEASON, F.col("position").cast("int"), "results", "typical_points",
                      "distinct_values")
