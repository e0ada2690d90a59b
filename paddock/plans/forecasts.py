"""What the results say beyond the tables: title chances, and drivers apart from their cars."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.effects import two_way_effects

SEASON = ["series_id", "season"]
#: Seasons with up to this many different ways to end are counted out in full.
WAYS = 50_000
#: Otherwise so many endings are drawn: the standard error of a chance is 0.0025 at most.
DRAWS = 40_000
CHUNK = 4_000


# Title chances -------------------------------------------------------------------

def _endings(held: int, remaining: int, seed: int):
    """How often each held race is repeated in an ending, and the ending's chance, in chunks."""
    if math.comb(held + remaining - 1, remaining) <= WAYS:
        ways = np.array(list(combinations_with_replacement(range(held), remaining)))
        for part in np.array_split(ways, math.ceil(len(ways) / CHUNK)):
            repeats = (part[:, :, None] == np.arange(held)).sum(axis=1)
            orders = np.array([math.factorial(remaining) / math.prod(map(math.factorial, row)) for row in repeats.tolist()])
            yield repeats, orders / float(held) ** remaining
    else:
        dice = np.random.default_rng(seed)
        for _ in range(DRAWS // CHUNK):
            yield dice.multinomial(remaining, np.full(held, 1 / held), size=CHUNK), np.full(CHUNK, 1 / DRAWS)


def _season_odds(rows: pd.DataFrame) -> pd.DataFrame:
    """Title chances of one season from its (race_id, driver_id, cents) rows."""
    scores = rows.pivot_table(index="race_id", columns="driver_id", values="cents", aggfunc="sum", fill_value=0)
    scores = scores[sorted(scores.columns)]
    remaining, points = int(rows["remaining_races"].iloc[0]), scores.to_numpy(np.int64)
    chances = np.zeros(points.shape[1])
    for repeats, chance in _endings(len(points), remaining, int(rows["seed"].iloc[0])):
        # The first of equal sums is the smaller driver id.
        champions = (points.sum(axis=0) + repeats @ points).argmax(axis=1)
        chances += np.bincount(champions, chance, minlength=len(chances))
    return pd.DataFrame({"series_id": rows["series_id"].iloc[0], "season": rows["season"].iloc[0],
                         "driver_id": scores.columns, "points": points.sum(axis=0) / 100, "remaining_races": remaining,
                         "title_probability": chances / chances.sum()})


def title_odds(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every driver's chance of the title in each season that still has races to come.

    A coming race is one of a round after the last with results.  It repeats one of
    the season's held races, all equally likely; a driver who missed that race
    scores nothing.  Equal sums go to the smaller driver id.  Seasons with few
    possible endings are worked out exactly, others from drawn endings, the same
    ones in every run.  One season's results meet in one task.
    """
    last = results.groupBy(*SEASON).agg(F.max("round").alias("last_round"))
    coming = (races.join(last, SEASON).where(F.col("round") > F.col("last_round"))
              .groupBy(*SEASON).agg(F.count_distinct("race_id").alias("remaining_races")))
    rows = results.join(coming, SEASON).select(
        *SEASON, "race_id", "driver_id", (F.col("points").cast("decimal(18,2)") * 100).cast("long").alias("cents"),
        "remaining_races", F.crc32(F.concat_ws("/", *SEASON).cast("binary")).alias("seed"))
    return rows.groupBy(*SEASON).applyInPandas(
        _season_odds, "series_id string, season int, driver_id string, points double, remaining_races long, "
                      "title_probability double")


# Drivers and cars ----------------------------------------------------------------

def beaten_share(results: DataFrame) -> DataFrame:
    """Result rows of races with two or more, with ``beaten``: the share of the others placed behind, ties half."""
    race = Window.partitionBy("race_id")
    placed = race.orderBy("position")
    up_to = F.count("*").over(placed.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ahead = F.rank().over(placed) - 1
    others = F.col("entrants") - 1
    return (results.withColumn("entrants", F.count("*").over(race)).withColumn("up_to", up_to).withColumn("ahead", ahead)
            .where("entrants >= 2")
            .withColumn("beaten", (F.col("entrants") - F.col("up_to") + (F.col("up_to") - F.col("ahead") - 1) / 2) / others)
            .drop("entrants", "up_to", "ahead"))


def driver_car_split(results: DataFrame, penalty: float = 10.0) -> DataFrame:
    """What drivers achieved apart from their cars: 0.5 is an average driver, or an average car, of their races.

    A start is worth the share of the field it left behind.  That is taken as the
    driver's own effect over a whole career plus that of the car, a team's entry
    in one season of a series; ``penalty`` pulls both to the average where
    there are few starts.
    """
    car = F.struct("series_id", "season", "constructor_id")
    rows = beaten_share(results).select(F.col("driver_id").alias("left"), car.alias("right"),
                                        (F.col("beaten") - 0.5).alias("value"))
    drivers, cars = two_way_effects(rows, penalty)
    driven = (rows.groupBy("left", "right").agg(F.count("*").alias("starts"))
              .join(cars.select("right", F.col("effect").alias("car")), "right")
              .groupBy("left").agg((F.sum(F.col("starts") * F.col("car")) / F.sum("starts")).alias("car")))
    return drivers.join(driven, "left").select(
        F.col("left").alias("driver_id"), F.col("n").alias("starts"), (F.col("effect") + 0.5).alias("driver_score"),
        (F.col("car") + 0.5).alias("car_score"))
