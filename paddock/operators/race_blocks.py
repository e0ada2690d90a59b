"""Sums over drivers' races that depend on who else took part, for computations that repeat them many times.

Races are packed once into blocks of neighbouring race ids, so a driver's races
share few blocks.  A pass sends every block one value per driver in it and gets
one sum per driver back, however many races the block holds; within a block, numpy
works through all finishing orders at once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import checkpoint

# Executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 200_000


class RaceBlocks(NamedTuple):
    orders: DataFrame    # (block, race, slot, place): finishing orders of a block, a driver being a slot
    members: DataFrame   # (of_block, slot, driver_id)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (race_id, driver_id, position) of a task, in order, as one row."""
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        rows = pa.Table.from_batches(batches).combine_chunks()
        race, driver = (rows.column(i).combine_chunks().dictionary_encode() for i in range(2))
        columns = [race.indices, driver.indices, rows.column(2).combine_chunks().cast(pa.int32()), driver.dictionary]
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()),
             *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns)],
            names=["block", "race", "slot", "place", "drivers"])


def race_blocks(entries: DataFrame) -> RaceBlocks:
    """Packs ``entries`` (race_id, driver_id, position), none of them null; ties are ordered by driver."""
    entries = checkpoint(entries.select("race_id", "driver_id", "position"))
    parts = math.ceil(entries.count() / BLOCK_ROWS) or 1
    packed = checkpoint(
        entries.repartitionByRange(parts, "race_id").sortWithinPartitions("race_id", "position", "driver_id")
        .mapInArrow(_pack, "block int, race array<int>, slot array<int>, place array<int>, drivers array<string>"))
    return RaceBlocks(checkpoint(packed.drop("drivers").repartition(parts, "block")),
                      checkpoint(packed.select(F.col("block").alias("of_block"), F.posexplode("drivers").alias("slot", "driver_id"))))


def running_sums(values: np.ndarray, race: np.ndarray) -> np.ndarray:
    """Sums of each race's values up to every row."""
    return pd.Series(values).groupby(race).cumsum().to_numpy()


def sums_over_races(blocks: RaceBlocks, drivers: DataFrame, per_driver: Callable[..., np.ndarray]) -> DataFrame:
    """``drivers`` with ``total``, the sum over all blocks of what ``per_driver`` gives for a driver in each.

    ``per_driver`` gets race, slot and place of a block's starts, in finishing order
    race by race, and the columns of ``drivers`` by name, a value per slot.  ``drivers``
    has a row for every driver in the blocks, with numbers beside ``driver_id``;
    those without a start are left out.
    """
    kept = [c for c in drivers.columns if c != "driver_id"]

    def run(given: pa.Table, orders: pa.Table) -> pa.Table:
        given = given.sort_by("slot")
        race, slot, place = (np.asarray(orders[c].combine_chunks().flatten()) for c in ("race", "slot", "place"))
        total = per_driver(race, slot, place, {c: np.asarray(given[c]) for c in kept})
        return given.select(["driver_id", *kept]).append_column("total", pa.array(total, pa.float64()))
    # What Spark expects of these tables is far too small, so no side may be sent to every task.
    given = blocks.members.join(drivers.hint("merge"), "driver_id")
    schema = ", ".join(f"`{c}` double" for c in [*kept, "total"])
    sums = (given.select("of_block", "slot", "driver_id", *[F.col(c).cast("double") for c in kept])
            .groupBy("of_block").cogroup(blocks.orders.groupBy("block"))
            .applyInArrow(run, f"driver_id string, {schema}"))
    return sums.groupBy("driver_id").agg(*[F.max(c).alias(c) for c in kept], F.sum("total").alias("total"))
