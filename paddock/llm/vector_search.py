"""Exact top-k inner products between a set of queries and all vectors.

Vectors are packed into tiles, queries into blocks, and every tile meets every
block once, through a join on lanes.  One matrix product scores a tile against
a block; a partial selection keeps the best k of each query; Spark merges the
lists, first within tasks and then per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_QUERIES = 512
TILE_VECTORS = 1024
LANES = 64
_EXACT = 2.0 ** 53


def integer_components(vector, scale: int):
    """``floor(scale * x)`` of every component, x as double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def _pack(size: int, label: str):
    """Packs the rows of a task into matrices of up to ``size`` vectors of one length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            rows = batch.column(1)
            lengths = np.asarray(rows.value_lengths())
            values = np.asarray(rows.flatten())
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for dim in np.unique(lengths):
                members = np.flatnonzero(lengths == dim)
                for i in range(0, len(members), size):
                    part = members[i:i + size]
                    part = part[np.argsort(ids[part], kind="stable")]
                    matrix = values[starts[part][:, None] + np.arange(dim)]
                    yield pa.RecordBatch.from_pydict({
                        "dim": pa.array([int(dim)], pa.int32()),
                        f"{label}_ids": pa.array([ids[part].astype(np.int64).tobytes()], pa.binary()),
                        f"{label}_values": pa.array([matrix.astype(np.int64).tobytes()], pa.binary())})
    return run


def products(block: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Integer inner products; by floating-point matrix product where that is exact."""
    bound = float(np.abs(block).max(initial=0)) * float(np.abs(tile).max(initial=0)) * block.shape[1]
    if bound < _EXACT:
        return (block.astype(np.float64) @ tile.astype(np.float64).T).astype(np.int64)
    return block @ tile.T


def best_per_query(scores: np.ndarray, ids: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k best scores; ``ids`` ascend, so ties go to smaller ids.

    ``own`` marks cells that may not be chosen.
    """
    low = np.iinfo(np.int64).min
    scores = np.where(own, low, scores)
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
        above = scores > least
        ties = scores == least
        room = k - above.sum(axis=1, keepdims=True)
        chosen = above | (ties & (np.cumsum(ties, axis=1) <= room))
    else:
        chosen = np.ones_like(scores, dtype=bool)
    return np.nonzero(chosen & ~own)


def _score(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, query_ids, queries, tile_ids, tile = (batch.column(i)[row].as_py() for i in range(5))
                query_ids, tile_ids = np.frombuffer(query_ids, np.int64), np.frombuffer(tile_ids, np.int64)
                scores = products(np.frombuffer(queries, np.int64).reshape(len(query_ids), dim),
                                  np.frombuffer(tile, np.int64).reshape(len(tile_ids), dim))
                q, c = best_per_query(scores, tile_ids, k, query_ids[:, None] == tile_ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[q]), pa.array(tile_ids[c]), pa.array(scores[q, c])],
                    names=["query_id", "vec_id", "score"])
    return run


def exact_top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k vectors of highest integer inner product for every query.

    ``is_query`` is a condition on the id.  Components become
    ``floor(scale * x)``.  Rows without an id, and vectors that are null or hold
    null or non-finite components, take no part, neither as query nor as
    candidate.  A query never meets the row of its own id.  Vectors meet only
    those of their own length.  Ties go to the smaller id.  Scores are 64-bit
    integers.  An empty table gives an empty result.
    Returns (query_id, rank, vec_id, score), rank from 1.
    """
    finite = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
              .where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite)
              .select("id", integer_components(F.col("v"), scale).alias("v")))
    queries = usable.where(is_query(F.col("id")))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    blocks = (queries.repartition(blocks, "id")
              .mapInArrow(_pack(BLOCK_QUERIES, "query"), "dim int, query_ids binary, query_values binary")
              .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))))
    tiles = (usable.mapInArrow(_pack(TILE_VECTORS, "tile"), "dim int, tile_ids binary, tile_values binary")
             .withColumn("lane", F.pmod(F.xxhash64("tile_ids"), F.lit(LANES)).cast("int")))
    best = (tiles.join(blocks, ["dim", "lane"])
            .select("dim", "query_ids", "query_values", "tile_ids", "tile_values")
            .mapInArrow(_score(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
