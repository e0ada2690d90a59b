"""Leaders and standings within groups.

``top_by`` is a single aggregation (``min_by`` over a struct that orders by
score descending, then id ascending), so it combines map-side before any
shuffle and never sorts a group.  ``standing`` is a competition rank: one plus
the number of members with a strictly larger score, so ties share a place and
leave a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leader(id_col: str | Column, score: str | Column) -> Column:
    """Aggregate: the id with the largest non-NULL score, ties to the smaller id.

    Returns NULL only when every id is NULL.  A NULL score sorts after any
    number, so it wins only when no score is known.
    """
    i, s = _c(id_col), _c(score)
    order = F.struct(s.isNull().alias("unknown"), (-s).alias("neg_score"), i.alias("id"))
    return F.min_by(i, F.when(i.isNotNull(), order))


def top_by(df: DataFrame, keys: Sequence[str], id_col: str, score: str,
           id_alias: str | None = None, score_alias: str | None = None) -> DataFrame:
    """One row per ``keys``: the id with the largest ``score`` (ties to the smaller id).

    ``score_alias`` keeps the chosen id's score as a column.
    """
    i, s = F.col(id_col), F.col(score)
    order = F.struct(s.isNull().alias("unknown"), (-s).alias("neg_score"), i.alias("id"))
    pick = F.min_by(F.struct(i.alias("id"), s.alias("score")), F.when(i.isNotNull(), order))
    out = df.groupBy(*keys).agg(pick.alias("_top"))
    cols = [*keys, F.col("_top.id").alias(id_alias or id_col)]
    if score_alias:
        cols.append(F.col("_top.score").alias(score_alias))
    return out.select(*cols)


def standing(keys: Sequence[str], score: str | Column) -> Column:
    """Competition rank within ``keys`` by descending score, as bigint."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(_c(score).desc_nulls_last())).cast("bigint")


def dense_standing(keys: Sequence[str], score: str | Column) -> Column:
    """Gapless rank within ``keys`` by descending score, as bigint."""
    w = Window.partitionBy(*keys).orderBy(_c(score).desc_nulls_last())
    return F.dense_rank().over(w).cast("bigint")


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of ``df`` 1..n in ``order`` without sending them through one task.

    Rows are range-partitioned by the order (balanced partitions), numbered
    within their partition, and offset by the sizes of the earlier partitions
    (a window over one row per partition).  The partitioned rows are
    checkpointed first so both uses see the same partitioning.
    """
    from paddock.session import shared_dir

    shared_dir(df.sparkSession)
    parted = (df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = parted.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (parted.join(offsets, "_pid")
            .withColumn(name, (within + F.col("_offset")).cast("bigint"))
            .drop("_pid", "_offset"))
