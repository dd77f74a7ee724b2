"""Ranking operators: top-k, top-k per group and global positions.

* :func:`top_k` plans as ``TakeOrderedAndProject``: every task keeps its own
  k best rows and only those reach the final merge.
* :func:`top_k_per_group` uses ``row_number() <= k``; Spark inserts a partial
  ``WindowGroupLimit`` before the shuffle, so a group holding most rows still
  ships at most k rows per map task.
* :func:`position_desc` gives every row ``1 + (rows with a strictly higher
  value)`` without a window over the whole table.  A window without
  ``partitionBy`` runs in one task; instead Spark sorts the distinct values
  into ranges, as many as the rows need, each range is ranked in its own task,
  and the ranges are stitched together with a running sum over a table of one
  row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    # The window only ever sees the k rows kept by the limit.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group under ``order`` with a 1-based rank."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


ROWS_PER_RANGE = 1_000_000


def position_desc(df: DataFrame, value: str, out_col: str = "position", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``out_col`` = 1 + number of rows of ``df`` with a strictly higher ``value``.

    Equal values share a position (competition ranking).  ``value`` must not
    be NULL.
    """
    ranges = max(1, -(-df.count() // rows_per_range))
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    # Stored, because both uses below must see the same ranges.
    sorted_values = per_value.repartitionByRange(ranges, F.col(value).desc())
    ranged = stored(sorted_values.withColumn("__range", F.spark_partition_id()), "value-ranges")
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("__range").agg(F.sum("__n").alias("__rows")).select("__range", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    positions = (
        ranged.withColumn("__higher", F.coalesce(F.sum("__n").over(within), F.lit(0)))
        .join(offsets, "__range")
        .select(value, (F.lit(1) + F.col("__offset") + F.col("__higher")).cast("bigint").alias(out_col))
    )
    return df.join(positions, value)
