"""Distinct counts that grow day by day without reading old days again.

Each day's values of a column are summed up in a sketch of a few kilobytes.
Sketches of days can be merged, and the merged one estimates the distinct
values of all days together, repeats between days counted once.  A finished
day is never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import TableStore

PRECISION = 13  # two to this power registers: a standard error of 1.2%


def add_days(store: TableStore, name: str, rows: DataFrame, day: Column) -> int:
    """Sums up the days of ``rows`` after the last one stored for ``name``; returns how many rows that were.

    Call it when a day is over: rows that arrive for a stored day are not
    added.  Rows whose day is null count once, with the first days stored.
    """
    table = f"{name}_distinct"
    dated = rows.withColumn("__day", day)
    if store.exists(table):
        last = store.read(table).agg(F.max("day")).first()[0]
        dated = dated.where(F.col("__day") > F.lit(last)) if last else dated.where("__day is not null")
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in rows.columns]))
    daily = dated.select(F.col("__day").alias("day"), pairs).groupBy("day", "column_name").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("v").isNull()).alias("n_nulls"), F.hll_sketch_agg("v", F.lit(PRECISION)).alias("sketch")
    )
    written = store.stage(table, daily, "append")
    store.publish([written])
    added = store.spark.read.schema(daily.schema).parquet(written["path"])
    return added.where(F.col("column_name") == rows.columns[0]).agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]


def estimates(store: TableStore, name: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of each column over all days stored for ``name``."""
    merged = store.read(f"{name}_distinct").groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_distinct")
    )
    return merged.select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_nulls", "approx_distinct")
