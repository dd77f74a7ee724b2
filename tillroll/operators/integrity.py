"""Reference checks and table constraints as Spark queries.

Stored Parquet tables enforce no constraints, so the load checks them as
queries before it writes: NOT NULL columns, unique keys and foreign keys.
Each check returns a small DataFrame of violations (or counts) instead of
failing row by row.

Joins here are equi-joins on keys.  No broadcast hint is forced: adaptive
query execution measures the key side at run time and broadcasts it only
when it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger
sides use a sort-merge join whose hot keys are split by the skew-join rule.
Before such a join, Spark can drop most orphans with a Bloom filter of the
parent's keys, so that they are never shuffled (see ``RECOMMENDED_CONF``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_referenced(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of ``df`` whose key columns all exist in their parent tables.

    ``parents`` maps a key column to a DataFrame holding that column.  NULL
    keys never match.  Implemented as one left-semi join per parent.
    """
    out = df
    for key, parent in parents.items():
        # Spark builds a Bloom filter only of a side with a filter that may drop rows; this one drops none.
        keys = parent.select(key).where(F.col(key).isNotNull() & (F.hash(key) >= F.lit(-(2**31))))
        out = _with_hash(out, key).join(_with_hash(keys, key), [key, KEY_HASH], "left_semi")
        out = out.select(df.columns)
    return out


KEY_HASH = "__key_hash"


def _with_hash(df: DataFrame, key: str) -> DataFrame:
    """Adds a second join key that says nothing new.

    A parent is often partitioned by its key already, from removing
    duplicates.  Spark would then join in that partitioning, and adaptive
    execution could not split the rows of a very frequent key.  With the
    second key both sides are shuffled for the join alone, and it can.
    """
    return df.withColumn(KEY_HASH, F.xxhash64(key))


def with_parent(df: DataFrame, parent: DataFrame, key: str, how: str = "inner", hint: str | None = None) -> DataFrame:
    """``df`` with the columns of ``parent``, which holds each ``key`` once.

    ``hint`` names a join strategy of Spark, such as ``merge``.
    """
    keyed = _with_hash(parent, key)
    return _with_hash(df, key).join(keyed.hint(hint) if hint else keyed, [key, KEY_HASH], how).drop(KEY_HASH)


def flag_references(df: DataFrame, parents: Mapping[str, DataFrame], suffix: str = "_found") -> DataFrame:
    """Adds a boolean ``<key><suffix>`` per parent: does the key exist there?

    Each parent is reduced to its distinct keys before a left join, so the
    join never multiplies rows.
    """
    out = df
    for key, parent in parents.items():
        keys = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(key + suffix, F.lit(True))
        joined = _with_hash(out, key).join(_with_hash(keys, key), [key, KEY_HASH], "left").drop(KEY_HASH)
        out = joined.withColumn(key + suffix, F.coalesce(F.col(key + suffix), F.lit(False)))
    return out


def null_counts(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, null_count, passed``.

    All columns are counted in a single aggregation pass.
    """
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
        ).alias("s")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("s.column_name").alias("column_name"),
        F.col("s.null_count").cast("bigint").alias("null_count"),
        (F.col("s.null_count") == 0).alias("passed"),
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row (NULL keys left out)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)


def missing_parents(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key is absent from the parent."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
