"""Exact top-k search by inner product, pruned with segment statistics.

A vector is cut into segments, and each is summed up by its mean and standard
deviation.  The distance between two such summaries is never more than the
true distance.  As the summaries keep a vector's length, this lower bound on
the distance is an upper bound on the inner product, and a product of two
short vectors.

For each query, a few promising candidates are scored exactly to set a mark.
Then segments get finer, and at each resolution candidates whose bound lies
under the mark drop out; exact scores are computed for those left.  No
candidate that belongs to the result can drop out.

Queries and candidates are dealt into blocks of bounded size that meet pair by
pair, each pair in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

BLOCK = 4096
SEGMENTS = (4, 16)  # coarse to fine


def _matrix(column: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that summaries are as long as their vectors."""
    rows, width = vectors.shape
    length = -(-width // segments)
    parts = np.zeros((rows, segments * length))
    parts[:, :width] = vectors
    parts = parts.reshape(rows, segments, length)
    return np.concatenate((parts.mean(axis=2), parts.std(axis=2)), axis=1) * np.sqrt(length)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query, up to ``k`` rows ``(query, vector, score)`` with the highest scores; ties to the smaller id."""
    levels = [(summaries(queries, s), summaries(vectors, s)) for s in SEGMENTS]
    found: list[tuple[np.ndarray, ...]] = []
    for row, query in enumerate(queries):
        left = np.flatnonzero(vector_ids != query_ids[row])
        for ours, theirs in levels:
            if len(left) <= k:
                break
            bound = theirs[left] @ ours[row] if len(left) < len(vectors) else theirs @ ours[row]
            promising = left[np.argpartition(-bound, k - 1)[:k]]
            mark = np.partition(vectors[promising] @ query, 0)[0]
            left = left[bound >= mark - 1e-9 * abs(mark) - 1e-3]  # room for rounding
        score = vectors[left] @ query
        if len(left) > k:
            high = score >= np.partition(score, len(score) - k)[len(score) - k]
            left, score = left[high], score[high]
        order = np.lexsort((vector_ids[left], -score))[:k]
        found.append((np.full(len(order), row), left[order], score[order]))
    return tuple(map(np.concatenate, zip(*found)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row of ``queries`` the ``k`` rows of ``vectors`` with the highest scores.

    Components become ``floor(scale * x)``; the score is the inner product of
    these whole numbers, and must fit a long.  Candidates with the query's own
    id do not count.  Ties go to the smaller id.  With fewer candidates all
    are returned.  Vectors that are null or hold a null or non-finite
    component take no part, nor do null ids; a shorter vector counts as filled
    up with zeros.  Repeated queries are answered once, repeated candidates
    count each time.  Other columns are not read.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).dropna()
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
        return rows.where(finite)

    candidates = stored(usable(vectors), "vectors")
    asked = stored(usable(queries).distinct().withColumn("query", F.xxhash64("id", "vector")), "queries")
    count, width = candidates.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    columns, rows = max(1, -(-count // BLOCK)), max(1, -(-asked.count() // BLOCK))

    def everywhere(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(df: DataFrame, blocks: int) -> Column:
        return F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int")

    numbered = [df.withColumn("place", F.monotonically_increasing_id()) for df in (asked, candidates)]
    left = numbered[0].select("*", dealt(asked, rows).alias("row"), everywhere(columns).alias("column"))
    right = numbered[1].select("*", dealt(candidates, columns).alias("column"), everywhere(rows).alias("row"))

    def met(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        empty = np.zeros(0, np.int64)
        ids, others = ours["id"].to_numpy(), theirs["id"].to_numpy()
        query, vector, score = (empty,) * 3
        if len(ids) and len(others):
            query, vector, score = best_in_block(_matrix(ours["vector"], scale, width), ids, _matrix(theirs["vector"], scale, width), others, k)
        return pa.table({"query": ours["query"].to_numpy()[query], "query_id": ids[query], "vec_id": others[vector], "score": score})

    grouped = left.groupBy("row", "column").cogroup(right.groupBy("row", "column"))
    partial = grouped.applyInArrow(met, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
