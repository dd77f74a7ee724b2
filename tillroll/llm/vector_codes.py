"""Product quantisation: every vector becomes a short code of codebook entries.

Vectors are cut into equal parts, and each part position has a codebook of a
few entries.  Codebooks start from the first vectors and improve by rounds of
assigning every part to its nearest entry and moving entries to the mean of
their parts.

The nearest entry is found by *equal-average search*.  Entries are sorted by
the sum of their components; a search starts at the part's own sum and moves
outward.  By Cauchy-Schwarz the squared gap of two sums, divided by the number
of components, is never more than the squared distance.  Once it exceeds the
best distance found, no entry further out can be nearer or equally near.

Only the codebooks travel to the tasks, and they do not grow with the data.
Tasks send back one sum for each codebook component, not their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 4096  # vectors searched at once, so that the arrays stay in the processor's cache
LARGEST = 2**26  # of scaled components; squared distances then fit a long up to 500 components


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for every part; ties go to the lower index.

    ``parts`` has the shape (vectors, positions, components), ``codebooks``
    (positions, entries, components); both hold whole numbers.
    """
    positions, entries, width = codebooks.shape
    sums = codebooks.sum(axis=2)
    order = np.argsort(sums, axis=1, kind="stable")
    sorted_sums = np.full((positions, entries + 2), np.inf)  # no entry lies beyond either end
    sorted_sums[:, 0] *= -1
    sorted_sums[:, 1:-1] = np.take_along_axis(sums, order, axis=1)
    places = np.zeros(sorted_sums.shape, np.int64)
    places[:, 1:-1] = order + np.arange(positions)[:, None] * entries
    own = parts.sum(axis=2)
    above = np.empty(own.shape, np.int64)
    for p in range(positions):
        above[:, p] = np.searchsorted(sorted_sums[p], own[:, p]) + p * (entries + 2)
    sorted_sums, places, flat = sorted_sums.ravel(), places.ravel(), codebooks.reshape(-1, width)
    own, above, wanted = own.ravel().astype(float), above.ravel(), parts.reshape(-1, width)
    below = above - 1
    best, found = np.full(len(own), np.iinfo(np.int64).max), np.zeros(len(own), np.int64)
    left = np.arange(len(own))
    for _ in range(entries):
        up, down = sorted_sums[above] - own, own - sorted_sums[below]
        upward = up <= down
        gap = np.where(upward, up, down)
        near = gap * gap <= best[left] * (width * (1 + 1e-12))  # room for rounding
        if not near.all():
            left, own, above, below, upward = left[near], own[near], above[near], below[near], upward[near]
        if not len(left):
            break
        entry = places[np.where(upward, above, below)]
        distance = ((wanted[left] - flat[entry]) ** 2).sum(axis=1)
        better = (distance < best[left]) | ((distance == best[left]) & (entry < found[left]))
        best[left[better]], found[left[better]] = distance[better], entry[better]
        above, below = above + upward, below - ~upward
    shape = parts.shape[:2]
    return found.reshape(shape) - np.arange(positions) * entries, best.reshape(shape)


def _parts(vectors: pa.Array, scale: int, positions: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, cut into parts; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), positions * width), np.int64)
    scaled = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component times {scale} exceeds {LARGEST}; scale the vectors down first")
    out[np.arange(positions * width) < sizes[:, None]] = scaled
    return out.reshape(len(vectors), positions, width)


def _pieces(batches: Iterator[pa.RecordBatch], scale: int, positions: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            yield piece, _parts(piece.column("vector"), scale, positions, width)


def usable(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector is not null and holds no null or non-finite component."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & finite)


def learn(
    vectors: DataFrame, id_column: str, vector_column: str, positions: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> np.ndarray:
    """Codebooks of whole numbers, shaped (positions, entries, components).

    The vectors with the smallest ids are the first entries, fewer if there are
    fewer vectors.  An entry that no part chooses stays as it is; means are
    rounded down.  Without usable vectors there are no entries.
    """
    rows = usable(vectors, vector_column).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = max(1, -(-longest // positions))
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    codebooks = np.ascontiguousarray(_parts(first, scale, positions, width).transpose(1, 0, 2))
    for _ in range(rounds if len(first) else 0):
        codebooks = _moved(rows.select("vector"), codebooks, scale)
    return codebooks


def _moved(rows: DataFrame, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """Every entry at the mean of the parts nearest to it."""
    positions, entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((positions * entries, width), np.int64), np.zeros(positions * entries, np.int64)
        for _, parts in _pieces(batches, scale, positions, width):
            chosen = (nearest_entries(parts, codebooks)[0] + np.arange(positions) * entries).ravel()
            count += np.bincount(chosen, minlength=len(count))
            for component, values in enumerate(parts.reshape(-1, width).T):
                total[:, component] += np.bincount(chosen, values, len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        at = (used[:, None] * width + np.arange(width)).ravel()
        yield pa.RecordBatch.from_pydict({"at": at, "total": total[used].ravel(), "count": np.repeat(count[used], width)})

    sums = rows.mapInArrow(summed, "at long, total long, count long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).toArrow()
    moved = codebooks.copy().reshape(-1)
    moved[sums["at"].to_numpy()] = sums["total"].to_numpy() // sums["count"].to_numpy()
    return moved.reshape(codebooks.shape)


def encode(vectors: DataFrame, codebooks: np.ndarray, id_column: str, vector_column: str, keep: Sequence[str] = (), scale: int = 256) -> DataFrame:
    """``(id, *keep, code, error)`` for every usable vector.

    ``code`` has the index of the nearest entry for each part; ``error`` is the
    sum of the squared distances to them.  Null ids and repeated rows are coded
    like any others.  The columns of ``keep`` are passed on, others not read.
    """
    positions, _, width = codebooks.shape
    rows = usable(vectors, vector_column).select(F.col(id_column).alias("id"), F.struct(*keep, F.lit(0).alias("__filler")).alias("kept"), F.col(vector_column).alias("vector"))
    kept_type = rows.schema["kept"].dataType.simpleString()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, parts in _pieces(batches, scale, positions, width):
            code, distance = nearest_entries(parts, codebooks)
            ends = pa.array(np.arange(0, code.size + 1, positions, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("kept"), pa.ListArray.from_arrays(ends, pa.array(code.ravel().astype(np.int32))), pa.array(distance.sum(axis=1))],
                ["id", "kept", "code", "error"],
            )

    found = rows.mapInArrow(coded, f"id {rows.schema['id'].dataType.simpleString()}, kept {kept_type}, code array<int>, error long")
    return found.select(F.col("id").alias(id_column), *(F.col("kept")[c].alias(c) for c in keep), "code", "error")


def decode(code: Sequence[int], codebooks: np.ndarray, scale: int = 256) -> np.ndarray:
    """The vector that ``code`` stands for."""
    return codebooks[np.arange(len(codebooks)), np.asarray(code)].ravel() / scale
