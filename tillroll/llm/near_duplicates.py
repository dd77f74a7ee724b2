"""SimHash near-duplicates found by fuzzy hashing with the binary Golay code.

A text's 64-bit fingerprint changes in few bits when the text changes in few
words.  To find all fingerprints within four bits of each other without
comparing everything:

* The 64 bits are cut into three segments, each filled up to 23 bits.
* The perfect (23, 12) Golay code places every 23-bit word within three bits
  of exactly one codeword.  Each segment is decoded to all codewords within
  *four* bits: one, or six.  Two segments that differ in at most two bits
  always share one, the codeword nearest to a word halfway between them.
* Four differing bits leave at least two of the three segments with at most
  two, so two near fingerprints share a pair of codeword indices.  These pairs
  are the keys; fingerprints that meet under a key are compared exactly.

Only different fingerprints take part, so exact copies cost nothing, and
within a key links are collected as a spanning forest, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import component_roots
from tillroll.session import stored

SEED = 42
GENERATOR = 0b110001110101  # of the (23, 12) Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
MAX_DISTANCE = 4
SMALL_KEY = 32  # fingerprints under a key that are compared pair by pair at once


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Fingerprint of lower-cased ``text``: the majority bit over its shingles' hashes.

    Repeated shingles count each time.  A text with fewer words is one
    shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    ends, starts = ends[last:], starts[: len(ends) - last]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 16):
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(ends)))


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; the fingerprint's bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of every single bit by the generator; per remainder the error patterns of up to four bits."""
    remainders = []
    for bit in range(23):
        value = 1 << bit
        for high in range(bit, 10, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - 11)
        remainders.append(value)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            remainder = 0
            for bit in bits:
                remainder ^= remainders[bit]
            patterns[remainder].append(sum(1 << bit for bit in bits))
    return np.array(remainders), np.array([p + [-1] * (6 - len(p)) for p in patterns])


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """For 23-bit words, the indices of all codewords within four bits: six columns, -1 where there are fewer."""
    remainders, patterns = _code()
    found = np.zeros(len(words), np.int64)
    for bit, remainder in enumerate(remainders):
        found ^= (words >> bit & 1) * remainder
    errors = patterns[found]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and, for each key, the position of its fingerprint."""
    indices = [codeword_indices((prints >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64)) for a, n in SEGMENTS]
    out, rows = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        both = (pair << 24 | indices[i][:, :, None] << 12 | indices[j][:, None, :]).reshape(len(prints), 36)
        valid = ((indices[i][:, :, None] >= 0) & (indices[j][:, None, :] >= 0)).reshape(len(prints), 36)
        out.append(both[valid])
        rows.append(np.nonzero(valid)[0])
    return np.concatenate(out), np.concatenate(rows)


def links_under_keys(key: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` bits that connect what is connected under each key (rows sorted by key)."""
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.array([], np.int64)
    sizes = np.diff(np.r_[starts, len(key)])
    left, right = [], []
    small = np.repeat(sizes <= SMALL_KEY, sizes)
    for step in range(1, min(SMALL_KEY, int(sizes.max(initial=0)))):
        met = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
        met = met[np.bitwise_count(prints[met] ^ prints[met + step]) <= distance]
        left.append(prints[met])
        right.append(prints[met + step])
    for start, size in zip(starts[sizes > SMALL_KEY], sizes[sizes > SMALL_KEY]):
        rest = prints[start : start + size]
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                here = reached.pop()
                near = np.bitwise_count(rest ^ here) <= distance
                if near.any():
                    left.append(np.full(near.sum(), here))
                    right.append(rest[near])
                    reached.extend(rest[near])
                    rest = rest[~near]
    empty = np.array([], np.uint64)
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def _near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` between different fingerprints, enough to connect all within ``distance``."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(prints), 4096):
                part = prints[at : at + 4096]
                key, row = keys(part)
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(part[row].view(np.int64))], ["key", "fingerprint"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.array([], np.int32), np.array([], np.uint64))
        for batch in batches:
            key = np.concatenate((held[0], batch.column(0).to_numpy()))
            prints = np.concatenate((held[1], batch.column(1).to_numpy().view(np.uint64)))
            cut = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last key may go on in the next batch
            held = key[cut:], prints[cut:]
            yield linked(key[:cut], prints[:cut])
        yield linked(*held)

    def linked(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = links_under_keys(key, prints, distance)
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), axis=1), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    met = distinct.select("fingerprint").mapInArrow(keyed, "key int, fingerprint long")
    return met.repartition("key").sortWithinPartitions("key").mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` (up to 4) bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    row's own included.  Null and empty texts share fingerprint 0.  A repeated
    id gives one row each time; null ids keep their rows and never name a
    component that has other ids.  Other columns of ``docs`` are not read.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be between 0 and {MAX_DISTANCE}")
    marked = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = component_roots(_near_links(distinct, distance), "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    grouped = stored(grouped, "components")
    named = stored(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    component = stored(grouped.join(named, "root").select("fingerprint", "component_id"), "components")
    return marked.join(component, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
