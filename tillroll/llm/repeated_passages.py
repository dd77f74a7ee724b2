"""Removal of long byte strings that occur more than once, found on a Burrows-Wheeler transform.

A transform of the whole corpus would not fit anywhere, so equal strings are
first brought together:

* Every window of ``least`` bytes has an *anchor*, the 16 bytes in it with the
  lowest hash.  Equal windows have equal anchors at equal places.  Successive
  windows with the same anchor form a region; there is about one for every
  two hundred bytes.
* Of two equal windows, 208 bytes to the left or to the right of the anchor lie
  inside, so their regions share one of two keys.  Equal regions are counted
  and kept once; others that share a key with any meet in one task.

There the regions' suffixes are sorted.  Starting from the empty string, each
interval of suffixes is extended backwards by every preceding byte, breadth
first.  The right end of a new interval is where neighbouring suffixes part
after as many bytes as the search is deep, so common prefixes come out in
increasing order.  The search stops at ``least``: suffixes not parted until
then share that many bytes.

Texts, regions and windows are told apart by 128-bit hashes; with 64 bits, a
large corpus would hold different ones that look equal.

Keys that very many regions share are spread over several tasks.  Each task
passes on the hash of one of every set of equal windows there, with or without
a partner, and windows whose hash comes from several places are repeats too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_arrays import row_blocks, text_bytes
from tillroll.session import stored

ANCHOR = 16
BLOCK_BYTES = 1 << 20
HELD_BYTES = 1 << 22
SORTED_BYTES = 1 << 18  # of regions that are sorted together; small enough for a processor cache
SPREAD_REGIONS = 4096  # of one key in a task


def regions(data: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of texts laid end to end: text, first and last window start, and anchor of each region."""
    windows = least - ANCHOR + 1  # anchors to choose from in a window
    starts = np.arange(max(0, len(data) - least + 1))
    text = np.searchsorted(bounds, starts, "right") - 1
    starts = starts[starts + least <= bounds[text + 1]]
    if not len(starts):
        return (starts,) * 4
    text = text[starts]
    low, high = (np.ndarray(len(data) - ANCHOR + 1, "<u8", data.tobytes(), offset, (1,)) for offset in (0, 8))
    mixed = (low * np.uint64(0x9E3779B97F4A7C15)) ^ (high * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    ranked = np.full(-(-len(mixed) // windows) * windows, np.iinfo(np.uint64).max)
    ranked[: len(mixed)] = mixed >> np.uint64(32) << np.uint64(32) | np.arange(len(mixed), dtype=np.uint64)
    # Lowest of each stretch: the end of one block of that length and the beginning of the next.
    onwards = np.minimum.accumulate(ranked.reshape(-1, windows), axis=1).ravel()
    backwards = np.minimum.accumulate(ranked.reshape(-1, windows)[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backwards[starts], onwards[starts + windows - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    return text[first], starts[first], starts[np.append(first[1:], len(starts)) - 1], anchor[first]


def _listed(docs: DataFrame, least: int) -> DataFrame:
    """Regions of every text: where they lie, the hash of the whole, and up to two keys."""
    side = (least - ANCHOR) // 2

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, bounds = text_bytes(batch.column(2))
            for first, last in row_blocks(bounds, BLOCK_BYTES):
                data = every[bounds[first] : bounds[last]]
                text, start, stop, anchor = regions(data, bounds[first : last + 1] - bounds[first], least)
                raw, digest = data.tobytes(), xxhash.xxh3_64_intdigest
                rows = list(zip(start.tolist(), (stop + least).tolist(), anchor.tolist()))
                whole = pa.array([xxhash.xxh3_128_digest(raw[a:b]) for a, b, _ in rows], pa.binary())
                keys = np.array(
                    [
                        (digest(raw[p - side : p + ANCHOR], 1) if p - side >= a else 0, digest(raw[p : p + ANCHOR + side], 2) if p + ANCHOR + side <= b else 0)
                        for a, b, p in rows
                    ],
                    np.uint64,
                ).reshape(-1, 2).view(np.int64)
                own = pa.array(text + first)
                offset = bounds[first : last + 1][text] - bounds[first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(start - offset), pa.array(stop + least - offset), whole, *(pa.array(k.copy()) for k in keys.T)],
                    ["blob", "doc_id", "start", "end", "whole", "left", "right"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("blob", "doc_id", "text").mapInArrow(found, f"blob binary, doc_id {kind}, start long, end long, whole binary, left long, right long")


def sorted_suffixes(symbols: np.ndarray, least: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``least`` symbols (prefix doubling)."""
    size, known = len(symbols), 7
    padded = np.append(symbols, np.zeros(known, np.int64))
    key = np.zeros(size, np.int64)
    for place in range(known):
        key = key << 9 | padded[place : place + size]
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        if known >= least or rank[order[-1]] == size - 1:
            return order
        key = (rank + 1) << 32
        key[: size - known] |= rank[known:] + 1
        known *= 2


def parted(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares fewer than ``least`` symbols with the one before it.

    Works on the transform through ``back``, which leads from a suffix to the
    one that is longer by its preceding symbol.
    """
    size = len(order)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    back = place[order - 1]  # the first suffix is preceded by the last symbol
    initial = symbols[order]
    apart = np.zeros(size + 1, bool)
    apart[[0, size]] = True
    owner = np.full(size + 2, -1, np.int64)
    low, high, named = np.array([0]), np.array([size]), 0
    for depth in range(least):
        sizes = high - low
        inside = np.repeat(low - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        longer, interval = back[inside], np.repeat(np.arange(len(low)), sizes) + named
        named += len(low)
        owner[longer + 1] = interval
        # An extended interval ends where the next suffix came from elsewhere or begins otherwise.
        same_next = (owner[longer + 2] == interval) & (initial[np.minimum(longer + 1, size - 1)] == initial[longer])
        same_last = (owner[longer] == interval) & (initial[np.maximum(longer - 1, 0)] == initial[longer])
        first, end = np.sort(longer[~same_last]), np.sort(longer[~same_next]) + 1
        new = ~apart[end]
        if depth and not new.any():
            break
        apart[end] = True
        keep = new | (depth == 0)
        low, high = first[keep], end[keep]
    return apart[:size]


def repeated_windows(pieces: list[bytes], places: np.ndarray, copies: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all pieces, equal ones together: the piece, the start in it, the number of the set of equals, and whether it also starts at another place.

    ``places`` numbers the first byte of each piece in the corpus, so windows
    that two overlapping pieces share are one; ``copies`` counts a piece's equals.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    bounds = np.append(0, np.cumsum(sizes + 1))
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[bounds[1:] - 1] = 0
    order = sorted_suffixes(symbols, least)
    group = np.cumsum(parted(symbols, order, least)) - 1
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)[order]
    at = order - bounds[piece]
    whole = at + least <= sizes[piece]
    group, piece, at = group[whole], piece[whole], at[whole]
    if not len(group):
        return piece, at, group, np.zeros(0, bool)
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    where = places[piece] + at
    again = (np.minimum.reduceat(where, start) != np.maximum.reduceat(where, start)) | (np.maximum.reduceat(copies[piece], start) > 1)
    return piece, at, group, np.repeat(again, np.diff(np.append(start, len(group))))


def _compared(cut: DataFrame, least: int) -> DataFrame:
    """``(blob, start, end, window)``: repeated stretches, and hashed windows to compare with those of other parts."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.column(6).nbytes for b in held) < HELD_BYTES:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            key, part = table["key"].to_numpy(), table["part"].to_numpy()
            end = int(np.flatnonzero((key == key[-1]) & (part == part[-1]))[0])  # the last group may go on
            if end:
                yield from block(table.slice(0, end))
            held = table.slice(end).to_batches()
        if held:
            yield from block(pa.Table.from_batches(held).combine_chunks())

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        key = table["key"].to_numpy() * 31 + table["part"].to_numpy()
        bound, row = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]), 0
        sizes = np.append(0, np.cumsum([len(p) for p in table["piece"].to_pylist()]))
        while row < len(bound) - 1:
            last = max(row + 1, int(np.searchsorted(sizes[bound], sizes[bound[row]] + SORTED_BYTES, "right")) - 1)
            yield marked(table.slice(bound[row], bound[last] - bound[row]))
            row = last

    def marked(table: pa.Table) -> pa.RecordBatch:
        pieces, blob, start = table["piece"].to_pylist(), table["blob"].to_numpy(), table["start"].to_numpy()
        number = np.unique(blob, return_inverse=True)[1]
        piece, at, group, again = repeated_windows(pieces, (number << 40) + start, table["copies"].to_numpy(), least)
        spread = np.flatnonzero(table["spread"].to_numpy(zero_copy_only=False)[piece])
        one = spread[np.r_[True, group[spread[1:]] != group[spread[:-1]]][: len(spread)]]  # of each set of equals
        open_piece, open_at = piece[one], at[one]
        hashes = [xxhash.xxh3_128_digest(pieces[p][a : a + least]) for p, a in zip(open_piece.tolist(), open_at.tolist())]
        piece_again, at_again = piece[again], at[again]
        order = np.lexsort((at_again, piece_again))
        piece_again, at_again = piece_again[order], at_again[order]
        new = np.flatnonzero(np.r_[True, (piece_again[1:] != piece_again[:-1]) | (at_again[1:] != at_again[:-1] + 1)][: len(at_again)])
        owner, first = piece_again[new], at_again[new]
        stop = at_again[np.append(new[1:], len(at_again))[: len(new)] - 1] + least
        rows = np.concatenate((owner, open_piece))
        begin = start[rows] + np.concatenate((first, open_at))
        end = start[rows] + np.concatenate((stop, open_at + least))
        return pa.RecordBatch.from_arrays(
            [pa.array(blob[rows], pa.binary()), pa.array(begin), pa.array(end), pa.array([None] * len(owner) + hashes, pa.binary())], ["blob", "start", "end", "window"]
        )

    return cut.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(searched, "blob binary, start long, end long, window binary")


def _stretches(docs: DataFrame, least: int) -> DataFrame:
    """``(blob, spans)``: for each text with any, the repeated stretches, which may overlap."""
    listed = stored(_listed(docs, least), "regions")
    one = F.min(F.struct("blob", "doc_id", "start", "end", "left", "right")).alias("one")
    distinct = stored(listed.groupBy("whole").agg(F.count("*").alias("copies"), one), "regions")
    whole = listed.select("blob", "start", "end", "whole").join(distinct.where("copies > 1").select("whole"), "whole").select("blob", "start", "end")

    keyed = distinct.select("whole", "copies", "one.*", F.explode(F.array_distinct(F.array("one.left", "one.right"))).alias("key")).where("key != 0")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1")
    wanted = keyed.join(stored(shared, "keys"), "key").select(
        "blob", "doc_id", "start", "end", "copies", "key",
        F.pmod(F.xxhash64("whole"), F.ceil(F.col("n") / SPREAD_REGIONS)).alias("part"), (F.col("n") > SPREAD_REGIONS).alias("spread"),
    )
    lists = stored(wanted.groupBy("blob", "doc_id").agg(F.collect_list(F.struct("start", "end", "copies", "key", "part", "spread")).alias("wanted")), "wanted")
    same = [docs.blob == lists.blob, docs.doc_id.eqNullSafe(lists.doc_id)]
    texts = docs.join(lists.hint("shuffle_hash"), same).select(docs.blob, "text", F.explode("wanted").alias("w"))
    piece = F.substring("text", (F.col("w.start") + 1).cast("int"), (F.col("w.end") - F.col("w.start")).cast("int")).alias("piece")
    cut = texts.select("blob", "w.start", "w.copies", "w.key", "w.part", "w.spread", piece)
    found = stored(_compared(cut, least), "stretches")
    open_windows = found.where("window is not null")
    twice = open_windows.distinct().groupBy("window").count().where("count > 1").select("window")
    settled = open_windows.join(twice, "window").select("blob", "start", "end")
    every = whole.union(found.where("window is null").select("blob", "start", "end")).union(settled)
    return every.groupBy("blob").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, least: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs``.

    A byte goes if a string of ``least`` bytes that covers it also starts
    anywhere else, in the same text or another; overlaps count.  ``spans`` are
    the stretches removed (bytes, end exclusive, in order and apart), ``kept``
    the bytes left.  Null texts are empty ones, and a repeated row is a repeat
    of its text.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text")).withColumn("blob", F.unhex(F.md5("text")))
    spans = stored(_stretches(rows, least), "spans").toDF("__blob", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for value, marks in zip(batch.column(1), batch.column(2)):
                own: list[list[int]] = []
                for start, end in sorted((m["start"], m["end"]) for m in marks.as_py() or ()):
                    if own and start <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], end)
                    else:
                        own.append([start, end])
                removed.append([{"start": a, "end": b} for a, b in own])
                raw, done, parts = value.as_py(), 0, []
                for start, end in own:
                    parts.append(raw[done:start])
                    done = end
                kept.append(b"".join([*parts, raw[done:]]))
            sizes = pa.array([len(v) for v in batch.column(1).to_pylist()], pa.int64())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(removed, kind), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    joined = rows.join(spans.hint("shuffle_hash"), F.col("blob") == F.col("__blob"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")
