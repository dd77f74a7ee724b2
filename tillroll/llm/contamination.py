"""Benchmark passages in training texts, found by spaced seeds.

A fixed mask looks at some of the words in a window and ignores the others, so
a passage still matches when ignored words were replaced.  Several masks
ignore different places.  The hashes of the benchmark's windows under each
mask are joined with those of all windows of all texts, and around each hit
the words of both sides are compared one by one.

The benchmark side is joined in slices of a fixed number of rows, each small
enough to send to every executor; texts are never shuffled.

Quotes may be short: a stretch of :data:`LEAST` words around the hit is enough.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

# Places of a window that count ("1"); each looks at five words.
MASKS = ("11111", "1101011", "1011000101", "110010011")
SLICE_ROWS = 1 << 17
LEAST = 13  # words in a row that a passage needs, or the whole item if it is shorter
MARGIN = LEAST - 5  # words compared on either side of a window
NOT_A_WORD = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """Lower-cased words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), NOT_A_WORD), "")


def _seeds(words: Column, at: Column) -> Column:
    """Hash of the window that starts at ``at`` (from 0) under each mask; null where the text ends before the window."""
    return F.array(
        *(
            F.when(
                at + len(mask) <= F.size(words),
                F.xxhash64(F.lit(number), *(F.get(words, at + place) for place, looks in enumerate(mask) if looks == "1")),
            )
            for number, mask in enumerate(MASKS)
        )
    )


def _windows(rows: DataFrame) -> DataFrame:
    """One row for each window and mask: the given columns, ``at`` and ``seed``."""
    last = F.size("words") - min(map(len, MASKS))
    placed = rows.where(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return placed.select("*", F.explode(_seeds(F.col("words"), F.col("at"))).alias("seed")).where("seed is not null")


def _around(name: str) -> tuple[Column]:
    """Words from ``MARGIN`` before the window ``at`` to ``MARGIN`` after the longest mask, null where the text has none."""
    first = F.col("at") - MARGIN
    missing = F.array_repeat(F.lit(None).cast("string"), F.greatest(-first, F.lit(0)))
    own = F.slice("words", F.greatest(first, F.lit(0)) + 1, MARGIN + max(map(len, MASKS)) + MARGIN + F.least(first, F.lit(0)))
    return (F.concat(missing, own).alias(name),)


def overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """``(doc_id, item_id, similarity, at)`` for each text and benchmark item that share a passage.

    Around a hit, up to ``MARGIN`` words on either side of the window are
    compared place by place, as far as the item goes.  In some stretch of
    ``LEAST`` places in a row, or in all if the item has fewer, at least
    ``similarity`` of the words must be equal.  The best hit is returned,
    ``at`` being the first word of its window.  Null and empty texts overlap with nothing, and neither do
    items of fewer than five words, which are too short to tell from chance.
    Repeated rows are reported once.  Other columns are not read.
    """
    items = _windows(benchmark.select(F.col(item_column).alias("item_id"), _words(F.col(item_text_column)).alias("words")))
    seeds = stored(items.select("seed", "item_id", *_around("expected")), "seeds")
    known = stored(seeds.select("seed").distinct(), "seeds")
    slices = max(1, -(-known.count() // SLICE_ROWS))
    texts = _windows(docs.select(F.col(id_column).alias("doc_id"), _words(F.col(text_column)).alias("words")))

    def met(number: int) -> DataFrame:
        part = known.where(F.pmod(F.xxhash64("seed"), F.lit(slices)) == number)
        return texts.join(F.broadcast(part), "seed", "left_semi").select("seed", "doc_id", "at", *_around("found"))

    # Both sides show the words from MARGIN before the window on, so equal places lie side by side.
    same = F.array_compact(F.zip_with("expected", "found", lambda a, b: F.when(a.isNotNull(), F.when(a == b, 1).otherwise(0))))
    length = F.least(F.lit(LEAST), F.size(same))
    stretches = F.transform(F.sequence(F.lit(1), F.size(same) - length + 1), lambda i: F.aggregate(F.slice(same, i, length), F.lit(0), lambda total, one: total + one))
    equal = F.array_max(stretches) / length
    hits = reduce(DataFrame.union, map(met, range(slices))).join(seeds, "seed").withColumn("similarity", equal)
    hits = hits.where(F.col("similarity") >= similarity)
    best = F.max(F.struct("similarity", (-F.col("at")).alias("at"))).alias("best")
    return hits.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.similarity", (-F.col("best.at")).alias("at"))
