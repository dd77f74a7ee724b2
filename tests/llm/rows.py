"""Small invented documents for the tests, among them odd ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, blob string, words int, key string, at int, spans string"
# Spellings that only these tests use; no word belongs to a real text.
SYLLABLES = {"aa": "ka lo mi ren sta vor", "bb": "çe ñu ópi qua zzé wyx"}


def invented(rng: random.Random, words: int, lang: str = "aa") -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], lang: str | None = "aa") -> DataFrame:
    """Rows with ids and texts, and columns named like those that operators use inside."""
    rows = [(i, t, lang, "site", len(t or ""), "x", 1, "k", 2, "s") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, one-word, very long, repeated and id-less rows."""
    again = invented(rng, 120)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "ka"), (5, invented(rng, 30_000)), (6, again), (6, again), (7, again), (None, again), (None, None), (8, "12 34 ... !!")]
