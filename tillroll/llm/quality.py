"""Quality of documents from their text and from the site they come from.

A classifier reads the text alone.  Sites add what one page cannot show: a
host that mostly publishes junk makes junk more likely.  Each site's mean is
shrunk towards that of the level above, the more so the fewer documents it has
and the less sites differ (empirical Bayes: how much is estimated from the
sites themselves).  A document's odds are then those of its text, times how
much its site departs from the average.

The classifier is a logistic regression on which words occur and on a few
measures of form.  It is fitted on a bounded sample of labelled documents;
everything about sites is counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_arrays import row_blocks, text_bytes, word_hashes
from tillroll.session import stored

SAMPLE_ROWS = 10_000
BUCKETS = 1 << 18
FORMS = 4
BLOCK_BYTES = 1 << 20
ROUNDS = 150
LEAST_TEXTS = 5
LEAST_CHI_SQUARE = 15.0

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass(frozen=True)
class Features:
    """Occurring words of each text as buckets (text ``i`` has ``words[bounds[i]:bounds[i + 1]]``) and its form."""

    words: np.ndarray
    bounds: np.ndarray
    forms: np.ndarray


def features(data: np.ndarray, bounds: np.ndarray) -> Features:
    """Of texts laid end to end; the forms are shares of non-letters, capitals and repeated words, and the size."""
    count = len(bounds) - 1
    row = np.repeat(np.arange(count), np.diff(bounds))
    lower = _LOWER[data]
    letter = _LETTER[lower]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.r_[False, letter][:-1], np.r_[letter, False][1:]
    starts = np.flatnonzero(letter & (edge[:-1] | ~before))
    ends = np.flatnonzero(letter & (edge[1:] | ~after)) + 1
    bucket = (word_hashes(lower, starts, ends) >> np.uint64(46)).astype(np.int64)
    every = row[starts] * BUCKETS + bucket
    words = np.unique(every)
    sizes, spoken = np.maximum(1, np.diff(bounds)), np.bincount(row[starts], minlength=count)
    known = np.bincount(words // BUCKETS, minlength=count)
    forms = np.stack(
        (
            1 - np.bincount(row[letter], minlength=count) / sizes,
            np.bincount(row[data != lower], minlength=count) / sizes,
            1 - known / np.maximum(1, spoken),
            np.log1p(np.diff(bounds)) / 10,
        ),
        axis=1,
    )
    return Features(words % BUCKETS, np.append(0, np.cumsum(known)), 5 * forms)


def joined(parts: list[Features]) -> Features:
    """The features of several blocks of texts as those of one."""
    sizes = [np.zeros(1, np.int64), *(np.diff(part.bounds) for part in parts)]
    words = np.concatenate([np.zeros(0, np.int32), *(part.words.astype(np.int32) for part in parts)])
    return Features(words, np.cumsum(np.concatenate(sizes)), np.concatenate([np.zeros((0, FORMS)), *(part.forms for part in parts)]))


@dataclass(frozen=True)
class Classifier:
    words: np.ndarray
    forms: np.ndarray
    bias: float

    def log_odds(self, found: Features) -> np.ndarray:
        summed = np.append(0.0, np.cumsum(self.words[found.words], dtype=np.float64))
        return summed[found.bounds[1:]] - summed[found.bounds[:-1]] + found.forms @ self.forms + self.bias


def fit(texts: pa.Array, labels: np.ndarray, penalty: float = 1e-4) -> Classifier:
    """Logistic regression by gradient steps that adapt to each weight.

    Only words take part that occur in several texts and whose texts depart
    from the average label beyond chance; the many others would drown them.
    """
    data, edges = text_bytes(texts)
    found = joined([features(data[edges[a] : edges[b]], edges[a : b + 1] - edges[a]) for a, b in row_blocks(edges, BLOCK_BYTES)])
    owner = np.repeat(np.arange(len(labels)), np.diff(found.bounds))
    seen, mean = np.bincount(found.words, minlength=BUCKETS), labels.mean() if len(labels) else 0.5
    beyond = np.bincount(found.words, labels[owner], BUCKETS) - mean * seen
    telling = (seen >= LEAST_TEXTS) & (beyond**2 > LEAST_CHI_SQUARE * seen * mean * (1 - mean))
    weights, squares = np.zeros(BUCKETS + FORMS + 1), np.full(BUCKETS + FORMS + 1, 1e-8)
    for _ in range(ROUNDS if len(labels) else 0):
        model = Classifier(weights[:BUCKETS], weights[BUCKETS:-1], weights[-1])
        error = (1 / (1 + np.exp(-np.clip(model.log_odds(found), -30, 30))) - labels) / len(labels)
        slope = np.concatenate((telling * np.bincount(found.words, error[owner], BUCKETS), error @ found.forms, [error.sum()])) + penalty * weights
        squares += slope**2
        weights = weights - 0.3 * slope / np.sqrt(squares)
    return Classifier(weights[:BUCKETS].astype(np.float32), weights[BUCKETS:-1], float(weights[-1]))


def learn(docs: DataFrame, labels: DataFrame, targets: tuple[str, ...], id_column: str = "doc_id", text_column: str = "text") -> dict[str, Classifier]:
    """A classifier for each 0/1 column of ``labels``, from at most ``SAMPLE_ROWS`` labelled documents.

    The sample is the labelled ids with the lowest hashes; rows with a null
    label or id teach nothing.
    """
    known = labels.select(F.col(id_column).alias("id"), *targets).dropna().dropDuplicates(["id"])
    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    table = rows.join(F.broadcast(sample), "id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return {target: fit(texts, table[target].to_numpy().astype(np.float64)) for target in targets}


def text_evidence(docs: DataFrame, models: dict[str, Classifier], keep: tuple[str, ...], text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and the log-odds of each model for its text; a null text is an empty one."""
    rows = docs.select(*keep, F.coalesce(F.col(text_column), F.lit("")).alias("__text"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(len(keep)))
            parts: list[list[np.ndarray]] = [[] for _ in models]
            for first, last in row_blocks(bounds, BLOCK_BYTES):
                found = features(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
                for part, model in zip(parts, models.values()):
                    part.append(model.log_odds(found))
            odds = [pa.array(np.concatenate(part) if part else np.zeros(0)) for part in parts]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *odds], [*keep, *models])

    schema = rows.drop("__text").schema
    for target in models:
        schema = schema.add(target, "double")
    return rows.mapInArrow(judged, schema)


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def site_posteriors(evidence: DataFrame, target: str, levels: tuple[str, ...]) -> DataFrame:
    """``levels``, and how far the log-odds of each innermost site lie from those of all documents.

    From the whole to hosts and on to paths, a site's mean is
    ``(strength * mean above + sum) / (strength + documents)``.  The strength
    is the number of documents at which a site counts as much as the level
    above, from how much sites of that level vary beyond chance.
    """
    chance = _chance(F.col(target))
    sites = stored(evidence.groupBy(*levels).agg(F.count("*").alias("n"), F.sum(chance).alias("total")), "sites")
    overall = sites.agg(F.sum("total") / F.sum("n")).first()[0]
    average = min(max(overall if overall is not None else 0.5, 1e-6), 1 - 1e-6)
    above = None
    for depth in range(1, len(levels) + 1):
        own = levels[:depth]
        here = sites.groupBy(*own).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        if above is None:
            here = here.withColumn("prior", F.lit(average))
        else:
            outer = above.select(*(F.col(c).alias(f"__{c}") for c in own[:-1]), F.col("mean").alias("prior"))
            same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in own[:-1]]
            here = here.join(outer, same).select(*own, "n", "total", "prior")
        spread = F.col("prior") * (1 - F.col("prior"))
        beyond = (F.col("total") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * spread
        share = here.agg(F.sum(beyond) / F.sum(F.col("n") * (F.col("n") - 1) * spread)).first()[0]
        strength = 1 / min(max(share or 0.0, 1e-4), 0.99) - 1
        above = stored(here.select(*own, "n", ((strength * F.col("prior") + F.col("total")) / (strength + F.col("n"))).alias("mean")), "sites")
    mean = F.least(F.greatest("mean", F.lit(1e-6)), F.lit(1 - 1e-6))
    return above.select(*levels, (F.log(mean / (1 - mean)) - float(np.log(average / (1 - average)))).alias("shift"))


def judge(
    docs: DataFrame, models: dict[str, Classifier], target: str, levels: tuple[str, ...], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and the probability of every model for each row of ``docs``; that of ``target`` weighs in its site.

    ``levels`` names the columns of the site from the outermost on; null is a
    site like any other.  Repeated rows count each time.
    """
    named = docs.select(F.col(id_column).alias("doc_id"), *(F.col(c).alias(f"level_{n}") for n, c in enumerate(levels)), F.col(text_column).alias("text"))
    own = tuple(f"level_{n}" for n in range(len(levels)))
    evidence = stored(text_evidence(named, models, ("doc_id", *own)), "evidence")
    shifts = site_posteriors(evidence, target, own).toDF(*(f"__{c}" for c in own), "shift")
    joined = evidence.join(shifts, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in own], "left")
    return joined.select("doc_id", *(_chance(F.col(t) + F.col("shift") if t == target else F.col(t)).alias(t) for t in models))
