"""Language identification that labels spans of mixed-language text.

Three steps give every word of a text a language:

* The word's script, read from its first letter, leaves only the languages
  that use that script.
* Each of them scores the word by the log-probability of its byte trigrams.
* The Viterbi path through all words picks the languages with the highest
  total, where each switch costs a fixed penalty, so single odd words do not
  split a passage while real passages in another language stand out.

The text's language is the one that labels most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_arrays import row_blocks, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 16  # of hashed trigrams; with the number of languages this bounds the model
BLOCK_BYTES = 1 << 20
LABELLED_BYTES = 1 << 22  # of texts whose words are scored and labelled together
SWITCH_PENALTY = 12.0
RUNS = pa.list_(pa.struct([("language", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))
FOREIGN_SCRIPT = -50.0  # per word, for a language that does not use its script

# First and last lead byte in UTF-8 of each group of scripts; plain letters are Latin.
SCRIPT_LEADS = {
    "latin": (0xC3, 0xCB), "greek": (0xCD, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDC), "indic": (0xE0, 0xE0), "other": (0xE1, 0xE2), "east_asian": (0xE3, 0xED), "rare": (0xEE, 0xF4),
}
_SCRIPT = np.zeros(256, np.int64)
for _number, (_first, _last) in enumerate(SCRIPT_LEADS.values()):
    _SCRIPT[_first : _last + 1] = _number
# Letters keep their byte and all else becomes a blank; bytes of longer characters count as letters.
_LETTER = np.full(256, 32, np.uint8)
for _byte in [*range(ord("a"), ord("z") + 1), *range(128, 256)]:
    _LETTER[_byte] = _byte


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of lower-cased bytes: first byte and end of each word, its script, and the trigram bucket around every byte."""
    letters = np.concatenate(([32], _LETTER[data], [32])).astype(np.uint32)
    inside = letters != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    grams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    return starts, ends, _SCRIPT[data[starts]], (grams * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram buckets (``languages x BUCKETS``) and the scripts each language uses."""

    languages: tuple[str, ...]
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each word, and its score in each language."""
        starts, ends, script, bucket = _words(data)
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        if len(starts):
            bounds = np.stack((starts, ends), axis=1).ravel()
            for k in range(len(self.languages)):
                scores[:, k] = np.add.reduceat(np.append(self.trigrams[k][bucket], np.float32(0)), bounds)[::2]
        known = self.scripts.any(axis=0)
        return starts, scores + np.where(self.scripts.T[script] | ~known[script, None], np.float32(0), np.float32(FOREIGN_SCRIPT))


def learn(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Counts the trigrams of every text with a language.  Rows with a null in either column teach nothing.

    The counts reach the driver summed: at most ``BUCKETS`` numbers per language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in pc.unique(batch.column(1)).to_pylist():
                own = pc.utf8_lower(batch.column(0).filter(pc.equal(batch.column(1), language)))
                data, bounds = text_bytes(own)
                total = totals.setdefault(language, np.zeros(BUCKETS + len(SCRIPT_LEADS), np.int64))
                for first, last in row_blocks(bounds, BLOCK_BYTES):
                    starts, ends, script, bucket = _words(data[bounds[first] : bounds[last]])
                    inside = np.zeros(len(bucket) + 1, np.int8)
                    inside[starts] += 1
                    inside[ends] -= 1
                    total[:BUCKETS] += np.bincount(bucket[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(script, minlength=len(SCRIPT_LEADS))
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(total[at])], ["language", "place", "n"])

    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()
    summed = rows.mapInArrow(counted, "language string, place long, n long").groupBy("language", "place").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(summed["language"].unique()))
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_LEADS)))
    counts[np.searchsorted(languages, summed["language"].to_numpy(str)), summed["place"].to_numpy(np.int64)] = summed["n"] if len(languages) else 0
    grams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
        scripts > 0.01 * scripts.sum(axis=1, keepdims=True),
    )


def best_paths(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word: for each text (rows ``bounds[i]:bounds[i + 1]``) the path of highest total.

    All texts advance together, one word a step; the longest come first, so
    those still running are always the first ones.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts with more than t words
    came_from = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = scores[starts[: running[0]]].copy() if longest else scores[:0]
    final = np.zeros(len(sizes), np.int64)
    for t in range(1, longest):
        if running[t] < running[t - 1]:
            final[running[t] : running[t - 1]] = total[running[t] :].argmax(axis=1)
            total = total[: running[t]]
        here = starts[: running[t]] + t
        best = total.argmax(axis=1)
        switched = total[np.arange(len(best)), best][:, None] - penalty
        came_from[here] = np.where(switched > total, best[:, None], own)
        total = np.maximum(total, switched) + scores[here]
    if longest:
        final[: len(total)] = total.argmax(axis=1)
    path = np.zeros(len(scores), np.int64)
    for t in range(longest - 1, -1, -1):
        here = starts[: running[t]] + t
        path[here] = final[: running[t]]
        final[: running[t]] = came_from[here, final[: running[t]]]
    return path


def _labelled(model: LanguageModel, texts: pa.Array, penalty: float) -> pa.StructArray:
    """``language``, ``score`` and ``runs`` of each text."""
    languages, count = model.languages, len(texts)
    data, bounds = text_bytes(pc.utf8_lower(texts))
    starts, scores = [np.zeros(0, np.int64)], [np.zeros((0, len(languages)), np.float32)]
    for first, last in row_blocks(bounds, BLOCK_BYTES) if languages else ():
        at, score = model.word_scores(data[bounds[first] : bounds[last]])
        starts.append(at + bounds[first])
        scores.append(score)
    words = np.searchsorted(np.concatenate(starts), bounds)
    path = best_paths(np.concatenate(scores), words, penalty)

    row = np.repeat(np.arange(count), np.diff(words))
    width = max(1, len(languages))
    votes = np.bincount(row * width + path, minlength=count * width).reshape(count, width)
    known = np.array([n > 0 and any(map(str.isalpha, text.as_py())) for n, text in zip(np.diff(words), texts)], bool)
    score = np.where(known, votes.max(axis=1) / np.maximum(1, votes.sum(axis=1)), 0.0)
    named = [languages[k] if sure else UNDETERMINED for k, sure in zip(votes.argmax(axis=1), known)]

    change = np.flatnonzero(np.r_[True, (path[1:] != path[:-1]) | (row[1:] != row[:-1])][: len(path)])
    stop = np.append(change[1:], len(path))[: len(change)]
    shown = known[row[change]]
    change, stop = change[shown], stop[shown]
    runs = pa.StructArray.from_arrays(
        [pa.array([languages[k] for k in path[change]], pa.string()), pa.array(change - words[row[change]]), pa.array(stop - change)],
        fields=list(RUNS.value_type),
    )
    offsets = pa.array(np.searchsorted(row[change], np.arange(count + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(named, pa.string()), pa.array(score), pa.ListArray.from_arrays(offsets, runs, type=RUNS)], ["language", "score", "runs"]
    )


def labelled_parts(model: LanguageModel, batch: pa.RecordBatch, place: int, penalty: float) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
    """Parts of a batch with the language, score and runs of their texts, which are column ``place``.

    Scores and paths take many times the room of the texts, so only one part's are held.
    """
    for first, last in row_blocks(text_bytes(batch.column(place))[1], LABELLED_BYTES):
        part = batch.slice(first, last - first)
        yield part, _labelled(model, part.column(place), penalty).flatten()


def identify(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """``(doc_id, language, score, runs)`` for every row of ``docs``.

    ``score`` is the share of the text's words that carry its language (ties
    go to the language first by name).  ``runs`` lists the spans: language,
    first word and number of words, where words are runs of letters.  A text
    that is null, or has no letter, or meets a model without languages, is
    ``und`` with score 0 and no runs.  Other columns of ``docs`` are not read.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in labelled_parts(model, batch, 1, penalty):
                yield pa.RecordBatch.from_arrays([part.column(0), *found], ["doc_id", "language", "score", "runs"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(labelled, f"doc_id {kind}, language string, score double, runs array<struct<language:string,first_word:bigint,words:bigint>>")


def keep_identified(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", least: float = 0.5, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text has a language with a score of at least ``least``."""
    place = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, (language, score, _) in labelled_parts(model, batch, place, penalty):
                yield part.filter(pc.and_(pc.not_equal(language, UNDETERMINED), pc.greater_equal(score, least)))

    return docs.mapInArrow(kept, docs.schema)
