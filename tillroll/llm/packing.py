"""Packing of tokenised texts into sequences of fixed length, as few as possible.

Texts are tokenised once and cut only where they exceed a sequence.  The
pieces are dealt evenly into groups of bounded size, and every group is packed
by itself:

* Best fit, longest piece first, gives a good start.
* A local search then works on the sequences that are not full.  It moves a
  piece, exchanges one for one, or two for one, whenever that raises the sum
  of squared fills.  Free space gathers in few sequences until they empty.  It
  is left out where the start already has as few sequences as there can be.

Groups grow in number, not in size, with the input; each leaves about one
sequence partly filled.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.session import stored

GROUP_PIECES = 1 << 16
CACHED_WORDS = 1 << 20
PUNCTUATION = b".,;:!?$%&*#()"


class WordTokenizer:
    """Token ids of texts, word by word, with the words seen so far remembered.

    For tokenizers that drop white space, lower the case and mark the last
    token of each unit with ``</w>``: they never join what white space or the
    change from letters to punctuation separates.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        # "<|" may begin a special token, whose case counts.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        new = {word for words in split for word in words if word not in self.known}
        parts = {word: (word.rstrip(PUNCTUATION), word[len(word.rstrip(PUNCTUATION)) :]) for word in new}
        lettered = {letters for letters, _ in parts.values() if letters and letters not in self.known and letters.decode().isalpha()}
        self._remember_lettered(list(lettered))
        self._remember([mark for mark in {marks for _, marks in parts.values()} if mark and mark not in self.known])
        whole = []
        for word, (letters, marks) in parts.items():
            # After another sign, or an accent that stays apart in lower case, the tokenizer may join the marks to it.
            if marks and letters in self.known and letters.decode().lower()[-1].isalnum():
                self.known[word] = self.known[letters] + self.known[marks]
            elif word not in self.known:
                whole.append(word)
        self._remember(whole)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _remember(self, words: list[bytes]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _remember_lettered(self, words: list[bytes]) -> None:
        """Words of letters, fifty in a call: each ends at its ``</w>``."""
        parts = [words[at : at + 50] for at in range(0, len(words), 50)]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast([b" ".join(p).decode() for p in parts], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(part):
                raw = ids.tobytes()
                self.known.update(zip(part, (raw[a:b] for a, b in zip([0, *ends], ends))))
            else:
                self._remember(part)


@cache
def _word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker and file."""
    return WordTokenizer(path)


def pieces(docs: DataFrame, id_column: str, text_column: str, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: every text's ids and an end id, cut where longer than ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = []
                for row, ids in enumerate(_word_tokenizer(tokenizer_path).ids([t or b"" for t in part.column(1).to_pylist()])):
                    ids += end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[first : first + 4 * capacity]
                        rows.append((row, piece, first // 4, len(own) // 4, zlib.crc32(own)))
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    free: list[int] = []  # sorted free spaces that some bin has
    having: dict[int, list[int]] = {}
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(free, lengths[item])
        if at == len(free):
            number, room = len(bins), capacity
            bins.append([])
        else:
            room = free[at]
            number = having[room].pop()
            if not having[room]:
                del having[room], free[at]
        bins[number].append(item)
        left = room - lengths[item]
        if left:
            if left not in having:
                insort(free, left)
            having.setdefault(left, []).append(number)
    return bins


def _better_exchange(a: list[int], b: list[int], lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Items to take from ``b`` and to give from ``a`` so that the fuller ``a`` gets as full as it can.

    Looks at moves (nothing given), one for one, two for one and one for two;
    one of them must be possible.
    Of two bins with a fixed sum, the more uneven fill has the larger squares.
    """
    room = capacity - sum(lengths[i] for i in a)
    singles = sorted((lengths[i], i) for i in b)
    pairs = sorted((lengths[i] + lengths[j], i, j) for n, i in enumerate(b) for j in b[:n])
    best, choice = 0, ([], [])
    given = [(0, ()), *((lengths[i], (i,)) for i in a), *((lengths[i] + lengths[j], (i, j)) for n, i in enumerate(a) for j in a[:n])]
    for size, give in given:
        for taken in (singles, pairs) if len(give) < 2 else (singles,):
            at = bisect_left(taken, (size + room + 1,)) - 1
            if at >= 0 and taken[at][0] - size > best:
                best, choice = taken[at][0] - size, (list(taken[at][1:]), list(give))
    return choice


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """No packing has fewer bins than this.

    For any size up to half a bin: longer items than leave room for it are
    alone among those of at least that size, and the others need their sum.
    And at most ``k`` items longer than one part in ``k + 1`` share a bin.
    """
    count = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    items, total = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * np.arange(capacity + 1)))
    size = np.arange(capacity // 2 + 1)
    alone = items[-1] - items[capacity - size + 1]
    by_sum = alone - (total[size] - total[capacity - size + 1]) // capacity
    most = np.arange(1, capacity + 1)
    by_number = -((items[capacity // (most + 1) + 1] - items[-1]) // most)
    return int(max(by_sum.max(), by_number.max()))


def _sizes(items: list[int], lengths: list[int]) -> tuple[int, int]:
    """Lengths of the single items, and of all pairs, each as the bits of one number."""
    singles = pairs = 0
    for item in items:
        pairs |= singles << lengths[item]
        singles |= 1 << lengths[item]
    return singles, pairs


def _raised(sizes: int, room: int) -> int:
    """All sizes that exceed one of ``sizes`` by 1 to ``room``."""
    found, width = sizes << 1, 1
    while width < room:
        step = min(width, room - width)
        found |= found << step
        width += step
    return found


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchanges items between underfull bins while that raises the sum of squared fills; drops emptied bins.

    The emptiest bin offers its items to all others, the fullest first.  Every exchange
    raises a bounded sum of whole numbers, so the search ends; it ends early when no
    packing can have fewer bins.  Each bin knows the sizes that it can use, so bins
    without a possible exchange are passed over quickly.
    """
    bins = [list(items) for items in bins if items]
    fill = [sum(lengths[i] for i in items) for items in bins]
    usable: dict[int, tuple[int, int]] = {}  # single items and pairs that would make a bin fuller
    left, fewest = len(bins), fewest_bins(lengths, capacity)
    underfull = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    while len(underfull) > 1 and left > fewest:
        source, *underfull = underfull
        singles, pairs = _sizes(bins[source], lengths)
        for target in reversed(underfull):
            while fill[target] < capacity:
                if target not in usable:
                    one, two = _sizes(bins[target], lengths)
                    usable[target] = _raised(1 | one | two, capacity - fill[target]), _raised(1 | one, capacity - fill[target])
                if not (singles & usable[target][0] or pairs & usable[target][1]):
                    break
                taken, given = _better_exchange(bins[target], bins[source], lengths, capacity)
                bins[source] = [i for i in bins[source] if i not in taken] + given
                bins[target] = [i for i in bins[target] if i not in given] + taken
                fill[target] += sum(lengths[i] for i in taken) - sum(lengths[i] for i in given)
                del usable[target]
                singles, pairs = _sizes(bins[source], lengths)
            if not singles:
                left -= 1
                break
        underfull = sorted((b for b in underfull if fill[b] < capacity), key=fill.__getitem__)
    return [items for items in bins if items]


def pack(
    docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece of every row of ``docs``.

    ``start`` counts the text's ids before the piece, ``offset`` those before
    it in its sequence; sequences have no gaps.  Null and empty texts are one
    end id.  A repeated row, or a null id, is packed like any other row.
    Other columns of ``docs`` are not read.
    """
    cut = stored(pieces(docs, id_column, text_column, tokenizer_path, end_id, capacity), "pieces")
    groups = max(1, -(-cut.count() // GROUP_PIECES))
    dealt = cut.withColumn("place", F.monotonically_increasing_id()).withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        lengths = rows["length"].tolist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(bins):
            sequence[items] = number
            offset[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
        rows["sequence_id"], rows["offset"] = sequence * groups + rows["group"], offset
        return rows.drop(columns=["place", "group"])

    kind = cut.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("group").applyInPandas(
        packed, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
