import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import documents, invented, odd_texts
from tillroll.llm import packing


@pytest.fixture
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_ids_equal_those_of_whole_texts(vocabulary):
    texts = ["Don't STOP, we'll... école ÉCOLE <|endoftext|> <|ENDOFTEXT|> İx ŉ", "中文, テスト! nb sp\x1c\x85 x1y22 (a).", "", "é. ́, a&&&"]
    whole = Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)
    assert packing.WordTokenizer(vocabulary).ids([t.encode() for t in texts]) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_remembered_words_do_not_change_ids(vocabulary):
    words, plain = packing.WordTokenizer(vocabulary), Tokenizer.from_file(vocabulary)
    for texts in (['"hello" hello x1 [a] ka- İ e\u0301 <|endoftext|>'], ['"hello". hello. x1, [a]; ka-, İ. e\u0301. <|endoftext|>.']):
        whole = plain.encode_batch(texts, add_special_tokens=False)
        assert words.ids([t.encode() for t in texts]) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_every_text_is_packed_whole(spark, vocabulary):
    rng = random.Random(4)
    rows = [(100 + n, invented(rng, rng.randint(1, 60))) for n in range(200)] + odd_texts(rng)
    found = packing.pack(documents(spark, rows), vocabulary, capacity=256).collect()
    whole = [np.array([*e.ids, 1], "<u4") for e in Tokenizer.from_file(vocabulary).encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    want = sorted((str(i), start // 256, start, len(ids[start : start + 256]), zlib.crc32(ids[start : start + 256].tobytes())) for (i, _), ids in zip(rows, whole) for start in range(0, len(ids), 256))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) == -(-sum(map(len, whole)) // 256)
    assert packing.pack(documents(spark, []), vocabulary).collect() == []


def test_local_search_empties_bins():
    lengths = [6, 5, 5, 4, 7, 3]
    bins = packing.local_search([[0, 1], [2], [3, 4], [5]], lengths, 15)
    assert len(bins) == 2 and sorted(i for b in bins for i in b) == list(range(6))


def test_local_search_reaches_every_bin():
    """Only the emptiest of many underfull bins has room for the last item."""
    lengths = [99] * 70 + [60, 10]
    bins = packing.local_search([[i] for i in range(72)], lengths, 100)
    assert len(bins) == 71 and sorted(i for b in bins for i in b) == list(range(72))


def test_fewest_bins():
    assert packing.fewest_bins([6, 5, 5, 4, 7, 3], 15) == 2
    assert packing.fewest_bins([60, 60, 60, 30], 100) == 3
    assert packing.fewest_bins([50, 50, 51, 10], 100) == 2
    assert packing.fewest_bins([35] * 6, 100) == 3
    assert packing.fewest_bins([], 100) == 0
    rng = random.Random(5)
    for _ in range(50):
        lengths = [rng.randint(1, 100) for _ in range(40)]
        found = packing.best_fit(lengths, 100)
        searched = packing.local_search(found, lengths, 100)
        assert packing.fewest_bins(lengths, 100) <= len(searched) <= len(found)
        assert sorted(i for b in searched for i in b) == list(range(40)) and all(sum(lengths[i] for i in b) <= 100 for b in searched)
