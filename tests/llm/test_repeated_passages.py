import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import documents, invented, odd_texts
from tillroll.llm import repeated_passages as rp


def slow(texts: list[bytes], least: int) -> list[bytes]:
    seen = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for text in texts:
        gone = set()
        for i in range(len(text) - least + 1):
            if seen[text[i : i + least]] > 1:
                gone.update(range(i, i + least))
        out.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return out


@pytest.mark.parametrize("spread", [4096, 3])
def test_removal_equals_counting_all_strings(spark, monkeypatch, spread):
    monkeypatch.setattr("tillroll.llm.repeated_passages.SPREAD_REGIONS", spread)
    rng = random.Random(8)
    passage, tail = invented(rng, 90), invented(rng, 40)
    rows = [(20 + n, invented(rng, 30, "bb") + passage[n:] + invented(rng, 30)) for n in range(12)]
    rows += [(50, rows[0][1] + tail), (51, passage[200:] + tail), (52, "é" * 900), (53, passage + passage)]
    rows += [(i, t if t is None else t[:2000]) for i, t in odd_texts(rng)]
    found = rp.remove_repeats(documents(spark, rows), least=200).collect()
    want = slow([(t or "").encode() for _, t in rows], 200)
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in found) == sorted((str(i), len((t or "").encode()), k) for (i, t), k in zip(rows, want))


def test_occurrences_dealt_unevenly_all_go(spark, monkeypatch):
    """Regions of one key lie in several parts: some find their partners there, others stand alone."""
    monkeypatch.setattr("tillroll.llm.repeated_passages.SPREAD_REGIONS", 1)
    monkeypatch.setattr("tillroll.llm.repeated_passages.SORTED_BYTES", 1)  # every part by itself
    rng = random.Random(9)
    texts = []
    for n in range(12):
        passage = invented(rng, 40)[:250]
        around = [invented(rng, 15, "bb") + passage + invented(rng, 15, "bb") for _ in range(2 + n % 2)]
        texts += around if n % 2 else [around[0] + "!", around[0] + "?", around[1]]  # a region with a copy, and one without
    found = rp.remove_repeats(documents(spark, list(enumerate(texts))), least=200).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == dict(enumerate(slow([t.encode() for t in texts], 200)))


def test_interval_expansion_equals_comparing_neighbours():
    rng = random.Random(1)
    text = np.array([rng.choice((1, 2)) for _ in range(400)] + [0])
    order = rp.sorted_suffixes(text, 12)
    suffixes = [tuple(text[i : i + 12]) for i in order]
    assert suffixes == sorted(suffixes)
    assert rp.parted(text, order, 12).tolist() == [True] + [a != b for a, b in zip(suffixes, suffixes[1:])]


def test_empty_table(spark):
    assert rp.remove_repeats(documents(spark, [])).collect() == []
