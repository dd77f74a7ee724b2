import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import documents, invented, odd_texts
from tillroll.llm import language


def model(spark, rng):
    rows = [documents(spark, [(n, invented(rng, 80, lang)) for n in range(20)] + [(99, None)], lang) for lang in ("aa", "bb")]
    return language.learn(rows[0].union(rows[1]).union(documents(spark, [(1, "no language")], None)))


def test_held_out_texts_and_mixed_spans(spark):
    rng = random.Random(9)
    known = model(spark, rng)
    assert known.languages == ("aa", "bb")
    texts = [(n, invented(rng, 40, "ab"[n % 2] * 2)) for n in range(30)] + [(100, f"{invented(rng, 60, 'bb')}. {invented(rng, 30, 'aa')}")]
    found = {r.doc_id: r for r in language.identify(documents(spark, texts), known).collect()}
    assert all(found[n].language == "ab"[n % 2] * 2 for n in range(30))
    assert [(r.language, r.first_word) for r in found[100].runs] == [("bb", 0), ("aa", found[100].runs[0].words)]
    assert abs(found[100].runs[0].words - 60) <= 1


def test_odd_rows(spark):
    known = model(spark, random.Random(1))
    rows = odd_texts(random.Random(2))
    docs = documents(spark, rows)
    found = language.identify(docs, known).collect()
    blank = {None, "", " \n\t", "12 34 ... !!"}
    assert len(found) == len(rows) and sum(r.language == "und" and r.score == 0 for r in found) == sum(t in blank for _, t in rows)
    kept = language.keep_identified(docs, known)
    assert kept.columns == docs.columns and kept.count() == sum(t not in blank for _, t in rows)
    nothing = language.learn(docs.limit(0))
    assert {r.language for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), known).collect() == []


def test_paths_equal_trying_all(spark):
    rng = np.random.default_rng(2)
    bounds = np.array([0, 5, 5, 6, 12])
    scores = rng.normal(0, 2, (12, 2)).astype(np.float32)
    path = language.best_paths(scores, bounds, 1.5)
    for a, b in zip(bounds, bounds[1:]):
        def total(p):
            return sum(scores[a + i, k] for i, k in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        best = max(total([n >> i & 1 for i in range(b - a)]) for n in range(1 << (b - a)))
        assert abs(total(path[a:b].tolist()) - best) < 1e-4


def test_large_batches_are_labelled_in_parts(spark, monkeypatch):
    known, rng = model(spark, random.Random(3)), random.Random(4)
    texts = [invented(rng, 30, "ab"[n % 2] * 2) + "." for n in range(40)] + [None, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(42)), pa.array(texts, pa.string())], ["doc_id", "text"])
    whole = list(language.labelled_parts(known, batch, 1, 12.0))
    monkeypatch.setattr(language, "LABELLED_BYTES", 1000)
    parts = list(language.labelled_parts(known, batch, 1, 12.0))
    assert len(whole) == 1 and len(parts) > 5
    assert all(sum(len(t or "") for t in part.column(1).to_pylist()) <= 1000 for part, _ in parts)
    assert pa.Table.from_batches([part for part, _ in parts]).to_pylist() == batch.to_pylist()
    for k in range(3):
        assert [x for _, found in parts for x in found[k].to_pylist()] == whole[0][1][k].to_pylist()
