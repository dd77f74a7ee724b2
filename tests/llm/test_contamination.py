import random

from tests.llm.rows import documents, invented, odd_texts
from tillroll.llm.contamination import MASKS, overlaps


def test_passages_are_found_in_spite_of_replaced_words(spark):
    rng = random.Random(6)
    items = [(n, invented(rng, 30)) for n in range(6)] + [(6, None), (7, "ka lo"), (8, "")]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, seed string")

    def leaked(text: str, every: int) -> str:
        words = text.split()
        words[3::every] = ["other"] * len(words[3::every])
        return f"{invented(rng, 50)}. {' '.join(words)}, {invented(rng, 50)}"

    rows = [(10, leaked(items[0][1], 99)), (11, leaked(items[1][1], 7)), (12, leaked(items[2][1], 2)), (13, items[3][1].upper())]
    rows += [(20 + n, invented(rng, 200)) for n in range(20)] + odd_texts(rng)
    found = {(r.doc_id, r.item_id): r.similarity for r in overlaps(documents(spark, rows), benchmark).collect()}
    assert set(found) == {(10, 0), (11, 1), (13, 3)}
    assert found[13, 3] == 1.0 and all(s >= 0.8 for s in found.values())


def slow(text: str, item: str, similarity: float = 0.8) -> bool:
    """Lays the item along the text at every place and compares word by word."""
    a, b = item.split(), text.split()
    for shift in range(-len(a), len(b)):
        same = [0 <= n + shift < len(b) and word == b[n + shift] for n, word in enumerate(a)]
        for at in range(len(a)):
            if any(at + len(m) <= len(a) and 0 <= at + shift <= len(b) - len(m) and all(same[at + p] for p, looks in enumerate(m) if looks == "1") for m in MASKS):
                near = same[max(0, at - 8) : at + 18]
                length = min(13, len(near))
                if any(sum(near[n : n + length]) >= similarity * length for n in range(len(near) - length + 1)):
                    return True
    return False


def test_findings_equal_a_comparison_at_every_place(spark):
    rng = random.Random(8)
    items = [(n, " ".join(rng.choices("abcd", k=rng.choice([4, 5, 9, 13, 40])))) for n in range(12)]
    rows = []
    for n in range(150):
        words = rng.choice(items)[1].split()
        start, length = rng.randint(0, len(words)), rng.randint(3, 20)
        quote = [w if rng.random() > 0.1 else "x" for w in words[start : start + length]]
        rows.append((n, " ".join([*rng.choices("efgh", k=rng.randint(0, 9)), *quote, *rng.choices("efgh", k=9)])))
    found = {(r.doc_id, r.item_id) for r in overlaps(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {(d, i) for d, text in rows for i, item in items if slow(text, item)}
    assert found == want and 20 < len(want) < 1000


def test_quotes_of_thirteen_words_from_any_place(spark):
    rng = random.Random(9)
    item = invented(rng, 60).split()
    rows = [(at, f"{invented(rng, 30)} {' '.join(item[at : at + 13])} {invented(rng, 30)}") for at in range(48)]
    rows += [(100 + at, f"{invented(rng, 30)} {' '.join(item[at : at + 8])} {invented(rng, 30)}") for at in range(2, 50)]
    found = overlaps(documents(spark, rows), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.similarity for r in found} == {at: 1.0 for at in range(48)}


def test_many_slices_find_the_same(spark, monkeypatch):
    rng = random.Random(7)
    items = [(n, invented(rng, 40)) for n in range(10)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [(n, f"{invented(rng, 9)} {t}") for n, t in items])
    monkeypatch.setattr("tillroll.llm.contamination.SLICE_ROWS", 400)
    assert sorted((r.doc_id, r.item_id) for r in overlaps(docs, benchmark).collect()) == [(n, n) for n in range(10)]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert overlaps(documents(spark, [(1, "ka lo mi ren sta vor")]), benchmark).collect() == []
    assert overlaps(documents(spark, []), benchmark).collect() == []
