import random

import numpy as np
import pytest

from tillroll.llm import vector_codes

SCHEMA = "id long, vector array<float>, label int, code string, error int, kept string"


def table(spark, vectors):
    """Rows with columns named like those that the operator uses inside."""
    return spark.createDataFrame([(i, v, label, "x", 1, "y") for i, v, label in vectors], SCHEMA)


def slow(vectors, positions, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry."""
    width = max(len(v) for _, v in vectors)
    width = -(-width // positions)
    whole = {n: [int(np.floor(scale * np.float32(x))) for x in v] + [0] * (positions * width - len(v)) for n, (_, v) in enumerate(vectors)}
    cut = {n: [v[p * width:(p + 1) * width] for p in range(positions)] for n, v in whole.items()}
    first = sorted(range(len(vectors)), key=lambda n: (vectors[n][0] is None, vectors[n][0] or 0, vectors[n][1]))[:entries]
    books = [[cut[n][p] for n in first] for p in range(positions)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        chosen = {n: [nearest(c[p], books[p])[1] for p in range(positions)] for n, c in cut.items()}
        for p in range(positions):
            for k in range(len(books[p])):
                own = [cut[n][p] for n in cut if chosen[n][p] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(c[p], books[p]) for p in range(positions)] for c in cut.values()]
    return [([k for _, k in f], sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_codes_equal_a_full_comparison(spark, spread):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(0, spread) for _ in range(12)]) for i in rng.sample(range(1000), 300)]
    vectors += [(None, vectors[0][1]), vectors[1], (-5, []), (2000, [0.5] * 3)]
    rows = table(spark, [(i, v, 1) for i, v in vectors])
    books = vector_codes.learn(rows, "id", "vector", positions=4, entries=20, rounds=2)
    want, want_books = slow(vectors, 4, 20, 2, 256)
    assert books.tolist() == want_books
    found = vector_codes.encode(rows, books, "id", "vector", keep=("label", "error")).collect()
    assert found[0].asDict().keys() >= {"id", "label", "code"}
    coded = vector_codes.encode(rows, books, "id", "vector", keep=("label",)).collect()
    assert sorted((str(r.id), r.code, r.error) for r in coded) == sorted((str(i), *w) for (i, _), w in zip(vectors, want))


def test_unusable_vectors_take_no_part(spark):
    good = [(1, [1.0, 2.0], None), (2, [1.5, 2.5], 3)]
    bad = [(0, None, 1), (3, [1.0, None], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1)]
    rows = table(spark, good + bad)
    books = vector_codes.learn(rows, "id", "vector", positions=2, entries=8)
    found = {r.id: (r.label, r.error, vector_codes.decode(r.code, books).tolist()) for r in vector_codes.encode(rows, books, "id", "vector", ("label",)).collect()}
    assert found == {1: (None, 0, [1.0, 2.0]), 2: (3, 0, [1.5, 2.5])}


def test_empty_table(spark):
    rows = table(spark, [(1, None, 1)])
    books = vector_codes.learn(rows, "id", "vector")
    assert books.shape[1] == 0
    assert vector_codes.encode(rows, books, "id", "vector").collect() == []
