import numpy as np

from tillroll.llm.vector_search import top_k


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.vector_search.BLOCK", 40)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.2, (150, 20)))]
    rows += [(150 + i, rows[3][1]) for i in range(9)]  # ties
    odd = [(200, None), (210, [0.5, None] * 10), (220, [float("nan")] * 20), (230, [float("inf")] * 20), (None, rows[0][1])]
    table = spark.createDataFrame([(i, v, "extra", 1) for i, v in rows + odd], "vec_id long, v array<float>, score string, place int")
    found = top_k(table, table.where("vec_id % 10 = 0"), 5, "vec_id", "v").collect()
    whole = np.floor(256 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int)
    want = []
    for i in range(0, len(rows), 10):
        scores = sorted((-int(whole[i] @ whole[j]), j) for j in range(len(rows)) if j != i)[:5]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == want


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5])], "vec_id long, v array<float>")
    assert sorted(map(tuple, top_k(table, table, 5, "vec_id", "v").collect())) == [(0, 1, 1, 256 * 128), (1, 1, 0, 256 * 128)]
    assert top_k(table.limit(0), table.limit(0), 5, "vec_id", "v").collect() == []
