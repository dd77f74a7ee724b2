import random

from tests.llm.rows import documents, invented, odd_texts
from tillroll.llm import quality


def test_held_out_texts_and_sites(spark):
    rng = random.Random(5)
    bad = lambda text: " ".join(w + rng.choice(["$$$", "!!"]) for w in text.split())
    texts = [(n, invented(rng, 60) if n % 2 else bad(invented(rng, 60))) for n in range(300)]
    labels = spark.createDataFrame([(n, n % 2, None if n == 5 else 0) for n in range(200)] + [(None, 1, 1)], "doc_id long, good int, other int")
    docs = documents(spark, texts)
    models = quality.learn(docs, labels, ("good",))
    found = {r.doc_id: r.good for r in quality.judge(docs, models, "good", ("source", "lang")).collect()}
    assert len(found) == 300 and sum((found[n] >= 0.5) == n % 2 for n in range(200, 300)) >= 95


def test_small_sites_lean_on_the_level_above(spark):
    rows = [("junk", f"p{n % 4}", -3.0) for n in range(80)] + [("good", f"p{n % 4}", 3.0) for n in range(80)] + [("junk", "new", 3.0), (None, None, 0.0)]
    evidence = spark.createDataFrame(rows, "host string, path string, q double")
    shift = {(r.host, r.path): r.shift for r in quality.site_posteriors(evidence, "q", ("host", "path")).collect()}
    assert shift["junk", "p0"] < shift["junk", "new"] < shift["good", "p0"] and (None, None) in shift


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, odd_texts(random.Random(1)))
    models = quality.learn(docs, spark.createDataFrame([], "doc_id long, good int"), ("good",))
    found = quality.judge(docs, models, "good", ("source",)).collect()
    assert len(found) == docs.count() and all(0 <= r.good <= 1 for r in found)
    assert quality.judge(docs.limit(0), models, "good", ("source",)).collect() == []
