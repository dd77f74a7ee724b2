import os
import random

import pytest

import corpus_pipeline
from tests.llm.rows import documents, invented, odd_texts
from tillroll.session import stored


def test_stages_keep_clean_documents(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(12)
    item = invented(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(100 + n, invented(rng, 150)) for n in range(30)]
    # The last text holds an invented password.
    rows = clean + odd_texts(rng) + [(200, f"{invented(rng, 50)} {item}"), (201, f"{invented(rng, 90)} password=abcdef123")]
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, str(tmp_path)))
        assert kept.columns == docs.columns, name
        docs = kept
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i, _ in clean} <= set(texts) and 200 not in texts and texts[201].endswith("[SECRET]")
    assert docs.count() == len(clean) + 4  # besides: one word, the very long text, one of the repeats, the masked text
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == docs.count()
