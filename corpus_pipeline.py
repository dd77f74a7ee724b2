"""A training corpus from raw documents: filter, de-duplicate, clean and pack.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the same columns; the last returns the packed pieces.  Decisions follow a
row's content, so rows without an id and rows that repeat one are treated
like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, language, near_duplicates, packing, secrets
from tillroll.llm.jobs import documents, tokenizer_file
from tillroll.session import stored


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a recognisable language; learns the languages from the documents that name theirs."""
    return language.keep_identified(docs, language.learn(docs))


def _content(docs: DataFrame) -> DataFrame:
    return docs.withColumn("__key", F.struct(F.col("doc_id").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("blob")))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id."""
    keyed = _content(docs)
    groups = stored(near_duplicates.near_duplicates(keyed.drop("doc_id"), "__key", "text", shingle_words=4, distance=4), "groups")
    copies = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("__key")).agg(F.count("*").alias("copies"))
    firsts = stored(copies, "firsts")
    single = keyed.join(firsts.where("copies = 1").hint("shuffle_hash"), "__key", "left_semi")
    repeated = keyed.join(firsts.where("copies > 1").hint("shuffle_hash"), "__key", "left_semi").dropDuplicates(["__key"])
    return single.union(repeated).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    keyed = _content(docs).withColumn("__blob", F.col("__key.blob"))
    found = contamination.overlaps(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="__blob")
    leaks = stored(found.select(F.col("doc_id").alias("__blob")).distinct(), "leaks")
    return keyed.join(leaks.hint("shuffle_hash"), "__blob", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks the secrets in every text; ``n_chars`` follows the new length."""
    paths = stored(secrets.contents(docs, "doc_id", "text"), "contents")
    ledger = stored(secrets.scan_unseen(docs, paths), "ledger")
    clean = secrets.redact(docs, stored(secrets.findings_by_blob(ledger), "findings"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining texts into sequences of 4,096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("language identification", identified_languages),
    ("near-duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is stored before the next."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
