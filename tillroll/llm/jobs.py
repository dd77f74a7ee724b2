"""One function per operator, applied to the tables of a folder with production settings."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import contamination, language, near_duplicates, packing, personal_data, quality, repeated_passages, secrets, text_scores, vector_codes, vector_search, warc
from tillroll.session import shared_dir, stored


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(column: str, folds: int) -> Column:
    """Fold 0 to ``folds - 1`` of a row by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), shingle_words=4, distance=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two of three folds; the third is held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = language.learn(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return packing.pack(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


def _joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_digest(found: DataFrame, kinds: tuple[str, ...], base: Column, spans: Column) -> DataFrame:
    """Counts per kind and a digest of the ``base`` spans, and the text of all ``spans``."""
    counts = (F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds)
    return found.select(
        "doc_id", *counts, F.sha2(_joined_spans(base).cast("binary"), 256).alias("base_sha256"), _joined_spans(spans).alias("spans")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    found = secrets.scan(documents(spark, data_dir))
    return _span_digest(found, tuple(rule.kind for rule in secrets.RULES), F.col("findings"), F.col("findings"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items and the closest match."""
    found = contamination.overlaps(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, "vec_id", "embedding", scale=256)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find(documents(spark, data_dir))
    written = F.filter("findings", lambda s: ~s["disguised"])
    return _span_digest(found, personal_data.KINDS, written, F.col("findings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10-probability of every document, learnt from six of seven folds; the seventh is held out."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = text_scores.score(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, learnt from the labels of two of three folds.

    A site is a source and, within it, a language.  ``keep`` marks documents
    that are more likely good than not, and more likely harmless than not.
    """
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    models = quality.learn(docs, labels.where(~held_out), ("quality", "toxic"))
    judged = quality.judge(docs, models, "quality", ("source", "lang"))
    return judged.select("doc_id", held_out.alias("held_out"), "quality", "toxic", ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("keep"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    left = repeated_passages.remove_repeats(documents(spark, data_dir), least=400)
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, with what it loses, also summed over each label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    codebooks = vector_codes.learn(vectors, "vec_id", "embedding", positions=16, entries=64, rounds=2, scale=256)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(vector_codes.encode(vectors, codebooks, "vec_id", "embedding", keep=("label",), scale=256), "codes")
    per_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    hex_code = F.array_join(F.transform("code", lambda k: F.lower(F.lpad(F.hex(k), 2, "0"))), "")
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", hex_code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives, repeated ones as revisits, and lists what the archives hold."""
    folder = f"{shared_dir(spark)}/web-archives-{uuid.uuid4().hex}"
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder, "page_id", "url", "html", least=1000)
    return warc.resolve_revisits(warc.read_archives(spark, folder)).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
