"""From raw documents to training tokens: language, near duplicates, benchmark leaks, personal data, encoding."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, decontamination, jaccard_join, language_id, pii
from churnlens.llm.tables import bound_batches, broadcast_if_small

#: The shortest benchmark items that make a document a leak.
TELLING_CHARACTERS = 12


def _with_packed_columns(docs: DataFrame) -> DataFrame:
    """(text, rest): all other columns as one, so that none can be taken for a column that an operator adds."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter in their text; a null `lang` is filled in if other documents have one to learn from."""
    bound_batches(spark)
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(_with_packed_columns(docs), model)
    kept = found.where(F.col("lang_pred") != "und")
    rest = F.col("rest").withField("lang", F.coalesce("rest.lang", "lang_pred"))
    return kept.select("text", rest.alias("rest")).select("text", "rest.*").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    bound_batches(spark)
    return jaccard_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark table; they are told by their text, as ids can be null.

    Items of under TELLING_CHARACTERS are common phrases that any document may hold.
    """
    bound_batches(spark)
    digest = F.md5(F.col("text").cast("binary"))
    found = decontamination.find_benchmark_items(docs.select(digest.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = broadcast_if_small(found.where(F.col("length") >= TELLING_CHARACTERS).select(F.col("doc_id").alias("leaking text")).distinct())
    return docs.join(leaks, digest == F.col("leaking text"), "left_anti")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced; `n_chars` is the new length."""
    cleaned = pii.sanitise(_with_packed_columns(docs)).select(F.col("clean").alias("text"), "rest.*")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, decoded): the tokens to train on, and the text that they decode to."""
    bound_batches(spark)
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", remove_personal_data),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each returns is written below the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{spark.sparkContext.getCheckpointDir()}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
