"""The operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, decontamination, fill_in_middle, jaccard_join, language_id, pii, simhash, token_counts, toxicity, url_filter, vector_search, warc
from churnlens.llm.labelled_urls import labelled_urls
from churnlens.llm.tables import fold

#: Hosts and paths whose pages are always left out or kept.
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 90 % of their three-word shingles, as connected groups."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"), words=3, percent=90)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, labelled_urls(spark))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or terms that disclose it."""
    return pii.span_digests(pii.sanitise(_table(spark, folder, "documents").select("doc_id", "text")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    return bpe.encoding_digests(bpe.encode_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC files below the checkpoint folder and read back, as digests of each capture."""
    path = f"{spark.sparkContext.getCheckpointDir()}/warc-{uuid.uuid4().hex}"
    warc.write_warc(_table(spark, folder, "pages"), path, date="2026-01-01T00:00:00Z")
    return warc.capture_digests(warc.assemble_captures(warc.read_warc(spark, path)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four of five folds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language_id.train_language_model(docs.where(fold("doc_id") != 0))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from four of five folds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(fold("doc_id") != 0)
    model = toxicity.train_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", "predicted")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints differ in four bits or fewer, as connected groups."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def documents_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their middle moved to the end, as digests."""
    return fill_in_middle.output_digests(fill_in_middle.fill_in_middle(_table(spark, folder, "documents")))
