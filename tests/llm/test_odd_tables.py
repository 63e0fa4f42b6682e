"""Empty tables, null and repeated ids, and columns named like those that the operators add.

All texts here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import bpe, decontamination, jaccard_join, language_id, pii, token_counts, toxicity, url_filter, vector_search, warc
from churnlens.llm.labelled_urls import labelled_urls

#: Names that operators use for results or on the way to them.
CLASHING = (
    "base", "spans", "clean", "term", "_text", "_terms", "lang_pred", "score", "_found", "component_id", "n_shingles", "name", "node",
    "family", "buckets", "count", "features", "predicted", "toxic", "ids", "decoded", "distance", "item_id", "host", "rule", "listed",
    "parts", "original", "digest", "body", "id", "lists", "list", "part", "copy", "n", "turn",
)


def with_clashes(table):
    return table.select("*", *[F.lit("own").alias(c) for c in CLASHING if c not in table.columns])


@pytest.fixture(scope="module")
def docs(spark):
    talk = "the cat sat on the mat and looked at the dog that barked"
    texts = [(1, talk, "en"), (1, talk, "en"), (2, talk, None), (None, talk, "en"), (None, None, None), (3, None, "en"), (4, "", None)]
    texts += [(5, "der Hund und die Katze sind nicht im Haus, a@b.org", "de"), (6, "12 !", "de")]
    return with_clashes(spark.createDataFrame(texts, "doc_id long, text string, lang string"))


def text_operators(docs):
    tokenizers = os.environ["TOKENIZER_DIR"]
    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text", "score")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), "score")
    return {
        "components": jaccard_join.jaccard_components(docs),
        "personal data": pii.span_digests(pii.sanitise(docs)),
        "benchmark": decontamination.find_benchmark_items(docs, benchmark),
        "no benchmark": decontamination.find_benchmark_items(docs, benchmark.limit(0)),
        "encoding": bpe.encoding_digests(bpe.encode_documents(docs, f"{tokenizers}/word_bpe_49k.json")),
        "counts": token_counts.count_tokens(docs, f"{tokenizers}/byte_bpe_50k.json"),
        "language": language_id.identify_languages(docs, language_id.train_language_model(docs)),
        "toxicity": toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)),
    }


def test_every_row_gets_a_result_whatever_else_the_table_holds(docs):
    found = {name: table.collect() for name, table in text_operators(docs).items()}
    for name in ("components", "personal data", "encoding", "counts", "language", "toxicity"):
        assert sorted(str(r.doc_id) for r in found[name]) == sorted(["1", "1", "2", "3", "4", "5", "6", "None", "None"]), name
    assert {r.component_id for r in found["components"] if r.doc_id in (1, 2)} == {1}
    assert {r.doc_id for r in found["benchmark"]} == {None, 1, 2, 5, 6} and found["no benchmark"] == []
    assert {r.lang_pred for r in found["language"] if r.doc_id in (3, 4, 6)} == {"und"}
    assert {r.base for r in found["language"]} == {"own"}


def test_empty_tables_give_empty_results(docs):
    assert {name: table.count() for name, table in text_operators(docs.limit(0)).items() if table.count()} == {}


def test_urls_archives_and_vectors_on_odd_tables(spark, store_root):
    pages = spark.createDataFrame([(1, "http://a/", "x"), (1, "http://a/", "x"), (None, None, None)], "page_id long, url string, html string")
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (None, [1.0, 2.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    for number, size in enumerate((3, 0)):
        rows = with_clashes(pages.limit(size))
        assert url_filter.judge_urls(rows, [url_filter.Rule("block", "a", "/")], labelled_urls(spark)).count() == size
        warc.write_warc(rows, f"{store_root}/{number}", "2026-01-01T00:00:00Z")
        records = warc.read_warc(spark, f"{store_root}/{number}")
        assert records.count() == 3 * size
        assert warc.capture_digests(warc.assemble_captures(records)).count() == size
    table = with_clashes(vectors)
    found = vector_search.nearest_vectors(table, table.where("vec_id = 1")).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 0.0)]
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_queries_of_one_list_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TASK_QUERIES", 3)
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(20)], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, vectors, k=1).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1)} | {(i, i - 1) for i in range(1, 20)}


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, store_root):
    item = "which of the seven rivers named below runs through the old town of the northern province"
    texts = [f"a plain text number {i} about the weather of day {i * 7} and of week {i * 3}" for i in range(12)]
    texts += [texts[0], f"quoted here: {item}. and more", "123 456", None, "write to ann@example.org about the garden and the house"]
    docs = with_clashes(spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars int"))
    leak = docs.where("doc_id = 13").withColumn("doc_id", F.lit(None).cast("long"))
    docs.union(leak).write.parquet(f"{store_root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{store_root}/benchmark.parquet")
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, store_root).collect()}
    assert sorted(found) == [*range(12), 16] and "example" not in found[16]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), store_root).columns == docs.columns


def test_documents_without_any_language_label_are_kept(spark, store_root):
    texts = ["a plain text", "ein Text", "名前", "123 !", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, store_root)
    assert {(r.doc_id, r.lang) for r in found.collect()} == {(0, None), (1, None), (2, None)} and found.columns == docs.columns
