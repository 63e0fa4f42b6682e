"""The operators for training text against brute force, the tokenizers library and round trips.

All texts here are made up for the tests, personal data and insults included.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import bpe, decontamination, jaccard_join, language_id, pii, token_counts, token_transducer, toxicity, url_filter, vector_search, warc
from churnlens.llm.labelled_urls import labelled_urls

ODD_TEXTS = ["", "  ", "a", "it's I'LL don't  x\n\n y", "İstanbul ΣΑΣ", "<|endoftext|>a", "x²³ 12.5€ “q”\x85d", "名前 🙂", "a" * 5000, "ab \n" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", texts[2].upper(), "two words", "two words", "", None, "x " * 20_000]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, family string")


def test_jaccard_components_equal_brute_force(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    rows = {r.doc_id: shingles(r.text) for r in docs.collect()}
    expected = {i: min([i] + [j for j in rows if rows[i] and 10 * len(rows[i] & rows[j]) >= 9 * len(rows[i] | rows[j])]) for i in rows}
    found = {r.doc_id: r for r in jaccard_join.jaccard_components(docs, words=3, percent=90).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in rows.items()}


def test_linked_pairs_connect_across_sides_only():
    sets = [np.arange(100, dtype=np.uint64), np.arange(1, 101, dtype=np.uint64), np.arange(2, 102, dtype=np.uint64)]
    assert len(list(jaccard_join.linked_pairs(sets, 90))) == 2
    assert all(2 in pair for pair in jaccard_join.linked_pairs(sets, 90, np.array([0, 0, 1])))


def test_drop_similar_keeps_columns_and_one_of_repeated_rows(docs):
    kept = jaccard_join.drop_similar(docs.union(docs.limit(3)))
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert len(ids) == len(set(ids)) and {0, 1, 2, 17, 18} <= set(ids) and not {12, 13, 14, 16} & set(ids)


def test_drop_similar_tells_documents_by_their_texts(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, text), (1, "something else that is not like it at all but has the same number"), (None, text), (None, text + " more"), (2, text)]
    rows += [(None, "a text without a number"), (None, "a text without a number"), (3, None), (3, None), (4, " ")]
    kept = jaccard_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(map(str, [rows[0], rows[1], rows[5], rows[7], rows[8], rows[9]]))


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_encoding_and_counts_equal_the_library(text, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    encoder = bpe.ChunkEncoder(f"{folder}/word_bpe_49k.json")
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text).tolist() == ids
    assert encoder.decode(encoder.encode(text)) == encoder.tokenizer.decode(ids, skip_special_tokens=False)
    monkeypatch.setattr(token_counts, "CHUNK_CHARACTERS", 7)
    counter = token_counts.CountingTransducer(f"{folder}/byte_bpe_50k.json")
    assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False))


def test_every_latin_letter_is_encoded_as_the_library_does():
    folder = os.environ["TOKENIZER_DIR"]
    encoder, counter = bpe.ChunkEncoder(f"{folder}/word_bpe_49k.json"), token_counts.CountingTransducer(f"{folder}/byte_bpe_50k.json")
    for text in [t for c in map(chr, range(0x250)) for t in (c, f"wo{c}rd {c} {c}x")]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), repr(text)


def test_token_transducer_counts_random_texts_of_many_scripts_as_the_library_does(monkeypatch):
    monkeypatch.setattr(token_transducer, "KEPT_STATES", 5000)  # so that compilation starts anew in between
    counter = token_counts.CountingTransducer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pick = random.Random(6)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "etaoinsh", "ABCabc  \n\t'", "0123456789 .,-", "東京名前ひらがな한국어", "абвгдежз ", "🙂👍🏽é̈ \x1c\x85Ᲊ", "<|>endoftx ", "ÃÂ", " -=_*"]
    texts = ["".join(pick.choices(pick.choice(alphabets), k=pick.randint(1, 40))) for _ in range(10_000)]
    texts += [a + "<|endoftext|>" + b for a, b in zip(texts[:200], texts[200:400])]
    for text in texts:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), repr(text)


def test_personal_data_spans_and_clean_text(spark):
    text = "🙂 a.b@c.de 1.2.3.400 10.0.0.1 or 4111 1111 1111 1111, +1 (988) 555-2485."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.sanitise(rows).collect()}
    assert [text[s.start : s.end] for s in found[1].spans] == ["a.b@c.de", "10.0.0.1", "4111 1111 1111 1111", "+1 (988) 555-2485"]
    assert found[1].clean == "🙂 <email> 1.2.3.400 <ip> or <card>, <phone>."
    assert found[2].clean is None and found[2].spans == [] and found[3].clean == ""


def test_a_name_that_always_stands_by_an_address_is_removed(spark):
    pick = random.Random(2)
    fill = lambda: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(12))
    rows = [(i, f"{fill()} Zebedee x@y.org {fill()}") for i in range(6)] + [(9, "Zebedee again")] + [(i, fill()) for i in range(20, 60)]
    found = {r.doc_id: r.clean for r in pii.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("Zebedee" not in found[i] for i in (0, 5, 9)) and found[20] == dict(rows)[20]


def test_a_name_is_removed_however_often_a_text_is_copied(spark):
    pick = random.Random(4)
    fill = lambda: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(12))
    texts = [f"{fill()} Zebedee x@y.org {fill()}" for _ in range(6)]
    texts += [texts[0]] * 300 + [fill() for _ in range(200)]
    found = pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.where("clean like '%Zebedee%'").count() == 0 and found.count() == len(texts)


@pytest.mark.parametrize("signature", ["Zebedee x@y.org", "With kind regards from the office on the second floor of the old mill, Zebedee x@y.org"])
def test_a_name_in_a_fixed_signature_is_removed_but_not_the_words_of_near_copies(spark, signature):
    pick = random.Random(5)
    fill = lambda n=40: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n))
    copied = f"{fill()} Marigold c@d.org {fill()}"
    edited = [" ".join(w if w == "Marigold" or "@" in w or pick.random() > 0.05 else fill(1) for w in copied.split()) for _ in range(5)]
    texts = [f"{fill()} {signature}" for _ in range(30)] + edited + [fill() for _ in range(100)]
    found = {r.doc_id: r.clean for r in pii.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert not any("Zebedee" in found[i] for i in range(30)) and all("Marigold" in found[i] for i in range(30, 35))


def test_benchmark_items_are_found_with_few_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while nobody in the whole village is watching"
    texts = [f"before {item.upper()}! after", item.replace("lazy", "hazy"), item[:40], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(0, 7, 0, 89), (1, 7, 1, 89)]
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Q: What is 7 times 8?", "what is 7 times 80", "somewhat is 7 times 8", "what is, 7 times 8", "what is 7 times nine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "?!")], "item_id long, text string")
    assert sorted(tuple(r) for r in decontamination.find_benchmark_items(docs, items).collect()) == [(0, 1, 0, 17), (3, 1, 0, 17)]


def test_warc_round_trip_with_revisits(spark, store_root):
    pages = [(1, "http://a/\r\nx", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, None), (3, "http://b/", ""), (4, "http://c/", "<p>é\r\n\r\nWARC/1.1</p>")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), store_root, "2026-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_warc(spark, store_root))
    found = {r.page_id: r for r in warc.capture_digests(captures).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("revisit", 4), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None)}
    assert found[1].payload_bytes == found[4].payload_bytes == len(pages[0][2].encode())
    assert found[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_large_pages_get_archive_files_of_their_own(spark, store_root, monkeypatch):
    monkeypatch.setattr(warc, "LARGE_PAGE", 100)
    monkeypatch.setattr(warc, "FILE_BYTES", 1000)
    pages = spark.range(40).selectExpr("id as page_id", "'http://a/' as url", "repeat(string(id), if(id % 2 = 0, 5, 200)) as html").coalesce(1)
    warc.write_warc(pages, store_root, "2026-01-01T00:00:00Z")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(store_root).count()
    assert files >= 1 + 20 // 2
    found = warc.capture_digests(warc.assemble_captures(warc.read_warc(spark, store_root)))
    assert found.join(pages, "page_id").where("payload_bytes = length(html)").count() == 40


def test_urls_follow_the_longest_rule_and_otherwise_the_model(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = ["http://A.Example.NET/en/1?q", "http://x.net/de", "http://x.net", "nothing", None, "https://free-casino.org/bonus#y", "https://school.org/wiki/Bees"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(rows, rules, labelled_urls(spark)).collect()}
    assert [found[i].rule for i in range(7)] == ["example.net/en/", "net/", None, None, None, None, None]
    assert (found[0].host, found[0].path, found[4].host) == ("a.example.net", "/en/1", "")
    assert [found[i].verdict for i in (0, 1, 3, 4, 5, 6)] == ["allow", "block", "allow", "allow", "block", "allow"]
    unlearned = url_filter.judge_urls(rows, rules, labelled_urls(spark).where("verdict = 'block'")).collect()
    assert {r.page_id for r in unlearned if r.verdict == "block"} == {1}


def test_verdicts_on_urls_that_the_model_has_not_seen(spark):
    rows = labelled_urls(spark).withColumn("part", F.crc32("url") % 4)
    right = 0
    for part in range(4):
        unseen = rows.where(F.col("part") == part).withColumnRenamed("verdict", "page_id")
        found = url_filter.judge_urls(unseen, [url_filter.Rule("block", "no.such.host", "/")], rows.where(F.col("part") != part))
        right += found.where("verdict = page_id").count()
    assert right >= 0.9 * rows.count()


def test_languages_are_told_apart(spark):
    german, english = "der die und nicht ist schön " * 5, "the and of with that this " * 5
    rows = [(i, german if i % 2 else english, "de" if i % 2 else "en") for i in range(40)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for t in ("und nicht der", "with the and", "", None, "123 !", "² ½ ① Ⅷ")] == ["de", "en", "und", "und", "und", "und"]


def test_nearest_vectors_equal_brute_force_on_small_tables(spark):
    points = np.random.default_rng(3).normal(size=(300, 8)).astype("float32")
    points[7] = points[5]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.where("vec_id in (5, 100, 901)")).toPandas()
    for query in (5, 100):
        distances = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        distances[query] = np.inf
        expected = np.lexsort((np.arange(300), distances))[:10]
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == expected.tolist()
    assert set(found.query_id) == {5, 100}


def test_vector_search_over_many_lists_finds_the_nearest_and_fills_up_lonely_groups(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(60, 16)) * 3
    points = np.concatenate([centres[random.integers(0, 60, 3000)] + random.normal(size=(3000, 16)), 500 + random.normal(size=(3, 16)), -900 + random.normal(size=(4, 16))])
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    asked = [*range(0, 3000, 100), 3000, 3001, 3004]
    found = vector_search.nearest_vectors(table, table.where(f"vec_id in ({', '.join(map(str, asked))})"), list_size=40).toPandas()
    assert found.groupby("query_id").size().to_dict() == dict.fromkeys(asked, 10)
    hits = 0
    for query in asked:
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distances[query] = np.inf
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, distances[own.vec_id]) and own.score.is_monotonic_increasing
        hits += len(set(own.vec_id) & set(np.argsort(distances)[:10]))
    assert hits >= 0.9 * 10 * len(asked)


def test_toxicity_features_and_lexicon(spark):
    texts = [f"word{i} rotter and word{i + 1}" for i in range(10)] + [f"word{i} friend and word{i + 1}" for i in range(30)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame([(t, int(i < 10)) for i, t in enumerate(texts)], "text string, toxic int"))
    assert " rotter " in lexicon and " friend " not in lexicon
    features = toxicity.TextFeatures(lexicon)
    assert features("You ROTTER!")[0] == 1 and features("You ROTTER!")[4] > 0
    assert features(None) == features("") == [0.0] * len(toxicity.FEATURES)


def test_toxicity_of_unseen_texts(spark):
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(200)]
    insults = ["rotter", "scoundrel", "nitwit"]
    rows = [(i, " ".join(pick.choices(words, k=30) + [pick.choice(insults), "you"] * (i % 3 == 0) + pick.choices(words, k=9)), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(table.select("doc_id", "text"), table.where("doc_id < 600").select("doc_id", "toxic"))
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table.where("doc_id >= 600"), model).collect()}
    assert sum(found[i] == toxic for i, _, toxic in rows[600:]) >= 285
