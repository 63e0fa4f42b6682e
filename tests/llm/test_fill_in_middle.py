"""Fill-in-the-middle against plain slicing of lines, and exact round trips. All texts are made up for the tests."""

import hashlib
import random
import re

from churnlens.llm import fill_in_middle as fim


def plain(text, doc_id, rate, spm):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < spm:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_outputs_equal_plain_slicing_and_are_restored(spark):
    pick = random.Random(4)
    letters = ["a", "é", "名", "🙂", "\n", "\r", " ", " ", "<", "P", ">", "$1", "\\"]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n", "x", "a<P>b\n", "a\n<S>", "<M>", "é\n" * 3000, "long line " * 5000 + "\nend", "x" * 1023 + "\n" + "y" * 1024, "\n" * 2048]
    docs = spark.createDataFrame([(i, t, "own", 0) for i, t in enumerate(texts)], "doc_id long, text string, output string, n int")
    for rate, spm in ((100, 50), (40, 90)):
        found = fim.fill_in_middle(docs, rate=rate, spm=spm)
        rows = found.select("*", fim.restored().alias("restored")).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(texts[r.doc_id], r.doc_id, rate, spm), r.doc_id
            assert r.restored == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fim.output_digests(found).where("restored_sha256 <> sha2(output_sha256, 256)").count() == len(texts)


def test_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (3, "a\nb\n"), (3, "a\nb\n")], "doc_id long, text string")
    rows = fim.fill_in_middle(docs).collect()
    assert len({r.output for r in rows if r.doc_id == 3}) == 1 and [r.n for r in rows] == [2, 2, 2]
    assert next(r.output for r in rows if r.doc_id is None) == fim.rearrange("a\nb\n", None, 7, 100, 50)[-1]
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
