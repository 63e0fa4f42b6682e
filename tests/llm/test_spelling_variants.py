"""Spelling variants against a comparison of all words with each other. All words are made up for the tests."""

import random

import pytest

from churnlens.llm import spelling_variants


def near(a, b):
    """Whether one letter added, removed or replaced makes b of a."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(words, times=10):
    found = {}
    for w, n in words.items():
        others = sorted((-m, o) for o, m in words.items() if near(w, o))
        form = others[0][1] if others and -others[0][0] >= times * n else None
        found[w] = (form, n, len(others), words[form] if form else None)
    return found


def variants(pick, syllables, count):
    """Random words and words one edit away from them."""
    words = {}
    for _ in range(count):
        word = "".join(pick.choices(syllables, k=pick.randint(3, 5)))
        for _ in range(pick.randint(1, 4)):
            i, kind = pick.randrange(len(word) + 1), pick.randrange(3)
            word = word[:i] + pick.choice(["", "e", "é"]) + word[i + (kind > 0) :]
            if len(word) >= 7:
                words[word] = pick.choice([2, 3, 20, 25, 300, 5000])
    return words


@pytest.mark.parametrize("syllables", [["th", "ing", "tion", "on", "a"], ["a", "aa", "ab"], [chr(97 + i) * 2 + "xyz"[i % 3] for i in range(26)]])
def test_variants_equal_brute_force(spark, syllables):
    words = variants(random.Random(5), syllables, 250) | {"a" * 400: 2, "a" * 401: 30, "b" + "a" * 400: 700}
    found = {r.word: r for r in spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    want = expected(words)
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == want
    for w, r in found.items():
        while want[w][0]:
            w = want[w][0]
        assert r.root == w
    assert any(r.root != (r.form or r.word) for r in found.values())


def test_words_are_the_longest_runs_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 2)
    texts = ["Weather WEATHER, weather-weather", "Éclairs éclairs ÷÷÷÷÷÷÷ short x1234567", None, "", "абвгдежз" + "y" * 3000]
    docs = spark.createDataFrame([(t, 5) for t in texts], "text string, n int")
    found = {r.word: r.n for r in spelling_variants.count_words(docs).collect()}
    assert found == {"weather": 4, "Éclairs": 1, "éclairs": 1, "÷" * 7: 1, "y" * 3000: 1}


def test_odd_words(spark):
    words = spark.createDataFrame([(None, 3), ("oneword", None), ("another", 2)], "word string, n long")
    assert [tuple(r) for r in spelling_variants.group_variants(words).collect()] == [("another", None, "another", 2, 0, None)]
    assert spelling_variants.group_variants(words.limit(0)).count() == 0
    assert spelling_variants.count_words(words.selectExpr("word as text").limit(0)).count() == 0
