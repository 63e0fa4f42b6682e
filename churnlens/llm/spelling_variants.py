"""Words that differ by one letter, found through lists of variable-length grams.

A dictionary of frequent grams says how each word is cut: a gram grows until it is rare, so frequent
letter sequences give fewer and longer grams. One edit affects only the gram that it falls in; all
others stay where they are, counted from the nearer end. For each place of an edit, a word is therefore
listed under all its unaffected grams together, and only words that meet on such a list are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Grams that over this share of all words hold are frequent.
FREQUENT = 0.05
#: Longest gram, in letters.
LONGEST_GRAM = 3
#: A long word is cut into about so many grams at most.
MOST_GRAMS = 32
#: So many different words are counted in a task before they are passed on.
COUNTED_WORDS = 200_000


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(word, n) for the words of at least `shortest` letters in the whole texts of `docs` (text).

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF; A-Z count as a-z.
    Null texts have none; other columns are ignored.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, seen = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}").findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                # On bytes, lower() changes A-Z only.
                seen.update(words((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(seen) >= COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """The grams shorter than LONGEST_GRAM that over a FREQUENT share of `words` (word) hold.

    Their number is bounded by the mean length of the words, divided by FREQUENT, for each length.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = Counter(), 0
        for batch in batches:
            for word in batch["word"]:
                seen.update({word[i : i + n] for n in range(1, LONGEST_GRAM) for i in range(len(word) - n + 1)})
                total += 1
        yield pd.DataFrame({"gram": ["", *seen], "n": [total, *seen.values()]})

    grams = words.select("word").mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    total = grams.where("gram = ''").agg(F.sum("n")).first()[0] or 0
    return frozenset(r.gram for r in grams.where((F.col("n") > FREQUENT * total) & (F.col("gram") != "")).collect())


def gram_ends(word: str, frequent: frozenset[str], shortest: int) -> list[int]:
    """Where the grams of `word` end, from its start on, beginning with 0.

    Each gram is decided by its own letters. The last one is left out if only the end of the word stopped it.
    """
    ends, at = [0], 0
    while True:
        size = shortest
        while size < LONGEST_GRAM and word[at : at + size] in frequent:
            size += 1
        at += size
        if at > len(word):
            return ends
        ends.append(at)


def unaffected(word: str, frequent: frozenset[str], backward: frozenset[str], inserting: bool) -> set[tuple[int, int]]:
    """(a, b) for each place of one edit: the grams that it can't affect are word[:a] and word[b:].

    The edit replaces or removes a letter or, if `inserting`, adds one. A word and what an edit makes
    of it, once removing and once adding the same letter, have the same grams left.
    """
    shortest = max(1, (len(word) + inserting) // MOST_GRAMS)
    ends = gram_ends(word, frequent, shortest)
    starts = [len(word) - e for e in gram_ends(word[::-1], backward, shortest)]
    found, i = set(), 0
    for place in range(len(word) + inserting):
        while i + 1 < len(ends) and ends[i + 1] <= place:
            i += 1
        while len(starts) > 1 and starts[-1] < place + (not inserting):
            starts.pop()
        found.add((ends[i], starts[-1]))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of `words` (word, n) that differ by one letter added, removed or replaced.

    Each pair is returned once. Words must be distinct and not null; all pairs are found.
    """
    frequent = frequent_grams(words)
    shared = words.sparkSession.sparkContext.broadcast((frequent, frozenset(g[::-1] for g in frequent)))

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                keys, own, asks = [], [], []
                for i, word in enumerate(batch["word"][at : at + 1000], at):
                    for inserting in (False, True):
                        for a, b in unaffected(word, *shared.value, inserting):
                            name = f"{len(word) + inserting} {word[:a]} {word[b:]}".encode("utf-8", "surrogatepass")
                            keys.append(xxhash.xxh3_64_intdigest(name))
                            own.append(i)
                            asks.append(inserting)
                keys = np.array(keys, dtype=np.uint64).view(np.int64)
                yield pd.DataFrame({"list": keys, "asks": asks, "word": batch["word"].to_numpy()[own], "n": batch["n"].to_numpy()[own]})

    entries = words.select("word", "n").mapInPandas(lists, "list long, asks boolean, word string, n long").checkpoint()
    listed = entries.where("not asks").select(F.col("list").alias("met"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Of two words of equal length, the smaller asks; otherwise the shorter does.
    fits = F.col("asks") | (F.col("word") < F.col("near"))
    pairs = entries.join(listed, (F.col("list") == F.col("met")) & fits & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select("word", "n", "near", "near_n").distinct()


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of `words` (word, n).

    n_near counts the words that differ by one letter added, removed or replaced. The form of a word is
    the most frequent of them (of equals, the first in code-point order) if it is at least `times`
    as frequent as the word, else null. The root is what forms of forms lead to, the word itself if it
    has no form. Words must be distinct; null ones and those with a null n are left out.
    """
    words = words.select("word", "n").where("word is not null and n is not null").checkpoint()
    pairs = near_words(words).checkpoint()
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), F.negative("best.col1").alias("form_n"))
    found = words.join(best, "word", "left").withColumn("has", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("has"), F.col("form")).alias("form"), F.when(F.col("has"), F.col("form_n")).alias("form_n"),
    ).checkpoint()
    # Each round doubles the steps taken, and forms grow `times` as frequent with every step.
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            break
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
