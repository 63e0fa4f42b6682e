"""Groups of texts that are nearly the same, with DataFrame expressions only.

Each text is known by the smallest hashes of its pairs of neighbouring words. Texts that share one of the
very smallest are compared with the first text that has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.tables import with_computed

#: So many hashes stand for a text; texts with fewer pairs are compared exactly.
SKETCH = 128
#: So many of them are used to find texts to compare.
KEYS = 16


def group_near_copies(texts: DataFrame, similar: float = 0.5) -> DataFrame:
    """(name, copies_of) for each row of `texts` (name, text), whose names are unique and not null.

    Texts that share about `similar` of their word pairs or more have the same `copies_of`, the
    smallest name of all that such links reach. One word changed in ten leaves two copies of a
    text well above one half; different texts with the same closing lines stay below it, unless
    these lines are longer than the rest.
    """
    words = with_computed(texts.select("name", "text"), "words", F.split(F.lower(F.trim("text")), r"\s+")).drop("text")
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 2, F.lit(0))), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)))
    sketches = words.select("name", F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH).alias("sketch")).checkpoint()
    keys = sketches.select("name", F.explode(F.slice("sketch", 1, KEYS)).alias("key"))
    firsts = keys.groupBy("key").agg(F.min("name").alias("first"), F.max("name").alias("last")).where("first <> last")
    meetings = keys.join(firsts, "key").where("name <> first").select("name", "first").distinct()
    both = meetings.join(sketches, "name").join(sketches.select(F.col("name").alias("first"), F.col("sketch").alias("other")), "first")
    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(least, F.array_intersect("sketch", "other")))
    links = both.where(shared >= similar * F.size(least)).select(F.col("name").alias("a"), F.col("first").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "name")
    return sketches.select("name").join(found, "name", "left").select("name", F.coalesce("component", "name").alias("copies_of"))
