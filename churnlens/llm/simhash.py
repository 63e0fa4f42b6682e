"""Near duplicates by SimHash, comparing all fingerprints in tiles.

A tile holds fingerprints with the same number of set bits in each half. Two fingerprints whose numbers
differ by more than the radius can't be within it, so such tiles never meet. Tiles that meet are compared
exactly, with exclusive-or and bit counts, and leave out what the bit counts of smaller parts rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components

#: A tile has about so many fingerprints at most.
TILE = 100_000
#: So many pairs are compared at once.
PAIRS = 1 << 20


def fingerprint(text: str | None, words: int) -> int:
    """The 64 bits that are set in over half of the hashes of the text's runs of `words` words, repeats included.

    Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return;
    A-Z count as a-z. A text with fewer words has one run, a null text or one without words gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts]) - 1
    if len(parts) < words:
        return xxhash.xxh64_intdigest(joined, 42)
    starts, ends = np.r_[0, ends[:-words] + 1].tolist(), ends[words - 1 :].tolist()
    tally = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 1 << 14):  # bounds the arrays of a long text
        runs = zip(starts[at : at + (1 << 14)], ends[at : at + (1 << 14)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in runs], dtype="<u8")
        tally += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * tally > len(starts), bitorder="little").view("<u8")[0])


def _comparisons(one: np.ndarray, other: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of `one`, rows of `other`) that may be within the radius, by the bit counts of smaller parts."""
    if len(one) < 512:
        yield np.arange(len(one)), np.arange(len(other))
        return
    part = np.uint8 if len(one) >= 20_000 else np.uint16
    counts, others = (np.bitwise_count(x.view(part).reshape(len(x), -1)).astype(np.int8) for x in (one, other))
    kinds, kind = np.unique(counts, axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    for own, rows in zip(kinds, np.split(order, np.cumsum(np.bincount(kind.ravel()))[:-1])):
        yield rows, np.flatnonzero(np.abs(others - own).sum(axis=1) <= radius)


def close_links(one: np.ndarray, other: np.ndarray | None, radius: int) -> list[tuple[int, int]]:
    """Pairs of fingerprints of `one` and `other` (null: of `one` alone) within `radius` bits of each other.

    A pair that earlier pairs connect already isn't returned, so there are fewer pairs than fingerprints.
    """
    every = one if other is None else np.concatenate([one, other])
    first = 0 if other is None else len(one)
    root, found = np.arange(len(every)), []
    for rows, columns in _comparisons(one, every[first:], radius):
        step = max(1, PAIRS // max(1, len(columns)))
        for at in range(0, len(rows), step):
            near = np.bitwise_count(one[rows[at : at + step], None] ^ every[first + columns]) <= radius
            for i in np.flatnonzero(near.any(axis=1)):
                row, matches = rows[at + i], first + columns[near[i]]
                while len(matches := matches[root[matches] != root[row]]):
                    found.append((int(every[row]), int(every[matches[0]])))
                    root[root == root[matches[0]]] = root[row]
    return found


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text).

    Two documents link when their fingerprints differ in `radius` bits or fewer; component_id is the
    smallest doc_id that links reach, itself included. fingerprint has 16 hexadecimal digits. All links
    are found. Null texts and texts without words have fingerprint 0 and link like others. Rows with a
    null doc_id take the component of the documents that they link with, null if there are none.
    Other columns are ignored.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, words) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = docs.mapInPandas(digest, f"doc_id {id_type}, print long").checkpoint()

    high, low = F.bit_count(F.shiftrightunsigned("print", 32)), F.bit_count(F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    tiles = nodes.select("print", high.alias("high"), low.alias("low"))
    # At most 33 * 33 rows: what lies in each tile, and in how many parts.
    sizes = tiles.groupBy("high", "low").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts")).checkpoint()
    steps = [(a, b) for a in range(-radius, radius + 1) for b in range(-radius, radius + 1) if abs(a) + abs(b) <= radius]
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in steps])
    name = lambda a, b, part: ((a * 33 + b).cast("long") * (1 << 32) + part).cast("long")
    own = tiles.join(F.broadcast(sizes), ["high", "low"])
    own = own.select("print", name(F.col("high"), F.col("low"), F.pmod(F.xxhash64("print"), "parts")).alias("own"), "high", "low", F.explode(steps).alias("step"))
    others = F.broadcast(sizes.select(F.col("high").alias("high2"), F.col("low").alias("low2"), F.col("parts").alias("parts2")))
    met = own.join(others, (F.col("high2") == F.col("high") + F.col("step.a")) & (F.col("low2") == F.col("low") + F.col("step.b")))
    met = met.select("print", "own", "high2", "low2", F.explode(F.sequence(F.lit(0), F.col("parts2") - 1)).alias("part2"))
    other = name(F.col("high2"), F.col("low2"), F.col("part2"))
    pairs = met.select("print", F.least("own", other).alias("one"), F.greatest("own", other).alias("other"), (F.col("own") > other).alias("second"))

    def compare(key: tuple, pair: pd.DataFrame) -> pd.DataFrame:
        found, second = pair["print"].to_numpy().view(np.uint64), pair["second"].to_numpy(dtype=bool)
        links = close_links(found[~second], None if key[0] == key[1] else found[second], radius)
        return pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    links = pairs.groupBy("one", "other").applyInPandas(compare, "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "print")
    named = nodes.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id")).checkpoint()
    named = named.select("print", "component").join(least, "component").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint")
    return prints.join(named, "print").select("doc_id", digits, "component_id")
