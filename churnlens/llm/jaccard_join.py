"""Jaccard self-join of documents on word shingles, by a token-group matrix.

Documents that could be similar are partitioned into groups, each group stores the union of its
members' shingles, and a document is compared with the members of a group only if its overlap
with that union leaves room for a similar member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.shingles import MinHashBands, digest, shingle_sets
from churnlens.llm.tables import broadcast_if_small

#: One task compares at most about so many sets and shingles; larger families are dealt out in blocks.
BLOCK_SETS, BLOCK_SHINGLES = 4096, 2_000_000


def _bands(percent: int) -> MinHashBands:
    return MinHashBands(percent / 100, rows=8 if percent >= 85 else 6)


def _similar(shared: np.ndarray, one: int, other: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (one + other - shared)


def linked_pairs(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of positions of similar sets: enough of them to connect all that are similar.

    A pair that earlier pairs connect already isn't returned. With `side`, only sets on different
    sides are compared. Sets are sorted arrays of distinct hashes; empty ones are similar to none.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.array(sorted(np.flatnonzero(sizes), key=lambda i: (sets[i][0], sizes[i])), dtype=int)
    if len(order) < 2:
        return
    # The matrix: for each distinct shingle, one bit for each group that holds it.
    tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1].astype(np.int32)
    bounds = np.r_[0, np.cumsum(sizes[order])]
    groups = np.array_split(np.arange(len(order)), min(64, math.ceil(len(order) / 8)))
    matrix = np.zeros(tokens.max() + 1, dtype=np.uint64)
    for g, group in enumerate(groups):
        held = np.unique(tokens[bounds[group[0]] : bounds[group[-1] + 1]])
        matrix[held] |= np.uint64(1 << g)
    least = np.array([sizes[order[g]].min() for g in groups])
    most = np.array([sizes[order[g]].max() for g in groups])
    root = np.arange(len(order))  # of the part that each set is connected to
    present = np.zeros(len(matrix), dtype=bool)
    for q in range(len(order)):
        own, n = tokens[bounds[q] : bounds[q + 1]], int(bounds[q + 1] - bounds[q])
        bits = np.unpackbits(matrix[own].view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        overlap = bits.sum(axis=0, dtype=np.int64)[: len(groups)]
        smallest = np.maximum(least, -(-percent * n // 100))
        fits = (overlap * (100 + percent) >= percent * (n + smallest)) & (100 * most >= percent * n) & (percent * least <= 100 * n)
        present[own] = True
        for g in np.flatnonzero(fits):
            first, last = max(groups[g][0], q + 1), groups[g][-1] + 1
            if first >= last or (root[first:last] == root[q]).all():
                continue
            shared = np.add.reduceat(present[tokens[bounds[first] : bounds[last]]], bounds[first:last] - bounds[first], dtype=np.int64)
            found = _similar(shared, n, sizes[order[first:last]], percent)
            if side is not None:
                found &= side[order[first:last]] != side[order[q]]
            for other in first + np.flatnonzero(found):
                if root[other] != root[q]:
                    root[root == root[other]] = root[q]
                    yield int(order[q]), int(order[other])
        present[own] = False


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of `docs` (doc_id, text).

    Two documents link when their sets of `words`-word shingles have a Jaccard similarity of
    `percent` % or more; component_id is the smallest doc_id that links reach, itself included.
    Similar sets can only be missed if they share no MinHash bucket, which has a probability below
    one in a million for each pair right at the threshold; what is returned was compared exactly.
    Null texts and texts without words have no shingles and stay alone, rows with the same doc_id
    count as one document, a row with a null doc_id takes the component of its equals or null.
    Other columns are ignored.
    """
    bands = _bands(percent)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), digest(s) if len(s) else None, bands(s)) for s in shingle_sets(batch["text"], words)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [r[0] for r in rows], "name": [r[1] for r in rows], "buckets": [r[2] for r in rows]})

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    profiles = docs.mapInPandas(profile, f"doc_id {id_type}, n_shingles long, name string, buckets array<long>").checkpoint()
    # Equal sets are one node. Its number, fixed by the checkpoint, is shorter than many a doc_id.
    nodes = profiles.where("name is not null and doc_id is not null").groupBy("name").agg(
        F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"), F.first("n_shingles").alias("n")
    ).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    entries = nodes.select("number", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first <> last")
    meetings = entries.join(shared.select("bucket", "first"), "bucket").select(F.col("number").alias("a"), F.col("first").alias("b"))
    families = connected_components(meetings).toDF("number", "family")
    sizes = families.join(nodes.select("number", "node", "n"), "number")
    blocks = sizes.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = broadcast_if_small(sizes.select("number", "node", "family").join(blocks, "family"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [s.view(np.int64) for s in shingle_sets(batch["text"], words)]
            yield pd.DataFrame({"number": batch["number"], "family": batch["family"], "blocks": batch["blocks"], "hashes": hashes})

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        members = [h.view(np.uint64) for h in block["hashes"]]
        sides = block["own"].to_numpy()
        found = linked_pairs(members, percent, sides if len(set(sides)) > 1 else None)
        ids = block["number"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"]).astype("int64")

    own = F.pmod(F.xxhash64("number"), F.col("blocks")).cast("int")
    members = docs.join(placed, docs["doc_id"] == placed["node"]).select("number", "family", "blocks", "text")
    members = members.mapInPandas(sets, "number long, family long, blocks int, hashes array<long>")
    # A family of several blocks is compared block against block.
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    links = members.select("number", "family", "own", "low", "high", "hashes").groupBy("family", "low", "high").applyInPandas(compare, "a long, b long")
    linked = connected_components(links).toDF("number", "component").join(nodes.select("number", "node"), "number")
    least = linked.groupBy("component").agg(F.min("node").alias("least")).checkpoint()
    linked = linked.join(least, "component").select("number", "least")
    named = nodes.join(linked, "number", "left").select("name", F.coalesce("least", "node").alias("component_id"))
    found = profiles.select("doc_id", "n_shingles", "name").join(named, "name", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of similar ones: that with the smallest doc_id.

    Documents are told apart by their texts, so different texts that share a doc_id all stay, and documents
    without a doc_id are dropped like others where one with a doc_id or an equal one stays. Texts without
    words are similar to none. All columns are kept.
    """
    digest = F.md5(F.col("text").cast("binary"))
    found = jaccard_components(docs.select(digest.alias("doc_id"), "text"), words, percent)
    linked = found.where("doc_id <> component_id").select(F.col("doc_id").alias("digest"), F.col("component_id").alias("group")).distinct()
    # Ids come before nulls. A text's copies collapse to one row before the groups do.
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))
    texts = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).groupBy(digest.alias("digest")).agg(F.min(order).alias("first"), F.count("*").alias("copies"))
    grouped = texts.join(broadcast_if_small(linked), "digest", "left").withColumn("group", F.coalesce("group", "digest")).checkpoint()
    several = grouped.groupBy("group").agg(F.min(F.struct("first", "digest")).alias("kept"), F.sum("copies").alias("rows")).where("rows > 1")
    choice = grouped.join(several, "group").select("digest", (F.col("digest") == F.col("kept.digest")).alias("kept"), F.col("first.id").alias("kept id"))
    # Only texts that are similar to others or repeated are listed.
    choice = broadcast_if_small(choice).withColumnRenamed("digest", "listed text").withColumnRenamed("kept", "is kept")
    judged = docs.join(choice, digest == F.col("listed text"), "left")
    alone = judged.where(F.col("listed text").isNull()).select(docs.columns)
    first = judged.where(F.col("is kept") & F.col("doc_id").eqNullSafe(F.col("kept id"))).dropDuplicates(["listed text"])
    return alone.unionByName(first.select(docs.columns))
