"""Approximate nearest neighbours with balanced posting lists on disk-sized data.

Vectors are posted to the list of their nearest centroid, and those near a border to the lists
behind it as well. A query walks a small graph of centroids in memory, keeps the lists whose
centroid is nearly as close as the closest, and is compared with all vectors on those lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The centroids are fitted on about so many vectors, chosen by hash.
TRAINING_VECTORS = 50_000
#: At most so many lists; each executor holds their centroids.
MOST_LISTS = 16_384
#: One task compares at most about so many queries with its part of a list.
TASK_QUERIES = 4096


@dataclass
class CentroidIndex:
    """Centroids and, for each, its nearest others, by which a search walks towards a vector."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 24) -> CentroidIndex:
        near = [np.argsort(squared_distances(centroids[i : i + 256], centroids), axis=1)[:, 1 : degree + 1] for i in range(0, len(centroids), 256)]
        return cls(centroids, np.concatenate(near))

    def nearest(self, vector: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """About the `wanted` nearest centroids, closest first, and their squared distances."""
        starts = np.unique(np.linspace(0, len(self.centroids) - 1, 16).astype(int))
        seen = np.zeros(len(self.centroids), dtype=bool)
        seen[starts] = True
        distances = ((self.centroids[starts] - vector) ** 2).sum(axis=1)
        ahead = [(d, i) for d, i in zip(distances.tolist(), starts.tolist())]
        heapq.heapify(ahead)
        kept = heapq.nsmallest(wanted, ahead)
        best = [(-d, i) for d, i in kept]
        heapq.heapify(best)
        while ahead:
            distance, i = heapq.heappop(ahead)
            if len(best) >= wanted and distance > -best[0][0]:
                break
            new = self.neighbours[i][~seen[self.neighbours[i]]]
            seen[new] = True
            for d, j in zip(((self.centroids[new] - vector) ** 2).sum(axis=1).tolist(), new.tolist()):
                if len(best) < wanted or d < -best[0][0]:
                    heapq.heappush(ahead, (d, j))
                    heapq.heappush(best, (-d, j))
                    if len(best) > wanted:
                        heapq.heappop(best)
        found = sorted((-d, i) for d, i in best)
        return np.array([i for _, i in found]), np.array([d for d, _ in found])

    def ordered(self, vector: np.ndarray) -> np.ndarray:
        """All centroids, closest first."""
        return np.argsort(((self.centroids - vector) ** 2).sum(axis=1), kind="stable")


def squared_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.maximum((one**2).sum(1)[:, None] - 2 * one @ other.T + (other**2).sum(1), 0)


def balanced_centroids(vectors: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centroids of about equally large clusters: halves the largest cluster, in the middle of its
    widest direction, until there are enough, then lets them settle."""
    parts = [(-len(vectors), 0, np.arange(len(vectors)))]
    while len(parts) < lists and -parts[0][0] >= 2:
        _, _, own = heapq.heappop(parts)
        centred = vectors[own] - vectors[own].mean(axis=0)
        direction = centred[np.argmax((centred**2).sum(axis=1))]
        for _ in range(4):  # power iteration
            direction = (centred @ direction) @ centred
            direction = direction / (np.linalg.norm(direction) or 1)
        order = own[np.argsort(centred @ direction, kind="stable")]
        for half in np.array_split(order, 2):
            heapq.heappush(parts, (-len(half), int(half[0]) * len(vectors) + len(parts), half))
    centroids = np.array([vectors[own].mean(axis=0) for *_, own in parts])
    for _ in range(rounds):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids))
        for at in range(0, len(vectors), 4096):
            part = vectors[at : at + 4096]
            nearest = squared_distances(part, centroids).argmin(axis=1)
            np.add.at(sums, nearest, part)
            counts += np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, list_size: int = 256, copies: int = 4, spread: float = 1.6, lists_searched: int = 48
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest rows of `vectors` to each row of `queries`.

    Both have vec_id and embedding. score is the Euclidean distance in double precision; nearest
    come first, ties go to the smaller vec_id, and a row with the query's own id doesn't count.
    Vectors that are null, zero or hold a null or non-finite component take no part, nor do those
    with a length other than the most common one. Rows that repeat a vec_id count once for each
    different vector. Lists of about `list_size` vectors are searched, `lists_searched` at most,
    whose centroid is up to `spread` times as far as the closest; a vector lies on up to `copies` lists.
    More lists are searched, nearest first, where these hold too few vectors for k neighbours.
    """
    usable = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").where(usable)
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"query_id {id_type}, rank int, vec_id {id_type}, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == lengths["n"])
    queries = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null").where(usable)
    queries = queries.where(F.size("embedding") == lengths["n"]).distinct()

    # Of equal vectors, only the k + 1 with the smallest ids can be among anyone's k nearest.
    order = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = vectors.distinct().withColumn("copy", order).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    total = points.count()
    share = F.pmod(F.xxhash64("vec_id", F.lit("fit")), F.lit(1 << 30)) < F.lit(TRAINING_VECTORS / total * (1 << 30))
    sample = np.array(points.where(share).select("embedding").toPandas()["embedding"].tolist() or [points.first()["embedding"]])
    lists = int(min(MOST_LISTS, max(1, total // list_size), len(sample)))
    shared = vectors.sparkSession.sparkContext.broadcast(CentroidIndex.build(balanced_centroids(sample, lists)))

    def post(wanted: int, reach: float, sizes: np.ndarray | None = None, least: int = 0):
        def lists_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                held = []
                for vector in batch["embedding"]:
                    near, squared = shared.value.nearest(np.asarray(vector), max(wanted, 16))
                    own = near[squared <= reach**2 * squared[0] + 1e-12][:wanted]
                    if sizes is not None and sizes[own].sum() < least:
                        near = shared.value.ordered(np.asarray(vector))
                        own = np.union1d(own, near[: int(np.searchsorted(np.cumsum(sizes[near]), least)) + 1])
                    held.append(own.astype(np.int32))
                yield batch.assign(lists=held)

        return lists_of

    row = f"vec_id {id_type}, embedding array<double>, lists array<int>"
    placed = points.mapInPandas(post(copies, 1.15), row).checkpoint()
    posted = placed.select("vec_id", "embedding", F.explode("lists").alias("list"))
    # How many vectors each list holds as their nearest one: at most MOST_LISTS rows.
    sizes = np.zeros(lists, dtype=np.int64)
    for nearest, count in placed.groupBy(F.get("lists", F.lit(0))).count().collect():
        sizes[nearest] = count
    repeated = points.groupBy("vec_id").count().agg(F.max("count")).first()[0]
    # A list that grew long is searched in parts, by tasks of their own.
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / (16 * list_size)).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # at most MOST_LISTS rows
    posted = posted.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    # So many vectors have at least k ids besides the query's own.
    asked = queries.mapInPandas(post(lists_searched, spread, sizes, (k + 1) * repeated), row).select("vec_id", "embedding", F.explode("lists").alias("list"))
    asked = asked.checkpoint()
    # So are the queries of a list that many of them ask.
    turns = F.broadcast(asked.groupBy("list").agg(F.ceil(F.count("*") / TASK_QUERIES).cast("int").alias("turns")))
    posted = posted.join(turns, "list").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    asked = asked.join(turns, "list").withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.col("turns")).cast("int"))
    asked = asked.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(key: tuple, stored: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(stored) or not len(asking):
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        own, ids, found = np.array(stored["embedding"].tolist()), stored["vec_id"].to_numpy(), []
        for query, vector in zip(asking["vec_id"], asking["embedding"]):
            distances = np.sqrt(((own - vector) ** 2).sum(axis=1))
            distances[ids == query] = np.inf
            best = np.lexsort((ids, distances))[:k]
            best = best[np.isfinite(distances[best])]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": distances[best]}))
        return pd.concat(found)

    task = ["list", "part", "turn"]
    keep = [*task, "vec_id", "embedding"]
    groups = posted.select(keep).groupBy(task).cogroup(asked.select(keep).groupBy(task))
    near = groups.applyInPandas(search, f"query_id {id_type}, vec_id {id_type}, score double")
    near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
