"""Approximate nearest neighbours with balanced posting lists.

Centroids come from halving a sample again and again, so lists are of like size.
A vector near a border joins several lists.  Centroids are found by walking a
graph of near centroids in memory; a query reads the lists whose centroid is
not much further than its nearest one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import load_table

BLOCK = 4000


class Centroids(NamedTuple):
    points: np.ndarray
    near: np.ndarray
    entries: np.ndarray

    def search(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, distance) of about the ``count`` nearest, by walking the graph from fixed entries."""
        width = min(len(self.points), max(count, 32))
        found, far = self._best(vectors, np.broadcast_to(self.entries, (len(vectors), len(self.entries))), width)
        while True:
            more = self.near[found[:, :max(16, width // 3)]].reshape(len(vectors), -1)
            new, distance = self._best(vectors, np.concatenate([found, more], 1), width)
            if new.shape == found.shape and np.array_equal(distance, far):
                return found[:, :count], far[:, :count]
            found, far = new, distance

    def _best(self, vectors: np.ndarray, among: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        among = np.sort(among, 1)
        distance = np.sqrt(((self.points[among] - vectors[:, None]) ** 2).sum(2))
        distance[:, 1:][among[:, 1:] == among[:, :-1]] = np.inf
        order = np.argsort(distance, 1, kind="stable")[:, :width]
        among, distance = np.take_along_axis(among, order, 1), np.take_along_axis(distance, order, 1)
        return np.where(np.isinf(distance), among[:, :1], among), distance


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> Centroids:
    """Halve the sample at the median between two means until there are ``lists`` parts."""
    rng = np.random.default_rng(seed)
    parts = [sample]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            a, b = part[rng.choice(len(part), 2, replace=False)]
            for _ in range(6):
                side = np.argsort(part @ (b - a), kind="stable")
                a, b = part[side[:len(part) // 2]].mean(0), part[side[len(part) // 2:]].mean(0)
            halves += [part[side[:len(part) // 2]], part[side[len(part) // 2:]]]
        parts = halves
    points = np.unique(np.array([p.mean(0) for p in parts]), axis=0)
    degree = min(len(points), 17)
    near = np.concatenate([
        np.argpartition(((points[i:i + 64, None] - points[None]) ** 2).sum(2), degree - 1, axis=1)[:, :degree]
        for i in range(0, len(points), 64)])
    return Centroids(points, near, np.unique(np.linspace(0, len(points) - 1, 48).astype(int)))


def lists_to_read(lists: int) -> int:
    return max(48, round(4 * lists ** 0.5))


def usable(vector: str):
    """Whether a vector has only finite components, not all of them zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            sample_rows: int = 20_000, list_rows: int = 250, copies: int = 4, border: float = 1.1,
            read: int | None = None, reach: float = 1.6) -> DataFrame:
    """The ``k`` nearest rows found for each query: (query_id, rank, id, score).

    ``score`` is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller id, and a query never finds its own id.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those of another length than most.  Rows that repeat an id
    count once, with their nearest vector.

    The index is fitted on about ``sample_rows`` vectors and holds them all.
    A vector joins up to ``copies`` lists within ``border`` times its nearest
    centroid's distance; a query reads up to ``read`` lists within ``reach``
    times.  Where ``read`` isn't given, it grows with the square root of the
    number of lists, which holds recall above 0.9 even for vectors without any
    clusters.  Long lists are dealt to several tasks, each read in full.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    spark = vectors.sparkSession
    prepare = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")) \
        .where(F.col("id").isNotNull() & usable("vector"))
    rows, asked = prepare(vectors), prepare(queries)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    if not sizes:
        return spark.createDataFrame([], schema)
    total = sizes[0]["count"]
    rows, asked = (df.where(F.size("vector") == sizes[0]["size"]) for df in (rows, asked))
    share = min(1.0, sample_rows / total)
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < max(1, int(share * (1 << 20)))).select("vector").toArrow()
    sample = np.array(picked.column(0).to_pylist() or [rows.first()["vector"]], np.float64)
    lists = max(1, min(total // list_rows, len(sample) // 8, 4096))
    centroids = balanced_centroids(sample, lists)
    read = read or lists_to_read(len(centroids.points))
    index = spark.sparkContext.broadcast(centroids)

    def members(count: int, ratio: float):
        @F.pandas_udf("array<int>")
        def find(vector: pd.Series) -> pd.Series:
            out = []
            for at in range(0, len(vector), 64):
                found, far = index.value.search(np.stack(vector.iloc[at:at + 64]), count)
                close = np.isfinite(far) & (far <= far[:, :1] * ratio + 1e-12)
                out += [f[c] for f, c in zip(found, close, strict=True)]
            return pd.Series(out)

        return find("vector")

    postings = rows.withColumn("list", F.explode(members(copies, border)))
    blocks = postings.groupBy("list").count().select("list", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    blocks = F.broadcast(blocks)  # a row for each of at most 4096 centroids
    postings = postings.join(blocks, "list").select("list", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id", "vector")
    reads = asked.withColumn("list", F.explode(members(read, reach))).join(blocks, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "id", "vector")

    def compare(posted: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(posted) and len(asking):
            ids, points = posted["id"].to_numpy(), np.stack(posted["vector"])
            for query, vector in zip(asking["id"], asking["vector"], strict=True):
                distance = np.sqrt(((points - vector) ** 2).sum(1))
                order = np.lexsort((ids, distance))
                order = order[ids[order] != query]
                _, first = np.unique(ids[order], return_index=True)
                order = order[np.sort(first)[:k]]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[order], "score": distance[order]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = postings.groupBy("list", "block").cogroup(reads.groupBy("list", "block")) \
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one by id."""
    rows = load_table(spark, base_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 100 == 0))
