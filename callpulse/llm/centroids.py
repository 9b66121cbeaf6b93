"""Clustering of embeddings around centroids, with dictionaries of subvectors.

Vectors are stored as codes: their dimensions are cut into blocks, and every chunk of the table keeps
the distinct subvectors of each block once. A round of clustering computes the distances of those
distinct subvectors to the centroids, once each; a vector's distance to a centroid is then the sum
over its codes. All numbers are integers, so distances and means are exact. Chunks have dictionaries
of their own, so no task needs more than a chunk, and no dictionary grows with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.stored import stored
from callpulse.llm.vectors import scaled, whole_vectors
from callpulse.sources.tables import load_table

DIMENSIONS, BLOCK = 64, 2
SCALE = 64
CLUSTERS, ROUNDS = 16, 3
#: Components this large or more are left out, so that squared distances fit 64-bit integers.
MOST = 2.0 ** 20
CHUNK = "vec_id array<long>, entries array<int>, subvectors binary, codes binary"


def encode(vectors: DataFrame, dimensions: int = DIMENSIONS, block: int = BLOCK) -> DataFrame:
    """Store vectors as chunks: for each block of dimensions the number of its ``entries``, all
    distinct ``subvectors`` and, for every vector and block, the place of its subvector among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = scaled(batch, dimensions, SCALE)
            if not len(rows):
                continue
            entries, subvectors, codes, before = [], [], [], 0
            for first in range(0, dimensions, block):
                part = np.ascontiguousarray(rows[:, first:first + block])
                distinct, code = np.unique(part, axis=0, return_inverse=True)
                entries.append(len(distinct))
                subvectors.append(distinct.reshape(-1))
                codes.append(code.reshape(-1) + before)
                before += len(distinct)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), batch.column("vec_id")),
                 pa.array([entries], pa.list_(pa.int32())), pa.array([np.concatenate(subvectors).tobytes()], pa.binary()),
                 pa.array([np.stack(codes).astype(np.int32).tobytes()], pa.binary())], ["vec_id", "entries", "subvectors", "codes"])
    return stored(vectors.mapInArrow(run, CHUNK), "vector-codes")


class Chunk:
    """An encoded chunk: ``blocks`` of distinct subvectors, and ``codes`` with a row for each block."""

    def __init__(self, row: dict, dimensions: int, block: int):
        self.vec_id, self.block = row["vec_id"], block
        flat, self.blocks, at = np.frombuffer(row["subvectors"], np.int64), [], 0
        for k, entries in enumerate(row["entries"]):
            width = min(block, dimensions - k * block)
            self.blocks.append(flat[at:at + entries * width].reshape(entries, width))
            at += entries * width
        self.codes = np.frombuffer(row["codes"], np.int32).reshape(len(self.blocks), -1)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
        apart = np.concatenate([((part[:, None, :] - centroids[None, :, k * self.block:k * self.block + part.shape[1]]) ** 2).sum(2)
                                for k, part in enumerate(self.blocks)])
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for code in self.codes:
            total += apart[code]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """The sum of the vectors of each cluster, from how often each subvector occurs in it."""
        result, before = [], 0
        for part, code in zip(self.blocks, self.codes):
            times = np.bincount((code - before) * clusters + cluster, minlength=len(part) * clusters)
            result.append(times.reshape(len(part), clusters).T @ part)
            before += len(part)
        return np.concatenate(result, 1)


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; null ids come last."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "embedding").select("embedding").limit(clusters).collect()
    return np.array([np.floor(np.array(row["embedding"]) * SCALE) for row in rows], np.int64)


def next_centroids(chunks: DataFrame, centroids: np.ndarray, block: int) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row, dimensions, block)
                cluster, _ = chunk.nearest(centroids)
                totals[:, :-1] += chunk.sums(cluster, clusters)
                totals[:, -1] += np.bincount(cluster, minlength=clusters)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.reshape(-1))], ["cell", "total"])
    totals = np.zeros(clusters * (dimensions + 1), object)
    sums = chunks.mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    for row in sums.collect():
        totals[row["cell"]] = int(row["total"])
    totals = totals.reshape(clusters, dimensions + 1)
    return np.array([[x // row[-1] for x in row[:-1]] if row[-1] else old for row, old in zip(totals, centroids)], np.int64)


def assign(chunks: DataFrame, centroids: np.ndarray, block: int) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row, centroids.shape[1], block)
                cluster, distance = chunk.nearest(centroids)
                yield pa.RecordBatch.from_arrays([pa.array(chunk.vec_id, pa.int64()), pa.array(cluster.astype(np.int32)),
                                                  pa.array(distance)], ["vec_id", "cluster", "distance"])
    return chunks.mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_embeddings(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                       block: int = BLOCK) -> DataFrame:
    """Cluster the column ``embedding`` of a table that also has ``vec_id``.

    Only vectors of ``dimensions`` components take part, none null, NaN or infinite; components
    become integers. Returns for each: ``vec_id``, ``cluster``, its squared ``distance`` from the
    centroid, the sum of those over its cluster (``cluster_inertia``) and over all (``inertia``), and
    a digest of its centroid. Where vectors are fewer than clusters, each is a first centroid.
    Repeated rows count as often as they occur.
    """
    vectors = whole_vectors(table, dimensions).filter(F.forall("embedding", lambda c: F.abs(c) < MOST))
    centroids = first_centroids(vectors, clusters)
    if not len(centroids):
        nothing = ("cluster int", "distance long", "cluster_inertia long", "inertia long", "centroid_sha256 string")
        return vectors.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in nothing])
    chunks = encode(vectors, dimensions, block)
    for _ in range(rounds):
        centroids = next_centroids(chunks, centroids, block)
    found = stored(assign(chunks, centroids, block), "assigned-vectors")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    per_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return found.select("vec_id", "cluster", "distance",
                        per_cluster([inertia.get(k, 0) for k in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                        F.sha2(per_cluster([",".join(map(str, row)) for row in centroids.tolist()]), 256).alias("centroid_sha256"))


def cluster_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the whole ``embeddings`` table."""
    return cluster_embeddings(load_table(spark, data_dir, "embeddings"))
