"""Exact k-means on integer vectors that skips most distances by Ptolemy's inequality.

For any two pivots p and s, a vector x and a centroid c of Euclidean space,

    d(x, c) >= |d(x, p) d(c, s) - d(x, s) d(c, p)| / d(p, s)

The distances of all vectors to a few fixed pivots are computed once and stored
beside them.  Each round then needs only the few distances from centroids to
pivots to bound every distance from below, and measures exactly where a bound
doesn't rule the centroid out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.work import map_batches, stored
from loopwise.sources.tables import read_table

# Components up to this size keep squared distances of up to 64 components within 63 bits.
MOST = 1 << 27
# Far above the rounding errors of a handful of double operations, far below any useful bound.
SLACK = 1e-12


class Pivots(NamedTuple):
    """Fixed vectors; neighbours among them form the pairs, all of which lie apart."""

    vectors: np.ndarray

    def distances(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([_squared(x, p) for p in self.vectors], axis=1).astype(float)) if len(self.vectors) else np.zeros((len(x), 0))

    def lower_bounds(self, x_to: np.ndarray, c_to: np.ndarray) -> np.ndarray:
        """Never more than the distance of each row of ``x_to`` from each row of ``c_to``, both given by their pivot distances."""
        bounds = np.zeros((len(x_to), len(c_to)))
        for p in range(len(self.vectors)):
            s = (p + 1) % len(self.vectors)
            if p == s:
                break
            one, other = np.outer(x_to[:, p], c_to[:, s]), np.outer(x_to[:, s], c_to[:, p])
            apart = float(np.sqrt(float(_squared(self.vectors[p:p + 1], self.vectors[s])[0])))
            np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart, out=bounds)
        return bounds * (1 - SLACK)


def _squared(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = x - centre
    return np.einsum("ij,ij->i", gap, gap)


def nearest(x: np.ndarray, x_to: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each vector's nearest centroid, the smaller number on a tie; and how many were measured."""
    bounds = pivots.lower_bounds(x_to, pivots.distances(centroids))
    best = bounds.argmin(axis=1)
    distance = np.empty(len(x), np.int64)
    for j, centre in enumerate(centroids):
        mine = np.flatnonzero(best == j)
        distance[mine] = _squared(x[mine], centre)
    measured, first = len(x), best.copy()
    for j, centre in enumerate(centroids):
        left = np.flatnonzero((first != j) & (bounds[:, j] <= np.sqrt(distance) * (1 + SLACK)))
        found = _squared(x[left], centre)
        better = (found < distance[left]) | ((found == distance[left]) & (j < best[left]))
        best[left[better]], distance[left[better]] = j, found[better]
        measured += len(left)
    return best, distance, measured


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def _with_pivot_distances(pivots: Pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to = pivots.distances(_matrix(batch.column("vector"), np.int64, pivots.vectors.shape[1]))
            ends = np.arange(0, to.size + 1, max(to.shape[1], 1), dtype=np.int32) if to.shape[1] else np.zeros(len(to) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(to.ravel()))],
                                             [*batch.schema.names, "pivot_distances"])
    return run


def _assigned(centroids: np.ndarray, pivots: Pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, int]]:
        for batch in batches:
            x = _matrix(batch.column("vector"), np.int64, centroids.shape[1])
            yield batch, x, *nearest(x, _matrix(batch.column("pivot_distances"), float, len(pivots.vectors)), centroids, pivots)
    return run


def _totals(centroids: np.ndarray, pivots: Pivots):
    """Per cluster and component the sum of a task's vectors; component -1 has their count, -2 their distances, -3 the number measured."""
    assigned, (k, width) = _assigned(centroids, pivots), centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 3), np.int64)
        for _, x, cluster, distance, measured in assigned(batches):
            for j in range(k):
                mine = cluster == j
                sums[j, :width] += x[mine].sum(axis=0)
                sums[j, width:width + 2] += mine.sum(), distance[mine].sum()
            sums[0, -1] += measured
        component = np.tile([*range(width), -1, -2, -3], k)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(k), width + 3)), pa.array(component), pa.array(sums.ravel())],
                                         ["cluster", "component", "total"])
    return run


def _labelled(centroids: np.ndarray, pivots: Pivots):
    assigned = _assigned(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance, _ in assigned(batches):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])
    return run


class Clustering(NamedTuple):
    """The assigned vectors, the final centroids, each cluster's summed squared distance, and the share of distances measured."""

    vectors: DataFrame
    centroids: np.ndarray
    inertia: list[int]
    measured: float


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, width: int = 64, seed: str = "3",
                    id_column: str = "vec_id", vector_column: str = "embedding") -> Clustering:
    """Cluster ``floor(scale * component)`` of all usable vectors; rows are ``vec_id, cluster, distance``.

    Usable vectors have ``width`` components, none of them null, NaN, infinite
    or so large that a squared distance leaves 64 bits; others are left out.
    The first centroids are the ``k`` vectors whose ids have the smallest hashes
    (fewer if there are fewer vectors), and also serve as pivots.  Each of
    ``rounds`` rounds assigns every vector to the nearest centroid, the smaller
    number on a tie, and moves each centroid to the floored mean of its
    vectors; one without vectors stays.  All sums are integers, so the result
    is the same however the rows are spread.  Rows may repeat an id.
    """
    x = F.col(vector_column)
    usable = (F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) * scale < MOST))
    whole = vectors.where(usable).select(F.col(id_column).cast("long").alias("vec_id"),
                                         F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("int")).alias("vector"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [row["vector"] for row in whole.orderBy(key, "vector").limit(k).collect()]
    centroids = np.array(first, np.int64).reshape(len(first), width)
    if not len(centroids):
        return Clustering(whole.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), centroids, [], 0.0)
    # Equal pivots bound nothing, so each vector serves once.
    pivots = Pivots(np.unique(centroids, axis=0))
    table = stored(map_batches(whole, _with_pivot_distances(pivots), "vec_id long, vector array<int>, pivot_distances array<double>"), "pivot-distances")

    def totals() -> np.ndarray:
        parts = map_batches(table.select("vector", "pivot_distances"), _totals(centroids, pivots), "cluster long, component long, total long")
        out = np.zeros((len(centroids), width + 3), np.int64)
        for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():
            out[row["cluster"], row["component"] if row["component"] >= 0 else width - 1 - row["component"]] = row["total"]
        return out

    for _ in range(rounds):
        sums = totals()
        filled = sums[:, width] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, :width] // sums[filled, width:width + 1]
    sums = totals()
    labelled = map_batches(table, _labelled(centroids, pivots), "vec_id long, cluster int, distance long")
    return Clustering(labelled, centroids, sums[:, width + 1].tolist(), float(sums[0, -1] / (sums[:, width].sum() * len(centroids))))


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's cluster and squared distance, with the sums of distances and a checksum of the centroid."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    digests = [(i, inertia, sum(found.inertia), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
               for i, (centre, inertia) in enumerate(zip(found.centroids.tolist(), found.inertia, strict=True))]
    of_clusters = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(F.broadcast(of_clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
