"""Centroid clustering of integer vectors with Ptolemaic pivots.

Ptolemy's inequality bounds the distance of a vector to a centroid from below by
the distances of both to two pivots.  The first centroids serve as pivots for the
whole run, so each vector's distances to them are computed once and stored, and
the bounds stay sharp while centroids move little.  A centroid is only compared
exactly, in whole numbers, where its bound doesn't rule it out.

Vectors never move: a round reads the stored table and adds up each task's
vectors by cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.session import work_dir
from churnscope.sources.tables import read_table

COMPONENT_LIMIT = 1 << 27  # squared distances of 64 such components still fit into 63 bits
PIVOTS = 16
_ROUNDING = 2.0 ** -48  # more than the relative error of any bound
_STORED = "vec_id long, vector array<int>, to_pivots array<double>"


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of two whole-number arrays."""
    difference = x - y
    return np.einsum("ij,ij->i", difference, difference)


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1).astype(float))


@dataclass
class Clusters:
    """Centroids, and the pivots that bound distances to them."""

    centroids: np.ndarray
    pivots: np.ndarray

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """For each row's distances to the pivots, no more than its distance to each centroid."""
        between = pivot_distances(self.centroids, self.pivots)
        apart = pivot_distances(self.pivots, self.pivots)
        out = np.zeros((len(to_pivots), len(self.centroids)))
        for p in range(0, len(self.pivots) - 1, 2):
            if apart[p, p + 1]:
                one = to_pivots[:, p, None] * between[:, p + 1]
                other = to_pivots[:, p + 1, None] * between[:, p]
                np.maximum(out, (np.abs(one - other) - _ROUNDING * (one + other)) / apart[p, p + 1], out=out)
        return out

    def nearest(self, x: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each row's nearest centroid (ties to the smaller number), its squared distance, and how many were compared."""
        bounds = self.lower_bounds(to_pivots)
        best = bounds.argmin(axis=1)
        distance, compared = squared_distances(x, self.centroids[best]), len(x)
        bounds = bounds ** 2 * (1 - _ROUNDING)
        for number, centroid in enumerate(self.centroids):
            at = np.flatnonzero((bounds[:, number] <= distance) & (best != number))
            exact = squared_distances(x[at], centroid)
            nearer = (exact < distance[at]) | ((exact == distance[at]) & (number < best[at]))
            best[at[nearer]], distance[at[nearer]] = number, exact[nearer]
            compared += len(at)
        return best, distance, compared


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("vector", "to_pivots"))


def _with_pivots(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                                                  "to_pivots": list(pivot_distances(x, pivots))})
    return run


def _sums(clusters: Clusters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(clusters.centroids.shape, np.int64)
        counts = np.zeros(len(total), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, to_pivots = _arrays(batch)
                x = x.astype(np.int64)
                best, *_ = clusters.nearest(x, to_pivots)
                counts += np.bincount(best, minlength=len(total))
                for number in np.unique(best):
                    total[number] += x[best == number].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(total)), "n": counts, "total": list(total)})
    return run


def _assigned(clusters: Clusters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, to_pivots = _arrays(batch)
                best, distance, _ = clusters.nearest(x.astype(np.int64), to_pivots)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "cluster": best.astype(np.int32),
                                                  "distance": distance})
    return run


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector) with each component x of ``embedding`` turned into floor(scale * x).

    Vectors of another length take no part, nor do those with null or non-finite
    components or with ones too large for exact distances.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < COMPONENT_LIMIT / scale))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return (vectors.where((F.size("embedding") == dimensions) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster whole-number vectors (vec_id, vector), all of one length, around at most ``k`` centroids.

    Starts from the vectors whose ids have the smallest hashes.  In each round,
    every vector goes to the nearest centroid and each centroid to the rounded-down
    mean of its vectors; one without vectors stays.  Returns (vec_id, cluster,
    distance), distances squared, and the final centroids.  Repeated rows count
    each.  Vectors without an id are clustered, but none starts a cluster.  An
    empty table, or one without ids, gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(order, "vector").limit(k).select("vector").collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, 0), np.int64)
    centroids = np.array([r.vector for r in first], np.int64)
    pivots = centroids[:PIVOTS].copy()
    folder = work_dir(spark, "centroids")
    vectors.mapInArrow(_with_pivots(pivots), _STORED).write.parquet(f"{folder}/vectors")
    stored = spark.read.schema(_STORED).parquet(f"{folder}/vectors")
    columns = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    for _ in range(rounds):
        parts = stored.mapInArrow(_sums(Clusters(centroids, pivots)), "cluster long, n long, total array<long>")
        # One row for each cluster.
        for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *columns).collect():
            if n:
                centroids[cluster] = [int(t) // n for t in total]
    assigned = stored.mapInArrow(_assigned(Clusters(centroids, pivots)), "vec_id long, cluster int, distance long")
    assigned.write.parquet(f"{folder}/assigned")
    return spark.read.schema(assigned.schema).parquet(f"{folder}/assigned"), centroids


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters, with the spread of each cluster and of all."""
    assigned, centroids = cluster_vectors(whole_vectors(read_table(spark, base, "embeddings"), 64, 64))
    spread = {r.cluster: r.spread for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def of_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return assigned.select("vec_id", "cluster", "distance",
                           of_cluster([spread.get(i, 0) for i in range(len(centroids))], "long").alias("cluster_inertia"),
                           F.lit(sum(spread.values())).cast("long").alias("inertia"),
                           of_cluster(digests, "string").alias("centroid_sha256"))
