"""Clusters against plain k-means in whole numbers, and bounds against true distances."""

from __future__ import annotations

import hashlib

import numpy as np

from churnscope.llm import centroids as C

VECTORS = "vec_id long, embedding array<float>, cluster string, distance double"


def brute_force(vectors: dict[int, np.ndarray], k: int, rounds: int):
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.int64)
    start = sorted(ids, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i].astype(np.int64) for i in start]

    def assign():
        distances = np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        best, _ = assign()
        centroids = [x[best == n].sum(axis=0) // (best == n).sum() if (best == n).any() else c for n, c in enumerate(centroids)]
    best, distance = assign()
    return {(i, int(b), int(d)) for i, b, d in zip(ids, best, distance, strict=True)}, np.array(centroids)


def test_clusters_match_plain_kmeans(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8))
    x = (centres[rng.integers(0, 5, 400)] + 0.3 * rng.normal(size=(400, 8))).astype(np.float32)
    x[50:90] = x[50]  # repeated vectors, so that some first centroids and pivots are equal
    rows = [(i, v.tolist(), "clash", None) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.5] * 7), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (905, [3e38] * 8)]
    table = spark.createDataFrame(rows + [(*o, None, None) for o in odd], VECTORS).repartition(5)
    whole = {i: np.floor(64 * v.astype(float)).astype(np.int64) for i, v in enumerate(x)}
    for k, rounds in ((16, 3), (3, 1), (1, 2)):
        assigned, centroids = C.cluster_vectors(C.whole_vectors(table, 8, 64), k, rounds)
        expected, final = brute_force(whole, k, rounds)
        assert {tuple(r) for r in assigned.collect()} == expected
        assert (centroids == final).all()


def test_few_vectors_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", 0.0), (1, [1.0, 2.0], "", 0.0), (None, [1.0, 2.5], "", 0.0)], VECTORS)
    assigned, centroids = C.cluster_vectors(C.whole_vectors(table, 2, 64))
    assert len(centroids) == 2 and assigned.count() == 3
    assigned, centroids = C.cluster_vectors(C.whole_vectors(table.limit(0), 2, 64))
    assert assigned.count() == 0 and len(centroids) == 0


def test_bounds_never_exceed_distances_and_spare_comparisons():
    rng = np.random.default_rng(6)
    for scale in (3, 1 << 26):
        centres = rng.normal(size=(16, 64))
        x = np.floor(scale * (centres[rng.integers(0, 16, 2000)] + 0.1 * rng.normal(size=(2000, 64)))).astype(np.int64)
        pivots = np.floor(scale * centres).astype(np.int64)
        clusters = C.Clusters(pivots + rng.integers(-1, 2, pivots.shape), pivots)
        to_pivots = C.pivot_distances(x, pivots)
        true = np.stack([C.squared_distances(x, c) for c in clusters.centroids], axis=1)
        assert (np.maximum(clusters.lower_bounds(to_pivots), 0) ** 2 <= true).all()
        best, distance, compared = clusters.nearest(x, to_pivots)
        assert (best == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()
        assert compared < 0.3 * true.size
