"""Customer segmentation: k-means with restarts, cluster naming and PCA.

k-means runs all its restarts, and all numbers of clusters that are compared, in
one distributed pass per step over one persisted feature frame.  PCA needs
only the d x d covariance matrix, which one aggregation produces; its
eigenvectors are found on the Spark driver (d = 18) and applied back as
literal dot products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope import spec

START_ROWS = 4000
TASK_ROWS = 20_000  # fewer rows aren't worth a task of their own in an iterative fit
FEW_TASKS = 32
ROWS_PER_PARTITION = 500_000


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class KMeansFit:
    """Centroids at a fixed point and the sum of squared distances to them."""

    centers: np.ndarray
    inertia: float

    def transform(self, vectors: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
        """Add the number of the nearest centroid, ties to the smaller one."""
        centers = self.centers

        @F.pandas_udf("int")
        def nearest(x: pd.Series) -> pd.Series:
            return pd.Series(_squared(np.stack(x.to_numpy()), centers).argmin(axis=1) if len(x) else [], dtype="int32")
        return vectors.withColumn(out, nearest(vector_to_array(features)))


def _squared(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.maximum((x ** 2).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers ** 2).sum(axis=1), 0)


def _first_centers(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Rows of the sample, each drawn with a chance in proportion to its squared distance from those before."""
    centers = [sample[rng.integers(len(sample))]]
    nearest = np.full(len(sample), np.inf)
    while len(centers) < k:
        nearest = np.minimum(nearest, ((sample - centers[-1]) ** 2).sum(axis=1))
        total = nearest.sum()
        centers.append(sample[rng.choice(len(sample), p=nearest / total) if total else rng.integers(len(sample))])
    return np.array(centers)


def _first_rows(rows: DataFrame, wanted: int) -> np.ndarray:
    """The ``wanted`` first rows by ``place``, looked for among those below a bound that rises until it suffices.

    Without a bound, every task would send as many rows as are wanted in all.
    """
    wanted = min(wanted, n := rows.count())
    share = 2 * wanted / max(n, 1)
    while True:
        found = rows.where(F.col("place") < share * (1 << 32)).orderBy("place", "x").limit(wanted).collect()
        if len(found) == wanted:
            return np.array([r.x for r in found])
        share *= 4


def _assigned_sums(fits: list[np.ndarray]):
    """Each task's rows added up by the nearest centroid of every fit, all fits in one pass."""
    centers, starts = np.concatenate(fits), np.cumsum([0, *map(len, fits)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, checks = np.zeros((2, len(centers)), np.int64)
        spread, sums = np.zeros(len(centers)), np.zeros(centers.shape)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, centers.shape[1])
            place = batch.column("place").to_numpy()
            squared = _squared(x, centers)
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                best = squared[:, a:b].argmin(axis=1)
                own = np.zeros((len(x), b - a))
                own[np.arange(len(x)), best] = 1
                counts[a:b] += own.sum(axis=0).astype(np.int64)
                checks[a:b] += (place @ own).astype(np.int64)
                spread[a:b] += (squared[:, a:b] * own).sum(axis=0)
                sums[a:b] += own.T @ x
        yield pa.RecordBatch.from_pydict({"center": np.arange(len(centers)), "n": counts, "checked": checks, "spread": spread,
                                          "sums": list(sums)})
    return run


def fit_kmeans_sizes(vectors: DataFrame, sizes: Sequence[int], starts: int = 10, max_iter: int = 300,
                     seed: int = 42) -> list[KMeansFit]:
    """For each number of clusters in ``sizes``, the best of ``starts`` k-means fits by inertia (ties to the earliest).

    All fits share every scan of ``features``: a step assigns each row to the nearest
    centroid of every unfinished fit and adds the rows up.  Only sums by centroid
    come back.  A fit ends at a fixed point, when no cluster has changed (by its
    count and a checksum of its rows), or after ``max_iter`` steps.  First centroids
    are drawn from a sample of ``START_ROWS`` rows.  A centroid without rows stays.
    """
    array = vector_to_array("features")
    rows = right_sized(vectors.select(array.alias("x"), F.pmod(F.xxhash64(array), F.lit(1 << 32)).cast("double").alias("place")))
    partitions = rows.rdd.getNumPartitions()
    sample = _first_rows(rows, START_ROWS)
    jobs = [(k, start) for k in sizes for start in range(starts)]
    fits = {job: _first_centers(sample, job[0], np.random.default_rng([seed, *job])) for job in jobs}
    inertia, before, active = {}, {}, jobs
    totals = [F.sum("n"), F.sum(F.col("checked").cast("decimal(38,0)")), F.sum("spread"), F.array(*[F.sum(F.col("sums")[i]) for i in range(sample.shape[1])])]
    schema = "center long, n long, checked long, spread double, sums array<double>"
    for _ in range(max_iter):
        parts = rows.mapInArrow(_assigned_sums([fits[job] for job in active]), schema)
        # One row for each centroid, from each of a few tasks or from all together.
        found = [[0, 0, 0.0, np.zeros(sample.shape[1])] for job in active for _ in range(job[0])]
        for center, n, checked, spread, sums in (parts if partitions <= FEW_TASKS else parts.groupBy("center").agg(*totals)).collect():
            own = found[center]
            found[center] = [own[0] + n, own[1] + checked, own[2] + spread, own[3] + sums]
        going, at = [], 0
        for job in active:
            own = found[at:at + job[0]]
            at += job[0]
            inertia[job] = sum(r[2] for r in own)
            state = [r[:2] for r in own]
            if state != before.get(job):
                before[job] = state
                fits[job] = np.array([r[3] / r[0] if r[0] else old for r, old in zip(own, fits[job], strict=True)])
                going.append(job)
        active = going
        if not active:
            break
    rows.unpersist()
    best = [min(((k, start) for start in range(starts)), key=lambda job: (inertia[job], job)) for k in sizes]
    return [KMeansFit(fits[job], inertia[job]) for job in best]


def fit_kmeans(vectors: DataFrame, k: int, starts: int = 10, max_iter: int = 300, seed: int = 42) -> KMeansFit:
    """Best of ``starts`` k-means fits with ``k`` clusters; see ``fit_kmeans_sizes``."""
    return fit_kmeans_sizes(vectors, [k], starts, max_iter, seed)[0]


def renumber_by(assigned: DataFrame, by: str, prediction: str = "prediction",
                out: str = "cluster") -> tuple[DataFrame, dict[int, int]]:
    """Number clusters 0.. by descending mean of ``by`` (k rows reach the Spark driver)."""
    means = (assigned.groupBy(prediction).agg(F.avg(by).alias("_m")).collect())
    order = sorted(means, key=lambda r: (-(r["_m"] if r["_m"] is not None else float("-inf")), r[prediction]))
    mapping = {int(r[prediction]): i for i, r in enumerate(order)}
    m = F.create_map(*[x for a, b in mapping.items() for x in (F.lit(a), F.lit(b))])
    return assigned.withColumn(out, F.element_at(m, F.col(prediction)).cast("int")), mapping


def segment_names(cluster: str = "cluster"):
    names = F.array(*[F.lit(n) for n in spec.SEGMENT_NAMES])
    return F.when(F.col(cluster).between(0, len(spec.SEGMENT_NAMES) - 1),
                  F.element_at(names, F.col(cluster) + 1))


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def fitting_tasks(rows: int, cores: int) -> int:
    """Partitions of a training frame: as many as there are cores if the rows suffice, beyond that whole rounds of them."""
    if rows <= cores * ROWS_PER_PARTITION:
        return max(1, min(cores, -(-rows // TASK_ROWS)))
    return -(-rows // (cores * ROWS_PER_PARTITION)) * cores


def right_sized(df: DataFrame) -> DataFrame:
    """Persist a training frame with a partition count that follows its row count and the cores.

    Iterative fits run one or more jobs per iteration over every partition;
    a small frame spread over many partitions pays task overhead on each, and a
    larger one in few partitions leaves cores idle.
    """
    parts = fitting_tasks(df.count(), df.sparkSession.sparkContext.defaultParallelism)
    current = df.rdd.getNumPartitions()
    sized = df.coalesce(parts) if parts < current else df.repartition(parts)
    return persisted(sized)


# ---------------------------------------------------------------- PCA

def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Population covariance matrix and means of ``cols`` in one aggregation."""
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(F.col(c)).alias(f"s_{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"p_{i}_{j}"))
    row = df.agg(*aggs).first()
    n = int(row["_n"])
    s = np.array([row[f"s_{i}"] or 0.0 for i in range(d)])
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = row[f"p_{i}_{j}"] or 0.0
    mu = s / max(n, 1)
    cov = g / max(n, 1) - np.outer(mu, mu)
    return cov, mu, n


def principal_components(cov: np.ndarray, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Top-k unit eigenvectors (columns), each signed so its largest-magnitude loading is positive,
    and the explained-variance ratios."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    comps = vecs[:, :k].copy()
    for j in range(k):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    trace = float(np.trace(cov))
    ratios = np.clip(vals[:k] / trace, 0.0, 1.0) if trace > 0 else np.zeros(k)
    return comps, ratios


def project(df: DataFrame, cols: Sequence[str], comps: np.ndarray, mu: np.ndarray,
            names: Sequence[str] = ("pc1", "pc2")) -> DataFrame:
    """Dot products of centred rows with the components, as JVM expressions."""
    exprs = {}
    for j, name in enumerate(names):
        total = None
        for i, c in enumerate(cols):
            term = (F.col(c) - F.lit(float(mu[i]))) * F.lit(float(comps[i, j]))
            total = term if total is None else total + term
        exprs[name] = total
    return df.withColumns(exprs)
