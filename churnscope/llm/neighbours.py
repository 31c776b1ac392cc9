"""Nearest vectors by inner product, found through randomly rotated one-bit codes.

A vector's direction is rotated at random into ``CODE_FACTOR`` times its
dimensions and only the signs are kept.  Together with the vector's length and
how well the signs fit it, they give an estimate of any inner product and a
bound for its error.  Only vectors whose bound reaches the best exact products
so far are compared exactly.

Vectors and queries meet in blocks of bounded size, so no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.sources.tables import read_table

CODE_FACTOR = 4
VECTOR_BLOCK, QUERY_BLOCK = 8192, 4096
DEVIATIONS = 3.0
_QUERIES_AT_ONCE = 128
_FOUND = "query_id long, vec_id long, score double"


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """Random orthonormal rows that take a vector into the code's dimensions."""
    size = CODE_FACTOR * dimensions
    square, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return square[:dimensions].astype(np.float32)


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors that are not null or zero, without null or non-finite components."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & good & F.exists("embedding", lambda x: x != 0))


def encode(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Add each vector's packed signs, its length and how well the signs fit it."""
    turn = rotation(dimensions)

    @F.pandas_udf("code binary, norm double, fit double")
    def codes(embeddings: pd.Series) -> pd.DataFrame:
        x = np.stack(embeddings.to_numpy()).astype(np.float64)
        norm = np.linalg.norm(x, axis=1)
        turned = (x / norm[:, None]) @ turn
        fit = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
        return pd.DataFrame({"code": [row.tobytes() for row in np.packbits(turned > 0, axis=1)], "norm": norm, "fit": fit})
    return vectors.withColumn("c", codes("embedding")).select("vec_id", "embedding", "c.*")


def _search(k: int, dimensions: int):
    turn = rotation(dimensions)

    def block(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if not len(vectors) or not len(queries):
            return out[0]
        ids = vectors["vec_id"].to_numpy()
        exact = np.stack(vectors["embedding"].to_numpy()).astype(np.float64)
        bits = np.unpackbits(np.frombuffer(b"".join(vectors["code"]), np.uint8).reshape(len(ids), -1), axis=1)
        norm, fit = vectors["norm"].to_numpy(), vectors["fit"].to_numpy()
        size = bits.shape[1]
        signs = ((2.0 * bits - 1) * (norm / fit / np.sqrt(size))[:, None]).astype(np.float32)
        error = (DEVIATIONS * norm * np.sqrt(np.maximum(1 - fit ** 2, 0)) / fit / np.sqrt(size - 1)).astype(np.float32)
        for at in range(0, len(queries), _QUERIES_AT_ONCE):
            part = queries.iloc[at:at + _QUERIES_AT_ONCE]
            wanted = np.stack(part["embedding"].to_numpy()).astype(np.float64)
            guesses = (wanted @ turn).astype(np.float32) @ signs.T
            for query_id, query, guess in zip(part["vec_id"], wanted, guesses, strict=True):
                guess[ids == query_id] = -np.inf
                first = np.argpartition(-guess, min(2 * k, len(ids) - 1))[:2 * k]
                known = np.sort((exact[first] * query).sum(axis=1)[ids[first] != query_id])[::-1]
                least = known[k - 1] if len(known) >= k else -np.inf
                near = np.flatnonzero((guess + error * np.linalg.norm(query) >= least - 1e-6) & (ids != query_id))
                near = np.union1d(near, first[ids[first] != query_id])
                scores = (exact[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out)
    return block


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both tables have (vec_id, embedding).  A query's own vec_id is no candidate.
    Scores are exact, in double precision, and ties go to the smaller vec_id.  A
    query with fewer candidates gets them all.  Vectors that are null, zero or
    hold null or non-finite components take no part, nor do those of another
    length than most.  Other columns are not read.
    """
    vectors, queries = (_usable(t.select(F.col("vec_id").cast("long"), "embedding")) for t in (vectors, queries))
    lengths = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same = F.size("embedding") == lengths["size"]
    vectors, queries = encode(vectors.where(same), lengths["size"]), queries.where(same)
    vector_blocks = -(-lengths["count"] // VECTOR_BLOCK)
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("v", block(vector_blocks).cast("int")).withColumn("q", every(query_blocks))
    right = queries.withColumn("q", block(query_blocks).cast("int")).withColumn("v", every(vector_blocks))
    found = left.groupBy("v", "q").cogroup(right.groupBy("v", "q")).applyInPandas(_search(k, lengths["size"]), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, base, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
