"""Mix document sources to target weights, as whole blocks dealt over output shards.

Each source is cut into blocks by document hash.  The blocks that bring a source
to its target are chosen exactly; a binary tree of multivariate hypergeometric
draws then splits their number among the output shards, so every shard holds a
random, proportional share of each source.  Only block sizes (at most ``BLOCKS``
per source) reach the Spark driver.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.sources.tables import read_table

BLOCKS = 1024
MOST_REPEATS = 3
_PLAN = "source string, block int, source_size long, target double, shards array<int>"


def target_sizes(sizes: list[int], weights: list[int]) -> list[float]:
    """Share the total size by weight; what exceeds ``MOST_REPEATS`` times a source goes to the others."""
    targets = [0.0] * len(sizes)
    free = [i for i, n in enumerate(sizes) if n]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > MOST_REPEATS * sizes[i]]
        for i in full or free:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        free = [i for i in free if i not in full] if full else []
    return targets


def chosen_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Block numbers whose sizes add up to about ``target``, in random order, whole passes first."""
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, int)
    passes = min(int(target // total), MOST_REPEATS)
    picked = [rng.permutation(len(sizes)) for _ in range(passes)]
    left = target - passes * total
    if passes < MOST_REPEATS:
        last, over = [], None
        for i in rng.permutation(len(sizes)):
            if sizes[i] <= left:
                last.append(i)
                left -= sizes[i]
            elif over is None or sizes[i] < sizes[over]:
                over = i
        if over is not None and sizes[over] - left < left:
            last.append(over)
        picked.append(np.array(last, int))
    return np.concatenate(picked)


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: one row per shard, columns as in ``counts``."""
    if shards == 1:
        return counts[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(counts, int(counts.sum()) * left // shards)
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(counts - drawn, shards - left, rng)])


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", words.cast("long").alias("size"), _block(seed).alias("block"))


def _block(seed: int):
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")


def mixing_plan(sized: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """For each source and block, the output shards that take it: (source, block, source_size, target, shards).

    Sources weigh 1, 2, 3, repeating in code-point order, null last.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source", "block").agg(F.sum("size").alias("size")).collect()
    sources = sorted({r.source for r in totals}, key=lambda s: (s is None, s or ""))
    blocks = {s: {} for s in sources}
    for r in totals:
        blocks[r.source][r.block] = r.size
    blocks = {s: dict(sorted(b.items())) for s, b in blocks.items()}
    sizes = [sum(blocks[s].values()) for s in sources]
    targets = target_sizes(sizes, [1 + i % 3 for i in range(len(sources))])
    order = [chosen_blocks(np.array(list(blocks[s].values())), t, np.random.default_rng([seed, zlib.crc32(repr(s).encode())]))
             for s, t in zip(sources, targets, strict=True)]
    quotas = split_quotas(np.array([len(o) for o in order], np.int64), shards, np.random.default_rng(seed)) if sources else []
    rows = []
    for k, (source, size, target) in enumerate(zip(sources, sizes, targets, strict=True)):
        takers = {b: [] for b in blocks[source]}
        numbers = list(takers)
        for block, shard in zip(order[k], np.repeat(np.arange(shards), quotas[:, k]), strict=True):
            takers[numbers[block]].append(int(shard))
        rows += [(source, b, size, target, t) for b, t in takers.items()]
    return spark.createDataFrame(rows, _PLAN)


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    # At most BLOCKS rows for each source.
    plan = F.broadcast(plan.withColumnsRenamed({"source": "_source", "block": "_block"}))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))


def mixture(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """The mixed documents with all their columns, repeated as often as the mix takes them.

    Every output shard fills as many partitions as any other, one shard after the
    next, so its rows are written to files of their own.  They stand in random
    order within each partition.  A text's size is its
    number of words; null and empty texts have none and come with their block.
    Equal seeds give equal mixes.  A table without words gives an empty mix.
    """
    plan = mixing_plan(_sized(docs, seed), shards, seed)
    names = [f"_doc_{i}" for i in range(len(docs.columns))]
    keys = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "doc_id", "source",
                       _block(seed).alias("block"))
    taken = _with_plan(keys, plan).select("_doc", "doc_id", F.posexplode("shards").alias("_nth", "_shard"))
    order = F.xxhash64("doc_id", "_nth", F.lit(seed + 1))
    pieces = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    place = F.col("_shard") * pieces + F.pmod("_order", F.lit(pieces))
    mixed = taken.withColumn("_order", order).repartitionById(shards * pieces, place.cast("int")).sortWithinPartitions("_order")
    return mixed.select(*[F.col("_doc")[c].alias(n) for c, n in zip(docs.columns, names, strict=True)]).toDF(*docs.columns)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    sized = _sized(read_table(spark, base, "documents"), 1)
    plan = mixing_plan(sized)
    return _with_plan(sized, plan).select("doc_id", "size", "source_size", "target",
                                          (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents mixed to their sources' target weights."""
    return mixture(docs)
