"""Contiguous shards of nearly equal size that never separate equal texts.

Texts are ordered by hash and summed in ``BUCKETS`` hash ranges.  A bucket is
the atomic group: equal texts always share one, and their number is fixed
however many documents there are.  The smallest feasible shard capacity over the
ordered buckets is found by binary search with a greedy check.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.ordering import global_rank
from churnscope.session import checkpoint_root
from churnscope.sources.tables import read_table

BUCKETS = 1 << 18


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard, so that the largest shard is as small as it can be.

    ``sizes`` are those of the ordered groups.  Among the cuts that keep within
    the smallest feasible capacity, each shard takes the one nearest to an equal
    part of what is left, so one very large group doesn't leave other shards empty.
    """
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    groups = len(sizes)

    def furthest(at: int, capacity: int) -> int:
        return int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = furthest(at, capacity)
        return at == groups

    low, high = int(max(sizes, default=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    earliest = [groups]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, "left")))
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        at = cuts[-1]
        want = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = int(np.searchsorted(ends, want))
        near -= near > at and want - ends[near - 1] < ends[min(near, groups)] - want
        cuts.append(int(np.clip(near, max(at, earliest[left]), furthest(at, low))))
    return np.array(cuts)


def contiguous_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place each document (doc_id, text) in a shard: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the number of UTF-8 bytes plus one.  Equal texts share a shard,
    and a null text counts as an empty one.  ``slot`` numbers the documents of a
    shard from 0 without gaps, by text hash and then doc_id; many copies of one
    text are numbered by several tasks.  Null and repeated doc_ids are kept as
    they are.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket")).checkpoint()
    totals = rows.groupBy("bucket").agg(F.sum("size").alias("size")).toPandas().sort_values("bucket")
    cuts = cut_points(totals["size"].to_numpy(np.int64), shards)
    # A shard starts at the bucket of its first group; a shard without groups starts past all buckets.
    firsts = [int(totals["bucket"].iloc[c]) if c < len(totals) else BUCKETS for c in cuts]
    shard = sum((F.when(F.col("bucket") >= b, 1).otherwise(0) for b in firsts[1:]), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    ranked = global_rank(placed, ["shard"], [F.col("bucket"), F.col("text_crc32"), F.col("doc_id")], "slot")
    return ranked.select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    placed = contiguous_shards(read_table(spark, base, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
