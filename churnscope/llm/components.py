"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import checkpoint_root


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of the links (a, b) to the smallest node reachable from it: (node, root).

    Alternates two star steps until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest neighbour it
    knows.  The links never grow in number, a long chain halves each time, and
    a node with very many links is handled by partial minima and a join that
    can be split.  Self links and repeated links are ignored.  Each round is
    checkpointed, so lost executors never replay the whole history.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    seen = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).withColumn("low", F.least("a", "low"))
        larger = (both.where("b > a").join(low, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest(larger)
        smaller = larger.join(low, "a")
        edges = (smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b")))
                 .where("a > b").distinct().checkpoint())
        state = _state(edges)
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
