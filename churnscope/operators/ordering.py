"""Ordered work without a single-task window.

A running total over a few large groups (two churn labels, a handful of
models) cannot use ``Window.partitionBy(group).orderBy(...)`` at scale: each
group would be sorted inside one task.  Instead the rows are range-partitioned
on (group, order keys), each range partition is totalled, the per-partition
offsets (one row per partition and group) are broadcast back, and the running
total is finished with a window inside each range partition.  Range
partitioning splits even one huge group across many tasks, and identical sort
keys never straddle two partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.session import checkpoint_root


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                 sum_cols: Sequence[str], prefix: str = "cum_",
                 num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``sum_cols`` within each group, in ``order``.

    ``order`` must be a total order within a group when the result has to be
    reproducible row by row; tied rows otherwise receive their totals in an
    arbitrary but consistent sequence.
    """
    group_cols = list(group_cols)
    n = _partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)
    # The partition id is stored with each row and the result checkpointed, so
    # both branches below (and any recomputation) see the same assignment; the
    # range bounds come from a sample and would otherwise be drawn again.
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(*group_cols, "_pid").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = (Window.partitionBy(*group_cols).orderBy("_pid")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *group_cols, "_pid",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
          for c in sum_cols])
    # One offset row per (group, range partition): at most the partition count
    # times the few groups this helper is meant for, so it is broadcast.
    joined = ranged.join(F.broadcast(offsets), [*group_cols, "_pid"], "inner")
    within = (Window.partitionBy(*group_cols, "_pid").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"{prefix}{c}")
          for c in sum_cols])
    return out


def global_rank(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``order``."""
    one = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_sums(one, group_cols, order, ["_one"], prefix="_cum",
                       num_partitions=num_partitions)
    return out.withColumn(rank_col, F.col("_cum_one") - 1).drop("_one", "_cum_one")
