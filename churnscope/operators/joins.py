"""Joins to a side with one row per key: broadcast only after a size check, hot keys spread over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.session import checkpoint_root

# Rows above which a side is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000
_SHARES = 32


def checked_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Store an aggregated side, count it, and mark it for broadcast only within ``limit`` rows.

    Joining per-group statistics back to their rows by shuffle would send
    every row of a group to one task; broadcasting avoids that, and the
    count proves the broadcast stays small however large the input grows.
    """
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return F.broadcast(kept) if kept.count() <= limit else kept


def attach(rows: DataFrame, side: DataFrame, on: Sequence[str], spread_by: Sequence[str] = (), how: str = "left",
           limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``rows`` to a ``side`` with one row per key, however many rows one key has.

    A side beyond ``limit`` rows is joined by shuffle.  Each key's rows are then
    dealt into shares by a hash of the columns ``spread_by``, and the side's row is
    repeated for every share, so a hot key keeps many tasks busy instead of one.
    Without ``spread_by``, which suits large sides, the side is shuffled once as it
    is, and adaptive execution splits partitions that a hot key makes too large.
    """
    checkpoint_root(rows.sparkSession)
    kept = side.checkpoint(eager=True)
    if kept.count() <= limit:
        return rows.join(F.broadcast(kept), list(on), how)
    # The hint keeps Spark from broadcasting a stored side whose size it takes for small.
    if not spread_by:
        return rows.join(kept.hint("merge"), list(on), how)
    share = F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(_SHARES)).cast("int")
    repeated = kept.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    return rows.withColumn("_share", share).join(repeated.hint("merge"), [*on, "_share"], how).drop("_share")
