"""Exact quantiles of large groups, found by counting equal values and adding up the counts in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.operators.ordering import running_sums


def _between(low: Column, high: Column, part: Column) -> Column:
    return F.when(low == high, low).otherwise(low * (1 - part) + high * part)


def exact_quantiles(rows: DataFrame, groups: Sequence[str], value: str, fractions: Sequence[float]) -> DataFrame:
    """Quantiles of ``value`` (double) per group: (groups, n, quantiles), interpolated linearly.

    Equal values are counted before they are shuffled, and the counts are sorted
    over all tasks.  So memory per task follows neither the rows of a group nor
    its distinct values.  Rows with a null value or a null group are left out.
    """
    groups = list(groups)
    counts = rows.dropna(subset=[*groups, value]).groupBy(*groups, value).agg(F.count("*").alias("_n"))
    upto = running_sums(counts, groups, [F.col(value)], ["_n"], prefix="_upto")
    # One row per group, found with partial sums in every task.
    totals = upto.groupBy(*groups).agg(F.sum("_n").alias("n"))
    placed = upto.join(F.broadcast(totals), groups)

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < F.col("_upto_n")) & (position >= F.col("_upto_n") - F.col("_n")), F.col(value)))

    places = [(F.col("n") - 1) * F.lit(float(f)) for f in fractions]
    found = placed.groupBy(*groups, "n").agg(*[
        column for i, place in enumerate(places)
        for column in (value_at(F.floor(place)).alias(f"_low{i}"), value_at(F.ceil(place)).alias(f"_high{i}"))])
    return found.select(*groups, "n", F.array(*[
        _between(F.col(f"_low{i}"), F.col(f"_high{i}"), place - F.floor(place)) for i, place in enumerate(places)]).alias("quantiles"))
