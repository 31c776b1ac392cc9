"""Exploration operators: the tables behind dashboard charts.

Breakdowns over several dimensions unpivot each row into (dimension, value)
pairs and aggregate once, so one scan and one shuffle serve every dimension.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import safe_ratio
from churnscope.operators.joins import checked_small
from churnscope.operators.quantiles import exact_quantiles


def _pairs(dims: Sequence[str], as_text: bool = True) -> Column:
    return F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"),
                 (F.col(f"`{d}`").cast("string") if as_text else F.col(f"`{d}`")).alias("value"))
        for d in dims]))


def kpi_summary(df: DataFrame, label_text: str = "Churn") -> DataFrame:
    """Customers, share with label exactly 'Yes' (others count as stayed), mean tenure and monthly charge."""
    return df.agg(
        F.count(F.lit(1)).alias("customers"),
        safe_ratio(F.count_if(F.col(label_text) == "Yes"), F.count(F.lit(1)), None).alias("churn_rate"),
        F.avg(F.col("tenure").cast("double")).alias("mean_tenure"),
        F.avg(F.col("MonthlyCharges").cast("double")).alias("mean_monthly"),
    )


def value_shares(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Count, share of non-null rows and rank (largest first, ties by value) per dimension value."""
    long = df.select(_pairs(dims).alias("_p")).select("_p.*").where(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    # The aggregated table has one row per distinct value: small windows.
    per_dim = Window.partitionBy("dimension")
    ranked = Window.partitionBy("dimension").orderBy(F.desc("rows"), F.asc("value"))
    return counts.select(
        "dimension", "value", "rows",
        (F.col("rows") / F.sum("rows").over(per_dim)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


def label_rate_by(df: DataFrame, dims: Sequence[str], label: str = "label") -> DataFrame:
    """Customers, positives and positive rate per (dimension, non-null value) in one pass.

    Rows with a null label are left out.
    """
    long = (df.where(F.col(label).isNotNull())
            .select(F.col(label).alias("_y"), _pairs(dims).alias("_p"))
            .select("_y", "_p.*").where(F.col("value").isNotNull()))
    return (long.groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("_y").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def category_label_counts(df: DataFrame, dims: Sequence[str], label_text: str = "Churn") -> DataFrame:
    """Rows per (dimension, non-null value, non-null label text)."""
    long = (df.where(F.col(label_text).isNotNull())
            .select(F.col(label_text).alias(label_text), _pairs(dims).alias("_p"))
            .select("_p.*", label_text).where(F.col("value").isNotNull()))
    return (long.groupBy("dimension", "value", label_text)
            .agg(F.count(F.lit(1)).alias("rows")))


def _measures_long(df: DataFrame, measures: Sequence[str], group: str) -> DataFrame:
    return (df.select(F.col(group), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").cast("double").alias("v"))
        for m in measures])).alias("_m"))
        .select("_m.measure", group, "_m.v")
        .where(F.col("v").isNotNull()))


def box_stats(df: DataFrame, measures: Sequence[str], group: str, k: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts per (measure, group).

    Quartiles interpolate linearly; whiskers are the furthest values inside
    the fences.  The per-group quartiles (a few rows, size-checked) are
    broadcast back for the second pass.
    """
    long = _measures_long(df, measures, group)
    q = (exact_quantiles(long, ["measure", group], "v", [0.25, 0.5, 0.75])
         .select("measure", group, "n", F.col("quantiles")[0].alias("q1"),
                 F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3")))
    q = q.withColumn("_lo", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    # One row per measure and group value, broadcast after a size check.
    q = checked_small(q)
    stats = (long.join(q.select("measure", group, "_lo", "_hi"), ["measure", group])
             .groupBy("measure", group)
             .agg(F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
                  F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
                  F.count_if(~inside).alias("outliers")))
    return (q.join(stats, ["measure", group])
            .select("measure", group, F.col("n").cast("long"), "q1", "median", "q3",
                    "whisker_low", "whisker_high", F.col("outliers").cast("long")))


def histogram(df: DataFrame, measures: Sequence[str], group: str, bins: int = 30) -> DataFrame:
    """Equal-width bins per (measure, group) between the group's min and max.

    Bin b holds edge[b-1] <= v < edge[b] with edge[i] = lo + i (hi - lo) / bins;
    the last bin also holds hi.  All bins are returned, empty ones with 0.
    """
    long = _measures_long(df, measures, group)
    rng = (long.groupBy("measure", group).agg(F.min("v").alias("_mn"), F.max("v").alias("_mx"))
           .select("measure", group,
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
                   F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi")))

    def edge(i: Column) -> Column:
        return F.col("lo") + i.cast("double") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    guess = F.least(F.greatest(
        F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(bins))) + 1,
        F.lit(1)), F.lit(bins)).cast("int")
    # Correct the arithmetic guess against the exact edges.
    b = (F.when((F.col("_g") > 1) & (F.col("v") < edge(F.col("_g") - 1)), F.col("_g") - 1)
         .when((F.col("_g") < bins) & (F.col("v") >= edge(F.col("_g"))), F.col("_g") + 1)
         .otherwise(F.col("_g")))
    # One row per measure and group value, broadcast after a size check.
    rng = checked_small(rng)
    counted = (long.join(rng, ["measure", group])
               .withColumn("_g", guess).withColumn("bin", b)
               .groupBy("measure", group, "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = rng.select("measure", group, "lo", "hi",
                      F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counted, ["measure", group, "bin"], "left")
            .select("measure", group, F.col("bin").cast("int"),
                    edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def kernel_density(df: DataFrame, measures: Sequence[str], group: str,
                   points: int = 200, reach: float = 3.0) -> DataFrame:
    """Gaussian kernel density per (measure, group) on an evenly spaced grid.

    Bandwidth h = s n^(-1/5) (Scott's rule, s the sample deviation); the grid
    runs from min - reach h to max + reach h.  Values are first counted per
    distinct value, so the grid work grows with distinct values, not rows.
    """
    long = _measures_long(df, measures, group)
    params = (long.groupBy("measure", group)
              .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"),
                   F.min("v").alias("_mn"), F.max("v").alias("_mx"))
              .where((F.col("_n") >= 2) & (F.col("_s") > 0))
              .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
              .withColumn("_lo", F.col("_mn") - F.lit(reach) * F.col("_h"))
              .withColumn("_hi", F.col("_mx") + F.lit(reach) * F.col("_h")))
    distinct = long.groupBy("measure", group, "v").agg(F.count(F.lit(1)).alias("_c"))
    x = F.col("_lo") + (F.col("point") - 1).cast("double") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    z = (F.col("x") - F.col("v")) / F.col("_h")
    # One parameter row per measure and group value, broadcast after a size check.
    contrib = (distinct.join(checked_small(params), ["measure", group])
               .select("measure", group, "v", "_c", "_n", "_h",
                       F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"), "_lo", "_hi")
               .withColumn("x", x)
               .groupBy("measure", group, "point", "x", "_n", "_h")
               .agg(F.sum(F.col("_c") * F.exp(-(z * z) / 2.0)).alias("_k")))
    return contrib.select(
        "measure", group, F.col("point").cast("int"), "x",
        (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair over pairwise-complete rows.

    Null when either column is constant on those rows or fewer than two rows
    remain (no divide-by-zero error).
    """
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            xa, xb = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            va, vb = F.when(both, xa), F.when(both, xb)
            aggs += [F.covar_pop(va, vb).alias(f"c_{i}_{j}"), F.var_pop(va).alias(f"va_{i}_{j}"),
                     F.var_pop(vb).alias(f"vb_{i}_{j}"), F.count(va).alias(f"n_{i}_{j}")]
    wide = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            p, q = (i, j) if i <= j else (j, i)
            ok = (F.col(f"n_{p}_{q}") >= 2) & (F.col(f"va_{p}_{q}") > 0) & (F.col(f"vb_{p}_{q}") > 0)
            r = F.when(ok, F.col(f"c_{p}_{q}") / F.sqrt(F.col(f"va_{p}_{q}") * F.col(f"vb_{p}_{q}")))
            if i == j:
                r = F.when(ok, F.lit(1.0))
            cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  r.alias("correlation")))
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
