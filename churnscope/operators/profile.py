"""Profiling and data-quality operators over any table.

Each runs as one or two aggregation passes with map-side partial aggregates;
only per-column statistics (a few numbers per column) ever reach the Spark
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[tuple[str, int]]:
    """(name, 1-based position) of numeric-typed columns, as type-based selection picks them."""
    return [(f.name, i + 1) for i, f in enumerate(df.schema.fields)
            if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_column_list(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    schema = "column_name string, position int"
    return spark.createDataFrame(numeric_columns(df), schema)


def _long_form(wide: DataFrame, names: Sequence[str], value_type: str,
               name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Turn one wide row of per-column values into (name, value) rows."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").cast(value_type).alias(value_col))
        for n in names])).alias("_kv")).select("_kv.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type name, non-null count and the table's row count."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    types = [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)]
    meta = df.sparkSession.createDataFrame(types, "column_name string, position int, data_type string")
    counts = wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("non_null"))
        for c in cols])).alias("_kv")).select("_kv.*", "rows")
    return (meta.join(F.broadcast(counts), "column_name")
            .select("column_name", "position", "data_type", "non_null", "rows"))


def missingness(df: DataFrame) -> DataFrame:
    """Null count and share of rows per column (blank text is not missing)."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"`{c}`").cast("long").alias("missing"),
                 F.coalesce(F.try_divide(F.col(f"`{c}`").cast("double"), F.col("_rows")),
                            F.lit(0.0)).alias("missing_share"))
        for c in cols])).alias("_kv")).select("_kv.*")


def top_missing(df: DataFrame, k: int = 3) -> DataFrame:
    """The k columns with the highest missing share, ties by name."""
    m = missingness(df)
    w = Window.orderBy(F.desc("missing_share"), F.asc("column_name"))
    # One row per column: the ordered window runs over a table of column count size.
    return (m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "column_name", "missing_share"))


def duplicate_row_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows minus distinct rows, comparing ``subset`` (all columns by default); null equals null."""
    cols = list(subset or df.columns)
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in cols]).count()
    return grouped.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long")
                       .alias("duplicate_rows"))


def quartile_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                    approx_accuracy: int | None = None) -> DataFrame:
    """q1, q3, IQR and k-IQR fences per column over non-null values; a column without any gets nulls.

    Exact quartiles interpolate linearly between order statistics.  Pass
    ``approx_accuracy`` to read them from a mergeable quantile sketch instead,
    which takes one scan and no sort.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("x"))
                                 for c in columns]))
    long = df.select(values.alias("_kv")).select("_kv.*")
    if approx_accuracy:
        found = long.groupBy("column_name").agg(
            F.percentile_approx("x", F.array(F.lit(0.25), F.lit(0.75)), approx_accuracy).alias("quantiles"))
    else:
        found = exact_quantiles(long, ["column_name"], "x", [0.25, 0.75])
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    # One row per column on both sides.
    rows = (names.join(F.broadcast(found), "column_name", "left")
            .select("column_name", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    return rows.select("column_name", "q1", "q3", iqr.alias("iqr"),
                       (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                       (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def collect_fences(fences: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Bring the per-column fences (two numbers per column) to the Spark driver."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in fences.collect()}


def outside_fences(c: str, lower: float | None, upper: float | None):
    x = F.col(f"`{c}`")
    if lower is None or upper is None:
        return F.lit(False)
    return x.isNotNull() & ((x < F.lit(lower)) | (x > F.lit(upper)))


def outlier_counts(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Rows strictly outside the k-IQR fences, per column."""
    fences = collect_fences(quartile_fences(df, columns, k))
    wide = df.agg(*[F.count_if(outside_fences(c, *fences[c])).alias(c) for c in columns])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("outliers"))
        for c in columns])).alias("_kv")).select("_kv.*")


def outlier_rows(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``column`` lies strictly outside its k-IQR fences; nulls never kept."""
    lower, upper = collect_fences(quartile_fences(df, [column], k))[column]
    return df.where(outside_fences(column, lower, upper))


def quality_audit(df: DataFrame, outlier_columns: Sequence[str]) -> DataFrame:
    """Missing shares, duplicate rows and outlier counts as one long report."""
    miss = missingness(df).select(F.lit("missing_share").alias("check"), "column_name",
                                  F.col("missing_share").alias("value"))
    dup = duplicate_row_count(df).select(F.lit("duplicate_rows").alias("check"),
                                         F.lit(None).cast("string").alias("column_name"),
                                         F.col("duplicate_rows").cast("double").alias("value"))
    out = outlier_counts(df, outlier_columns).select(F.lit("outliers").alias("check"), "column_name",
                                                     F.col("outliers").cast("double").alias("value"))
    return miss.unionByName(dup).unionByName(out)


def gram_matrix(df: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, int]:
    """X'X over rows where every column is non-null, and that row count."""
    complete = df.where(F.lit(True) if not columns else
                        F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns)))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j >= i:
                aggs.append(F.sum(F.col(f"`{a}`").cast("double") * F.col(f"`{b}`").cast("double"))
                            .alias(f"g_{i}_{j}"))
    row = complete.agg(*aggs).first()
    d = len(columns)
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = 0.0 if v is None else v
    return g, int(row["_n"])


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Uncentred VIF: G_ii * inv(G)_ii with G = X'X (no intercept); null when G is singular."""
    g, n = gram_matrix(df, columns)
    vifs: list[float | None]
    if n == 0 or abs(np.linalg.det(g)) <= 1e-12 * max(1.0, float(np.abs(g).max()) ** len(columns)):
        vifs = [None] * len(columns)
    else:
        inv = np.linalg.inv(g)
        vifs = [float(g[i, i] * inv[i, i]) for i in range(len(columns))]
    return df.sparkSession.createDataFrame(list(zip(columns, vifs)), "feature string, vif double")
