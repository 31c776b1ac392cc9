"""Feature building: encoders, bins, scalers, target encoding and mutual information.

Raw customer rows become the classifier features in manifest order with one
projection.  Fitted state (means, deviations, category rates) is a handful of
numbers per column, computed in one aggregation and applied as literals, so
scoring needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.functions import columns as C
from churnscope.operators.joins import checked_small
from churnscope.operators.ordering import running_sums

# Feature columns in classifier order without Cluster (24), their names made column-safe.
BASE_FEATURES = [
    "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
    "MonthlyCharges", "TotalCharges",
    "MultipleLines_No_phone_service", "MultipleLines_Yes",
    "InternetService_Fiber_optic", "InternetService_No",
    "PaymentMethod_Credit_card_automatic", "PaymentMethod_Electronic_check",
    "PaymentMethod_Mailed_check", "SpendingTier", "TenureGroup",
]
PRE_BIN_FEATURES = BASE_FEATURES[:22]


def manifest_lists(manifest: DataFrame) -> dict[str, list[str]]:
    """The ordered feature lists of the manifest (three short rows) as Python lists."""
    return {r["list_name"]: list(r["columns"]) for r in manifest.collect()}


def manifest_positions(manifest: DataFrame) -> DataFrame:
    """One row per (list, 1-based position, column name as stored)."""
    return manifest.select("list_name", F.posexplode("columns").alias("pos", "column_name")) \
        .select("list_name", (F.col("pos") + 1).cast("int").alias("position"), "column_name")


def feature_columns(manifest_list: Sequence[str]) -> list[str]:
    return [C.manifest_name_to_column(n) for n in manifest_list]


def feature_expressions(senior: Column | None = None, total: Column | None = None) -> dict[str, Column]:
    """Expressions for the 24 base features from customer columns.

    Text features are 0 unless the text is exactly a listed value; numbers are
    0 when null.  By default SeniorCitizen is a number and TotalCharges text, parsed
    as a plain decimal, as in the raw export; tables that hold them otherwise
    pass ``senior`` and ``total``.
    """
    def num(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def flag(c, v="Yes"):
        return F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))

    total = C.parse_plain_decimal("TotalCharges") if total is None else total
    tenure = num("tenure")
    contract = F.coalesce(C.contract_code("Contract").cast("double"), F.lit(0.0))
    exprs = {
        "SeniorCitizen": num("SeniorCitizen") if senior is None else senior,
        "Partner": flag("Partner"),
        "Dependents": flag("Dependents"),
        "tenure": tenure,
        "PhoneService": flag("PhoneService"),
        **{a: flag(a) for a in spec.ADDON_COLUMNS},
        "Contract": contract,
        "PaperlessBilling": flag("PaperlessBilling"),
        "MonthlyCharges": num("MonthlyCharges"),
        "TotalCharges": total,
        "MultipleLines_No_phone_service": flag("MultipleLines", spec.NO_PHONE),
        "MultipleLines_Yes": flag("MultipleLines"),
        "InternetService_Fiber_optic": flag("InternetService", "Fiber optic"),
        "InternetService_No": flag("InternetService", "No"),
        "PaymentMethod_Credit_card_automatic": flag("PaymentMethod", "Credit card (automatic)"),
        "PaymentMethod_Electronic_check": flag("PaymentMethod", "Electronic check"),
        "PaymentMethod_Mailed_check": flag("PaymentMethod", "Mailed check"),
        "SpendingTier": C.spending_tier(total).cast("double"),
        "TenureGroup": C.tenure_group(tenure).cast("double"),
    }
    return exprs


def distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Drop rows that repeat an earlier row in every column (null equals null)."""
    return accounts.distinct()


def model_features(accounts: DataFrame, order: Sequence[str] | None = None,
                   dedupe: bool = True) -> DataFrame:
    """customerID, the base features in ``order`` (manifest order) and the 0/1 label."""
    src = distinct_accounts(accounts) if dedupe else accounts
    exprs = feature_expressions()
    order = list(order) if order is not None else BASE_FEATURES
    return src.select(F.col(spec.KEY), *[exprs[c].alias(c) for c in order],
                      C.churn_label().alias("label"))


# ---------------------------------------------------------------- scaling

def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (1 when the deviation is 0), in one pass."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    stats = {}
    for i, c in enumerate(cols):
        m = row[f"m_{i}"] if row[f"m_{i}"] is not None else 0.0
        s = row[f"s_{i}"]
        stats[c] = (float(m), 1.0 if (s is None or s == 0.0) else float(s))
    return stats


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """(value - mean) / deviation with fitted literals; writes ``col + suffix``."""
    return df.withColumns({f"{c}{suffix}": (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                           for c, (m, s) in stats.items()})


# ---------------------------------------------------------------- target encoding

def target_encode_loo(train: DataFrame, category: str, label: str = "label") -> DataFrame:
    """Leave-one-out category mean of the label for training rows.

    (group sum - own label) / (group rows - 1); a one-row group gets the
    global mean.  Group totals are aggregated and joined back, so a hot
    category is pre-aggregated rather than windowed in one task.
    """
    groups = (train.groupBy(category).agg(F.sum(label).alias("_s"), F.count(F.lit(1)).alias("_n"))
              .withColumnRenamed(category, "_cat"))
    # One row per category, broadcast after a size check so no category lands in one task.
    joined = train.join(checked_small(groups), train[category].eqNullSafe(F.col("_cat")), "left").drop("_cat")
    glob = train.agg(F.avg(F.col(label).cast("double")).alias("_g"))
    g = glob.first()["_g"]
    enc = F.when(F.col("_n") > 1, (F.col("_s") - F.col(label)) / (F.col("_n") - 1)).otherwise(F.lit(g))
    return joined.withColumn("encoded", enc.cast("double")).drop("_s", "_n")


def fit_target_encoding(train: DataFrame, category: str, label: str = "label"):
    """Per-category training mean and the global mean (category count is the size)."""
    means = train.where(F.col(category).isNotNull()).groupBy(category) \
        .agg(F.avg(F.col(label).cast("double")).alias("_mean"))
    g = train.agg(F.avg(F.col(label).cast("double")).alias("_g")).first()["_g"]
    return means, g


def apply_target_encoding(rows: DataFrame, means: DataFrame, global_mean: float,
                          category: str) -> DataFrame:
    """Training mean of the row's category, or the global mean when null or unseen."""
    return (rows.join(checked_small(means), category, "left")
            .withColumn("encoded", F.coalesce(F.col("_mean"), F.lit(global_mean)))
            .drop("_mean"))


# ---------------------------------------------------------------- mutual information

def _edges_reached(value: Column, edges: Sequence[float]) -> Column:
    """How many of the edges are at most ``value``; null for null."""
    reached = F.filter(F.array(*[F.lit(e) for e in edges]).cast("array<double>"), lambda e: e <= value)
    return F.when(value.isNotNull(), F.size(reached))


def mutual_information(df: DataFrame, features: Sequence[str], continuous: Sequence[str],
                       label: str = "label", bins: int = 10) -> DataFrame:
    """Plug-in mutual information (nats) of each feature with the label.

    Continuous features are cut into ``bins`` equal-count bins by rank (equal
    values share the lowest rank).  A running total over the counts of each
    value gives the lowest value of every bin; these few edges are inlined, and
    one pass then counts (feature, value or bin, label) for all features.
    """
    def unpivoted(columns: dict[str, Column]) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), x.cast("double").alias("x"))
                                   for c, x in columns.items()])).alias("_f")

    values = {c: F.col(c) for c in features}
    if continuous:
        n_rows = df.count()
        counts = (df.select(unpivoted({c: F.col(c) for c in continuous})).groupBy("_f.feature", "_f.x")
                  .agg(F.count(F.lit(1)).alias("_c")))
        sums = running_sums(counts, ["feature"], [F.asc("x")], ["_c"])
        number = F.floor(F.lit(float(bins)) * (F.col("cum__c") - F.col("_c")) / F.lit(float(n_rows)))
        edges: dict[str, list[float]] = {c: [] for c in continuous}
        for r in sums.where("x IS NOT NULL").groupBy("feature", number.alias("bin")).agg(F.min("x").alias("x")).collect():
            edges[r["feature"]].append(r["x"])
        values |= {c: _edges_reached(F.col(c), lower) for c, lower in edges.items()}
    long = df.select(F.col(label).alias("y"), unpivoted(values)).select("_f.feature", "_f.x", "y")
    joint = long.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).alias("nxy"))
    # Marginals are small aggregated tables (one row per feature value or label).
    px = joint.groupBy("feature", "x").agg(F.sum("nxy").alias("nx"))
    py = joint.groupBy("feature", "y").agg(F.sum("nxy").alias("ny"))
    tot = joint.groupBy("feature").agg(F.sum("nxy").alias("n"))
    j = joint.join(px, ["feature", "x"]).join(py, ["feature", "y"]).join(tot, "feature")
    term = (F.col("nxy") / F.col("n")) * F.log((F.col("nxy") * F.col("n")) / (F.col("nx") * F.col("ny")))
    return j.groupBy("feature").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mi"))


def top_k(df: DataFrame, score: str, name: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows with the highest score, ties by name ascending (a top-k report)."""
    w = Window.orderBy(F.desc(score), F.asc(name))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))
