"""Customer segmentation jobs: scaled segment features, k-means, PCA and segment profiles.

Segments come from k-means (k = 3, best of ten starts) on the 18 segment
features of the manifest, each z-scored over all distinct customer rows.
Clusters are numbered by descending mean total charge, which names them
'Loyal High Value', 'Mid Value Developing' and 'New Low Value'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.functions import columns as C
from churnscope.operators import features as FE
from churnscope.operators import segments as SG
from churnscope.operators.models import scaled_vectors
from churnscope.session import checkpoint_root, work_dir
from churnscope.sources import registry
from churnscope.sources import tables as T

_CACHE: dict = {}


@dataclass
class Segmentation:
    rows: DataFrame                  # one row per distinct customer row, with features, label and cluster
    segment_columns: list[str]
    classifier_columns: list[str]
    scaler: dict[str, tuple[float, float]]
    model: SG.KMeansFit
    mapping: dict[int, int]          # centroid -> cluster number

    def centers(self) -> np.ndarray:
        raw = self.model.centers
        out = np.zeros((len(raw), len(raw[0])))
        for old, new in self.mapping.items():
            out[new] = raw[old]
        return out


def customer_features(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw rows as the 24 base features, label and the raw contract, checkpointed."""
    checkpoint_root(spark)
    raw = FE.distinct_accounts(T.accounts(spark, base))
    exprs = FE.feature_expressions()
    return raw.select(spec.KEY, *[exprs[c].alias(c) for c in FE.BASE_FEATURES],
                      C.churn_label().alias("label"),
                      F.col("Contract").alias("raw_Contract"),
                      F.col("PaymentMethod").alias("raw_PaymentMethod")).checkpoint(eager=True)


def segmentation(spark: SparkSession, base: str, k: int = 3, starts: int = 10) -> Segmentation:
    tables = registry.fingerprint(spark, base, ("subscriber_accounts", "feature_manifest"))
    key = (spark.sparkContext.applicationId, tables, k, starts)
    if key in _CACHE:
        return _CACHE[key]
    lists = FE.manifest_lists(T.manifest(spark, base))
    seg_cols = FE.feature_columns(lists[spec.SEGMENT_LIST])
    clf_cols = FE.feature_columns(lists[spec.CLASSIFIER_LIST])
    feats = customer_features(spark, base)
    stats = FE.fit_standardizer(feats, seg_cols)
    vec = SG.persisted(scaled_vectors(feats, seg_cols, stats))
    model = SG.fit_kmeans(vec, k, starts)
    assigned, mapping = SG.renumber_by(model.transform(vec), "TotalCharges")
    rows = assigned.drop("features", "prediction").checkpoint(eager=True)
    vec.unpersist()
    seg = Segmentation(rows, seg_cols, clf_cols, stats, model, mapping)
    _CACHE[key] = seg
    return seg


def scale_segment_features(spark: SparkSession, base: str) -> DataFrame:
    """The 18 segment features z-scored over all customer rows."""
    lists = FE.manifest_lists(T.manifest(spark, base))
    seg_cols = FE.feature_columns(lists[spec.SEGMENT_LIST])
    feats = FE.model_features(T.accounts(spark, base))
    stats = FE.fit_standardizer(feats, seg_cols)
    return FE.standardize(feats, stats).select(spec.KEY, *seg_cols)


def _scaled_sql() -> str:
    from churnscope.plans.encoding import BUILD_MODEL_FEATURES_SQL
    seg = FE.BASE_FEATURES[:5] + FE.BASE_FEATURES[11:]
    return (f"WITH f AS ({BUILD_MODEL_FEATURES_SQL}) SELECT customerID, "
            + ", ".join(f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1.0 "
                        f"ELSE stddev_pop({c}) OVER () END AS {c}" for c in seg) + " FROM f")


SCALE_SEGMENT_FEATURES_SQL = _scaled_sql()


def save_segments(seg: Segmentation, path: str) -> None:
    """Write the renumbered centroids and the scaler statistics as small tables."""
    spark = seg.rows.sparkSession
    centers = seg.centers()
    spark.createDataFrame([(i, [float(x) for x in centers[i]]) for i in range(len(centers))],
                          "cluster int, center array<double>").write.mode("overwrite").json(f"{path}/centroids")
    spark.createDataFrame([(c, m, s) for c, (m, s) in seg.scaler.items()],
                          "column string, mean double, std double").write.mode("overwrite").json(f"{path}/scaler")


def kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    """Segment of every customer row; the centroids and scaler are saved for scoring."""
    seg = segmentation(spark, base)
    save_segments(seg, work_dir(spark, "segments"))
    return seg.rows.select(spec.KEY, "cluster")


def kmeans_elbow(spark: SparkSession, base: str) -> DataFrame:
    """k-means inertia for k = 2..10 (best of ten starts each)."""
    lists = FE.manifest_lists(T.manifest(spark, base))
    seg_cols = FE.feature_columns(lists[spec.SEGMENT_LIST])
    feats = customer_features(spark, base)
    stats = FE.fit_standardizer(feats, seg_cols)
    vec = scaled_vectors(feats, seg_cols, stats).select("features")
    sizes = range(2, 11)
    fits = SG.fit_kmeans_sizes(vec, sizes)
    return spark.createDataFrame([(k, float(fit.inertia)) for k, fit in zip(sizes, fits, strict=True)], "k int, inertia double")


def _pca(scaled: DataFrame, columns: list[str]):
    """Loadings of the first two components, their shares of variance and the column means."""
    cov, mu, _ = SG.covariance(scaled, columns)
    comps, ratios = SG.principal_components(cov, 2)
    return comps, ratios, mu


def _scaled_customers(spark: SparkSession, base: str) -> tuple[DataFrame, list[str]]:
    columns = FE.feature_columns(FE.manifest_lists(T.manifest(spark, base))[spec.SEGMENT_LIST])
    feats = customer_features(spark, base)
    return FE.standardize(feats, FE.fit_standardizer(feats, columns)), columns


def pca_projection(spark: SparkSession, base: str) -> DataFrame:
    """First two principal components of the scaled segment features per customer row."""
    scaled, columns = _scaled_customers(spark, base)
    comps, _, mu = _pca(scaled, columns)
    return SG.project(scaled, columns, comps, mu).select(spec.KEY, "label", "pc1", "pc2")


def segment_map(spark: SparkSession, base: str) -> DataFrame:
    """Every customer row on the plane of the first two components, with its segment and churn label."""
    seg = segmentation(spark, base)
    scaled = scaled_vectors_frame(seg)
    comps, _, mu = _pca(scaled, seg.segment_columns)
    return SG.project(scaled, seg.segment_columns, comps, mu).select(
        spec.KEY, "pc1", "pc2", "cluster", SG.segment_names("cluster").alias("segment"), "label")


def pca_explained_variance(spark: SparkSession, base: str) -> DataFrame:
    """Share of variance in each of the first two principal components."""
    _, ratios, _ = _pca(*_scaled_customers(spark, base))
    return spark.createDataFrame([(1, float(ratios[0])), (2, float(ratios[1]))], "component int, ratio double")


def segment_measure_means(spark: SparkSession, base: str) -> DataFrame:
    """Customers and mean tenure, monthly and total charge per segment."""
    rows = segmentation(spark, base).rows
    return rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"),
                                       F.avg("tenure").alias("mean_tenure"),
                                       F.avg("MonthlyCharges").alias("mean_monthly"),
                                       F.avg("TotalCharges").alias("mean_total"))


def segment_profile(spark: SparkSession, base: str) -> DataFrame:
    """Segment size, rounded mean measures and churn rate."""
    rows = segmentation(spark, base).rows
    return rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.bround(F.avg("tenure"), 2).alias("mean_tenure"),
        F.bround(F.avg("MonthlyCharges"), 2).alias("mean_monthly"),
        F.bround(F.avg("TotalCharges"), 2).alias("mean_total"),
        F.bround(F.avg(F.col("label").cast("double")), 2).alias("churn_rate"))


def segment_churn_by_contract(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per segment and contract type."""
    rows = segmentation(spark, base).rows.where(F.col("label").isNotNull() & F.col("raw_Contract").isNotNull())
    return (rows.groupBy("cluster", F.col("raw_Contract").alias("Contract"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def dashboard_segments(spark: SparkSession, base: str) -> DataFrame:
    """The segments page: size, unscaled means, churn rate and the PCA variance share per segment."""
    seg = segmentation(spark, base)
    _, ratios, _ = _pca(scaled_vectors_frame(seg), seg.segment_columns)
    explained = float(ratios.sum())
    return (seg.rows.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("tenure").alias("mean_tenure"),
                 F.avg("MonthlyCharges").alias("mean_monthly"), F.avg("TotalCharges").alias("mean_total"),
                 F.avg(F.col("label").cast("double")).alias("churn_rate"))
            .withColumn("segment", SG.segment_names("cluster"))
            .withColumn("explained", F.lit(explained))
            .select("cluster", "segment", "customers", "mean_tenure", "mean_monthly", "mean_total",
                    "churn_rate", "explained"))


def scaled_vectors_frame(seg: Segmentation) -> DataFrame:
    return FE.standardize(seg.rows, seg.scaler)
