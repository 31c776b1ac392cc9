"""Split, folds, train-fitted scaling, target encoding, SMOTE and mutual information jobs.

All start from the model feature table: distinct raw customer rows turned into
the 24 base features, with the 0/1 label.  The split is drawn on the raw rows
(so ties between rows that share a key are broken by their full content) and
carried along as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.functions import columns as C
from churnscope.operators import features as FE
from churnscope.operators import sampling as S
from churnscope.session import checkpoint_root
from churnscope.sources import tables as T


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    """Distinct raw customer rows with their label, stored because the split reads them several times."""
    checkpoint_root(spark)
    return FE.distinct_accounts(T.accounts(spark, base)).withColumn("label", C.churn_label()).checkpoint(eager=True)


def split_features(spark: SparkSession, base: str) -> DataFrame:
    """Labelled feature rows with their ``split``, checkpointed for reuse."""
    exprs = FE.feature_expressions()
    return S.split_rows(_labelled(spark, base)).select(
        spec.KEY, *[exprs[c].alias(c) for c in FE.BASE_FEATURES], "label", "split",
        *[F.col(c).alias(f"raw_{c}") for c in ("PaymentMethod", "Contract")]).checkpoint(eager=True)


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """80/20 stratified, reproducible train/test assignment of labelled customers."""
    return S.split_rows(_labelled(spark, base)).select(spec.KEY, "label", "split")


STRATIFIED_SPLIT_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM subscriber_accounts WHERE Churn IN ('Yes', 'No')
), k AS (
  SELECT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label,
         ('0x' || substr(md5('42:' || customerID), 1, 15))::BIGINT AS h
  FROM r
), n AS (
  SELECT label, count(*) AS nc FROM k GROUP BY label
), q0 AS (
  SELECT label, nc, nc // 5 AS base, (nc % 5) AS rem, (SELECT ((sum(nc) + 4) // 5) FROM n) AS t FROM n
), q AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, nc DESC, label)
                             <= t - (SELECT sum(base) FROM q0) THEN 1 ELSE 0 END AS quota
  FROM q0
), ranked AS (
  SELECT k.customerID, k.label, row_number() OVER (PARTITION BY k.label ORDER BY h, customerID) - 1 AS r
  FROM k
)
SELECT customerID, label::INTEGER AS label, CASE WHEN r < quota THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN q USING (label)
"""


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Three stratified cross-validation folds of the training customers."""
    return S.stratified_split(_labelled(spark, base)).where(F.col("split") == "train").select(spec.KEY, "label", "fold")


STRATIFIED_FOLDS_SQL = STRATIFIED_SPLIT_SQL.replace(
    "SELECT customerID, label::INTEGER AS label, CASE WHEN r < quota THEN 'test' ELSE 'train' END AS split\n"
    "FROM ranked JOIN q USING (label)",
    "SELECT customerID, label::INTEGER AS label, ((r - quota) % 3)::INTEGER AS fold\n"
    "FROM ranked JOIN q USING (label) WHERE r >= quota")


def scale_measures_train_fitted(spark: SparkSession, base: str) -> DataFrame:
    """tenure, monthly and total charge z-scored with training statistics only."""
    df = split_features(spark, base)
    stats = FE.fit_standardizer(df.where(F.col("split") == "train"), spec.MEASURES)
    return FE.standardize(df, stats).select(spec.KEY, "split", *spec.MEASURES)


def target_encode_loo(spark: SparkSession, base: str) -> DataFrame:
    """Leave-one-out churn rate of the payment method on training rows."""
    df = split_features(spark, base).where(F.col("split") == "train") \
        .select(spec.KEY, F.col("raw_PaymentMethod").alias("PaymentMethod"), "label")
    return FE.target_encode_loo(df, "PaymentMethod").select(spec.KEY, "PaymentMethod", "label", "encoded")


def target_encode_apply(spark: SparkSession, base: str) -> DataFrame:
    """Training churn rate of the payment method, applied to test rows."""
    df = split_features(spark, base).select(spec.KEY, F.col("raw_PaymentMethod").alias("PaymentMethod"),
                                            "label", "split")
    means, g = FE.fit_target_encoding(df.where(F.col("split") == "train"), "PaymentMethod")
    test = df.where(F.col("split") == "test").select(spec.KEY, "PaymentMethod")
    return FE.apply_target_encoding(test, means, g, "PaymentMethod").select(spec.KEY, "PaymentMethod", "encoded")


def smote_balance(spark: SparkSession, base: str) -> DataFrame:
    """Training rows plus synthetic minority rows up to the majority class count."""
    train = split_features(spark, base).where(F.col("split") == "train")
    out = S.smote(train, FE.BASE_FEATURES)
    return out.select(spec.KEY, "is_synthetic", "label", *FE.BASE_FEATURES)


def mutual_information(spark: SparkSession, base: str) -> DataFrame:
    """Mutual information of the 22 pre-binning features with churn, on training rows."""
    train = split_features(spark, base).where(F.col("split") == "train")
    return FE.mutual_information(train, FE.PRE_BIN_FEATURES, spec.MEASURES)


def top_features_by_mi(spark: SparkSession, base: str) -> DataFrame:
    """The five features most informative about churn."""
    mi = mutual_information(spark, base)
    return FE.top_k(mi, "mi", "feature", 5).select("rank", "feature", "mi")
