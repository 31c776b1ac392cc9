"""Feature encoders applied to the raw customer export, and the model feature table.

Each encoder is a projection: one scan, no shuffle.  ``*_SQL`` constants
state the results over a view named ``subscriber_accounts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope import spec
from churnscope.functions import columns as C
from churnscope.operators import features as FE
from churnscope.session import work_dir
from churnscope.sources import tables as T

_TOTAL_SQL = ("CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') "
              "THEN CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END")


def encode_binary_columns(spark: SparkSession, base: str) -> DataFrame:
    """The ten Yes/No columns as 1 and 0; anything else is null."""
    return T.accounts(spark, base).select(
        "customerID", *[C.yes_no_code(c).alias(c) for c in spec.BINARY_COLUMNS])


ENCODE_BINARY_COLUMNS_SQL = "SELECT customerID, " + ", ".join(
    f"CASE WHEN {c} = 'Yes' THEN 1 WHEN {c} = 'No' THEN 0 END::INTEGER AS {c}"
    for c in spec.BINARY_COLUMNS) + " FROM subscriber_accounts"


def service_flags(spark: SparkSession, base: str) -> DataFrame:
    """1 for each add-on the customer has (exactly 'Yes'), else 0."""
    return T.accounts(spark, base).select(
        "customerID", *[C.yes_flag(c).alias(c) for c in spec.ADDON_COLUMNS])


SERVICE_FLAGS_SQL = "SELECT customerID, " + ", ".join(
    f"CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END::INTEGER AS {c}"
    for c in spec.ADDON_COLUMNS) + " FROM subscriber_accounts"


def encode_contract(spark: SparkSession, base: str) -> DataFrame:
    """Contract length as an ordered code."""
    return T.accounts(spark, base).select("customerID", "Contract",
                                          C.contract_code("Contract").alias("contract_code"))


ENCODE_CONTRACT_SQL = ("SELECT customerID, Contract, CASE WHEN Contract = 'Month-to-month' THEN 0 "
                       "WHEN Contract = 'One year' THEN 1 WHEN Contract = 'Two year' THEN 2 END::INTEGER "
                       "AS contract_code FROM subscriber_accounts")


def one_hot_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Indicators for multiple lines, internet service and payment method, first category dropped."""
    df = T.accounts(spark, base)
    cols = [e for c in spec.ONE_HOT_COLUMNS for e in C.one_hot(c, spec.DOMAINS[c])]
    return df.select("customerID", *cols)


ONE_HOT_INDICATORS_SQL = "SELECT customerID, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} = '{v}' THEN 1.0 ELSE 0.0 END AS {C.indicator_name(c, v)}"
    for c in spec.ONE_HOT_COLUMNS for v in sorted(spec.DOMAINS[c])[1:]) + " FROM subscriber_accounts"


def spending_tier(spark: SparkSession, base: str) -> DataFrame:
    """Spending tier 0, 1 or 2 from the repaired total charge."""
    df = T.accounts(spark, base).select("customerID",
                                        C.parse_plain_decimal("TotalCharges").alias("total_charges"))
    return df.withColumn("spending_tier", C.spending_tier("total_charges"))


SPENDING_TIER_SQL = f"""
SELECT customerID, t AS total_charges,
  CASE WHEN t <= 1000 THEN 0 WHEN t <= 4000 THEN 1 ELSE 2 END::INTEGER AS spending_tier
FROM (SELECT customerID, {_TOTAL_SQL} AS t FROM subscriber_accounts)
"""


def tenure_group(spark: SparkSession, base: str) -> DataFrame:
    """Tenure group 0-3 (right-closed at 12, 24 and 48 months)."""
    return T.accounts(spark, base).select("customerID", "tenure",
                                          C.tenure_group("tenure").alias("tenure_group"))


TENURE_GROUP_SQL = ("SELECT customerID, tenure, CASE WHEN tenure IS NULL THEN NULL WHEN tenure <= 12 THEN 0 "
                    "WHEN tenure <= 24 THEN 1 WHEN tenure <= 48 THEN 2 ELSE 3 END::INTEGER AS tenure_group "
                    "FROM subscriber_accounts")


def manifest_positions(spark: SparkSession, base: str) -> DataFrame:
    """The feature manifest flattened to (list, position, column name)."""
    return FE.manifest_positions(T.manifest(spark, base))


MANIFEST_POSITIONS_SQL = ("SELECT list_name, generate_subscripts(columns, 1)::INTEGER AS position, "
                          "unnest(columns) AS column_name FROM feature_manifest")


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 24 base features in manifest order (Cluster excluded), with key and label."""
    lists = FE.manifest_lists(T.manifest(spark, base))
    order = [c for c in FE.feature_columns(lists[spec.CLASSIFIER_LIST]) if c != "Cluster"]
    return FE.model_features(T.accounts(spark, base), order)


def build_model_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the model feature table and return it as written."""
    df = feature_table(spark, base)
    out = out or f"{work_dir(spark, 'model_features')}/features"
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _feature_sql() -> str:
    def flag(c, v="Yes"):
        return f"CASE WHEN {c} = '{v}' THEN 1.0 ELSE 0.0 END"
    t = _TOTAL_SQL
    ten = "coalesce(tenure::DOUBLE, 0.0)"
    cols = {
        "SeniorCitizen": "coalesce(SeniorCitizen::DOUBLE, 0.0)",
        "Partner": flag("Partner"), "Dependents": flag("Dependents"), "tenure": ten,
        "PhoneService": flag("PhoneService"),
        **{a: flag(a) for a in spec.ADDON_COLUMNS},
        "Contract": "coalesce(CASE WHEN Contract = 'Month-to-month' THEN 0.0 WHEN Contract = 'One year' THEN 1.0 "
                    "WHEN Contract = 'Two year' THEN 2.0 END, 0.0)",
        "PaperlessBilling": flag("PaperlessBilling"),
        "MonthlyCharges": "coalesce(MonthlyCharges, 0.0)",
        "TotalCharges": t,
        "MultipleLines_No_phone_service": flag("MultipleLines", "No phone service"),
        "MultipleLines_Yes": flag("MultipleLines"),
        "InternetService_Fiber_optic": flag("InternetService", "Fiber optic"),
        "InternetService_No": flag("InternetService", "No"),
        "PaymentMethod_Credit_card_automatic": flag("PaymentMethod", "Credit card (automatic)"),
        "PaymentMethod_Electronic_check": flag("PaymentMethod", "Electronic check"),
        "PaymentMethod_Mailed_check": flag("PaymentMethod", "Mailed check"),
        "SpendingTier": f"CASE WHEN {t} <= 1000 THEN 0.0 WHEN {t} <= 4000 THEN 1.0 ELSE 2.0 END",
        "TenureGroup": f"CASE WHEN {ten} <= 12 THEN 0.0 WHEN {ten} <= 24 THEN 1.0 WHEN {ten} <= 48 THEN 2.0 ELSE 3.0 END",
    }
    return ("SELECT customerID, " + ", ".join(f"{cols[c]} AS {c}" for c in FE.BASE_FEATURES)
            + ", CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END::INTEGER AS label "
            + "FROM (SELECT DISTINCT * FROM subscriber_accounts)")


BUILD_MODEL_FEATURES_SQL = _feature_sql()
