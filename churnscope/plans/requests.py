"""Scoring-form request jobs: de-duplication, normalisation, completion and validation.

``*_SQL`` constants state the results over views named ``scoring_requests``
and ``locale_values``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope import spec
from churnscope.operators import requests as R
from churnscope.session import work_dir
from churnscope.sources import tables as T

_NORMALIZED_COLUMNS = (["request_id", "customerID"] + spec.FORM_TEXT_FIELDS
                       + ["tenure", "MonthlyCharges", "TotalCharges"])


def _normalized(spark: SparkSession, base: str) -> DataFrame:
    return R.normalize_locale(R.dedupe_requests(T.requests(spark, base)), T.locale_values(spark, base))


def normalize_locale(spark: SparkSession, base: str) -> DataFrame:
    """Form answers in English or Arabic mapped to canonical English values."""
    return _normalized(spark, base).select(*_NORMALIZED_COLUMNS)


_NORMALIZED_SQL = (
    "WITH r AS (SELECT DISTINCT * FROM scoring_requests), "
    "lv AS (SELECT field, shown, min(canonical) AS canonical FROM locale_values GROUP BY field, shown), "
    "n AS (SELECT r.request_id, r.customerID, "
    + ", ".join(f"(SELECT canonical FROM lv WHERE lv.field = '{f}' AND lv.shown = r.{f}) AS {f}"
                for f in spec.FORM_TEXT_FIELDS)
    + ", r.tenure, r.MonthlyCharges, r.TotalCharges FROM r)")

NORMALIZE_LOCALE_SQL = _NORMALIZED_SQL + " SELECT * FROM n"


def complete_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Form defaults filled: total from tenure x monthly, add-ons without internet."""
    return R.complete_profiles(_normalized(spark, base)).select(
        "request_id", "InternetService", "TotalCharges", *spec.ADDON_COLUMNS)


_COMPLETED_SQL = _NORMALIZED_SQL + (
    ", c AS (SELECT request_id, customerID, gender, SeniorCitizen, Partner, Dependents, PhoneService, "
    "MultipleLines, InternetService, "
    + ", ".join(f"CASE WHEN InternetService = 'No' THEN 'No internet service' ELSE {a} END AS {a}"
                for a in spec.ADDON_COLUMNS)
    + ", Contract, PaperlessBilling, PaymentMethod, tenure, MonthlyCharges, "
    "coalesce(TotalCharges, tenure::DOUBLE * MonthlyCharges) AS TotalCharges FROM n)")

COMPLETE_PROFILES_SQL = _COMPLETED_SQL + (" SELECT request_id, InternetService, TotalCharges, "
                                          + ", ".join(spec.ADDON_COLUMNS) + " FROM c")


def validate_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Broken form rules per request, comma-joined in rule order."""
    return R.validate_profiles(R.complete_profiles(_normalized(spark, base))).select(
        "request_id", "violations", "valid")


VALIDATED_SQL = _COMPLETED_SQL + (
    ", v AS (SELECT *, concat_ws(',', "
    "CASE WHEN tenure IS NULL OR tenure < 0 OR tenure > 72 THEN 'tenure' END, "
    "CASE WHEN MonthlyCharges IS NULL OR MonthlyCharges < 10 OR MonthlyCharges > 150 THEN 'monthly' END, "
    "CASE WHEN TotalCharges IS NULL OR TotalCharges < 0 OR TotalCharges > 10000 THEN 'total' END, "
    "CASE WHEN " + " OR ".join(f"{f} IS NULL" for f in spec.FORM_TEXT_FIELDS) + " THEN 'category' END, "
    "CASE WHEN MultipleLines = 'No phone service' AND PhoneService = 'Yes' THEN 'phone_lines' END"
    ") AS violations FROM c)")

VALIDATE_PROFILES_SQL = VALIDATED_SQL + " SELECT request_id, violations, violations = '' AS valid FROM v"


def request_validation_summary(spark: SparkSession, base: str) -> DataFrame:
    """Requests breaking each rule, and those breaking none."""
    v = R.validate_profiles(R.complete_profiles(_normalized(spark, base)))
    return R.rule_summary(v)


REQUEST_VALIDATION_SUMMARY_SQL = VALIDATED_SQL + " " + " UNION ALL ".join(
    [f"SELECT '{r}' AS rule, count(*) FILTER (WHERE list_contains(string_split(violations, ','), '{r}'))::BIGINT "
     f"AS requests FROM v" for r in spec.REQUEST_RULES]
    + ["SELECT 'valid', count(*) FILTER (WHERE violations = '')::BIGINT FROM v"])


def distinct_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per request id, all columns unchanged."""
    return R.dedupe_requests(T.requests(spark, base))


def dedupe_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated request table and return it as written."""
    df = distinct_requests(spark, base)
    out = out or f"{work_dir(spark, 'requests')}/distinct_requests"
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUPE_REQUESTS_SQL = "SELECT DISTINCT * FROM scoring_requests"
