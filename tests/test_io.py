"""Readers, ingestion and the bundle: binding by header name, clear failures, all-or-nothing loads."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.plans.scoring import ingest_accounts
from churnscope.sources import tables as T
from churnscope.sources.bundle import Bundle


def _write_csv(path: str, header: list[str], rows: list[list[str]]) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def test_csv_is_bound_by_header_name(spark):
    tmp = tempfile.mkdtemp(prefix="csv-test-")
    header = list(reversed(spec.ACCOUNT_COLUMNS))  # columns in an unusual order
    # Made-up customers for the test; the second repeats the first exactly, the third has a blank total.
    row = {"customerID": "0001-AAAAA", "gender": "Female", "SeniorCitizen": "0", "Partner": "Yes",
           "Dependents": "No", "tenure": "5", "PhoneService": "Yes", "MultipleLines": "No",
           "InternetService": "DSL", "OnlineSecurity": "No", "OnlineBackup": "Yes", "DeviceProtection": "No",
           "TechSupport": "No", "StreamingTV": "No", "StreamingMovies": "No", "Contract": "Month-to-month",
           "PaperlessBilling": "Yes", "PaymentMethod": "Mailed check", "MonthlyCharges": "50.5",
           "TotalCharges": "252.50", "Churn": "No"}
    blank = dict(row, customerID="0002-BBBBB", tenure="0", TotalCharges=" ", Churn="Yes")
    path = os.path.join(tmp, "accounts.csv")
    _write_csv(path, header, [[r[c] for c in header] for r in (row, row, blank)])
    out = ingest_accounts(spark, tmp, source=path, out=os.path.join(tmp, "out"))
    got = {r.customerID: r for r in out.collect()}
    assert out.columns[:21] == spec.ACCOUNT_COLUMNS and len(got) == 2
    assert got["0001-AAAAA"].TotalCharges == 252.5 and got["0001-AAAAA"].violations == ""
    assert got["0002-BBBBB"].TotalCharges == 0.0 and got["0002-BBBBB"].churn_label == 1
    assert spark.read.parquet(os.path.join(tmp, "out", "clean")).count() == 2


def test_missing_export_fails_clearly(spark):
    with pytest.raises(FileNotFoundError):
        T.read_accounts(spark, os.path.join(tempfile.mkdtemp(), "nowhere.csv"))


def test_incomplete_bundle_is_refused(spark):
    path = tempfile.mkdtemp(prefix="bundle-test-")
    spark.createDataFrame([("{}",)], "state string").write.mode("overwrite").json(f"{path}/state")
    with pytest.raises(FileNotFoundError, match="model"):
        Bundle.load(spark, path)


def test_duplicate_keys_and_categories_are_flagged(spark):
    df = spark.createDataFrame(
        [("k1", "Female", 0, "Yes", "No", 5, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
          "Month-to-month", "Yes", "Mailed check", 50.0, "250", "No"),
         ("k1", "Female", 0, "Yes", "No", 5, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
          "Month-to-month", "Yes", "Mailed check", 60.0, "300", "No"),
         ("k2", "female", 2, "Yes", "No", 80, "Yes", "No", "DSL", "No", "No", "No", "No", "No", "No",
          "Month-to-month", "Yes", "Mailed check", 999.99, "12000", None)],
        T.ACCOUNTS_SCHEMA)
    from churnscope.plans.scoring import ingest
    got = {(r.customerID, r.MonthlyCharges): r.violations for r in ingest(df).collect()}
    assert got[("k1", 50.0)] == "duplicate_key" and got[("k1", 60.0)] == "duplicate_key"
    assert got[("k2", 999.99)] == "tenure,monthly,total,category,label"
    assert ingest(df).where(F.col("violations") == "").count() == 0
