"""Numeric repair of customer columns, worked out by hand on made-up rows."""

from __future__ import annotations

from churnscope.plans.audit import repair_columns


def test_repair_columns(spark):
    rows = [("a", "Yes", "One year", "12.5", 0, 3, 20.0), ("b", "yes", "one year", " ", None, 5, None), ("c", None, None, "-1", 1, 0, 1.0),
            ("d", "2", "Two year", "n/a", 1, 1, 1.0)]
    accounts = spark.createDataFrame(rows, "customerID string, Partner string, Contract string, TotalCharges string, "
                                           "SeniorCitizen int, tenure int, MonthlyCharges double")
    repaired, report = repair_columns(accounts, ["Partner"])
    assert {tuple(r) for r in report.collect()} == {
        ("Partner", 2, 1, 1, 0.75), ("Contract", 2, 1, 1, 0.75), ("TotalCharges", 2, 0, 2, 2.875),
        ("SeniorCitizen", 3, 1, 0, 0.5), ("tenure", 4, 0, 0, 2.25), ("MonthlyCharges", 3, 1, 0, 5.5)}
    assert {r.customerID: r.TotalCharges for r in repaired.collect()} == {"a": 12.5, "b": 0.0, "c": -1.0, "d": 0.0}
