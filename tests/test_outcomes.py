"""Observed churn, risk changes and calibration on small rows made up for these tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from churnscope.operators import metrics as M

START = datetime(2026, 3, 5, 10)


def test_calibration_bins(spark):
    rows = spark.createDataFrame([("m", 1, 0.3), ("m", 0, 0.2999), ("m", 1, 1.0), ("m", 0, -0.5), ("m", 1, None), ("n", 1, None)],
                                 "model string, label int, score double")
    got = {r.bin: r for r in M.calibration(rows).collect()}
    assert {b: r.customers for b, r in got.items()} == {0: 1, 2: 1, 3: 1, 9: 1}
    assert got[0].calibration_error == pytest.approx((0.5 + 0.2999 + 0.7 + 0) / 4)
