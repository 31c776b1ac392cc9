"""Jobs without a SQL statement, checked against brute-force versions and their laws at sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.operators import features as FE
from churnscope.plans import audit, encoding, sampling, segments
from sqlcheck import duck_rows, sf_dir

BASE = sf_dir("0.01")


@pytest.fixture(scope="module")
def train_rows(spark):
    return sampling.split_features(spark, BASE).where(F.col("split") == "train").toPandas()


def test_mutual_information_matches_pandas(spark, train_rows):
    got = {r.feature: r.mi for r in sampling.mutual_information(spark, BASE).collect()}
    n = len(train_rows)
    for f in FE.PRE_BIN_FEATURES:
        x = train_rows[f]
        if f in ("tenure", "MonthlyCharges", "TotalCharges"):
            r = x.rank(method="min")
            x = np.floor(10 * (r - 1) / n)
        joint = pd.crosstab(x, train_rows["label"]) / n
        px, py = joint.sum(axis=1).to_numpy()[:, None], joint.sum(axis=0).to_numpy()[None, :]
        p = joint.to_numpy()
        mask = p > 0
        mi = float((p[mask] * np.log(p[mask] / (px @ py)[mask])).sum())
        assert got[f] == pytest.approx(max(mi, 0.0), abs=1e-9), f


def test_target_encodings_match_pandas(spark, train_rows):
    t = train_rows.assign(pm=train_rows["raw_PaymentMethod"].fillna("<null>"))
    sums = t.groupby("pm")["label"].transform("sum")
    cnts = t.groupby("pm")["label"].transform("count")
    g = t["label"].mean()
    expected = np.where(cnts > 1, (sums - t["label"]) / (cnts - 1).clip(lower=1), g)
    got = sampling.target_encode_loo(spark, BASE).toPandas()
    assert len(got) == len(t)
    assert np.allclose(np.sort(got["encoded"].to_numpy()), np.sort(expected))
    means = train_rows.dropna(subset=["raw_PaymentMethod"]).groupby("raw_PaymentMethod")["label"].mean()
    applied = sampling.target_encode_apply(spark, BASE).toPandas()
    exp_apply = applied["PaymentMethod"].map(means).fillna(g)
    assert np.allclose(applied["encoded"].to_numpy(), exp_apply.to_numpy())


def test_train_fitted_scaling(spark, train_rows):
    got = sampling.scale_measures_train_fitted(spark, BASE).toPandas()
    for m in ("tenure", "MonthlyCharges", "TotalCharges"):
        mu, sd = train_rows[m].mean(), train_rows[m].std(ddof=0)
        tr = got[got["split"] == "train"][m]
        assert abs(tr.mean()) < 1e-9 and tr.std(ddof=0) == pytest.approx(1.0)
        assert sd > 0 and mu == pytest.approx(train_rows[m].mean())


def test_smote_balance_counts(spark, train_rows):
    out = sampling.smote_balance(spark, BASE)
    counts = {(r.label, r.is_synthetic): r.n for r in out.groupBy("label", "is_synthetic").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    real = train_rows["label"].value_counts().to_dict()
    minority = min(real, key=real.get)
    assert counts[(minority, True)] == max(real.values()) - min(real.values())
    assert counts[(1 - minority, False)] == real[1 - minority]


def test_segments_laws(spark):
    rows = segments.segmentation(spark, BASE).rows
    prof = segments.segment_measure_means(spark, BASE).orderBy("cluster").collect()
    assert sum(r.customers for r in prof) == rows.count() == encoding.feature_table(spark, BASE).count()
    totals = [r.mean_total for r in prof]
    assert totals == sorted(totals, reverse=True)
    seg = segments.segmentation(spark, BASE)
    z = FE.standardize(seg.rows, seg.scaler).select("cluster", *seg.segment_columns).toPandas()
    centers = seg.centers()
    x = z[seg.segment_columns].to_numpy()
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), z["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()
    for k in range(3):
        assert np.allclose(x[z["cluster"] == k].mean(axis=0), centers[k], atol=1e-6)


def test_pca_explained_matches_numpy(spark):
    scaled = segments.scale_segment_features(spark, BASE).toPandas().drop(columns=["customerID"])
    vals = np.sort(np.linalg.eigvalsh(np.cov(scaled.to_numpy().T, bias=True)))[::-1]
    got = [r.ratio for r in segments.pca_explained_variance(spark, BASE).orderBy("component").collect()]
    assert np.allclose(got, vals[:2] / vals.sum(), atol=1e-9)


def test_approximate_queries_within_error(spark):
    got = {r.day: r.customers for r in audit.approx_distinct_requesters(spark, BASE).collect()}
    _, exact = duck_rows("SELECT CAST(submitted_at AS DATE) AS day, count(DISTINCT customerID) "
                         "FROM scoring_requests GROUP BY 1", BASE)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n
    fences = {r.column_name: r for r in audit.approx_quartile_fences(spark, BASE).collect()}
    for c in ("tenure", "MonthlyCharges", "TotalCharges"):
        _, vals = duck_rows(f"SELECT {c} FROM scoring_requests WHERE {c} IS NOT NULL ORDER BY 1", BASE)
        v = [row[0] for row in vals]
        n = len(v)
        for q, p in ((fences[c].q1, 0.25), (fences[c].q3, 0.75)):
            target = math.ceil(p * n)
            lo = v[max(0, int(target - 0.01 * n) - 1)]
            hi = v[min(n - 1, int(target + 0.01 * n))]
            assert lo <= q <= hi
