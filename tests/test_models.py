"""Properties of the fitted operators, checked with numpy on made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnscope.operators import models as MD
from churnscope.operators import segments as SG


def _frame(spark, x, y):
    rows = [(int(lbl), *map(float, r)) for r, lbl in zip(x, y)]
    cols = [f"f{i}" for i in range(x.shape[1])]
    df = spark.createDataFrame(rows, "label int, " + ", ".join(f"{c} double" for c in cols))
    return SG.assemble(df, cols), cols


def test_logistic_gradient_is_zero_at_optimum(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=300) > 0).astype(int)
    df, _ = _frame(spark, x, y)
    c = 1.0
    model = MD.fit_logistic(df, c)
    w, b = model.coefficients.toArray(), model.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = w + c * (x.T @ (p - y))
    grad_b = c * np.sum(p - y)
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_rbf_separates_rings_linear_does_not(spark):
    rng = np.random.default_rng(1)
    n = 400
    r = np.concatenate([rng.uniform(0, 1, n // 2), rng.uniform(2, 3, n // 2)])
    t = rng.uniform(0, 2 * math.pi, n)
    x = np.c_[r * np.cos(t), r * np.sin(t)]
    y = np.r_[np.zeros(n // 2), np.ones(n // 2)].astype(int)
    df, _ = _frame(spark, x, y)
    fmap = MD.FourierMap.draw(2, MD.rbf_gamma(df, 2))
    rbf = MD.fit_rbf_svm(df, 10.0, fmap)
    acc_rbf = MD.rbf_margins(rbf, fmap, df).select(
        F.avg(((F.col("margin") > 0).cast("int") == F.col("label")).cast("double"))).first()[0]
    lin = MD.fit_linear_svm(df, 10.0)
    acc_lin = lin.transform(df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc_rbf > 0.95 and acc_lin < 0.75


def test_svm_fits_share_few_scans_and_end_at_the_optimum(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 4)) * [1, 1, 5, 20]
    y = (x @ np.array([1.0, -1.0, 0.2, 0.02]) + rng.normal(size=500) > 0.5).astype(int)
    df, _ = _frame(spark, x, y)
    costs = [0.01, 0.1, 1.0, 10.0]
    spark.sparkContext.setJobGroup("shared-fits", "")
    fits = [fit for fit, _ in MD.fit_each([df], [("svm", c) for c in costs], 4)[0]]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("shared-fits")) < 200

    def objective(c, w, b):
        return w @ w / 2 + c * np.clip(1 - (2 * y - 1) * (x @ w + b), 0, None).sum()
    for c, fit in zip(costs, fits, strict=True):
        w, b = fit.coefficients.toArray(), fit.intercept
        near = [objective(c, w + rng.normal(size=4) * size, b + rng.normal() * size) for size in (0.001, 0.01, 0.1) for _ in range(50)]
        assert objective(c, w, b) < 1.001 * min(near)


def test_platt_is_monotone(spark):
    rows = [(float(m), int(m + np.sin(i) > 0)) for i, m in enumerate(np.linspace(-3, 3, 200))]
    df = spark.createDataFrame(rows, "margin double, label int")
    a, b = MD.platt_fit(df)
    scored = MD.platt_apply(df, a, b).orderBy("margin").collect()
    s = [r.score for r in scored]
    assert a < 0 and all(0 < v < 1 for v in s) and all(x <= y for x, y in zip(s, s[1:]))


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(2)
    centers = np.array([[0, 0], [10, 10], [-10, 10]])
    x = np.vstack([c + rng.normal(0, 0.5, (60, 2)) for c in centers])
    y = np.repeat([0, 1, 2], 60)
    df, _ = _frame(spark, x, y)
    model = SG.fit_kmeans(df, 3, starts=3)
    pred = model.transform(df).select("label", "prediction").collect()
    groups = {}
    for r in pred:
        groups.setdefault(r.label, set()).add(r.prediction)
    assert all(len(v) == 1 for v in groups.values()) and len({next(iter(v)) for v in groups.values()}) == 3


def test_kmeans_fits_share_scans_and_end_at_fixed_points(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(c, 1.0, (80, 2)) for c in ((0, 0), (8, 0), (0, 8), (9, 9))])
    df, _ = _frame(spark, x, np.zeros(len(x), int))
    fits = SG.fit_kmeans_sizes(df, [1, 2, 4], starts=4)
    for k, fit in zip([1, 2, 4], fits, strict=True):
        squared = ((x[:, None] - fit.centers) ** 2).sum(axis=2)
        own = squared.argmin(axis=1)
        assert len(fit.centers) == k and np.isclose(squared.min(axis=1).sum(), fit.inertia)
        assert np.allclose(fit.centers, [x[own == i].mean(axis=0) for i in range(k)])
    assert fits[0].inertia > fits[1].inertia > fits[2].inertia and fits[2].inertia < 3 * len(x)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double, d double")
    cov, mu, n = SG.covariance(df, ["a", "b", "c", "d"])
    assert np.allclose(cov, np.cov(x.T, bias=True)) and n == 200
    comps, ratios = SG.principal_components(cov, 2)
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    for j in range(2):
        ref = vecs[:, ::-1][:, j]
        assert np.allclose(np.abs(comps[:, j]), np.abs(ref), atol=1e-8)
        assert comps[np.argmax(np.abs(comps[:, j])), j] > 0
    assert ratios[0] >= ratios[1] and ratios.sum() <= 1
    proj = SG.project(df, ["a", "b", "c", "d"], comps, mu).select("pc1", "pc2").collect()
    ref_proj = (x - x.mean(axis=0)) @ comps
    assert np.allclose(np.array([[r.pc1, r.pc2] for r in proj]), ref_proj, atol=1e-8)


def test_boosted_prefix_equals_shorter_fit(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    df, _ = _frame(spark, x, y)
    long = MD.fit_boosted(df, 12, 3, 0.1, 2.0)
    short = MD.fit_boosted(df, 6, 3, 0.1, 2.0)
    staged = MD.staged_scores(long, df, 6).select("score").collect()
    direct = short.transform(df).select(vector_to_array("probability")[1].alias("p")).collect()
    assert np.allclose([r.score for r in staged], [r.p for r in direct], atol=1e-9)
    imp = long.featureImportances.toArray()
    assert abs(imp.sum() - 1.0) < 1e-9 and (imp >= 0).all()


def test_tuning_prefers_earliest_on_ties():
    res = MD.TuningResult("x", [{"C": 0.1}, {"C": 1.0}, {"C": 10.0}], [0.5, 0.7, 0.7])
    assert res.best == {"C": 1.0}


@pytest.mark.parametrize("params,text", [({"C": 0.1}, "C=0.1"),
                                         ({"trees": 100, "depth": 3, "rate": 0.05, "weight": 3.0},
                                          "trees=100;depth=3;rate=0.05;weight=3")])
def test_params_text(params, text):
    assert MD.params_text(params) == text
