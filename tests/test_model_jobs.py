"""Jobs around trained models, on small tables and small parameter grids: laws of their results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from churnscope.operators.features import feature_expressions, standardize
from churnscope.plans import  scoring, segments, training
from churnscope.sources import tables as T
from sqlcheck import sf_dir

BASE = sf_dir("0.001")


@pytest.fixture(scope="module")
def customers(spark) -> pd.DataFrame:
    return segments.segmentation(spark, BASE).rows.toPandas()


def test_segment_reports_agree_with_the_rows(spark, customers):
    groups = customers.groupby("cluster")
    profile = segments.segment_profile(spark, BASE).toPandas().set_index("cluster").sort_index()
    assert (profile["customers"] == groups.size()).all()
    for column, measure in (("mean_tenure", "tenure"), ("mean_monthly", "MonthlyCharges"), ("mean_total", "TotalCharges"), ("churn_rate", "label")):
        assert np.allclose(profile[column], groups[measure].mean(), atol=0.0051)
    page = segments.dashboard_segments(spark, BASE).toPandas().set_index("cluster").sort_index()
    assert np.allclose(page["mean_total"], groups["TotalCharges"].mean()) and page["explained"].between(0, 1).all()
    assert list(page["segment"]) == ["Loyal High Value", "Mid Value Developing", "New Low Value"]
    known = customers.dropna(subset=["label", "raw_Contract"])
    by_contract = segments.segment_churn_by_contract(spark, BASE).toPandas().set_index(["cluster", "Contract"]).sort_index()
    expected = known.groupby(["cluster", "raw_Contract"])["label"].agg(["size", "sum"])
    assert (by_contract["customers"] == expected["size"]).all() and (by_contract["churned"] == expected["sum"]).all()


def test_segment_map_and_elbow(spark, customers):
    found = segments.segment_map(spark, BASE).toPandas()
    assert len(found) == len(customers) and abs(found[["pc1", "pc2"]].mean()).max() < 1e-9
    assert found["pc1"].var() >= found["pc2"].var() and found.groupby("cluster")["segment"].nunique().max() == 1
    seg = segments.segmentation(spark, BASE)
    x = standardize(seg.rows, seg.scaler).select(seg.segment_columns).toPandas().to_numpy()
    inertia = {r.k: r.inertia for r in segments.kmeans_elbow(spark, BASE).collect()}
    assert sorted(inertia) == list(range(2, 11)) and inertia[10] < inertia[2] <= ((x - x.mean(axis=0)) ** 2).sum()
    assert np.isclose(inertia[3], ((x[:, None] - seg.centers()) ** 2).sum(axis=2).min(axis=1).sum())


def test_segment_rule_and_decision_grid(spark):
    rows = training.segment_rule_predictions(spark, BASE).toPandas()
    train = training.model_frame(spark, BASE).train.toPandas()
    rates = train.groupby("Cluster")["label"].mean()
    assert (rows["prediction"] == (rows["cluster"] == rates.idxmax())).all() and len(rows) > 100
    grid = training.decision_grid(spark, BASE, size=12).toPandas()
    assert len(grid) == 144 and set(grid["prediction"]) <= {0, 1} and grid.groupby("gx")["x"].nunique().max() == 1
    assert np.allclose(np.diff(np.sort(grid["y"].unique())), np.diff(np.sort(grid["y"].unique()))[0])


def test_model_comparisons_cover_the_hold_out_rows(spark):
    test = training.model_frame(spark, BASE).test
    n, churned = test.count(), test.where("label = 1").count()
    report = training.train_churn_models(spark, BASE).toPandas()
    assert set(report["model"]) == {"logreg", "svm", "segment_rule", "boosted"} and (report["test_rows"] == n).all()
    assert (report["tp"] + report["fn"] == churned).all() and np.allclose(report["accuracy"], (report["tp"] + report["tn"]) / n)
    for rows, models in ((training.boosted_baselines(spark, BASE), {"baseline_a", "baseline_b"}),
                         (training.balanced_refits(spark, BASE), {"logreg", "svm"})):
        found = rows.toPandas()
        assert found.groupby("model").size().to_dict() == dict.fromkeys(models, n)
        assert ((found["score"] >= 0.5) == (found["prediction"] == 1)).all() and found["score"].between(0, 1).all()
    page = training.dashboard_performance(spark, BASE).toPandas()
    assert set(page["model"]) == {"logreg", "svm"} and page.drop(columns="model").stack().between(0, 1).all()


def test_curves_run_from_corner_to_corner(spark):
    curves = training.trained_model_curves(spark, BASE).toPandas()
    assert set(curves.loc[curves["curve"] == "roc", "model"]) == {"boosted", "logreg", "svm", "segment_rule"}
    for (_, kind), rows in curves.sort_values(["x", "y"]).groupby(["model", "curve"]):
        assert (rows["x"].min(), rows["x"].max()) == (0, 1) and rows["y"].between(0, 1).all()
        assert kind == "pr" or (rows["y"].is_monotonic_increasing and rows["y"].iloc[-1] == 1)


def test_reasons_add_up_to_each_score(spark):
    rows = scoring.score_reasons(spark, BASE).toPandas()
    per_request = rows.groupby("request_id").agg(n=("feature", "nunique"), total=("contribution", "sum"), base=("base", "first"),
                                                 p=("probability", "first"))
    assert (per_request["n"] == 25).all() and rows["base"].nunique() == 1
    assert np.allclose(per_request["base"] + per_request["total"], np.log(per_request["p"] / (1 - per_request["p"])))
