"""The tuning learner against MLlib's boosted trees, and neighbours against all pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array

from churnscope.operators import boosting
from churnscope.operators import models as MD
from churnscope.operators.boosting import fit_folds, fold_recalls, staged_margins
from churnscope.operators.neighbours import _nearest, nearest_neighbours
from churnscope.operators.segments import assemble


def test_learner_agrees_with_mllib(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 20, (500, 3)).astype(float)
    label = ((x[:, 0] > 9) ^ (x[:, 1] > 14) ^ (rng.random(500) < 0.1)).astype(int)
    frame = assemble(spark.createDataFrame([(*map(float, r), int(y)) for r, y in zip(x, label, strict=True)],
                                           "a double, b double, c double, label int"), ["a", "b", "c"], "features")
    model = MD.fit_boosted(frame.coalesce(1), 8, 3, 0.1, 3.0)
    scored = model.transform(frame).select(vector_to_array("probability")[1].alias("p")).toPandas()["p"].to_numpy()
    margins = staged_margins(x, label, x, [8], 3, 0.1, 3.0)[8]
    assert np.mean(np.abs(1 / (1 + np.exp(-2 * margins)) - scored) < 0.02) > 0.97
    params = [{"trees": 8, "depth": 3, "rate": 0.1, "weight": 3.0}, {"trees": 2, "depth": 3, "rate": 0.1, "weight": 3.0}]
    recalls = fold_recalls([(frame, frame)], params, [[0, 1]])
    assert abs(recalls[0] - (scored[label == 1] >= 0.5).mean()) < 0.02


def test_neighbours_match_all_pairs(spark):
    points = np.random.default_rng(1).normal(size=(200, 8))
    names = [f"f{i}" for i in range(8)]
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)],
                                 "_id long, " + ", ".join(f"{n} double" for n in names))
    got = {(r["_id"], r["_pos"]): r["_nbr"] for r in nearest_neighbours(rows, names, 5).collect()}
    distance = ((points[:, None] - points) ** 2).sum(axis=2)
    np.fill_diagonal(distance, np.inf)
    nearest = np.argsort(distance, axis=1)[:, :5]
    assert got == {(i, k): int(nearest[i, k]) for i in range(200) for k in range(5)}


def test_all_validation_rows_count_when_training_rows_are_bounded(spark, monkeypatch):
    from churnscope.plans import training
    monkeypatch.setattr(training, "TUNING_ROWS", 50)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 2))
    rows = assemble(spark.createDataFrame([(*map(float, r), int(r[0] > 0.5)) for r in x], "a double, b double, label int"),
                    ["a", "b"], "features")
    train = training._bounded(rows)
    assert 20 < train.count() < 90
    params = [{"trees": 3, "depth": 1, "rate": 0.1, "weight": 3.0}, {"trees": 1, "depth": 1, "rate": 0.1, "weight": 3.0}]
    ensemble = fit_folds([train], params, [[0, 1]])[0, 0]
    churned = x[x[:, 0] > 0.5]
    margins = ensemble.staged_margins(churned, {1, 3})
    expected = [(margins[3] >= 0).mean(), (margins[1] >= 0).mean()]
    assert np.allclose(fold_recalls([(train, rows)], params, [[0, 1]]), expected)
    assert fold_recalls([(train, rows.where("label = 0"))], params, [[0, 1]]) == [0.0, 0.0]


def test_sibling_nodes_share_one_count(monkeypatch):
    rng = np.random.default_rng(4)
    binned, weight, product = rng.integers(0, 32, (3, 500)).astype(np.uint8), rng.integers(1, 4, 500).astype(float), rng.normal(size=500)
    histograms, added = boosting._Histograms(binned, weight), []
    histograms.root(product)
    plain = boosting._Histograms._sums
    monkeypatch.setattr(boosting._Histograms, "_sums", lambda self, node, rows, nodes: added.append(len(node)) or plain(self, node, rows, nodes))
    node = np.zeros(500, np.int64)
    for level in range(1, 4):
        node = node * 2 + (binned[level - 1] > 20)
        found = histograms.children(node)
        assert np.allclose(found, plain(histograms, node, slice(None), 1 << level))
    assert max(added) <= 250


def test_columns_with_few_bins_are_counted_together():
    rng = np.random.default_rng(5)
    bins = [2] * 12 + [5] * 8 + [32, 32]
    binned = np.stack([rng.permutation(np.arange(600) % n) for n in bins]).astype(np.uint8)
    weight, product, node = rng.integers(1, 4, 600).astype(float), rng.normal(size=600), rng.integers(0, 4, 600)
    histograms = boosting._Histograms(binned, weight)
    assert len(histograms.groups) < 8
    histograms.root(product)
    found = histograms._sums(node, slice(None), 4)
    for number, column in enumerate(binned):
        for kind, values in enumerate((weight, product)):
            assert np.allclose(found[kind, :, number].ravel(), np.bincount(node * 32 + column, values, 128))


def test_nearest_rows_of_many_queries_are_found_together(monkeypatch):
    x = np.random.default_rng(6).integers(0, 4, (150, 3)) * 1000.1
    rows = pd.DataFrame({"_id": np.random.default_rng(7).permutation(150), "_x": list(x)})
    exact, calls = np.einsum, []
    monkeypatch.setattr(np, "einsum", lambda *args: calls.append(1) or exact(*args))
    found = {query: list(ids) for query, ids, _ in _nearest(rows, rows, 6)}
    assert len(calls) == 1
    for query, point in zip(rows["_id"], x, strict=True):
        assert found[query] == list(rows["_id"].to_numpy()[np.lexsort((rows["_id"], ((x - point) ** 2).sum(axis=1)))][:6])
