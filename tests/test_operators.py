"""Edge cases of the generic operators on small hand-written rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.functions import columns as C
from churnscope.operators import explore, features as FE, metrics as M, profile, sampling as S
from churnscope.operators import neighbours
from churnscope.operators import segments
from churnscope.operators.joins import attach
from churnscope.operators.neighbours import nearest_neighbours
from churnscope.operators.ordering import global_rank, running_sums
from churnscope.operators.quantiles import exact_quantiles


def test_parse_plain_decimal(spark):
    vals = [" ", "", "abc", "NaN", "1d", None, "29.85", " 29.85 ", "1,234.50", "#####", "n/a", "-3.5", ".5",
            "5.", " 29.85"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(C.parse_plain_decimal("t")).collect()]
    assert got == [0, 0, 0, 0, 0, 0, 29.85, 29.85, 0, 0, 0, -3.5, 0.5, 0, 0]


def test_duplicate_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", None), ("a", "x")], "k string, v string")
    assert profile.duplicate_row_count(df).first()[0] == 2


def test_quartile_fences_and_outliers(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    f = profile.quartile_fences(df, ["x"]).first()
    assert (f.q1, f.q3, f.lower, f.upper) == (1.75, 4.75, -2.75, 9.25)
    assert profile.outlier_counts(df, ["x"]).first()["outliers"] == 1
    flat = spark.createDataFrame([(0,)] * 9 + [(1,)], "x int")
    assert profile.outlier_counts(flat, ["x"]).first()["outliers"] == 1


def test_fences_of_columns_without_values(spark):
    empty = spark.createDataFrame([], "x int, y double")
    assert {tuple(r) for r in profile.quartile_fences(empty, ["x", "y"]).collect()} == {
        ("x", None, None, None, None, None), ("y", None, None, None, None, None)}
    half = spark.createDataFrame([(None, 2.0), (None, 4.0)], "x int, y double")
    got = {r.column_name: (r.q1, r.q3) for r in profile.quartile_fences(half, ["x", "y"]).collect()}
    assert got == {"x": (None, None), "y": (2.5, 3.5)}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {"even": rng.normal(size=1001), "ties": rng.integers(0, 4, 2000) / 10, "one": np.array([-0.5]),
              "two": np.array([7.0, 3.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("one", None), (None, 5.0), ("none", None)]
    fractions = [0, 0.1, 0.25, 0.5, 0.75, 1]
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(5), ["g"], "v",
                                           fractions).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g].n == len(values)
        assert got[g].quantiles == pytest.approx(list(np.quantile(values, fractions)), abs=1e-12)


def test_vif(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 0.0), (3.0, 1.0)], "x double, y double")
    got = {r.feature: r.vif for r in profile.variance_inflation(df, ["x", "y"]).collect()}
    assert got["x"] == pytest.approx(7 / 3) and got["y"] == pytest.approx(7 / 3)
    singular = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "x double, y double")
    assert all(r.vif is None for r in profile.variance_inflation(singular, ["x", "y"]).collect())


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.column_a, r.column_b): r.correlation for r in explore.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None


def test_encoders(spark):
    df = spark.createDataFrame([("Yes",), ("No",), ("No internet service",), (None,), ("yes",)], "s string")
    assert [r[0] for r in df.select(C.yes_flag("s")).collect()] == [1, 0, 0, 0, 0]
    assert [r[0] for r in df.select(C.yes_no_code("s")).collect()] == [1, 0, None, None, None]
    net = spark.createDataFrame([("DSL",), ("Fiber optic",), ("No",), (None,), ("Fibre",)], "InternetService string")
    got = [tuple(r) for r in net.select(*C.one_hot("InternetService", ["DSL", "Fiber optic", "No"])).collect()]
    assert got == [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (None, None), (0.0, 0.0)]
    assert C.indicator_name("PaymentMethod", "Credit card (automatic)") == "PaymentMethod_Credit_card_automatic"


def test_bins_and_tiers(spark):
    t = spark.createDataFrame([(v,) for v in [0.0, 1000.0, 1000.01, 4000.0, 4000.01, 10800.0, -5.0]], "v double")
    assert [r[0] for r in t.select(C.spending_tier("v")).collect()] == [0, 0, 1, 1, 2, 2, 0]
    g = spark.createDataFrame([(v,) for v in [0, 12, 13, 24, 25, 48, 49, 72, 90, None]], "v int")
    assert [r[0] for r in g.select(C.tenure_group("v")).collect()] == [0, 0, 1, 1, 2, 2, 3, 3, 3, None]
    p = spark.createDataFrame([(v,) for v in [0.2999, 0.3, 0.5999, 0.6, None, 1.5]], "p double")
    assert [r[0] for r in p.select(C.risk_tier("p")).collect()] == ["Low", "Medium", "Medium", "High", None, "High"]


def test_standardizer(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "x double, c double")
    stats = FE.fit_standardizer(df, ["x", "c"])
    got = FE.standardize(df, stats).collect()
    assert [round(r.x, 6) for r in got] == [-1.224745, 0.0, 1.224745]
    assert [r.c for r in got] == [0.0, 0.0, 0.0]


def test_target_encoding(spark):
    train = spark.createDataFrame([("r1", "a", 1), ("r2", "a", 0), ("r3", "a", 1), ("r4", "b", 0)],
                                  "id string, cat string, label int")
    loo = {r.id: r.encoded for r in FE.target_encode_loo(train, "cat").collect()}
    assert loo == {"r1": 0.5, "r2": 1.0, "r3": 0.5, "r4": 0.5}
    means, g = FE.fit_target_encoding(train, "cat")
    test = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "cat string")
    got = [r.encoded for r in FE.apply_target_encoding(test, means, g, "cat").orderBy(F.asc_nulls_last("cat")).collect()]
    assert got == [pytest.approx(2 / 3), 0.0, 0.5, 0.5]


def test_class_quotas():
    assert S.class_quotas({0: 5174, 1: 1869}) == {0: 1035, 1: 374}
    assert sum(S.class_quotas({0: 3, 1: 3}).values()) == math.ceil(0.2 * 6)


def test_global_rank_matches_sort(spark):
    rng = np.random.default_rng(7)
    rows = [(int(g), float(v), i) for i, (g, v) in enumerate(zip(rng.integers(0, 2, 500), rng.integers(0, 40, 500)))]
    df = spark.createDataFrame(rows, "g int, v double, i int")
    got = {r.i: r.rank for r in global_rank(df, ["g"], [F.asc("v"), F.asc("i")], num_partitions=7).collect()}
    for g in (0, 1):
        order = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        assert [got[r[2]] for r in order] == list(range(len(order)))


def test_running_sums_skewed_group(spark):
    rows = [("hot", float(i % 13)) for i in range(400)] + [("cold", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("one", F.lit(1))
    out = running_sums(df.groupBy("g", "v").agg(F.count("one").alias("n")), ["g"], [F.desc("v")], ["n"],
                       num_partitions=5)
    got = {(r.g, r.v): r.cum_n for r in out.collect()}
    assert got[("hot", 0.0)] == 400 and got[("cold", 1.0)] == 1


def test_nearest_neighbours_exact(spark):
    rng = np.random.default_rng(3)
    pts = rng.integers(0, 6, size=(120, 3)).astype(float)  # made-up points with many ties
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "_id long, a double, b double, c double")
    nb = nearest_neighbours(df, ["a", "b", "c"], 5)
    got = {}
    for r in nb.collect():
        got.setdefault(r._id, []).append(r._nbr)
    for i in range(len(pts)):
        d = ((pts - pts[i]) ** 2).sum(axis=1)
        d[i] = np.inf
        kth = np.sort(d)[4]
        chosen = got[i]
        assert len(chosen) == 5
        assert all(d[j] <= kth for j in chosen)


def test_rows_visit_few_cells_at_any_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 25)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(20, 4)) * 10
    compared = []
    for n in (1000, 4000):
        x = centres[rng.integers(0, 20, n)] * rng.random((n, 1)) + rng.normal(size=(n, 4)) * 0.01
        rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(x)], "_id long, _x array<double>")
        cells, visits = neighbours.cells_and_visits(rows, 6)
        sizes = cells.groupBy("_cell").agg(F.count("*").alias("n"))
        compared.append(visits.join(sizes, "_cell").agg(F.sum("n")).first()[0] / n)
    assert compared[1] < 1.5 * compared[0] and compared[1] < 0.1 * 4000


def test_many_copies_of_a_row_are_neighbours_in_id_order(spark):
    rows = spark.createDataFrame([(i, 1.0, 2.0) for i in range(3000)] + [(3000, 1.5, 2.0)], "_id long, a double, b double")
    got = {}
    for r in nearest_neighbours(rows, ["a", "b"], 3).collect():
        got.setdefault(r["_id"], {})[r["_pos"]] = r["_nbr"]
    assert got == {i: dict(enumerate([j for j in range(5) if j != i][:3])) for i in range(3001)}


def test_hot_keys_join_whatever_the_size_of_the_side(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(600)], "i long, k string")
    side = spark.createDataFrame([("hot", 1)] + [(f"k{i}", 2) for i in range(300)], "k string, v int")
    for how in ("left", "inner", "left_anti"):
        expected = sorted(map(str, rows.join(side, "k", how).select(["k", "i"]).collect()))
        for limit in (10, 1000):
            assert sorted(map(str, attach(rows, side, ["k"], ["i"], how, limit).select("k", "i").collect())) == expected


def test_large_sides_are_never_broadcast(spark):
    rows = spark.range(100).select("id", (F.col("id") % 50).alias("k"))
    side = spark.range(50).select(F.col("id").alias("k"), F.lit(True).alias("known"))
    for spread_by in (["id"], []):
        joined = attach(rows, side, ["k"], spread_by, limit=10)
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.where("known").count() == 100


def test_training_frames_use_all_cores_and_first_rows_are_the_first(spark):
    assert segments.right_sized(spark.range(160_000).repartition(3)).rdd.getNumPartitions() == 8
    assert [segments.fitting_tasks(n, 12) for n in (0, 5000, 100_000, 700_000, 6_000_001)] == [1, 1, 5, 12, 24]
    rows = spark.range(5000).select(F.array(F.col("id").cast("double")).alias("x"), F.pmod(F.xxhash64("id"), F.lit(1 << 32)).cast("double").alias("place"))
    copies = rows.where("id < 3").crossJoin(spark.range(900).select())
    for frame in (rows, copies):
        assert segments._first_rows(frame, 40).tolist() == [r.x for r in frame.orderBy("place", "x").limit(40).collect()]
    assert len(segments._first_rows(rows, 9000)) == 5000


def test_split_by_counting_matches_the_sorted_split(spark, monkeypatch):
    rows = [(f"c{i % 900}", i % 4 // 3 if i % 7 else None, i) for i in range(4000)] + [("hot", 1, i) for i in range(1500)]
    df = spark.createDataFrame(rows, "customerID string, label int, i int")
    expected = {(r.i, r.customerID) for r in S.stratified_split(df).where("split = 'test'").collect()}
    for most in (5, 10_000):
        monkeypatch.setattr(S, "SORTED_ROWS", most)
        got = S.split_rows(df)
        assert got.columns == [*df.columns, "split"] and got.count() == df.where("label is not null").count()
        assert {(r.i, r.customerID) for r in got.where("split = 'test'").collect()} == expected


def test_smote_counts_and_interpolation(spark):
    rng = np.random.default_rng(11)
    rows = [(f"n{i}", 0, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(0, 1, (30, 2)))]
    rows += [(f"p{i}", 1, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(5, 1, (12, 2)))]
    df = spark.createDataFrame(rows, "customerID string, label int, a double, b double")
    out = S.smote(df, ["a", "b"])
    syn = out.where("is_synthetic").collect()
    assert len(syn) == 18 and all(r.label == 1 and r.customerID is None for r in syn)
    pos = np.array([[r[2], r[3]] for r in rows if r[1] == 1])
    lo, hi = pos.min(axis=0), pos.max(axis=0)
    for r in syn:
        assert lo[0] - 1e-9 <= r.a <= hi[0] + 1e-9 and lo[1] - 1e-9 <= r.b <= hi[1] + 1e-9
    again = S.smote(df, ["a", "b"]).where("is_synthetic")
    assert sorted((round(r.a, 9), round(r.b, 9)) for r in again.collect()) == \
        sorted((round(r.a, 9), round(r.b, 9)) for r in syn)


def test_curves_small(spark):
    df = spark.createDataFrame([("m", "a", 0, 0, 0.1), ("m", "b", 0, 1, 0.4), ("m", "c", 1, 0, 0.35),
                                ("m", "d", 1, 1, 0.8)], "model string, id string, label int, prediction int, score double")
    assert M.curve_areas(df).first().roc_auc == pytest.approx(0.75)
    assert M.curve_areas(df).first().average_precision == pytest.approx(5 / 6)
    roc = sorted((r.point, r.fpr, r.tpr) for r in M.roc_curve(df).collect())
    assert roc[0] == (0, 0.0, 0.0) and roc[-1][1:] == (1.0, 1.0)
    one_class = df.where("label = 1")
    assert M.curve_areas(one_class).first().roc_auc is None
    assert M.roc_curve(one_class).count() == 0


def test_published_metrics_from_counts(spark):
    counts = spark.createDataFrame(
        [("svm", 892, 143, 166, 208), ("logreg", 929, 106, 171, 203), ("segment", 776, 259, 123, 251),
         ("boosted", 593, 442, 35, 339)], "model string, tn long, fp long, fn long, tp long")
    m = {r.model: r for r in M.binary_metrics(counts).collect()}
    h = {r.model: r.hard_auc for r in M.hard_label_auc(counts).collect()}
    expected = {"svm": (0.7807, 0.5926, 0.5561, 0.5738, 0.7090), "logreg": (0.8034, 0.6570, 0.5428, 0.5944, 0.7202),
                "segment": (0.7289, 0.4922, 0.6711, 0.5679, 0.7104), "boosted": (0.6615, 0.4341, 0.9064, 0.5870, 0.7397)}
    for k, (acc, prec, rec, f1, auc) in expected.items():
        r = m[k]
        assert (round(r.accuracy, 4), round(r.precision, 4), round(r.recall, 4), round(r.f1, 4),
                round(h[k], 4)) == (acc, prec, rec, f1, auc)


def test_zero_denominators(spark):
    counts = spark.createDataFrame([("m", 5, 0, 0, 0)], "model string, tn long, fp long, fn long, tp long")
    r = M.binary_metrics(counts).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    assert M.hard_label_auc(counts).first().hard_auc is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v), "x") for v in [0, 1, 2, 3, 30]], "v double, g string")
    h = explore.histogram(df, ["v"], "g", bins=30).collect()
    assert len(h) == 30 and sum(r.rows for r in h) == 5
    assert {r.bin: r.rows for r in h}[30] == 1
    one = spark.createDataFrame([(4.0, "x")], "v double, g string")
    h1 = explore.histogram(one, ["v"], "g", bins=30).collect()
    assert min(r.lower for r in h1) == 3.5 and max(r.upper for r in h1) == 4.5


def test_number_formats_match_python(spark):
    vals = [(12345, 0.25614, 31.85, 71.045), (7, 0.125, 0.05, 1234.5)]
    df = spark.createDataFrame(vals, "c long, r double, t double, m double")
    got = df.select(C.format_count("c"), C.format_percent("r"), C.format_months("t"), C.format_dollars("m")).collect()
    for (c, r, t, m), row in zip(vals, got):
        assert tuple(row) == (f"{c:,}", f"{r * 100:,.2f}%", f"{t:,.1f} mo", f"${m:,.2f}")


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("Yes", "12.5", 3, float("nan")), (None, " 7 ", None, 2.0)],
                               "a string, b string, c int, d double")
    got = [tuple(r) for r in C.coerce_numeric(df).collect()]
    assert got == [(0.0, 12.5, 3.0, 0.0), (0.0, 7.0, 0.0, 2.0)]
