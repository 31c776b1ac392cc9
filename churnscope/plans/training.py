"""Model training jobs: tuned linear models, kernel SVM, calibration, boosted trees and the bundle.

Every job starts from the model frame: distinct labelled customer rows with
the 24 base features, the k-means segment as ``Cluster`` (the 25th
classifier feature), and the reproducible stratified split and folds.  Test
rows never reach a fit: scalers, balancing and models are fitted on training
rows (inside each fold while tuning) and only applied to test rows.
"""

from __future__ import annotations

import hashlib
import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.operators import features as FE
from churnscope.operators import metrics as M
from churnscope.operators import models as MD
from churnscope.operators import sampling as S
from churnscope.operators.boosting import fold_recalls
from churnscope.operators.segments import assemble, right_sized
from churnscope.plans.segments import Segmentation, segmentation
from churnscope.session import checkpoint_root, work_dir
from churnscope.sources import registry
from churnscope.sources.bundle import Bundle
from churnscope.sources.tables import manifest

log = logging.getLogger(__name__)
_CACHE: dict = {}

# A tuning fit is held by one task; more training rows than this are sampled for it, but neither for its
# validation nor for the final fit.
TUNING_ROWS = 200_000


@dataclass
class ModelFrame:
    rows: DataFrame            # labelled rows with features, Cluster, split, fold
    columns: list[str]         # the 25 classifier columns in manifest order
    seg: Segmentation

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")


def _memo(spark: SparkSession, base: str, name: str, build):
    key = (spark.sparkContext.applicationId, registry.fingerprint(spark, base, ACCOUNT_TABLES), name)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


ACCOUNT_TABLES = ("subscriber_accounts", "feature_manifest")


def _tuned(spark: SparkSession, base: str, family: str, build) -> MD.TuningResult:
    """Tuning result of ``family``: from this process, the registry, or a fresh run saved to it."""
    def load_or_build():
        path = registry.entry_path(spark, base, ACCOUNT_TABLES, f"tuning/{family}")
        if registry.exists(spark, path):
            d = registry.load_json(spark, path)
            return MD.TuningResult(d["family"], d["params"], d["mean_recall"])
        res = build()
        registry.save_json(spark, path, {"family": res.family, "params": res.params,
                                         "mean_recall": res.mean_recall})
        return res
    return _memo(spark, base, f"tune_{family}", load_or_build)


def model_frame(spark: SparkSession, base: str) -> ModelFrame:
    def build():
        seg = segmentation(spark, base)
        rows = seg.rows.withColumn("Cluster", F.col("cluster").cast("double"))
        checkpoint_root(spark)
        split = S.stratified_split(rows).checkpoint(eager=True)
        return ModelFrame(split, seg.classifier_columns, seg)
    return _memo(spark, base, "model_frame", build)


def _report(spark: SparkSession, name: str, payload: dict) -> None:
    """Log the chosen parameters and write them as a one-row JSON table."""
    log.info("%s: %s", name, payload)
    path = f"{work_dir(spark, 'reports')}/{name}"
    spark.createDataFrame([(name, json.dumps(payload, sort_keys=True))], "job string, report string") \
        .coalesce(1).write.mode("overwrite").json(path)


def _scaled(mf: ModelFrame, rows: DataFrame, stats) -> DataFrame:
    return MD.scaled_vectors(rows, mf.columns, stats)


def _fold_vectors(mf: ModelFrame, scaled: bool = True) -> list[tuple[DataFrame, DataFrame]]:
    """Each fold's training and validation rows, z-scored with its training statistics or as built."""
    out = []
    for k in range(spec.N_FOLDS):
        train, valid = mf.train.where(F.col("fold") != k), mf.train.where(F.col("fold") == k)
        stats = FE.fit_standardizer(train, mf.columns) if scaled else _identity(mf.columns)
        out.append((_scaled(mf, train, stats), _scaled(mf, valid, stats)))
    return out


def _fold_fits(spark: SparkSession, base: str, name: str, folds: list[tuple[DataFrame, DataFrame]],
               models: list[tuple[str, float]]) -> list:
    """For each fold the fits of ``models`` on its training rows; those known from before are not fitted again."""
    tables = spark.sparkContext.applicationId, registry.fingerprint(spark, base, ACCOUNT_TABLES), f"folds_{name}"
    missing = [model for model in models if (*tables, model) not in _CACHE]
    if missing:
        fits = MD.fit_each([train for train, _ in folds], missing, len(model_frame(spark, base).columns))
        _CACHE.update({(*tables, model): own for model, own in zip(missing, zip(*fits, strict=True), strict=True)})
    return list(zip(*[_CACHE[*tables, model] for model in models], strict=True))


def _tune_linear(spark: SparkSession, base: str, family: str) -> MD.TuningResult:
    """Mean recall of each error cost over the folds, for a linear model or the radial-kernel SVM."""
    def build():
        folds = _fold_vectors(model_frame(spark, base))
        fits = _fold_fits(spark, base, "scaled", folds, [(family, c) for c in MD.C_GRID])
        return MD.TuningResult(family, [{"C": c} for c in MD.C_GRID], MD.mean_recalls(fits, [valid for _, valid in folds]))
    return _tuned(spark, base, family, build)


def _held_out_margins(fits: list, valids: list[DataFrame]) -> DataFrame:
    """Margins of every training row from the one of ``fits`` that did not see its fold."""
    parts = [fit.transform(valid, fmap).select("label", "margin") for (fit, fmap), valid in zip(fits, valids, strict=True)]
    return reduce(DataFrame.unionByName, parts).checkpoint(eager=True)


# ---------------------------------------------------------------- logistic regression

def tune_logistic(spark: SparkSession, base: str) -> MD.TuningResult:
    return _tune_linear(spark, base, "logreg")


def logistic_predictions(spark: SparkSession, base: str, c: float | None = None) -> DataFrame:
    mf = model_frame(spark, base)
    if c is None:
        res = tune_logistic(spark, base)
        c = res.best["C"]
        _report(spark, "logistic_regression", {"C": c, "mean_recall": res.mean_recall[res.best_index]})
    stats = FE.fit_standardizer(mf.train, mf.columns)
    model = MD.fit_logistic(_scaled(mf, mf.train, stats), c)
    pred = MD.logistic_scores(model, _scaled(mf, mf.test, stats))
    return pred.select(spec.KEY, "label", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"),
                       "score")


def logistic_regression_fit(spark: SparkSession, base: str) -> DataFrame:
    """L2 logistic regression tuned for class-1 recall; hold-out churn probabilities."""
    return logistic_predictions(spark, base)


# ---------------------------------------------------------------- linear SVM

def tune_linear_svm(spark: SparkSession, base: str) -> MD.TuningResult:
    return _tune_linear(spark, base, "svm")


def linear_svm_predictions(spark: SparkSession, base: str) -> DataFrame:
    mf = model_frame(spark, base)
    res = tune_linear_svm(spark, base)
    c = res.best["C"]
    _report(spark, "linear_svm", {"C": c, "mean_recall": res.mean_recall[res.best_index]})
    stats = FE.fit_standardizer(mf.train, mf.columns)
    pred = MD.fit_linear_svm(_scaled(mf, mf.train, stats), c).transform(_scaled(mf, mf.test, stats))
    return pred.select(spec.KEY, "label", F.when(F.col("margin") > 0, 1).otherwise(0).alias("prediction"),
                       "margin")


def linear_svm_fit(spark: SparkSession, base: str) -> DataFrame:
    """Linear maximum-margin classifier tuned for class-1 recall; hold-out margins."""
    return linear_svm_predictions(spark, base)


# ---------------------------------------------------------------- radial-kernel SVM

def tune_rbf_svm(spark: SparkSession, base: str) -> MD.TuningResult:
    return _tune_linear(spark, base, "svm_rbf")


def rbf_state(spark: SparkSession, base: str):
    def build():
        mf = model_frame(spark, base)
        res = tune_rbf_svm(spark, base)
        c = res.best["C"]
        _report(spark, "rbf_svm", {"C": c, "mean_recall": res.mean_recall[res.best_index]})
        stats = FE.fit_standardizer(mf.train, mf.columns)
        model, fmap = MD.fit_each([_scaled(mf, mf.train, stats)], [("svm_rbf", c)], len(mf.columns))[0][0]
        return c, stats, model, fmap
    return _memo(spark, base, "rbf_state", build)


def rbf_svm_fit(spark: SparkSession, base: str) -> DataFrame:
    """Radial-kernel SVM (random Fourier features) tuned for recall; hold-out margins."""
    mf = model_frame(spark, base)
    _, stats, model, fmap = rbf_state(spark, base)
    pred = MD.rbf_margins(model, fmap, _scaled(mf, mf.test, stats))
    return pred.select(spec.KEY, "label", F.when(F.col("margin") > 0, 1).otherwise(0).alias("prediction"),
                       "margin")


def svm_probability_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Platt-calibrated churn probabilities for the kernel SVM, fitted on out-of-fold margins."""
    mf = model_frame(spark, base)
    c, stats, model, fmap = rbf_state(spark, base)
    a, b = MD.platt_fit(out_of_fold_margins(spark, base, c))
    test = MD.rbf_margins(model, fmap, _scaled(mf, mf.test, stats))
    scored = MD.platt_apply(test, a, b)
    return scored.select(spec.KEY, "label", "margin", "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"))


def out_of_fold_margins(spark: SparkSession, base: str, c: float, scaled: bool = True) -> DataFrame:
    """Kernel-SVM margins of every training row from the fit that did not see its fold.

    With ``scaled`` the features are z-scored with each fold's training
    statistics, as in tuning; without it they are used as built.
    """
    def build():
        folds = _fold_vectors(model_frame(spark, base), scaled)
        fits = _fold_fits(spark, base, "scaled" if scaled else "raw", folds, [("svm_rbf", c)])
        return _held_out_margins([own[0] for own in fits], [valid for _, valid in folds])
    return _memo(spark, base, f"rbf_margins_{c}_{scaled}", build)


def _identity(columns) -> dict[str, tuple[float, float]]:
    """Scaler statistics that leave every column as it is."""
    return {c: (0.0, 1.0) for c in columns}


# ---------------------------------------------------------------- boosted trees

def _bounded(rows: DataFrame) -> DataFrame:
    """At most about ``TUNING_ROWS`` rows, chosen by hash; one tuning fit is one task."""
    n = rows.count()
    if n <= TUNING_ROWS:
        return rows
    log.warning("tuning on about %d of %d rows", TUNING_ROWS, n)
    place = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(1 << 20))
    return rows.where(place < int((1 << 20) * TUNING_ROWS / n))


def tune_boosted(spark: SparkSession, base: str, grid=None) -> MD.TuningResult:
    """Mean recall of each combination of ``grid`` over the folds, balanced and scaled within each fold."""
    mf = model_frame(spark, base)
    grid = grid or MD.BOOSTED_GRID

    def fold(number: int):
        train, valid = _bounded(mf.train.where(F.col("fold") != number)), mf.train.where(F.col("fold") == number)
        stats = FE.fit_standardizer(train, mf.columns)
        balanced = S.smote(train, mf.columns)
        return _scaled(mf, balanced, stats), _scaled(mf, valid, stats)

    def build():
        with ThreadPoolExecutor(max_workers=spec.N_FOLDS) as pool:
            folds = list(pool.map(fold, range(spec.N_FOLDS)))
        return MD.TuningResult("boosted", grid, fold_recalls(folds, grid, MD.boosted_groups(grid)))
    name = "boosted-" + hashlib.sha1(json.dumps(grid, sort_keys=True).encode()).hexdigest()[:10]
    return _tuned(spark, base, name, build)


def balanced_train(spark: SparkSession, base: str):
    def build():
        mf = model_frame(spark, base)
        stats = FE.fit_standardizer(mf.train, mf.columns)
        balanced = _scaled(mf, S.smote(mf.train, mf.columns), stats)
        return stats, right_sized(balanced.checkpoint(eager=True))
    return _memo(spark, base, "balanced_train", build)


def deployed_bundle_path(spark: SparkSession, base: str) -> str:
    """Registry folder of the deployed bundle for the tables under ``base``."""
    return registry.entry_path(spark, base, ACCOUNT_TABLES, "bundle")


def _with_recall(result: MD.TuningResult) -> dict:
    return {**result.best, "mean_recall": result.mean_recall[result.best_index]}


def boosted_state(spark: SparkSession, base: str):
    """Chosen parameters, classifier scaler and fitted deployed model (trained once per table version)."""
    def build():
        path = deployed_bundle_path(spark, base)
        if registry.exists(spark, path):
            b = Bundle.load(spark, path)
            _report(spark, "boosted_trees", _with_recall(tune_boosted(spark, base)))
            return b.params, b.classifier_scaler, b.model
        mf = model_frame(spark, base)
        res = tune_boosted(spark, base)
        p = res.best
        _report(spark, "boosted_trees", _with_recall(res))
        stats, bal = balanced_train(spark, base)
        model = MD.fit_boosted(bal, p["trees"], p["depth"], p["rate"], p["weight"])
        Bundle(segment_scaler=mf.seg.scaler, centers=mf.seg.centers().tolist(),
               segment_columns=mf.seg.segment_columns, classifier_columns=mf.columns,
               classifier_scaler=stats, model=model, params=p).save(spark, path)
        return p, stats, model
    return _memo(spark, base, "boosted_state", build)


def _scored(pred: DataFrame) -> DataFrame:
    p = MD.probability_of_churn(pred)
    return p.select(spec.KEY, "label", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("prediction"), "score")


def boosted_trees_fit(spark: SparkSession, base: str) -> DataFrame:
    """The deployed model: boosted trees on SMOTE-balanced rows, tuned for recall; hold-out scores."""
    mf = model_frame(spark, base)
    _, stats, model = boosted_state(spark, base)
    return _scored(model.transform(_scaled(mf, mf.test, stats)))


# Trees, depth and rate of the untuned baselines.
BASELINES = {"baseline_a": (100, 4, 0.1), "baseline_b": (100, 6, 0.1)}


def boosted_baselines(spark: SparkSession, base: str) -> DataFrame:
    """Two untuned boosted baselines on balanced rows: depth 4, which keeps trees below 32 leaves, and depth 6."""
    mf = model_frame(spark, base)
    stats, bal = balanced_train(spark, base)
    test = _scaled(mf, mf.test, stats)
    out = None
    for name, (trees, depth, rate) in BASELINES.items():
        model = MD.fit_boosted(bal, trees, depth, rate, 1.0)
        part = _scored(model.transform(test)).select(F.lit(name).alias("model"), spec.KEY, "label",
                                                     "prediction", "score")
        out = part if out is None else out.unionByName(part)
    return out


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    """Top fifteen features of the deployed boosted model by share of total loss reduction."""
    mf = model_frame(spark, base)
    _, _, model = boosted_state(spark, base)
    imp = model.featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    names = FE.manifest_lists(manifest(spark, base))[spec.CLASSIFIER_LIST]
    rows = [(name, float(v) / total) for name, v in zip(names, imp, strict=True)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return FE.top_k(df, "importance", "feature", 15).select("rank", "feature", "importance")


def grid_search_recall(spark: SparkSession, base: str) -> DataFrame:
    """Every tried combination of the three tuned families with its mean recall and rank."""
    rows = []
    for res in (tune_logistic(spark, base), tune_linear_svm(spark, base), tune_boosted(spark, base)):
        order = sorted(range(len(res.params)), key=lambda i: (-res.mean_recall[i], i))
        rank = {i: r + 1 for r, i in enumerate(order)}
        for i, p in enumerate(res.params):
            rows.append((res.family, MD.params_text(p), float(res.mean_recall[i]), rank[i]))
    return spark.createDataFrame(rows, "model string, params string, mean_recall double, rank int")


# ---------------------------------------------------------------- refits on balanced rows

BALANCED_GRID = [{"model": "logreg", "C": c} for c in MD.C_GRID] + [
    {"model": "svm", "C": c, "kernel": kernel} for c in MD.C_GRID for kernel in ("rbf", "linear")]


def _balanced_vectors(mf: ModelFrame, train: DataFrame, held_out: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Balanced train rows and the real held-out rows, both z-scored with statistics of the balanced rows."""
    balanced = S.smote(train, mf.columns).checkpoint()
    stats = FE.fit_standardizer(balanced, mf.columns)
    return _scaled(mf, balanced, stats), _scaled(mf, held_out, stats)


def _balanced_folds(spark: SparkSession, base: str) -> list[tuple[DataFrame, DataFrame]]:
    mf = model_frame(spark, base)

    def build():
        with ThreadPoolExecutor(max_workers=spec.N_FOLDS) as pool:
            return list(pool.map(lambda k: _balanced_vectors(
                mf, mf.train.where(F.col("fold") != k), mf.train.where(F.col("fold") == k)), range(spec.N_FOLDS)))
    return _memo(spark, base, "balanced_folds", build)


def _family(params: dict) -> tuple[str, float]:
    return "svm_rbf" if params.get("kernel") == "rbf" else params["model"], params["C"]


def tune_balanced(spark: SparkSession, base: str) -> MD.TuningResult:
    """Mean class-1 recall of every combination over the folds; only real rows are validated on."""
    def build():
        folds = _balanced_folds(spark, base)
        fits = _fold_fits(spark, base, "balanced", folds, [_family(p) for p in BALANCED_GRID])
        return MD.TuningResult("balanced", BALANCED_GRID, MD.mean_recalls(fits, [valid for _, valid in folds]))
    return _tuned(spark, base, "balanced", build)


def balanced_refits(spark: SparkSession, base: str) -> DataFrame:
    """SVM and logistic regression tuned on balanced rows; hold-out churn probabilities of both."""
    def build():
        mf = model_frame(spark, base)
        tuned = tune_balanced(spark, base)
        best = {}
        for params, mean in zip(tuned.params, tuned.mean_recall, strict=True):
            if params["model"] not in best or mean > best[params["model"]]["mean_recall"]:
                best[params["model"]] = {**params, "mean_recall": mean}
        _report(spark, "balanced_refits", best)
        train, test = _balanced_vectors(mf, mf.train, mf.test)
        chosen = [_family(best["logreg"]), _family(best["svm"])]
        (logreg, _), (svm, fmap) = MD.fit_each([train], chosen, len(mf.columns))[0]
        folds = _balanced_folds(spark, base)
        fits = _fold_fits(spark, base, "balanced", folds, chosen[1:])
        a, b = MD.platt_fit(_held_out_margins([own[0] for own in fits], [valid for _, valid in folds]))
        parts = [rows.select(F.lit(name).alias("model"), spec.KEY, "label",
                             (F.col("score") >= 0.5).cast("int").alias("prediction"), "score")
                 for name, rows in (("logreg", MD.logistic_scores(logreg, test)),
                                    ("svm", MD.platt_apply(svm.transform(test, fmap), a, b)))]
        return parts[0].unionByName(parts[1]).checkpoint()
    return _memo(spark, base, "balanced_refits", build)


def trained_model_curves(spark: SparkSession, base: str) -> DataFrame:
    """ROC and precision-recall points of the models trained here on the hold-out customers.

    The segment rule has only hard predictions, so it gets no precision-recall curve.
    """
    boosted = boosted_trees_fit(spark, base).select(F.lit("boosted").alias("model"), "label", "score")
    rule = segment_rule_predictions(spark, base).select(F.lit("segment_rule").alias("model"), "label",
                                                        F.col("prediction").cast("double").alias("score"))
    scores = boosted.unionByName(balanced_refits(spark, base).select("model", "label", "score")).checkpoint()
    roc = M.roc_curve(scores.unionByName(rule)).select(
        "model", F.lit("roc").alias("curve"), "point", "threshold", F.col("fpr").alias("x"), F.col("tpr").alias("y"))
    pr = M.pr_curve(scores).select(
        "model", F.lit("pr").alias("curve"), "point", "threshold", F.col("recall").alias("x"), F.col("precision").alias("y"))
    return roc.unionByName(pr)


# ---------------------------------------------------------------- segment rule

def segment_rule_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out churn predicted by segment: the segment with the highest training churn rate churns."""
    mf = model_frame(spark, base)
    rates = mf.train.groupBy(F.col("cluster").cast("int").alias("c")) \
        .agg(F.avg(F.col("label").cast("double")).alias("r")).collect()
    churning = min(rates, key=lambda r: (-r["r"], r["c"]))["c"] if rates else -1
    # "Cluster" (the double feature) and "cluster" are one column to Spark's case-insensitive names.
    return mf.test.select(spec.KEY, "label", F.col("cluster").cast("int").alias("cluster"),
                          F.when(F.col("cluster") == churning, 1).otherwise(0).alias("prediction"))


# ---------------------------------------------------------------- bundle

def save_bundle(spark: SparkSession, base: str, path: str) -> str:
    """Save scalers, segments, the deployed model and the manifest as one bundle folder."""
    mf = model_frame(spark, base)
    params, stats, model = boosted_state(spark, base)
    Bundle(segment_scaler=mf.seg.scaler, centers=mf.seg.centers().tolist(),
           segment_columns=mf.seg.segment_columns, classifier_columns=mf.columns,
           classifier_scaler=stats, model=model, params=params).save(spark, path)
    return path


# ---------------------------------------------------------------- end to end

def train_churn_models(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Train all models, report hold-out quality per model, and save features, bundle and manifest."""
    from churnscope.sources.bundle import write_manifest
    out = out or work_dir(spark, "training")
    mf = model_frame(spark, base)
    mf.rows.drop("raw_Contract", "raw_PaymentMethod").write.mode("overwrite").parquet(f"{out}/model_features")
    lists = FE.manifest_lists(manifest(spark, base))
    write_manifest(spark, lists[spec.SEGMENT_LIST], lists[spec.CLASSIFIER_LIST], f"{out}/manifest")
    lr = logistic_predictions(spark, base).select(F.lit("logreg").alias("model"), spec.KEY, "label", "prediction")
    svm = linear_svm_predictions(spark, base).select(F.lit("svm").alias("model"), spec.KEY, "label", "prediction")
    rule = segment_rule_predictions(spark, base).select(F.lit("segment_rule").alias("model"), spec.KEY, "label",
                                                        "prediction")
    boosted = boosted_trees_fit(spark, base).select(F.lit("boosted").alias("model"), spec.KEY, "label",
                                                    "prediction")
    save_bundle(spark, base, f"{out}/bundle")
    preds = lr.unionByName(svm).unionByName(rule).unionByName(boosted)
    counts = M.confusion_counts(preds)
    return (counts.join(M.binary_metrics(counts), "model").join(M.hard_label_auc(counts), "model")
            .select("model", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("test_rows"),
                    "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "hard_auc"))


def dashboard_performance(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression and kernel SVM at C = 10 on the standard split, with hold-out quality and curve areas.

    As on the performance page, the models see the features as built (with
    the segment as Cluster): no resampling and no scaling.
    """
    mf = model_frame(spark, base)
    stats = _identity(mf.columns)
    te = _scaled(mf, mf.test, stats)
    (logreg, _), (rbf, fmap) = MD.fit_each([_scaled(mf, mf.train, stats)], [("logreg", 10.0), ("svm_rbf", 10.0)], len(mf.columns))[0]
    lr = MD.logistic_scores(logreg, te).select(F.lit("logreg").alias("model"), spec.KEY, "label", "score")
    a, b = MD.platt_fit(out_of_fold_margins(spark, base, 10.0, scaled=False))
    svm = MD.platt_apply(MD.rbf_margins(rbf, fmap, te), a, b).select(
        F.lit("svm").alias("model"), spec.KEY, "label", "score")
    preds = (lr.unionByName(svm).withColumn("prediction", F.when(F.col("score") >= 0.5, 1).otherwise(0))
             .withColumnRenamed(spec.KEY, "id"))
    counts = M.confusion_counts(preds)
    return (M.binary_metrics(counts).join(M.curve_areas(preds), "model")
            .select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"))


def decision_grid(spark: SparkSession, base: str, size: int = 300, pad: float = 0.5) -> DataFrame:
    """Decision regions of a radial-kernel SVM (C = 1) over the first two principal components.

    Components are fitted on the scaled training rows; the grid spans the
    training projections padded by ``pad`` and is generated by Spark
    (``size`` x ``size`` points), then scored by the fitted model.
    """
    from churnscope.operators import segments as SG
    mf = model_frame(spark, base)
    stats = FE.fit_standardizer(mf.train, mf.columns)
    train = FE.standardize(mf.train, stats)
    cov, mu, _ = SG.covariance(train, mf.columns)
    comps, _ = SG.principal_components(cov, 2)
    proj = assemble(SG.project(train, mf.columns, comps, mu), ["pc1", "pc2"], "features").select("features", "label", "pc1", "pc2")
    model, fmap = MD.fit_each([proj], [("svm_rbf", 1.0)], 2)[0][0]
    b = proj.agg(F.min("pc1").alias("x0"), F.max("pc1").alias("x1"),
                 F.min("pc2").alias("y0"), F.max("pc2").alias("y1")).first()
    x0, x1, y0, y1 = b["x0"] - pad, b["x1"] + pad, b["y0"] - pad, b["y1"] + pad
    step_x, step_y = (x1 - x0) / (size - 1), (y1 - y0) / (size - 1)
    grid = (spark.range(size * size)
            .select((F.col("id") / size).cast("int").alias("_i"), (F.col("id") % size).cast("int").alias("_j"))
            .select((F.col("_i") + 1).alias("gx"), (F.col("_j") + 1).alias("gy"),
                    (F.lit(x0) + F.col("_i") * F.lit(step_x)).alias("x"),
                    (F.lit(y0) + F.col("_j") * F.lit(step_y)).alias("y")))
    scored = MD.rbf_margins(model, fmap, assemble(grid, ["x", "y"], "features"))
    return scored.select(F.col("gx").cast("int"), F.col("gy").cast("int"), "x", "y",
                         F.when(F.col("margin") > 0, 1).otherwise(0).alias("prediction"))
