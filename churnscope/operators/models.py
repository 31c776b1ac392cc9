"""Churn classifiers and their recall-driven tuning.

* Logistic regression, the linear SVM and the radial-kernel SVM are fitted in shared
  scans (``linear``), all folds and error costs at once.
* SVM margins become probabilities by a one-feature logistic fit on
  out-of-fold margins (Platt 1999).
* Boosted trees are MLlib GBTs with a class-1 row weight.
* Tuning scores every parameter combination by mean class-1 recall over the
  stratified folds; scaling and class balancing are refitted inside each fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.operators.linear import FourierMap, LinearFit, Problem, fit_all
from churnscope.operators.segments import assemble

C_GRID = [0.1, 1.0, 10.0]
SVM_STEPS = 300
BOOSTED_GRID = [
    {"trees": t, "depth": d, "rate": r, "weight": w}
    for t in (100, 200) for d in (3, 5) for r in (0.05, 0.1) for w in (1.0, 3.0)
]


# ---------------------------------------------------------------- preparation

def scaled_vectors(df: DataFrame, cols: Sequence[str], stats: dict[str, tuple[float, float]],
                   out: str = "features") -> DataFrame:
    """z-score ``cols`` with fitted statistics and assemble them into one vector."""
    z = df.withColumns({f"_z_{c}": (F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1]) for c in cols})
    v = assemble(z, [f"_z_{c}" for c in cols], out)
    return v.drop(*[f"_z_{c}" for c in cols])


# ---------------------------------------------------------------- linear models and the radial kernel

def fit_logistic(train: DataFrame, c: float) -> LinearFit:
    return fit_all([train], [Problem(0, c, hinge=False)])[0]


def fit_linear_svm(train: DataFrame, c: float) -> LinearFit:
    return fit_all([train], [Problem(0, c, hinge=True)], SVM_STEPS)[0]


def probability_of_churn(pred: DataFrame, out: str = "score") -> DataFrame:
    return pred.withColumn(out, vector_to_array(F.col("probability"))[1])


def logistic_scores(model: LinearFit, df: DataFrame, out: str = "score") -> DataFrame:
    """Churn probabilities of a logistic regression."""
    return model.transform(df).withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))


def rbf_gamma(train_vectors: DataFrame, d: int, features: str = "features") -> float:
    """gamma = 1 / (d var(X)) with var over all entries of the (scaled) training matrix."""
    flat = train_vectors.select(F.explode(vector_to_array(F.col(features))).alias("v"))
    var = flat.agg(F.var_pop("v")).first()[0] or 1.0
    return 1.0 / (d * var) if var > 0 else 1.0 / d


def fit_rbf_svm(train: DataFrame, c: float, fmap: FourierMap) -> LinearFit:
    return fit_all([train], [Problem(0, c, hinge=True, fmap=fmap)], SVM_STEPS)[0]


def rbf_margins(model: LinearFit, fmap: FourierMap, df: DataFrame) -> DataFrame:
    return model.transform(df, fmap)


def fit_each(trains: Sequence[DataFrame], models: Sequence[tuple[str, float]], d: int) -> list[list[tuple[LinearFit, FourierMap | None]]]:
    """For each training frame the fits of ``models``, pairs of a family (logreg, svm or svm_rbf) and its C."""
    radial = any(family == "svm_rbf" for family, _ in models)
    maps = [FourierMap.draw(d, rbf_gamma(train, d)) if radial else None for train in trains]
    problems = [Problem(number, c, family != "logreg", fmap if family == "svm_rbf" else None)
                for number, fmap in enumerate(maps) for family, c in models]
    fits = [(fit, problem.fmap) for fit, problem in zip(fit_all(trains, problems, SVM_STEPS), problems, strict=True)]
    return [fits[at:at + len(models)] for at in range(0, len(fits), len(models))]


def mean_recalls(fits: Sequence[Sequence[tuple[LinearFit, FourierMap | None]]], valids: Sequence[DataFrame]) -> list[float]:
    """Class-1 recall of each model on the validation rows of its fold, averaged over the folds."""
    def recalls(own: Sequence[tuple[LinearFit, FourierMap | None]], valid: DataFrame) -> list[float]:
        found = valid.where("label = 1").select(*[(fit.margins(fmap=fmap) > 0).cast("double").alias(f"m{i}") for i, (fit, fmap) in enumerate(own)])
        return [share or 0.0 for share in found.agg(*[F.avg(c) for c in found.columns]).first()]
    by_fold = [recalls(own, valid) for own, valid in zip(fits, valids, strict=True)]
    return [sum(shares) / len(by_fold) for shares in zip(*by_fold, strict=True)]


def platt_fit(margins: DataFrame, label: str = "label", margin: str = "margin") -> tuple[float, float]:
    """Maximum-likelihood sigmoid p = 1 / (1 + exp(a m + b)) on (margin, label) rows."""
    v = assemble(margins.select(F.col(margin).cast("double").alias("_m"), F.col(label).alias("label")),
                 ["_m"], "features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            standardization=False, maxIter=200, tol=1e-12)
    m = lr.fit(v)
    return -float(m.coefficients[0]), -float(m.intercept)


def platt_apply(df: DataFrame, a: float, b: float, margin: str = "margin", out: str = "score") -> DataFrame:
    return df.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * F.col(margin) + F.lit(b))))


# ---------------------------------------------------------------- boosted trees

def fit_boosted(train: DataFrame, trees: int, depth: int, rate: float, weight: float = 1.0,
                label: str = "label", seed: int = 42):
    w = train.withColumn("_w", F.when(F.col(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0)))
    gbt = GBTClassifier(featuresCol="features", labelCol=label, weightCol="_w", maxIter=trees,
                        maxDepth=depth, stepSize=rate, lossType="logistic", seed=seed,
                        maxBins=32, checkpointInterval=10, subsamplingRate=1.0)
    return gbt.fit(w)


def staged_scores(model, df: DataFrame, n_trees: int, out: str = "score") -> DataFrame:
    """Churn probability of the first ``n_trees`` trees of a fitted boosted model.

    Boosting without subsampling is deterministic and sequential, so the
    prefix equals a model fitted with ``n_trees`` iterations; the tuning grid
    evaluates its shorter ensembles this way instead of refitting them.
    """
    trees, weights = model.trees[:n_trees], model.treeWeights[:n_trees]
    cur = df
    margin = None
    for i, (tree, wt) in enumerate(zip(trees, weights)):
        tree.setFeaturesCol("features").setPredictionCol(f"_t{i}")
        cur = tree.transform(cur)
        term = F.col(f"_t{i}") * F.lit(float(wt))
        margin = term if margin is None else margin + term
    # Logistic loss: p = 1 / (1 + exp(-2 F)).
    scored = cur.withColumn(out, F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin)))
    return scored.drop(*[f"_t{i}" for i in range(len(trees))])


# ---------------------------------------------------------------- tuning

@dataclass
class TuningResult:
    family: str
    params: list[dict]
    mean_recall: list[float]
    best_index: int = field(init=False)

    def __post_init__(self):
        best = max(range(len(self.mean_recall)), key=lambda i: (self.mean_recall[i], -i))
        self.best_index = best

    @property
    def best(self) -> dict:
        return self.params[self.best_index]


def boosted_groups(params: list[dict]) -> list[list[int]]:
    """Group combinations that differ only in tree count: one fit serves them all."""
    groups: dict[tuple, list[int]] = {}
    for i, p in enumerate(params):
        groups.setdefault((p["depth"], p["rate"], p["weight"]), []).append(i)
    return list(groups.values())


def params_text(p: dict) -> str:
    return ";".join(f"{k}={v:g}" if isinstance(v, float) else f"{k}={v}" for k, v in p.items())
