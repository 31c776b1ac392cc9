"""Evaluation of any scorer from a table of (model, id, label, prediction, score).

Counts are conditional aggregates per model (map-side combined); curves come
from per-(model, score) counts turned into running totals by range
partitioning, so no model's rows are ever sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.columns import risk_tier, safe_ratio
from churnscope.operators.joins import checked_small
from churnscope.operators.ordering import running_sums


def distinct_predictions(df: DataFrame, keys: tuple[str, ...] = ("model", "id")) -> DataFrame:
    """One row per (model, id); repeated deliveries of a prediction are identical rows.

    The aggregate keeps the first copy per key with a map-side combine, so a
    key with very many copies never reaches one task in full.
    """
    return df.dropDuplicates(list(keys))


def confusion_counts(df: DataFrame, group: str = "model", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(group).agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"))


def binary_metrics(counts: DataFrame, group: str = "model") -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return counts.select(
        group,
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"))


def hard_label_auc(counts: DataFrame, group: str = "model") -> DataFrame:
    """(TPR + TNR) / 2; null when a class is absent."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    ok = ((tp + fn) > 0) & ((tn + fp) > 0)
    return counts.select(group, F.when(ok, ((tp / (tp + fn)) + (tn / (tn + fp))) / 2.0)
                         .alias("hard_auc"))


def classification_report(counts: DataFrame, group: str = "model") -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))

    def cls(name, hit, pred_as, actual):
        p = safe_ratio(hit, pred_as)
        r = safe_ratio(hit, actual)
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        safe_ratio(2 * p * r, p + r).alias("f1"), actual.cast("long").alias("support"))

    per = counts.select(group, cls("0", tn, tn + fn, tn + fp).alias("c0"),
                        cls("1", tp, tp + fp, tp + fn).alias("c1"))
    total = F.col("c0.support") + F.col("c1.support")

    def avg(field, weighted):
        if weighted:
            return safe_ratio(F.col(f"c0.{field}") * F.col("c0.support")
                              + F.col(f"c1.{field}") * F.col("c1.support"), total)
        return (F.col(f"c0.{field}") + F.col(f"c1.{field}")) / 2.0

    rows = F.array(
        F.col("c0"), F.col("c1"),
        *[F.struct(F.lit(name).alias("class"), avg("precision", w).alias("precision"),
                   avg("recall", w).alias("recall"), avg("f1", w).alias("f1"),
                   total.cast("long").alias("support"))
          for name, w in (("macro avg", False), ("weighted avg", True))])
    return per.select(group, F.explode(rows).alias("_r")).select(group, "_r.*")


def threshold_totals(df: DataFrame, group: str = "model", label: str = "label",
                     score: str = "score") -> DataFrame:
    """Every distinct score as a threshold t, numbered downwards from 1 within its group.

    ``positives`` and ``negatives`` count the rows with that score, tp and fp
    those with score >= t.  Rows without a score are left out.
    """
    per_score = (df.where(F.col(score).isNotNull())
                 .groupBy(group, F.col(score).alias("threshold"))
                 .agg(F.count_if(F.col(label) == 1).alias("positives"),
                      F.count_if(F.col(label) == 0).alias("negatives"),
                      F.lit(1).cast("long").alias("_one")))
    sums = running_sums(per_score, [group], [F.desc("threshold")], ["positives", "negatives", "_one"])
    return sums.select(group, "threshold", "positives", "negatives", F.col("cum_positives").alias("tp"),
                       F.col("cum_negatives").alias("fp"), F.col("cum__one").cast("int").alias("point"))


def threshold_counts(df: DataFrame, group: str = "model", label: str = "label",
                     score: str = "score") -> DataFrame:
    """tp and fp at every distinct score threshold t (score >= t), per group."""
    return threshold_totals(df, group, label, score).select(group, "threshold", "tp", "fp")


def _class_totals(points: DataFrame, group: str) -> DataFrame:
    return points.groupBy(group).agg(F.sum("positives").alias("P"), F.sum("negatives").alias("N"),
                                     F.max("point").alias("_k"))


def roc_curve(df: DataFrame, group: str = "model", label: str = "label",
              score: str = "score") -> DataFrame:
    """(fpr, tpr) per distinct threshold, descending, with the origin as point 0."""
    points = threshold_totals(df, group, label, score)
    # One totals row per model, broadcast after a size check.
    totals = checked_small(_class_totals(points, group).where((F.col("P") > 0) & (F.col("N") > 0)))
    curve = points.join(totals, group).select(group, "point", "threshold", (F.col("fp") / F.col("N")).alias("fpr"),
                                              (F.col("tp") / F.col("P")).alias("tpr"))
    origin = totals.select(group, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(curve)


def pr_curve(df: DataFrame, group: str = "model", label: str = "label",
             score: str = "score") -> DataFrame:
    """(precision, recall) per distinct threshold, plus the final (recall 0, precision 1) point."""
    points = threshold_totals(df, group, label, score)
    totals = checked_small(_class_totals(points, group).where(F.col("P") > 0))
    curve = points.join(totals, group).select(group, "point", "threshold",
                                              (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                                              (F.col("tp") / F.col("P")).alias("recall"))
    final = totals.select(group, (F.col("_k") + 1).alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(final)


def curve_areas(df: DataFrame, group: str = "model", label: str = "label",
                score: str = "score") -> DataFrame:
    """ROC area and average precision per group, from one running total.

    The ROC area is the trapezoid area, so tied scores count one half; it is
    null with one class.  Average precision sums (recall gain) x precision
    over descending thresholds; it is null without positives.
    """
    p, n, tp, fp = (F.col(c).cast("double") for c in ("positives", "negatives", "tp", "fp"))
    sums = threshold_totals(df, group, label, score).groupBy(group).agg(
        F.sum(p).alias("P"), F.sum(n).alias("N"), F.sum(n * (2 * tp - p) / 2).alias("_area"),
        F.sum(p * tp / (tp + fp)).alias("_precision"))
    return sums.select(group, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                     F.col("_area") / (F.col("P") * F.col("N"))).alias("roc_auc"),
                       F.when(F.col("P") > 0, F.col("_precision") / F.col("P")).alias("average_precision"))


def log_loss(df: DataFrame, group: str = "model", label: str = "label", score: str = "score",
             eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    term = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(group).agg(F.avg(F.when(F.col(score).isNotNull(), term)).alias("log_loss"))


def calibration(df: DataFrame, group: str = "model", label: str = "label", score: str = "score") -> DataFrame:
    """Rows, mean score and mean label in ten equal score bins per group.

    Bin b starts at b / 10; scores outside 0 to 1 go to the first or last bin.
    ``calibration_error`` is the group's mean difference between score and
    label over its bins, weighted by rows.
    """
    edges = F.array(*[F.lit(b / 10) for b in range(1, 10)])
    bins = (df.where(F.col(score).isNotNull())
            .groupBy(group, F.size(F.filter(edges, lambda e: F.col(score) >= e)).alias("bin"))
            .agg(F.count(F.lit(1)).alias("customers"), F.avg(score).alias("mean_score"),
                 F.avg(F.col(label).cast("double")).alias("churn_rate")))
    # At most ten rows per group.
    own = Window.partitionBy(group)
    gap = F.col("customers") * F.abs(F.col("mean_score") - F.col("churn_rate"))
    return bins.withColumn("calibration_error", F.sum(gap).over(own) / F.sum("customers").over(own))


def risk_tiers(df: DataFrame, score: str = "score") -> DataFrame:
    return df.withColumn("risk_tier", risk_tier(score))


def risk_tier_distribution(df: DataFrame, group: str = "model", label: str = "label",
                           score: str = "score") -> DataFrame:
    tiered = df.withColumn("risk_tier", F.coalesce(risk_tier(score), F.lit("Unscored")))
    counts = tiered.groupBy(group, "risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == 1).cast("long").alias("churned"))
    # One row per model and tier: a tiny window.
    w = Window.partitionBy(group)
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(w))
