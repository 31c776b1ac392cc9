"""Model evaluation jobs over a table of hold-out predictions.

Input rows are (model, id, label, prediction, score); a prediction delivered
twice is an identical row and counts once.  The ``*_SQL`` constants state the
results over a view named ``churn_predictions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import safe_ratio
from churnscope.operators import metrics as M
from churnscope.plans.scoring import CLEAN_ACCOUNTS_SQL, clean_accounts
from churnscope.sources import tables as T

_DEDUP_SQL = "WITH p AS (SELECT DISTINCT * FROM churn_predictions)"


def _predictions(spark: SparkSession, base: str) -> DataFrame:
    return M.distinct_predictions(T.predictions(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """tn, fp, fn, tp per model."""
    return M.confusion_counts(_predictions(spark, base))


_COUNTS_SQL = (_DEDUP_SQL + ", c AS (SELECT model, "
               "count(*) FILTER (WHERE label = 0 AND prediction = 0)::BIGINT AS tn, "
               "count(*) FILTER (WHERE label = 0 AND prediction = 1)::BIGINT AS fp, "
               "count(*) FILTER (WHERE label = 1 AND prediction = 0)::BIGINT AS fn, "
               "count(*) FILTER (WHERE label = 1 AND prediction = 1)::BIGINT AS tp FROM p GROUP BY model)")

CONFUSION_MATRIX_SQL = _COUNTS_SQL + " SELECT model, tn, fp, fn, tp FROM c"


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 per model."""
    return M.binary_metrics(M.confusion_counts(_predictions(spark, base)))


BINARY_METRICS_SQL = _COUNTS_SQL + """,
m AS (SELECT model, tp, fp, tn, fn,
  CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (tp + tn + fp + fn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM c)
SELECT model, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def hard_label_auc(spark: SparkSession, base: str) -> DataFrame:
    """Balanced accuracy of hard predictions, the 'AUC' of 0/1 labels."""
    return M.hard_label_auc(M.confusion_counts(_predictions(spark, base)))


HARD_LABEL_AUC_SQL = _COUNTS_SQL + """
SELECT model, CASE WHEN tp + fn > 0 AND tn + fp > 0
  THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS hard_auc FROM c
"""


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted means."""
    return M.classification_report(M.confusion_counts(_predictions(spark, base)))


CLASSIFICATION_REPORT_SQL = _COUNTS_SQL + """,
k AS (
  SELECT model, '0' AS class,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS precision,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS recall, (tn + fp)::BIGINT AS support FROM c
  UNION ALL
  SELECT model, '1',
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END, (tp + fn)::BIGINT FROM c
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM k
)
SELECT model, class, precision, recall, f1, support FROM f
UNION ALL
SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f GROUP BY model
UNION ALL
SELECT model, 'weighted avg',
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
  CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
  sum(support)::BIGINT FROM f GROUP BY model
"""


def score_threshold_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running tp and fp at every distinct score threshold per model."""
    return M.threshold_counts(_predictions(spark, base))


_THRESHOLDS_SQL = (_DEDUP_SQL + ", s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS dp, "
                   "count(*) FILTER (WHERE label = 0) AS dn FROM p WHERE score IS NOT NULL GROUP BY model, score), "
                   "t AS (SELECT model, score AS threshold, dp, dn, "
                   "sum(dp) OVER (PARTITION BY model ORDER BY score DESC)::BIGINT AS tp, "
                   "sum(dn) OVER (PARTITION BY model ORDER BY score DESC)::BIGINT AS fp, "
                   "row_number() OVER (PARTITION BY model ORDER BY score DESC) AS point FROM s), "
                   "tot AS (SELECT model, count(*) FILTER (WHERE label = 1) AS P, "
                   "count(*) FILTER (WHERE label = 0) AS N FROM p WHERE score IS NOT NULL GROUP BY model)")

SCORE_THRESHOLD_COUNTS_SQL = _THRESHOLDS_SQL + " SELECT model, threshold, tp, fp FROM t"


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """False and true positive rates at every distinct threshold per model."""
    return M.roc_curve(_predictions(spark, base))


ROC_CURVE_SQL = _THRESHOLDS_SQL + """
SELECT model, 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot WHERE P > 0 AND N > 0
UNION ALL
SELECT t.model, t.point::INTEGER, t.threshold, t.fp::DOUBLE / tot.N, t.tp::DOUBLE / tot.P
FROM t JOIN tot USING (model) WHERE P > 0 AND N > 0
"""


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under each model's probability ROC curve."""
    return M.curve_areas(_predictions(spark, base)).select("model", "roc_auc")


ROC_AUC_SQL = _THRESHOLDS_SQL + """
SELECT tot.model, CASE WHEN P > 0 AND N > 0 THEN a / (P::DOUBLE * N) END AS roc_auc
FROM tot LEFT JOIN (SELECT model, sum(dn * (2 * tp - dp) / 2.0) AS a FROM t GROUP BY model) x USING (model)
"""


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall at every distinct threshold per model."""
    return M.pr_curve(_predictions(spark, base))


PR_CURVE_SQL = _THRESHOLDS_SQL + """
SELECT t.model, t.point::INTEGER AS point, t.threshold, t.tp::DOUBLE / (t.tp + t.fp) AS precision,
       t.tp::DOUBLE / tot.P AS recall
FROM t JOIN tot USING (model) WHERE P > 0
UNION ALL
SELECT model, (count(*) + 1)::INTEGER, NULL::DOUBLE, 1.0, 0.0 FROM t JOIN tot USING (model) WHERE P > 0 GROUP BY model
"""


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Average precision of each model's precision-recall curve."""
    return M.curve_areas(_predictions(spark, base)).select("model", "average_precision")


AVERAGE_PRECISION_SQL = _THRESHOLDS_SQL + """
SELECT tot.model, CASE WHEN P > 0 THEN s / P END AS average_precision
FROM tot LEFT JOIN (SELECT model, sum(dp * tp::DOUBLE / (tp + fp)) AS s FROM t GROUP BY model) x USING (model)
"""


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean log-loss of clipped churn probabilities per model."""
    return M.log_loss(_predictions(spark, base))


LOG_LOSS_SQL = _DEDUP_SQL + """
SELECT model, avg(CASE WHEN score IS NOT NULL THEN
  -(label * ln(least(greatest(score, 1e-15), 1 - 1e-15))
    + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))) END) AS log_loss
FROM p GROUP BY model
"""


def risk_tier(spark: SparkSession, base: str) -> DataFrame:
    """Retention risk tier of each scored customer."""
    return M.risk_tiers(_predictions(spark, base)).select("model", "id", "score", "risk_tier")


RISK_TIER_SQL = _DEDUP_SQL + """
SELECT model, id, score, CASE WHEN score >= 0.6 THEN 'High' WHEN score >= 0.3 THEN 'Medium'
  WHEN score IS NOT NULL THEN 'Low' END AS risk_tier FROM p
"""


def risk_tier_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Customers, churners and share per risk tier for each model."""
    return M.risk_tier_distribution(_predictions(spark, base))


RISK_TIER_DISTRIBUTION_SQL = _DEDUP_SQL + """,
r AS (SELECT model, label, CASE WHEN score >= 0.6 THEN 'High' WHEN score >= 0.3 THEN 'Medium'
  WHEN score IS NOT NULL THEN 'Low' ELSE 'Unscored' END AS risk_tier FROM p)
SELECT model, risk_tier, count(*)::BIGINT AS customers, count(*) FILTER (WHERE label = 1)::BIGINT AS churned,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY model) AS share
FROM r GROUP BY model, risk_tier
"""


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """One row of hold-out quality per model: counts, threshold metrics and curve areas."""
    p = _predictions(spark, base)
    counts = M.confusion_counts(p)
    out = (counts.join(M.binary_metrics(counts), "model")
           .join(M.hard_label_auc(counts), "model")
           .join(M.curve_areas(p), "model", "left")
           .join(M.log_loss(p), "model", "left"))
    return out.select("model", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("rows"),
                      "accuracy", "precision", "recall", "f1", "hard_auc",
                      "roc_auc", "average_precision", "log_loss")


MODEL_COMPARISON_SQL = f"""
WITH b AS ({BINARY_METRICS_SQL}), h AS ({HARD_LABEL_AUC_SQL}), r AS ({ROC_AUC_SQL}),
a AS ({AVERAGE_PRECISION_SQL}), l AS ({LOG_LOSS_SQL}),
n AS (SELECT model, count(*)::BIGINT AS rows FROM (SELECT DISTINCT * FROM churn_predictions) GROUP BY model)
SELECT n.model, n.rows, b.accuracy, b.precision, b.recall, b.f1, h.hard_auc, r.roc_auc,
       a.average_precision, l.log_loss
FROM n JOIN b USING (model) JOIN h USING (model) LEFT JOIN r USING (model)
LEFT JOIN a USING (model) LEFT JOIN l USING (model)
"""


def score_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Mean predicted and observed churn in ten score bins per model, with the model's calibration error.

    Risk tiers can rest on the scores of a model whose error is small.
    """
    return M.calibration(_predictions(spark, base))


SCORE_CALIBRATION_SQL = _DEDUP_SQL + """,
b AS (SELECT model, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: score >= e::DOUBLE))::INTEGER AS bin,
  count(*)::BIGINT AS customers, avg(score) AS mean_score, avg(label) AS churn_rate
  FROM p WHERE score IS NOT NULL GROUP BY ALL)
SELECT model, bin, customers, mean_score, churn_rate,
  sum(customers * abs(mean_score - churn_rate)) OVER (PARTITION BY model)
    / sum(customers) OVER (PARTITION BY model) AS calibration_error
FROM b
"""

# Alarm thresholds compared: the default one and the higher one proposed for campaigns.
ALARM_THRESHOLDS = (0.5, 0.6)
# Share of contacted churners whom a retention offer convinces to stay.
OFFER_SUCCESS = 0.3


def campaign_impact(spark: SparkSession, base: str) -> DataFrame:
    """What a retention campaign would save per model and alarm threshold.

    Contacted are the customers whose score (or, without one, prediction)
    reaches the threshold.  Protected revenue is the monthly charge of the
    caught churners times the share that an offer convinces.
    """
    charges = (T.accounts(spark, base).distinct().groupBy(F.col("customerID").alias("id"))
               .agg(F.avg("MonthlyCharges").alias("charge")))
    rows = (_predictions(spark, base).join(charges, "id", "left")
            .withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in ALARM_THRESHOLDS]))))
    alarm = F.coalesce(F.col("score"), F.col("prediction").cast("double")) >= F.col("threshold")
    churner = F.col("label") == 1
    return (rows.groupBy("model", "threshold")
            .agg(F.count_if(alarm).alias("contacted"), F.count_if(alarm & churner).alias("caught"),
                 F.count_if(alarm & (F.col("label") == 0)).alias("false_alarms"),
                 F.count_if(~alarm & churner).alias("missed"),
                 F.coalesce(F.sum(F.when(alarm & churner, F.col("charge"))), F.lit(0.0)).alias("_revenue"))
            .select("model", "threshold", "contacted", "caught", "false_alarms", "missed",
                    (OFFER_SUCCESS * F.col("caught")).alias("saved"),
                    (OFFER_SUCCESS * F.col("_revenue")).alias("protected_revenue")))


CAMPAIGN_IMPACT_SQL = _DEDUP_SQL + """,
a AS (SELECT customerID AS id, avg(MonthlyCharges) AS charge FROM (SELECT DISTINCT * FROM subscriber_accounts) GROUP BY ALL),
r AS (SELECT p.model, t.threshold, p.label, coalesce(p.score, p.prediction) >= t.threshold AS alarm, a.charge
  FROM p LEFT JOIN a USING (id) CROSS JOIN (VALUES (0.5::DOUBLE), (0.6::DOUBLE)) t(threshold))
SELECT model, threshold, count(*) FILTER (WHERE alarm)::BIGINT AS contacted,
  count(*) FILTER (WHERE alarm AND label = 1)::BIGINT AS caught,
  count(*) FILTER (WHERE alarm AND label = 0)::BIGINT AS false_alarms,
  count(*) FILTER (WHERE NOT alarm AND label = 1)::BIGINT AS missed,
  0.3::DOUBLE * count(*) FILTER (WHERE alarm AND label = 1) AS saved,
  0.3::DOUBLE * coalesce(sum(charge) FILTER (WHERE alarm AND label = 1), 0) AS protected_revenue
FROM r GROUP BY model, threshold
"""


GROUP_DIMENSIONS = ["Contract", "InternetService", "gender", "SeniorCitizen", "Partner", "Dependents"]


def quality_by_group(predictions: DataFrame, customers: DataFrame, dimensions: list[str]) -> DataFrame:
    """Missed churners and false alarms per model and value of each dimension, 'Unknown' for ids without a customer row."""
    values = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d).cast("string"), F.lit("Unknown")).alias("value")) for d in dimensions]))
    rows = (predictions.join(customers.select(F.col("customerID").alias("id"), *dimensions), "id", "left")
            .select("model", "label", "prediction", values.alias("v")).select("model", "label", "prediction", "v.*"))
    counts = rows.groupBy("model", "dimension", "value").agg(
        F.count("*").alias("customers"), F.count_if(F.expr("label = 1")).alias("churned"),
        F.count_if(F.expr("label = 1 AND prediction = 0")).alias("missed"), F.count_if(F.expr("label = 0 AND prediction = 1")).alias("false_alarms"))
    return counts.select("*", safe_ratio(F.col("churned") - F.col("missed"), F.col("churned"), None).alias("recall"),
                         safe_ratio(F.col("false_alarms"), F.col("customers") - F.col("churned"), None).alias("false_alarm_rate"))


def model_quality_by_group(spark: SparkSession, base: str) -> DataFrame:
    """In which customer groups each model misses churners or raises false alarms."""
    return quality_by_group(_predictions(spark, base), clean_accounts(spark, base), GROUP_DIMENSIONS)


_GROUP_VALUES_SQL = ", ".join(f"{{'d': '{d}', 'v': coalesce({d}::VARCHAR, 'Unknown')}}" for d in GROUP_DIMENSIONS)
MODEL_QUALITY_BY_GROUP_SQL = f"""{_DEDUP_SQL},
c AS ({CLEAN_ACCOUNTS_SQL}),
v AS (SELECT model, label, prediction, unnest([{_GROUP_VALUES_SQL}]) AS g FROM p LEFT JOIN c ON c.customerID = p.id),
n AS (SELECT model, g.d AS dimension, g.v AS value, count(*) AS customers, count(*) FILTER (label = 1) AS churned,
             count(*) FILTER (label = 1 AND prediction = 0) AS missed, count(*) FILTER (label = 0 AND prediction = 1) AS false_alarms
      FROM v GROUP BY ALL)
SELECT *, (churned - missed) / nullif(churned, 0) AS recall, false_alarms / nullif(customers - churned, 0) AS false_alarm_rate FROM n
"""
