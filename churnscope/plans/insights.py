"""Dashboard breakdowns of the customer table.

Each job reads the raw customer export under ``base`` and returns the table
behind one chart or KPI panel.  The ``*_SQL`` constants state the same result
in plain SQL over a view named ``subscriber_accounts``; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.functions import columns as C
from churnscope.operators import explore
from churnscope.sources import tables as T

INSIGHT_DIMENSIONS = ["Contract", "InternetService", "gender", "SeniorCitizen",
                      "Partner", "Dependents", "TechSupport", "PaymentMethod"]
RATE_DIMENSIONS = INSIGHT_DIMENSIONS[:6]
COUNT_DIMENSIONS = ["Contract", "InternetService", "TechSupport", "PaymentMethod"]

# SQL for a total charge read as a plain decimal number, else 0.
TOTAL_SQL = ("CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') "
             "THEN CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END")


def _labelled(df: DataFrame) -> DataFrame:
    # The IN filter is the same condition as a non-null label, in a form the scan can push down.
    return df.where(F.col("Churn").isin("Yes", "No")).withColumn("label", C.churn_label())


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    """Customers, churn rate, mean tenure and mean monthly charge."""
    return explore.kpi_summary(T.accounts(spark, base))


KPI_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE Churn = 'Yes')::DOUBLE / count(*) AS churn_rate,
       avg(tenure)::DOUBLE AS mean_tenure,
       avg(MonthlyCharges) AS mean_monthly
FROM subscriber_accounts
"""


def format_kpis(spark: SparkSession, base: str) -> DataFrame:
    """The four headline figures as dashboard text."""
    k = explore.kpi_summary(T.accounts(spark, base))
    return k.select(C.format_count("customers").alias("customers"),
                    C.format_percent("churn_rate").alias("churn_rate"),
                    C.format_months("mean_tenure").alias("mean_tenure"),
                    C.format_dollars("mean_monthly").alias("mean_monthly"))


def value_shares(spark: SparkSession, base: str) -> DataFrame:
    """Count, share and rank of each churn label and contract value."""
    return explore.value_shares(T.accounts(spark, base), ["Churn", "Contract"])


VALUE_SHARES_SQL = """
WITH long AS (
  SELECT 'Churn' AS dimension, Churn AS value FROM subscriber_accounts
  UNION ALL SELECT 'Contract', Contract FROM subscriber_accounts
), c AS (
  SELECT dimension, value, count(*)::BIGINT AS rows FROM long WHERE value IS NOT NULL GROUP BY ALL
)
SELECT dimension, value, rows,
       rows::DOUBLE / sum(rows) OVER (PARTITION BY dimension) AS share,
       row_number() OVER (PARTITION BY dimension ORDER BY rows DESC, value ASC)::INTEGER AS rank
FROM c
"""


def churn_rate_by_contract(spark: SparkSession, base: str) -> DataFrame:
    """Customers, churned customers and churn rate per contract type."""
    out = explore.label_rate_by(_labelled(T.accounts(spark, base)), ["Contract"])
    return out.select(F.col("value").alias("Contract"), "customers", "churned", "churn_rate")


CHURN_RATE_BY_CONTRACT_SQL = """
SELECT Contract, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS churned,
       count(*) FILTER (WHERE Churn = 'Yes')::DOUBLE / count(*) AS churn_rate
FROM subscriber_accounts
WHERE Churn IN ('Yes', 'No') AND Contract IS NOT NULL
GROUP BY Contract
"""


def _rate_sql(dims: list[str]) -> str:
    parts = [f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, Churn FROM subscriber_accounts"
             for d in dims]
    return (
        "WITH long AS (" + " UNION ALL ".join(parts) + ")\n"
        "SELECT dimension, value, count(*)::BIGINT AS customers,\n"
        "       count(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS churned,\n"
        "       count(*) FILTER (WHERE Churn = 'Yes')::DOUBLE / count(*) AS churn_rate\n"
        "FROM long WHERE Churn IN ('Yes', 'No') AND value IS NOT NULL GROUP BY dimension, value"
    )


def churn_rate_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per value of six customer dimensions, in one pass."""
    return explore.label_rate_by(_labelled(T.accounts(spark, base)), RATE_DIMENSIONS)


CHURN_RATE_BY_DIMENSION_SQL = _rate_sql(RATE_DIMENSIONS)


def dashboard_insights(spark: SparkSession, base: str) -> DataFrame:
    """The insights page: churn rate per value of eight customer dimensions."""
    return explore.label_rate_by(_labelled(T.accounts(spark, base)), INSIGHT_DIMENSIONS)


DASHBOARD_INSIGHTS_SQL = _rate_sql(INSIGHT_DIMENSIONS)


def category_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers per category and churn label for four dimensions."""
    return explore.category_label_counts(T.accounts(spark, base), COUNT_DIMENSIONS)


CATEGORY_LABEL_COUNTS_SQL = (
    "WITH long AS (" + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {d} AS value, Churn FROM subscriber_accounts"
        for d in COUNT_DIMENSIONS) + ")\n"
    "SELECT dimension, value, Churn, count(*)::BIGINT AS rows FROM long\n"
    "WHERE value IS NOT NULL AND Churn IS NOT NULL GROUP BY ALL"
)


def _measures(df: DataFrame) -> DataFrame:
    return df.withColumn("TotalCharges", C.parse_plain_decimal("TotalCharges"))


def _yes_no(df: DataFrame) -> DataFrame:
    return df.where(F.col("Churn").isin("Yes", "No"))


def box_stats_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of the three measures for churned and retained customers."""
    df = _measures(_yes_no(T.accounts(spark, base)))
    return explore.box_stats(df, spec.MEASURES, "Churn")


BOX_STATS_BY_LABEL_SQL = f"""
WITH base AS (
  SELECT Churn, tenure::DOUBLE AS tenure, MonthlyCharges, {TOTAL_SQL} AS TotalCharges
  FROM subscriber_accounts WHERE Churn IN ('Yes', 'No')
), long AS (
  SELECT 'tenure' AS measure, Churn, tenure AS v FROM base
  UNION ALL SELECT 'MonthlyCharges', Churn, MonthlyCharges FROM base
  UNION ALL SELECT 'TotalCharges', Churn, TotalCharges FROM base
), q AS (
  SELECT measure, Churn, count(v)::BIGINT AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long WHERE v IS NOT NULL GROUP BY ALL
)
SELECT q.measure, q.Churn, n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN long l ON l.measure = q.measure AND l.Churn = q.Churn AND l.v IS NOT NULL
GROUP BY q.measure, q.Churn, n, q1, median, q3
"""


def histogram_by_label(spark: SparkSession, base: str) -> DataFrame:
    """30 equal-width bins of tenure and monthly charge per churn label."""
    df = _yes_no(T.accounts(spark, base))
    return explore.histogram(df, ["tenure", "MonthlyCharges"], "Churn", bins=30)


HISTOGRAM_BY_LABEL_SQL = """
WITH long AS (
  SELECT 'tenure' AS measure, Churn, tenure::DOUBLE AS v FROM subscriber_accounts WHERE Churn IN ('Yes','No')
  UNION ALL SELECT 'MonthlyCharges', Churn, MonthlyCharges FROM subscriber_accounts WHERE Churn IN ('Yes','No')
), r AS (
  SELECT measure, Churn,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM long WHERE v IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT measure, Churn, lo, hi, b AS bin,
         lo + (b - 1)::DOUBLE * (hi - lo) / 30.0 AS lower, lo + b::DOUBLE * (hi - lo) / 30.0 AS upper
  FROM r, range(1, 31) t(b)
)
SELECT g.measure, g.Churn, g.bin::INTEGER AS bin, g.lower, g.upper,
       count(l.v)::BIGINT AS rows
FROM grid g LEFT JOIN long l
  ON l.measure = g.measure AND l.Churn = g.Churn AND l.v IS NOT NULL
 AND l.v >= g.lower AND (l.v < g.upper OR (g.bin = 30 AND l.v <= g.hi))
GROUP BY ALL
"""


def charge_density_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of monthly and total charges per churn label."""
    df = _measures(_yes_no(T.accounts(spark, base)))
    return explore.kernel_density(df, ["MonthlyCharges", "TotalCharges"], "Churn")


CHARGE_DENSITY_BY_LABEL_SQL = f"""
WITH base AS (
  SELECT Churn, MonthlyCharges, {TOTAL_SQL} AS TotalCharges
  FROM subscriber_accounts WHERE Churn IN ('Yes', 'No')
), long AS (
  SELECT 'MonthlyCharges' AS measure, Churn, MonthlyCharges AS v FROM base
  UNION ALL SELECT 'TotalCharges', Churn, TotalCharges FROM base
), p AS (
  SELECT measure, Churn, count(v) AS n, stddev_samp(v) AS s, min(v) AS mn, max(v) AS mx
  FROM long WHERE v IS NOT NULL GROUP BY ALL
), p2 AS (
  SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM p WHERE n >= 2 AND s > 0
), g AS (
  SELECT measure, Churn, n, h, pt,
         (mn - 3.0 * h) + (pt - 1)::DOUBLE * ((mx + 3.0 * h) - (mn - 3.0 * h)) / 199.0 AS x
  FROM p2, range(1, 201) t(pt)
)
SELECT g.measure, g.Churn, g.pt::INTEGER AS point, g.x,
       sum(exp(-((g.x - l.v) / g.h) * ((g.x - l.v) / g.h) / 2.0)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN long l ON l.measure = g.measure AND l.Churn = g.Churn AND l.v IS NOT NULL
GROUP BY g.measure, g.Churn, g.pt, g.x, g.n, g.h
"""


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of tenure, monthly and total charge."""
    return explore.correlation_matrix(_measures(T.accounts(spark, base)), spec.MEASURES)


def _corr_sql(names: list[tuple[str, str]], source: str, key: str) -> str:
    cells = []
    for a_name, a in names:
        for b_name, b in names:
            cells.append(
                f"SELECT {key(a_name, b_name)}, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                f"THEN covar_pop({a}, {b}) / sqrt(var_pop({a}) FILTER (WHERE {b} IS NOT NULL) * "
                f"var_pop({b}) FILTER (WHERE {a} IS NOT NULL)) END AS v FROM {source}")
    return " UNION ALL ".join(cells)


CORRELATION_MATRIX_SQL = (
    f"WITH base AS (SELECT tenure::DOUBLE AS tenure, MonthlyCharges, {TOTAL_SQL} AS TotalCharges "
    "FROM subscriber_accounts)\n"
    "SELECT column_a, column_b, CASE WHEN column_a = column_b AND v IS NOT NULL THEN 1.0 ELSE v END AS correlation FROM ("
    + _corr_sql([(m, m) for m in spec.MEASURES], "base",
                lambda a, b: f"'{a}' AS column_a, '{b}' AS column_b") + ")"
)


def churn_rate_by_tenure_group(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate per tenure group and contract type."""
    df = (_labelled(T.accounts(spark, base)).where(F.col("tenure").isNotNull()
                                                  & F.col("Contract").isNotNull())
          .withColumn("tenure_group", C.tenure_group("tenure")))
    return (df.groupBy("tenure_group", "Contract")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


CHURN_RATE_BY_TENURE_GROUP_SQL = """
SELECT CASE WHEN tenure <= 12 THEN 0 WHEN tenure <= 24 THEN 1 WHEN tenure <= 48 THEN 2 ELSE 3 END::INTEGER AS tenure_group,
       Contract, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS churned,
       count(*) FILTER (WHERE Churn = 'Yes')::DOUBLE / count(*) AS churn_rate
FROM subscriber_accounts
WHERE Churn IN ('Yes', 'No') AND tenure IS NOT NULL AND Contract IS NOT NULL
GROUP BY ALL
"""


def dashboard_overview(spark: SparkSession, base: str) -> DataFrame:
    """The overview page as (section, name, value): KPIs, label shares and correlations."""
    df = _measures(T.accounts(spark, base)).withColumnRenamed("TotalCharges", "total")
    k = explore.kpi_summary(df)
    kpis = k.select(F.explode(F.array(*[
        F.struct(F.lit("kpi").alias("section"), F.lit(n).alias("name"), F.col(c).cast("double").alias("value"))
        for n, c in [("customers", "customers"), ("churn_rate", "churn_rate"),
                     ("mean_tenure", "mean_tenure"), ("mean_monthly", "mean_monthly")]])).alias("_r")).select("_r.*")
    shares = (explore.value_shares(df, ["Churn"])
              .select(F.lit("share").alias("section"), F.col("value").alias("name"),
                      F.col("share").alias("value")))
    corr = (explore.correlation_matrix(df, ["tenure", "MonthlyCharges", "total"])
            .select(F.lit("correlation").alias("section"),
                    F.concat_ws("|", "column_a", "column_b").alias("name"),
                    F.col("correlation").alias("value")))
    return kpis.unionByName(shares).unionByName(corr)


DASHBOARD_OVERVIEW_SQL = (
    f"WITH base AS (SELECT *, {TOTAL_SQL} AS total FROM subscriber_accounts)\n"
    "SELECT 'kpi' AS section, 'customers' AS name, count(*)::DOUBLE AS value FROM base\n"
    "UNION ALL SELECT 'kpi', 'churn_rate', count(*) FILTER (WHERE Churn = 'Yes')::DOUBLE / count(*) FROM base\n"
    "UNION ALL SELECT 'kpi', 'mean_tenure', avg(tenure)::DOUBLE FROM base\n"
    "UNION ALL SELECT 'kpi', 'mean_monthly', avg(MonthlyCharges) FROM base\n"
    "UNION ALL SELECT 'share', Churn, count(*)::DOUBLE / sum(count(*)) OVER () FROM base "
    "WHERE Churn IS NOT NULL GROUP BY Churn\n"
    "UNION ALL SELECT section, name, CASE WHEN split_part(name, '|', 1) = split_part(name, '|', 2) "
    "AND v IS NOT NULL THEN 1.0 ELSE v END FROM ("
    + _corr_sql([("tenure", "tenure::DOUBLE"), ("MonthlyCharges", "MonthlyCharges"), ("total", "total")],
                "base", lambda a, b: f"'correlation' AS section, '{a}|{b}' AS name") + ")"
)


def churn_rate_by_service_count(spark: SparkSession, base: str) -> DataFrame:
    """Churn rate by the number of internet add-on services a customer has (0-6).

    Customers with more add-ons are usually more tied in; this breakdown
    shows how churn falls with each extra service.
    """
    df = _labelled(T.accounts(spark, base))
    services = None
    for a in spec.ADDON_COLUMNS:
        flag = C.yes_flag(a)
        services = flag if services is None else services + flag
    return (df.withColumn("services", services.cast("int"))
            .groupBy("services")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


CHURN_RATE_BY_SERVICE_COUNT_SQL = (
    "SELECT (" + " + ".join(f"CASE WHEN {a} = 'Yes' THEN 1 ELSE 0 END" for a in spec.ADDON_COLUMNS)
    + ")::INTEGER AS services, count(*)::BIGINT AS customers, "
    "count(*) FILTER (WHERE Churn = 'Yes')::BIGINT AS churned, "
    "count(*) FILTER (WHERE Churn = 'Yes')::DOUBLE / count(*) AS churn_rate "
    "FROM subscriber_accounts WHERE Churn IN ('Yes', 'No') GROUP BY 1"
)


def recurring_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue and the part lost to churn per contract and internet service, with 'All' as subtotals.

    Exact repeats of a row count once.  A value outside a column's domain counts as 'Other'.
    """
    def known(column: str, values: list[str]):
        return F.when(F.col(column).isin(values), F.col(column)).otherwise("Other").alias(column)

    charge = F.coalesce("MonthlyCharges", F.lit(0.0))
    rows = T.accounts(spark, base).distinct().select(
        known("Contract", ["Month-to-month", "One year", "Two year"]),
        known("InternetService", ["DSL", "Fiber optic", "No"]),
        charge.alias("charge"), F.when(F.col("Churn") == "Yes", charge).otherwise(0.0).alias("lost"))
    totals = rows.cube("Contract", "InternetService").agg(
        F.count("*").alias("customers"), F.sum("charge").alias("revenue"), F.sum("lost").alias("lost_revenue"))
    return totals.select(
        F.coalesce("Contract", F.lit("All")).alias("Contract"),
        F.coalesce("InternetService", F.lit("All")).alias("InternetService"), "customers", "revenue", "lost_revenue",
        F.when(F.col("revenue") != 0, F.col("lost_revenue") / F.col("revenue")).alias("lost_share"))


RECURRING_REVENUE_SQL = """
WITH r AS (
  SELECT CASE WHEN Contract IN ('Month-to-month', 'One year', 'Two year') THEN Contract ELSE 'Other' END AS c,
         CASE WHEN InternetService IN ('DSL', 'Fiber optic', 'No') THEN InternetService ELSE 'Other' END AS i,
         coalesce(MonthlyCharges, 0) AS charge, Churn
  FROM (SELECT DISTINCT * FROM subscriber_accounts)),
t AS (
  SELECT coalesce(c, 'All') AS Contract, coalesce(i, 'All') AS InternetService, count(*) AS customers,
         sum(charge) AS revenue, sum(CASE WHEN Churn = 'Yes' THEN charge ELSE 0 END) AS lost_revenue
  FROM r GROUP BY CUBE (c, i))
SELECT *, CASE WHEN revenue <> 0 THEN lost_revenue / revenue END AS lost_share FROM t
"""
