"""Scoring and ingestion jobs: request scoring with the saved bundle, and customer-export ingestion."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.functions import columns as C
from churnscope.operators import requests as R
from churnscope.operators import features as FE
from churnscope.operators.joins import attach
from churnscope.operators.reasons import contributions, tree_reasons
from churnscope.operators.scoring import SCORED_COLUMNS, request_features, score_features, score_prepared, with_model_vector
from churnscope.session import work_dir
from churnscope.sources import tables as T
from churnscope.sources.bundle import Bundle


def trained_bundle(spark: SparkSession, base: str) -> str:
    """Folder of the deployed bundle trained on the customer table (trained once per table version)."""
    from churnscope.plans.training import boosted_state, deployed_bundle_path
    boosted_state(spark, base)
    return deployed_bundle_path(spark, base)


def score_requests(spark: SparkSession, requests: DataFrame, locale_values: DataFrame,
                   bundle_path: str, out: str | None = None) -> DataFrame:
    """Normalise, complete, validate and score requests with the bundle at ``bundle_path``.

    Writes the scored table and the quarantine of invalid requests under
    ``out`` when given, and returns the scored table.
    """
    bundle = Bundle.load(spark, bundle_path)
    scored = score_prepared(R.prepared_requests(requests, locale_values), bundle).select(*SCORED_COLUMNS)
    if out:
        scored.write.mode("overwrite").parquet(f"{out}/scored")
        spark.read.parquet(f"{out}/scored").where(F.col("violations") != "") \
            .select("request_id", "customerID", "violations") \
            .write.mode("overwrite").parquet(f"{out}/quarantine")
        return spark.read.parquet(f"{out}/scored")
    return scored


def score_request_table(spark: SparkSession, base: str) -> DataFrame:
    """Score every distinct scoring request with a freshly trained and reloaded bundle."""
    path = trained_bundle(spark, base)
    return score_requests(spark, T.requests(spark, base), T.locale_values(spark, base), path,
                          out=work_dir(spark, "scored_requests"))


def model_bundle_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Score requests before and after a save-and-load of the bundle and compare them per request."""
    from churnscope.plans.training import boosted_state, model_frame
    mf = model_frame(spark, base)
    params, stats, model = boosted_state(spark, base)
    live = Bundle(segment_scaler=mf.seg.scaler, centers=mf.seg.centers().tolist(),
                  segment_columns=mf.seg.segment_columns, classifier_columns=mf.columns,
                  classifier_scaler=stats, model=model, params=params)
    path = work_dir(spark, "bundle")
    live.save(spark, path)
    prepared = R.prepared_requests(T.requests(spark, base), T.locale_values(spark, base))
    before = score_prepared(prepared, live).select(
        "request_id", F.col("cluster").alias("cluster_before"), F.col("probability").alias("probability_before"))
    after = score_prepared(prepared, Bundle.load(spark, path)).select(
        "request_id", F.col("cluster").alias("cluster_after"), F.col("probability").alias("probability_after"))
    return (before.join(after, "request_id")
            .withColumn("identical", F.col("cluster_before").eqNullSafe(F.col("cluster_after"))
                        & F.col("probability_before").eqNullSafe(F.col("probability_after"))))


def score_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of submission: requests scored, mean churn probability and risk-tier shares.

    Watches the deployed model: a shift in the daily mean probability or in
    the share of High-risk requests is the first sign of drift in the form
    traffic or in the model.
    """
    bundle = Bundle.load(spark, trained_bundle(spark, base))
    prepared = R.prepared_requests(T.requests(spark, base), T.locale_values(spark, base))
    scored = score_prepared(prepared, bundle, keep=["submitted_at"]).where(F.col("probability").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("submitted_at")) / 86400).cast("int"))
    return (scored.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.avg("probability").alias("mean_probability"),
                 F.avg((F.col("risk_tier") == "High").cast("double")).alias("high_share"),
                 F.avg((F.col("risk_tier") == "Medium").cast("double")).alias("medium_share"),
                 F.avg((F.col("risk_tier") == "Low").cast("double")).alias("low_share")))


def scored_customers(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct customer row scored by the deployed bundle: segment, churn probability, risk tier."""
    bundle = Bundle.load(spark, trained_bundle(spark, base))
    rows = FE.distinct_accounts(T.accounts(spark, base))
    return score_features(rows, FE.feature_expressions(), bundle).select(
        spec.KEY, "Contract", "Churn", "cluster", "segment", "probability", "risk_tier")


def score_customers(spark: SparkSession, base: str) -> DataFrame:
    """Segment, churn probability and risk tier of every customer on the customer table."""
    return scored_customers(spark, base)


def retention_targets(spark: SparkSession, base: str) -> DataFrame:
    """Customers per segment, contract type and risk tier, with how many of them have churned.

    Sizes retention offers: the High tier of the segment with the most churn
    and month-to-month contracts is the first target list.
    """
    scored = scored_customers(spark, base)
    return (scored.where(F.col("Contract").isNotNull())
            .groupBy("cluster", "segment", "Contract", "risk_tier")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("Churn") == "Yes").alias("churned"),
                 F.avg("probability").alias("mean_probability")))


def explained_requests(valid: DataFrame, bundle: Bundle, nodes: DataFrame, names: list[str]) -> DataFrame:
    """Valid prepared requests with their scores and ``reasons``, one (feature, contribution) for each of ``names``."""
    base, leaves = tree_reasons(nodes, list(bundle.model.treeWeights))
    vectors = with_model_vector(valid, request_features(), bundle).select(*valid.columns, vector_to_array("_features").alias("inputs"))
    parts = contributions(F.col("inputs"), leaves, len(names))
    reasons = F.zip_with(F.lit(names), parts, lambda name, x: F.struct(name.alias("feature"), x.alias("contribution")))
    return score_prepared(vectors, bundle, keep=["inputs"]).select(
        "request_id", "probability", "risk_tier", reasons.alias("reasons"), F.lit(base).alias("base"))


def score_reasons(spark: SparkSession, base: str) -> DataFrame:
    """How much each feature raised or lowered every request's churn score.

    The three features that raise a High-risk request's score most are written as talking points.
    """
    path = trained_bundle(spark, base)
    bundle = Bundle.load(spark, path)
    names = FE.manifest_lists(T.manifest(spark, base))[spec.CLASSIFIER_LIST]
    out = work_dir(spark, "score_reasons")
    valid = R.prepared_requests(T.requests(spark, base), T.locale_values(spark, base)).where("valid")
    explained_requests(valid, bundle, Bundle.tree_nodes(spark, path), names).write.parquet(f"{out}/requests")
    rows = spark.read.parquet(f"{out}/requests")
    raising = F.filter("reasons", lambda r: r["contribution"] > 0)
    most = F.slice(F.reverse(F.array_sort(F.transform(raising, lambda r: F.struct(r["contribution"], r["feature"])))), 1, 3)
    rows.where("risk_tier = 'High'").select("request_id", "probability", most["feature"].alias("features")).write.parquet(f"{out}/talking_points")
    return rows.select("request_id", F.explode("reasons").alias("r"), "base", "probability").select(
        "request_id", "r.feature", "r.contribution", "base", "probability")


# ---------------------------------------------------------------- ingestion

def account_violations(df: DataFrame) -> F.Column:
    """Broken rules of a customer row, comma-joined in rule order."""
    cat = None
    for c, dom in spec.DOMAINS.items():
        bad = F.col(c).isNull() | ~F.col(c).isin(*dom)
        cat = bad if cat is None else (cat | bad)
    cat = cat | F.col("SeniorCitizen").isNull() | ~F.col("SeniorCitizen").isin(0, 1)
    rules = [
        ("tenure", F.col("tenure").isNull() | ~F.col("tenure").between(0, 72)),
        ("monthly", F.col("MonthlyCharges").isNull() | ~F.col("MonthlyCharges").between(10.0, 150.0)),
        ("total", ~F.col("TotalCharges").between(0.0, 10000.0)),
        ("category", cat),
        ("label", F.col("churn_label").isNull()),
        ("duplicate_key", F.col("_repeated")),
    ]
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])


def judged(rows: DataFrame) -> DataFrame:
    """Label distinct customer rows with a numeric TotalCharges and name the rules that each breaks.

    Only the keys that occur more than once are joined back, and a hot one is
    spread over tasks if these are many.
    """
    repeated = rows.groupBy(spec.KEY).count().where("count > 1").select(spec.KEY, F.lit(True).alias("_repeated"))
    df = (attach(rows, repeated, [spec.KEY], spread_by=["MonthlyCharges", "TotalCharges", "Churn"])
          .withColumn("churn_label", C.churn_label()))
    return df.select(*spec.ACCOUNT_COLUMNS, "churn_label", account_violations(df).alias("violations"))


def ingest(accounts: DataFrame) -> DataFrame:
    """Distinct rows with TotalCharges parsed, the 0/1 label and the broken rules of each row.

    Rows are distinct by their raw text, so two that differ only in how a total is
    written both stay.
    """
    return judged(accounts.distinct().withColumn("TotalCharges", C.parse_plain_decimal("TotalCharges")))


def clean_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The customer rows that break no rule, one per customer."""
    return ingest(T.accounts(spark, base)).where(F.col("violations") == "").drop("violations")


def ingest_accounts(spark: SparkSession, base: str, source: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Load the customer export (Parquet or headed CSV), label and validate each row,
    and write the clean table and the quarantine."""
    path = source or T.table_path(base, "subscriber_accounts")
    out = out or work_dir(spark, "ingest")
    rows = ingest(T.read_accounts(spark, path))
    rows.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where(F.col("violations") == "").drop("violations").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(F.col("violations") != "").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


_RULES_SQL = """concat_ws(',',
         CASE WHEN tenure IS NULL OR tenure < 0 OR tenure > 72 THEN 'tenure' END,
         CASE WHEN MonthlyCharges IS NULL OR MonthlyCharges < 10 OR MonthlyCharges > 150 THEN 'monthly' END,
         CASE WHEN total < 0 OR total > 10000 THEN 'total' END,
         CASE WHEN gender IS NULL OR gender NOT IN ('Female', 'Male')
           OR SeniorCitizen IS NULL OR SeniorCitizen NOT IN (0, 1)
           OR Partner IS NULL OR Partner NOT IN ('No', 'Yes')
           OR Dependents IS NULL OR Dependents NOT IN ('No', 'Yes')
           OR PhoneService IS NULL OR PhoneService NOT IN ('No', 'Yes')
           OR PaperlessBilling IS NULL OR PaperlessBilling NOT IN ('No', 'Yes')
           OR MultipleLines IS NULL OR MultipleLines NOT IN ('No', 'No phone service', 'Yes')
           OR InternetService IS NULL OR InternetService NOT IN ('DSL', 'Fiber optic', 'No')
           OR OnlineSecurity IS NULL OR OnlineSecurity NOT IN ('No', 'No internet service', 'Yes')
           OR OnlineBackup IS NULL OR OnlineBackup NOT IN ('No', 'No internet service', 'Yes')
           OR DeviceProtection IS NULL OR DeviceProtection NOT IN ('No', 'No internet service', 'Yes')
           OR TechSupport IS NULL OR TechSupport NOT IN ('No', 'No internet service', 'Yes')
           OR StreamingTV IS NULL OR StreamingTV NOT IN ('No', 'No internet service', 'Yes')
           OR StreamingMovies IS NULL OR StreamingMovies NOT IN ('No', 'No internet service', 'Yes')
           OR Contract IS NULL OR Contract NOT IN ('Month-to-month', 'One year', 'Two year')
           OR PaymentMethod IS NULL OR PaymentMethod NOT IN ('Bank transfer (automatic)', 'Credit card (automatic)',
                                                             'Electronic check', 'Mailed check')
           OR Churn IS NULL OR Churn NOT IN ('No', 'Yes')
           THEN 'category' END,
         CASE WHEN churn_label IS NULL THEN 'label' END,
         CASE WHEN key_rows > 1 THEN 'duplicate_key' END)"""

INGEST_ACCOUNTS_SQL = """
WITH k AS (SELECT DISTINCT * FROM subscriber_accounts),
n AS (SELECT customerID AS kid, count(*) AS key_rows FROM k GROUP BY customerID),
t AS (
  SELECT k.*, CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')
              THEN CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END AS total,
         CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END::INTEGER AS churn_label, n.key_rows
  FROM k JOIN n ON k.customerID = n.kid
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
       InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
       StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, total AS TotalCharges,
       Churn, churn_label,
       """ + _RULES_SQL + """ AS violations
FROM t
"""


# ---------------------------------------------------------------- recovery

# Characters that count as white space in Unicode.
_WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def repaired_text(column: str) -> F.Column:
    """The domain value that a text equals but for outer white space and the case of A-Z, else the text as it is."""
    bare = F.regexp_replace(column, f"^{_WHITE_SPACE}|{_WHITE_SPACE}$", "")
    plain = F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    known = F.create_map(*[F.lit(x) for value in spec.DOMAINS[column] for x in (value.lower(), value)])
    return F.coalesce(F.try_element_at(known, plain), F.col(column))


def recovered(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows with their text repaired, each distinct one once, judged anew."""
    rows = quarantined.withColumns({c: repaired_text(c) for c in spec.DOMAINS})
    return judged(rows.select(spec.ACCOUNT_COLUMNS).distinct())


def recover_quarantined_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bring quarantined rows back that only case or white space kept out.

    Below ``out``, the clean table has one part for the rows that were clean at once
    and one for the recovered rows.  Both are written anew by every run, so a repeated
    run adds nothing twice.
    """
    out = out or work_dir(spark, "recovery")
    ingest(T.accounts(spark, base)).write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    recovered(checked.where(F.col("violations") != "")).write.mode("overwrite").parquet(f"{out}/judged")
    rows = spark.read.parquet(f"{out}/judged")
    clean = F.col("violations") == ""
    for name, part in (("first", checked), ("recovered", rows)):
        part.where(clean).drop("violations").write.mode("overwrite").parquet(f"{out}/clean/source={name}")
    rows.where(~clean).write.mode("overwrite").parquet(f"{out}/quarantine")
    return rows


def _recovered_sql() -> str:
    space = _WHITE_SPACE.replace("\\", "\\")
    repaired = []
    for c in spec.ACCOUNT_COLUMNS:
        bare = f"lower(regexp_replace({c}, '^{space}|{space}$', '', 'g'))"
        cases = " ".join(f"WHEN {bare} = '{v.lower()}' THEN '{v}'" for v in spec.DOMAINS.get(c, []))
        repaired.append(f"CASE {cases} ELSE {c} END AS {c}" if cases else c)
    columns = ", ".join("total AS TotalCharges" if c == "TotalCharges" else c for c in spec.ACCOUNT_COLUMNS)
    return (f"WITH r AS (SELECT DISTINCT {', '.join(repaired)} FROM ({INGEST_ACCOUNTS_SQL}) WHERE violations <> ''), "
            "t AS (SELECT * EXCLUDE (TotalCharges), TotalCharges AS total, "
            "CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END::INTEGER AS churn_label, "
            "count(*) OVER (PARTITION BY customerID) AS key_rows FROM r) "
            f"SELECT {columns}, churn_label, {_RULES_SQL} AS violations FROM t")


RECOVER_QUARANTINED_ACCOUNTS_SQL = _recovered_sql()
CLEAN_ACCOUNTS_SQL = f"SELECT * FROM ({INGEST_ACCOUNTS_SQL}) WHERE violations = ''"
