"""Data-quality audit and row selections on the raw customer export.

The audit runs before any cleaning: TotalCharges is still text, so its
blanks are not missing and it gets no outlier check.  The ``*_SQL``
constants state each result over a view named ``subscriber_accounts``
(or ``scoring_requests``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import spec
from churnscope.functions import columns as C
from churnscope.operators import profile
from churnscope.operators.features import manifest_lists
from churnscope.session import work_dir
from churnscope.sources import tables as T

OUTLIER_COLUMNS = ["SeniorCitizen", "tenure", "MonthlyCharges"]
ALL_COLUMNS_SQL = ", ".join(spec.ACCOUNT_COLUMNS)


def _numeric(df: DataFrame) -> list[str]:
    return [c for c, _ in profile.numeric_columns(df)]


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Position, type and non-null count of every column, with the row count."""
    return profile.table_profile(T.accounts(spark, base))


def missingness(spark: SparkSession, base: str) -> DataFrame:
    """Null count and share per column."""
    return profile.missingness(T.accounts(spark, base))


MISSINGNESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE {c} IS NULL)::DOUBLE / count(*) END "
    f"AS missing_share FROM subscriber_accounts" for c in spec.ACCOUNT_COLUMNS)

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, '{t}' AS data_type, "
    f"count({c})::BIGINT AS non_null, count(*)::BIGINT AS rows FROM subscriber_accounts"
    for i, (c, t) in enumerate(
        (c, "int" if c in ("SeniorCitizen", "tenure") else "double" if c == "MonthlyCharges" else "string")
        for c in spec.ACCOUNT_COLUMNS))


def top_missing_columns(spark: SparkSession, base: str) -> DataFrame:
    """The three columns with the highest missing share."""
    return profile.top_missing(T.accounts(spark, base), 3)


TOP_MISSING_COLUMNS_SQL = (
    "SELECT rank::INTEGER AS rank, column_name, missing_share FROM ("
    "SELECT column_name, missing_share, row_number() OVER (ORDER BY missing_share DESC, column_name ASC) AS rank "
    "FROM (" + MISSINGNESS_SQL + ")) WHERE rank <= 3")


def duplicate_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows repeating an earlier row in every column, identifier included."""
    return profile.duplicate_row_count(T.accounts(spark, base))


DUPLICATE_ROW_COUNT_SQL = (
    f"SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {ALL_COLUMNS_SQL} FROM subscriber_accounts)))"
    "::BIGINT AS duplicate_rows FROM subscriber_accounts")


def quartile_fences(spark: SparkSession, base: str) -> DataFrame:
    """Linear-interpolated quartiles and 1.5 IQR fences of the numeric columns."""
    df = T.accounts(spark, base)
    return profile.quartile_fences(df, _numeric(df))


QUARTILE_FENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, "
    f"q3 + 1.5 * (q3 - q1) AS upper FROM (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM subscriber_accounts)" for c in OUTLIER_COLUMNS)


def outlier_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows strictly outside the 1.5 IQR fences per numeric column."""
    df = T.accounts(spark, base)
    return profile.outlier_counts(df, _numeric(df))


OUTLIER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM subscriber_accounts s, "
    f"(SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM subscriber_accounts) f "
    f"WHERE s.{c} < f.q1 - 1.5 * (f.q3 - f.q1) OR s.{c} > f.q3 + 1.5 * (f.q3 - f.q1))::BIGINT AS outliers"
    for c in OUTLIER_COLUMNS)


def quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Missing shares, duplicate rows and outliers as one long report."""
    df = T.accounts(spark, base)
    return profile.quality_audit(df, _numeric(df))


QUALITY_AUDIT_SQL = (
    "SELECT 'missing_share' AS \"check\", column_name, missing_share AS value FROM (" + MISSINGNESS_SQL + ")\n"
    "UNION ALL SELECT 'duplicate_rows', NULL, duplicate_rows::DOUBLE FROM (" + DUPLICATE_ROW_COUNT_SQL + ")\n"
    "UNION ALL SELECT 'outliers', column_name, outliers::DOUBLE FROM (" + OUTLIER_COUNTS_SQL + ")")


def variance_inflation(spark: SparkSession, base: str) -> DataFrame:
    """Uncentred VIF of tenure and monthly charge, each regressed on the other."""
    return profile.variance_inflation(T.accounts(spark, base), ["tenure", "MonthlyCharges"])


VARIANCE_INFLATION_SQL = """
WITH g AS (
  SELECT sum(tenure::DOUBLE * tenure) AS a, sum(tenure::DOUBLE * MonthlyCharges) AS b,
         sum(MonthlyCharges * MonthlyCharges) AS d, count(*) AS n
  FROM subscriber_accounts WHERE tenure IS NOT NULL AND MonthlyCharges IS NOT NULL
)
SELECT 'tenure' AS feature, CASE WHEN n = 0 OR a * d - b * b = 0 THEN NULL ELSE a * d / (a * d - b * b) END AS vif FROM g
UNION ALL
SELECT 'MonthlyCharges', CASE WHEN n = 0 OR a * d - b * b = 0 THEN NULL ELSE a * d / (a * d - b * b) END FROM g
"""


def numeric_column_list(spark: SparkSession, base: str) -> DataFrame:
    """Columns whose type is numeric, with their positions."""
    return profile.numeric_column_list(T.accounts(spark, base))


def account_preview(spark: SparkSession, base: str) -> DataFrame:
    """The first five rows in key order (a quick-look report)."""
    df = T.accounts(spark, base)
    return df.orderBy(*[F.asc_nulls_first(c) for c in df.columns]).limit(5)


ACCOUNT_PREVIEW_SQL = (f"SELECT * FROM subscriber_accounts ORDER BY "
                       + ", ".join(f"{c} ASC NULLS FIRST" for c in spec.ACCOUNT_COLUMNS) + " LIMIT 5")


def churned_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows of churned customers, repeats included."""
    return T.accounts(spark, base).where(F.col("Churn") == "Yes")


CHURNED_ACCOUNTS_SQL = "SELECT * FROM subscriber_accounts WHERE Churn = 'Yes'"


def outlier_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose monthly charge is outside its 1.5 IQR fences."""
    return profile.outlier_rows(T.accounts(spark, base), "MonthlyCharges")


OUTLIER_ROWS_SQL = """
SELECT s.* FROM subscriber_accounts s,
  (SELECT quantile_cont(MonthlyCharges, 0.25) AS q1, quantile_cont(MonthlyCharges, 0.75) AS q3
   FROM subscriber_accounts) f
WHERE s.MonthlyCharges < f.q1 - 1.5 * (f.q3 - f.q1) OR s.MonthlyCharges > f.q3 + 1.5 * (f.q3 - f.q1)
"""


def complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows with no null in any column (blank text is not null)."""
    return T.accounts(spark, base).dropna(how="any")


COMPLETE_ROWS_SQL = ("SELECT * FROM subscriber_accounts WHERE "
                     + " AND ".join(f"{c} IS NOT NULL" for c in spec.ACCOUNT_COLUMNS))


def churn_labels(spark: SparkSession, base: str) -> DataFrame:
    """0/1 churn label per row; anything but exactly Yes or No is null."""
    return T.accounts(spark, base).select("customerID", "Churn", C.churn_label().alias("churn_label"))


CHURN_LABELS_SQL = ("SELECT customerID, Churn, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END"
                    "::INTEGER AS churn_label FROM subscriber_accounts")


def repair_total_charges(spark: SparkSession, base: str) -> DataFrame:
    """TotalCharges read as a plain decimal number, blanks and junk as 0."""
    return T.accounts(spark, base).select(
        "customerID", "TotalCharges", C.parse_plain_decimal("TotalCharges").alias("total_charges"))


REPAIR_TOTAL_CHARGES_SQL = """
SELECT customerID, TotalCharges,
       CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)')
            THEN CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END AS total_charges
FROM subscriber_accounts
"""


def approx_quartile_fences(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based quartiles and fences of the numeric form fields over the request log.

    A mergeable quantile sketch (relative rank error 1/accuracy) keeps memory
    fixed however many requests arrive.
    """
    df = T.requests(spark, base)
    return profile.quartile_fences(df, ["tenure", "MonthlyCharges", "TotalCharges"],
                                   approx_accuracy=10_000)


def approx_distinct_requesters(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of submission, estimated distinct customers (HyperLogLog++, 1% target error)."""
    df = T.requests(spark, base)
    # UTC day from the epoch second, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("submitted_at")) / 86400).cast("int"))
    return (df.groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("customerID", 0.01).cast("double").alias("customers")))


def repair_columns(accounts: DataFrame, binary: list[str]) -> tuple[DataFrame, DataFrame]:
    """Numbers for the binary, contract and numeric columns of every row, and how each column fared.

    Yes and No become 1 and 0, contracts their code, other text its number if it
    is a plain decimal; whatever is left becomes 0.  The report has (column,
    kept, missing, unreadable, mean).
    """
    values = {c: F.coalesce(C.coded(c, {"Yes": 1, "No": 0}).cast("double"), C.parse_plain_decimal(c, None)) for c in binary}
    values |= {"Contract": C.contract_code("Contract").cast("double"), "TotalCharges": C.parse_plain_decimal("TotalCharges", None)}
    values |= {c: F.col(c).cast("double") for c in ("SeniorCitizen", "tenure", "MonthlyCharges")}
    repaired = accounts.select("customerID", *[F.coalesce(v, F.lit(0.0)).alias(c) for c, v in values.items()])
    counted = accounts.agg(*[
        F.struct(F.lit(c).alias("column"), F.count(v).alias("kept"), F.count_if(F.col(c).isNull()).alias("missing"),
                 F.count_if(F.col(c).isNotNull() & v.isNull()).alias("unreadable"),
                 F.avg(F.coalesce(v, F.lit(0.0))).alias("mean")).alias(f"_{c}") for c, v in values.items()])
    report = counted.select(F.explode(F.array(*[f"_{c}" for c in values])).alias("r")).select("r.*")
    return repaired, report


def repair_all_columns(spark: SparkSession, base: str) -> DataFrame:
    """Write the customer table as numbers and report how many values of each column were set to 0."""
    binary = manifest_lists(T.manifest(spark, base))[spec.BINARY_LIST]
    repaired, report = repair_columns(T.accounts(spark, base), binary)
    repaired.write.parquet(f"{work_dir(spark, 'repaired')}/accounts")
    return report
