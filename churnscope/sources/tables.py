"""Readers for the customer, request, prediction and manifest tables.

Parquet tables carry their own schema; text exports are read with a declared
schema and bound by header name, so a reordered CSV still lands in the right
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope import spec

_NUMBERS = {"SeniorCitizen": T.IntegerType(), "tenure": T.IntegerType(), "MonthlyCharges": T.DoubleType()}
ACCOUNTS_SCHEMA = T.StructType([T.StructField(c, _NUMBERS.get(c, T.StringType())) for c in spec.ACCOUNT_COLUMNS])

REQUESTS_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType()),
     T.StructField("submitted_at", T.TimestampType()),
     T.StructField("received_at", T.TimestampType()),
     T.StructField("locale", T.StringType()),
     T.StructField("customerID", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in [
        "gender", "SeniorCitizen", "Partner", "Dependents"]]
    + [T.StructField("tenure", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in [
        "Contract", "PaperlessBilling", "PaymentMethod"]]
    + [T.StructField("MonthlyCharges", T.DoubleType()),
       T.StructField("TotalCharges", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in [
        "PhoneService", "MultipleLines", "InternetService"] + spec.ADDON_COLUMNS]
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_accounts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the raw customer export from Parquet or a headed CSV, bound by column name.

    A CSV is read as text with its header naming the columns, whatever their
    order; each declared column is then taken by name and cast to its
    declared type (unparsable numbers become null, to be caught by
    validation).  A missing path raises ``FileNotFoundError`` and a missing
    column ``ValueError``.
    """
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"customer export not found: {path}")
    fmt = fmt or ("csv" if path.lower().endswith((".csv", ".csv.gz", ".txt")) else "parquet")
    if fmt == "csv":
        df = (spark.read.option("header", "true").option("inferSchema", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .csv(path))
    else:
        df = spark.read.parquet(path)
    missing = [c for c in spec.ACCOUNT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"customer export at {path} lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(c).try_cast(ACCOUNTS_SCHEMA[c].dataType).alias(c)
                       for c in spec.ACCOUNT_COLUMNS])


def accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_accounts(spark, table_path(base, "subscriber_accounts"), "parquet")


def requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scoring_requests")


def predictions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "churn_predictions")


def manifest(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feature_manifest")


def locale_values(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "locale_values")


def cancellations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cancellations")
