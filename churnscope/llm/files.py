"""Files that Python tasks write and read themselves, in folders that Spark and all executors share."""

from __future__ import annotations

from pyspark.sql import SparkSession


def shared_address(spark: SparkSession, folder: str) -> str:
    """Make ``folder`` and return its full address on the file system that Spark uses for it.

    A path without a scheme means Spark's default file system, which tasks outside
    the JVM don't know; opened as it is, it would lead to the executor's own disk.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(path)
    scheme, rest = system.makeQualified(path).toString().split(":", 1)
    if not rest.startswith("//"):
        rest = f"//{rest}"
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
