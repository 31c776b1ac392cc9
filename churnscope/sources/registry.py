"""A model registry in the shared checkpoint folder.

Tuning a boosted model over its full grid is the most expensive job here, and
several jobs need its result (the deployed model, its importances, the grid
report, request scoring).  Results are stored under a fingerprint of the
input tables (path, size and modification time of each file), so any later
job on unchanged tables reuses them, and a changed table trains afresh.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from churnscope.session import checkpoint_root
from churnscope.sources.tables import _path_exists, table_path

FORMAT_VERSION = "2"


def _status(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def fingerprint(spark: SparkSession, base: str, tables: tuple[str, ...]) -> str:
    h = hashlib.sha1(FORMAT_VERSION.encode())
    for t in tables:
        for entry in _status(spark, table_path(base, t)):
            h.update(repr(entry).encode())
    return h.hexdigest()[:20]


def entry_path(spark: SparkSession, base: str, tables: tuple[str, ...], name: str) -> str:
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/churnscope-registry/{fingerprint(spark, base, tables)}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    return _path_exists(spark, f"{path}/_SUCCESS") or _path_exists(spark, f"{path}/state/_SUCCESS")


def save_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "payload string").coalesce(1) \
        .write.mode("overwrite").json(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.json(path).first()["payload"])
