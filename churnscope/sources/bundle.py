"""The scoring bundle: everything fitted that scoring needs, saved and loaded as one unit.

A bundle folder holds the fitted state as small JSON tables (scaler
statistics, renumbered segment centroids, feature lists, chosen parameters)
and the boosted model in MLlib's own format.  The state is written last and
names its model, so a half-written bundle never scores and never mixes versions.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from churnscope import spec



@dataclass
class Bundle:
    segment_scaler: dict[str, tuple[float, float]]
    centers: list[list[float]]
    segment_columns: list[str]
    classifier_columns: list[str]
    classifier_scaler: dict[str, tuple[float, float]]
    model: GBTClassificationModel
    params: dict

    def state_json(self, model_folder: str) -> str:
        return json.dumps({
            "model_folder": model_folder,
            "segment_scaler": {k: list(v) for k, v in self.segment_scaler.items()},
            "centers": self.centers,
            "segment_columns": self.segment_columns,
            "classifier_columns": self.classifier_columns,
            "classifier_scaler": {k: list(v) for k, v in self.classifier_scaler.items()},
            "params": self.params,
        }, sort_keys=True)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder of its own, then the state that names it; a stop in between leaves the old bundle whole."""
        folder = f"model-{uuid.uuid4().hex[:12]}"
        self.model.write().save(f"{path}/{folder}")
        spark.createDataFrame([(self.state_json(folder),)], "state string").coalesce(1) \
            .write.mode("overwrite").json(f"{path}/state")

    @staticmethod
    def tree_nodes(spark: SparkSession, path: str) -> DataFrame:
        """The nodes of the saved model's trees, as (treeID, nodeData)."""
        state = json.loads(spark.read.json(f"{path}/state").first()["state"])
        return spark.read.parquet(f"{path}/{state['model_folder']}/data")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        """Load every part or raise; nothing is swallowed."""
        from churnscope.sources.tables import _path_exists
        if not _path_exists(spark, f"{path}/state/_SUCCESS"):
            raise FileNotFoundError(f"bundle at {path} is incomplete, missing: state")
        rows = spark.read.json(f"{path}/state").collect()
        if len(rows) != 1:
            raise ValueError(f"bundle state at {path} must hold exactly one row")
        st = json.loads(rows[0]["state"])
        folder = st.get("model_folder")
        if not folder or not _path_exists(spark, f"{path}/{folder}"):
            raise FileNotFoundError(f"bundle at {path} is incomplete, missing: model")
        model = GBTClassificationModel.load(f"{path}/{folder}")
        return Bundle(
            segment_scaler={k: tuple(v) for k, v in st["segment_scaler"].items()},
            centers=st["centers"], segment_columns=st["segment_columns"],
            classifier_columns=st["classifier_columns"],
            classifier_scaler={k: tuple(v) for k, v in st["classifier_scaler"].items()},
            model=model, params=st["params"])


def write_manifest(spark: SparkSession, segment_columns: list[str], classifier_columns: list[str],
                   path: str) -> None:
    """Write the three ordered feature lists as a one-row-per-list table."""
    rows = [(spec.SEGMENT_LIST, segment_columns), (spec.CLASSIFIER_LIST, classifier_columns),
            (spec.BINARY_LIST, list(spec.BINARY_COLUMNS))]
    spark.createDataFrame(rows, "list_name string, columns array<string>").coalesce(1) \
        .write.mode("overwrite").json(path)
