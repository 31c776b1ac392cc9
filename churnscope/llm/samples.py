"""Bounded samples of labelled documents, and classifiers fitted on them."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 20
Model = TypeVar("Model")


def fold(parts: int) -> Column:
    """A document's fold from 0 to ``parts - 1``, by a checksum of its doc_id's digits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Whole texts of about ``per_label`` documents of each label: (doc_id, text, label).

    ``labels`` has (doc_id, label).  A label with fewer documents gives all of
    them.  Documents are chosen by a hash of their doc_id, so every run takes
    the same ones.  Rows with a null anywhere are left out.
    """
    labels = labels.select("doc_id", "label").dropna()
    shares = {r.label: min(1.0, per_label / r["count"]) for r in labels.groupBy("label").count().collect()}
    if not shares:
        return docs.sparkSession.createDataFrame([], "doc_id long, text string, label string")
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(_STEPS))
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("label")]
    chosen = labels.where(place < share * _STEPS).distinct()
    # About per_label rows for each label.
    return docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")


def fit_in_task(sample: DataFrame, train: Callable[[pd.DataFrame], Model]) -> Model:
    """``train`` the bounded sample (doc_id, text, label), in a fixed order, in one task.

    Only the fitted model comes back, so the sample's texts take no memory of the
    program that starts the job.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values(["doc_id", "text"], ignore_index=True)
            yield pd.DataFrame({"model": [pickle.dumps(train(rows))]})

    found = sample.repartition(1).mapInPandas(run, "model binary").first()
    return pickle.loads(found["model"]) if found else train(pd.DataFrame({"doc_id": [], "text": [], "label": []}))
