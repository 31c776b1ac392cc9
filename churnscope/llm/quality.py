"""Document quality by a vote of the most similar labelled documents.

Terms are case-sensitive character trigrams and the share of repeated words.  A truncated
singular value decomposition of the labelled sample's weighted terms gives each
text a short latent vector.  The labelled vectors are few, so every task holds
them all and computes the exact cosine to each; the nearest ones vote with their
similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.samples import fit_in_task, fold, labelled_sample
from churnscope.llm.texts import code_points, text_blocks, word_hashes
from churnscope.sources.tables import read_table

TERMS = 1 << 12
SAMPLE_PER_LABEL = 1200
_LATENT, _NEIGHBOURS, _POWER, _ROWS, _REPEAT_TERMS = 48, 25, 4, 128, 16


def term_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed terms, one row for each text."""
    codes, starts = code_points(texts, "\0\0")
    if not len(codes):
        return np.zeros((len(texts), TERMS), np.float32)
    hashed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    hashed = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    terms = [np.bincount(hashed[a:b - 2], minlength=TERMS) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    words, firsts = word_hashes(texts)
    for row, a, b in zip(terms, firsts[:-1], firsts[1:], strict=True):
        # A text that often repeats the word before has this in common with others, whatever the words.
        repeated = np.count_nonzero(words[a + 1:b] == words[a:max(a, b - 1)]) / max(1, b - a)
        row[:_REPEAT_TERMS] += int(1000 * repeated) if repeated > 0.05 else 0
    return np.stack(terms).astype(np.float32)


@dataclass
class QualityModel:
    """Term weights, the projection to latent vectors, and the labelled vectors."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = _weighted(counts, self.weights) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """The likelihood of label 1 for each text."""
        out = [np.zeros(0)]
        for lo, hi in text_blocks(texts):
            for at in range(lo, hi, _ROWS):
                cosines = self.latent(term_counts(texts[at:min(at + _ROWS, hi)])) @ self.vectors.T
                k = min(_NEIGHBOURS, cosines.shape[1])
                nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k else np.zeros((len(cosines), 0), int)
                votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** _POWER
                # One weak vote for the sample's mean decides where nothing is similar.
                out.append(((votes * self.labels[nearest]).sum(axis=1) + 0.1 * self.prior) / (votes.sum(axis=1) + 0.1))
        return np.clip(np.concatenate(out), 0, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * weights
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def train(sample: pd.DataFrame) -> QualityModel:
    """Fit (text, label) rows.  No rows give a model that scores 0.5."""
    labels = sample["label"].to_numpy(float)
    if not len(labels):
        return QualityModel(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), labels, 0.5)
    texts = sample["text"].tolist()
    counts = np.concatenate([term_counts(texts[lo:hi]) for lo, hi in text_blocks(texts)])
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.2).astype(np.float32)
    x = _weighted(counts, weights)
    values, vectors = np.linalg.eigh(x @ x.T)
    keep = [i for i in np.argsort(-values)[:_LATENT] if values[i] > 1e-6]
    projection = x.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    model = QualityModel(weights, projection.astype(np.float32), np.zeros((0, len(keep))), labels, float(labels.mean()))
    model.vectors = model.latent(counts)
    return model


def quality_of(text: str, model: QualityModel) -> Column:
    """The quality, 0 to 1, of the whole texts in a column; null texts count as empty ones."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))
    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` to the documents; an existing column of that name is replaced."""
    return docs.withColumn("quality_score", quality_of("text", model))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on a sample of the documents that ``labels`` (doc_id, quality) marks."""
    return fit_in_task(labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label")), SAMPLE_PER_LABEL), train)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, by a model fitted on two of three folds."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, base, "labels").where(fold(3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def documents_of_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that are likelier good than not."""
    model = fit(docs, read_table(spark, base, "labels"))
    return docs.where(quality_of("text", model) >= 0.5)
