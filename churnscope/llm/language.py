"""Language identification with averaged subword embeddings and a linear softmax.

Each letter with its neighbours is hashed to an embedding; a text is the mean of
its embeddings and a linear layer scores the languages.  The model is trained by
stochastic gradient descent on a bounded sample.  A part of the sample that is
not trained on sets the temperature of the probabilities.

Probabilities only compare the learned languages.  Whether a text is in one of them
at all follows from how usual its subwords are there.  The limit lies between texts
seen by their own language and the same texts seen by the other languages alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.samples import fit_in_task, fold, labelled_sample
from churnscope.llm.texts import letters, segment_sums, subwords, text_blocks
from churnscope.sources.tables import read_table

BUCKETS = 1 << 14
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
WRONGLY_REJECTED = 0.001
_WIDTH, _STEPS, _BATCH, _RATE = 16, 400, 64, 20.0


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes, starts = letters(texts)
    at = np.flatnonzero(codes)
    return subwords(codes, at, BUCKETS), np.searchsorted(at, starts)


@dataclass
class LanguageModel:
    """Languages, each subword's score and log frequency in them, and how usual a text's subwords have to be."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    temperature: float = 1.0
    least: float = -np.inf

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each text, its subwords' mean log frequency in each language, and whether it has a letter."""
        none = np.zeros((0, len(self.languages)))
        out, usual, known = [none], [none], [np.zeros(0, bool)]
        for lo, hi in text_blocks(texts):
            ids, starts = _features(texts[lo:hi])
            counts = np.diff(starts)
            each = np.maximum(counts, 1)[:, None]
            out.append(segment_sums(self.scores[ids], starts) / each + self.bias)
            usual.append(segment_sums(self.usual[ids], starts) / each)
            known.append(counts > 0)
        return np.concatenate(out), np.concatenate(usual), np.concatenate(known)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """(lang_pred, score, accepted) of each text."""
        logits, usual, known = self.logits(texts)
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        chances = _softmax(logits / self.temperature)
        best = np.array(self.languages, object)[chances.argmax(axis=1)]
        score = np.where(known, chances.max(axis=1), 0.0)
        return pd.DataFrame({"lang_pred": np.where(known, best, UNKNOWN), "score": score,
                             "accepted": known & (usual.max(axis=1) >= self.least)})


def _least_usual(usual: np.ndarray, truth: np.ndarray, model: LanguageModel) -> float:
    """The limit for texts whose subwords are as ``usual`` in each language, ``truth`` being their own."""
    own = np.quantile(usual.max(axis=1), WRONGLY_REJECTED)
    if len(model.languages) > 1:
        others = np.where(np.arange(len(model.languages)) == truth[:, None], -np.inf, usual).max(axis=1)
        foreign = np.median(others)
    else:
        foreign = model.usual.mean()  # any subwords
    return float(min(own, (own + foreign) / 2))


def train(sample: pd.DataFrame, seed: int = 3) -> LanguageModel:
    """Fit (text, label) rows; every fifth row only calibrates.  No rows give a model that knows no language."""
    languages = sorted(sample["label"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), np.zeros((BUCKETS, 0)))
    rng = np.random.default_rng(seed)
    truth = np.searchsorted(languages, sample["label"])
    calibrating = np.arange(len(sample)) % 5 == 4
    texts = sample["text"].tolist()
    bags = [_features([t])[0] for t in texts]
    groups = [np.flatnonzero((truth == k) & ~calibrating) for k in range(len(languages))]
    groups = [g for g in groups if len(g)]
    vectors = rng.normal(0, 0.1, (BUCKETS, _WIDTH))
    layer, bias = np.zeros((_WIDTH, len(languages))), np.zeros(len(languages))
    for step in range(_STEPS):
        rate = _RATE * (1 - step / _STEPS)
        batch = [rng.choice(groups[k]) for k in rng.integers(0, len(groups), _BATCH)]
        x = np.stack([np.bincount(bags[i], minlength=BUCKETS) / max(1, len(bags[i])) for i in batch])
        hidden = x @ vectors
        error = _softmax(hidden @ layer + bias)
        error[np.arange(_BATCH), truth[batch]] -= 1
        error /= _BATCH
        vectors, layer = vectors - rate * x.T @ (error @ layer.T), layer - rate * hidden.T @ error
        bias = bias - 0.1 * rate * error.sum(axis=0)
    seen = np.ones((BUCKETS, len(languages)))
    for i in np.flatnonzero(~calibrating):
        seen[:, truth[i]] += np.bincount(bags[i], minlength=BUCKETS)
    model = LanguageModel(languages, (vectors @ layer).astype(np.float32), bias, np.log(seen / seen.sum(axis=0)).astype(np.float32))
    if calibrating.any():
        logits, usual, known = model.logits([t for t, c in zip(texts, calibrating, strict=True) if c])
        logits, right = logits[known], truth[calibrating][known]
        if len(right):
            rows = np.arange(len(right))
            loss = {t: -np.log(_softmax(logits / t)[rows, right] + 1e-12).mean() for t in np.geomspace(0.05, 5, 30)}
            model.temperature = float(min(loss, key=loss.get))
            model.least = _least_usual(usual[known], right, model)
    return model


def language_of(text: str, model: LanguageModel) -> Column:
    """The language (lang_pred, score, accepted) of the whole texts in a column.

    A text that is null or has no letter is ``UNKNOWN`` with score 0 and rejected;
    so is one whose subwords are too unusual in every learned language, whose
    likeliest one is given all the same.
    """
    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())
    return predict(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language`` to the documents; an existing column of that name is replaced."""
    return docs.withColumn("language", language_of("text", model))


def fit(docs: DataFrame, training: DataFrame) -> LanguageModel:
    """Fit a model on a sample of the ``training`` documents (doc_id, lang), which are among ``docs``."""
    return fit_in_task(labelled_sample(docs, training.select("doc_id", F.col("lang").alias("label")), SAMPLE_PER_LANGUAGE), train)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model fitted on two of three folds."""
    docs = read_table(spark, base, "documents")
    model = fit(docs, docs.where(fold(3) != 1))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "language.lang_pred", "language.score", "language.accepted")


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents whose language is recognised."""
    return docs.where(language_of("text", fit(docs, docs))["accepted"])
